"""Lightweight prediction and clustering models that support service operations.

Models are fitted on integer counts and rounded values, whose sums do not depend on row order. The same input
therefore gives the same predictions on any cluster.
"""

from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acreline.concurrency import run_concurrently
from acreline.functions.text import ascii_lower
from acreline.functions.times import SECONDS_PER_DAY, timestamp_literal, seconds_between
from acreline.model import ENTITY_KEY
from acreline.operators.fetches import (
    deduplicate_fetches,
    fetch_order_struct,
    is_successful_fetch,
)
from acreline.operators.ordered import with_preceding_aggregates
from acreline.sources.scratch import materialize

# Pseudo-counts that shrink a group's estimate towards that of its parent group.
FAILURE_SMOOTHING = 30
WORD_SMOOTHING = 10

# Nested groupings of endpoint history features, from coarsest to finest.
FAILURE_GROUPS = [
    ["was_failing"],
    ["was_failing", "kind"],
    ["was_failing", "kind", "recency"],
]

KMEANS_RESTARTS = 4


def _log2_bucket(value: Column) -> Column:
    return F.floor(F.log2(value + 1))


def build_fetch_features(log: DataFrame) -> DataFrame:
    """Return each fetch with its outcome and features derived from its endpoint's strictly earlier fetches.

    If the endpoint ``was_failing``, ``kind`` is its last status class and ``recency`` the bucketed time since its last
    success. Otherwise they are its bucketed historical failure rate and the bucketed time since its last failure.
    """
    failed = F.col("failed")
    fetches = deduplicate_fetches(
        log,
        "endpoint",
        "fetched_at",
        "status",
        (~is_successful_fetch()).alias("failed"),
    )
    by_timestamp = fetches.groupBy("endpoint", "fetched_at").agg(
        F.count("*").alias("n"),
        F.count_if(failed).alias("n_bad"),
        F.max(fetch_order_struct("failed", "status")).alias("end"),
    )
    history = with_preceding_aggregates(
        by_timestamp,
        ["endpoint"],
        ["fetched_at"],
        sums={"n_before": F.col("n"), "n_failed": F.col("n_bad")},
        maxima={
            "last": F.col("end"),
            "worked_at": F.when(F.col("n_bad") < F.col("n"), F.col("fetched_at")),
            "failed_at": F.when(F.col("n_bad") > 0, F.col("fetched_at")),
        },
    )
    was_failing = F.coalesce("last.failed", F.lit(False))
    failure_rate_bucket = _log2_bucket(40 * F.col("n_failed") / (F.col("n_before") + 5))
    kind = F.when(was_failing, F.floor(F.col("last.status") / 100)).otherwise(
        failure_rate_bucket
    )
    previous_state_at = F.when(was_failing, F.col("worked_at")).otherwise(
        F.col("failed_at")
    )
    recency = _log2_bucket(
        seconds_between(previous_state_at, "fetched_at") / (2 * SECONDS_PER_DAY)
    )
    features = history.select(
        "endpoint",
        "fetched_at",
        was_failing.alias("was_failing"),
        F.coalesce(kind, F.lit(-1)).alias("kind"),
        F.coalesce(recency, F.lit(-1)).alias("recency"),
    )
    return fetches.join(features, ["endpoint", "fetched_at"]).drop("status")


def predict_failures(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict ``p_failure`` for fetches from ``cutoff`` on, as the smoothed failure rate of similar ones before it."""
    features = materialize(build_fetch_features(log))
    is_training = F.col("fetched_at") < timestamp_literal(cutoff)
    counts = features.filter(is_training).groupBy(FAILURE_GROUPS[-1])
    counts = counts.agg(F.count("*").alias("n"), F.count_if("failed").alias("n_failed"))
    scored = features.filter(~is_training).withColumn(
        "p_failure", F.when(F.col("was_failing"), 0.7).otherwise(0.1)
    )
    for group_keys in FAILURE_GROUPS:
        totals = counts.groupBy(group_keys).agg(
            F.sum("n").alias("n"), F.sum("n_failed").alias("n_failed")
        )
        smoothed_rate = (F.col("n_failed") + FAILURE_SMOOTHING * F.col("p_failure")) / (
            F.col("n") + FAILURE_SMOOTHING
        )
        scored = scored.join(totals, group_keys, "left").withColumn(
            "p_failure", F.coalesce(smoothed_rate, "p_failure")
        )
        scored = scored.drop("n", "n_failed")
    return scored.select("fetch_id", "endpoint", "failed", "p_failure")


def predict_durations(runs: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute ``predicted_seconds`` for each 'done' run from ``cutoff`` on, training on the runs before it.

    Duration is modelled as a power law of input size. On a log-log scale, the slope is pooled within datasets and each
    dataset has its own intercept. The intercept is a median, which makes it robust to outliers such as stuck runs.
    """
    seconds = F.col("seconds_taken")
    is_training = F.col("started_at") < timestamp_literal(cutoff)
    valid_runs = runs.filter(
        (F.col("status") == "done") & (seconds > 0) & (seconds < float("inf"))
    )
    log_size = F.log(F.when(F.col("n_bytes") >= 0, F.col("n_bytes") + 1.0))
    log_time = F.log(seconds)
    training = valid_runs.filter(is_training)

    x = log_size.cast("decimal(8,4)")
    y = log_time.cast("decimal(8,4)")
    centred_sums = [
        (F.sum(x * other) - F.sum(x) * F.sum(other) / F.count("*")).alias(name)
        for name, other in (("xx", x), ("xy", y))
    ]
    by_dataset = (
        training.filter(log_size.isNotNull()).groupBy("dataset").agg(*centred_sums)
    )
    xx, xy = by_dataset.agg(F.sum("xx"), F.sum("xy")).first()
    slope = float(xy) / (float(xx) + 1) if xx else 0.0

    # An exact median keeps a count per distinct value, so rounding bounds its memory usage.
    medians = [
        F.median(F.round(log_time - slope * log_size, 2)).alias("pace"),
        F.median(F.round(log_time, 2)).alias("usual"),
    ]
    global_medians = training.agg(*medians).first()
    intercept = F.coalesce("pace", F.lit(global_medians.pace))
    log_prediction = F.coalesce(
        intercept + slope * log_size, "usual", F.lit(global_medians.usual), F.lit(0.0)
    )
    prediction = F.exp(F.least(F.greatest(log_prediction, F.lit(-700.0)), F.lit(700.0)))
    scored = valid_runs.filter(~is_training).join(
        training.groupBy("dataset").agg(*medians), "dataset", "left"
    )
    return scored.select(
        "run_id", "dataset", "seconds_taken", prediction.alias("predicted_seconds")
    )


def suggest_categories(training: DataFrame, entities: DataFrame) -> DataFrame:
    """Predict a ``suggested`` category for each entity, using naive Bayes on the words in ``name`` and ``notes``.

    The model is a table of weights per co-occurring word and category, so neither needs a cardinality limit. An empty
    token is appended to every entity to provide the most frequent category as a fallback.
    """
    text = ascii_lower(F.concat_ws(" ", "name", "notes"))
    tokens = F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0))

    def to_fixed_point(value: Column) -> Column:
        return F.rint(value * 1e6).cast("bigint")

    priors = training.groupBy("category").agg(
        (F.count("*") / max(training.count(), 1)).alias("prior")
    )
    token_counts = (
        training.select("category", F.explode(tokens).alias("word"))
        .groupBy("word", "category")
        .count()
    )
    fallback = (
        priors.orderBy(F.desc("prior"), "category")
        .limit(1)
        .withColumns({"word": F.lit(""), "count": F.lit(0)})
    )
    model = (
        token_counts.join(priors, "category")
        .unionByName(fallback)
        .select(
            "word",
            F.col("category").alias("suggested"),
            to_fixed_point(F.log("prior")).alias("bias"),
            to_fixed_point(
                F.log1p(F.col("count") / (WORD_SMOOTHING * F.col("prior")))
            ).alias("weight"),
        )
    )
    entity_cols = [*ENTITY_KEY, "category"]
    return (
        entities.select(
            *entity_cols, F.explode(F.array_append(tokens, "")).alias("word")
        )
        .join(materialize(model), "word", "left")
        .groupBy(*entity_cols, "suggested")
        .agg((F.max("bias") + F.sum("weight")).alias("score"))
        .groupBy(entity_cols)
        .agg(F.max(F.struct("score", "suggested"))["suggested"].alias("suggested"))
    )


def with_segments(df: DataFrame, feature_cols: list[str], k: int) -> DataFrame:
    """Add ``segment`` by running k-means on the features, scaled to equal variance.

    Rows are first binned on a grid of 1/50 of a standard deviation, and the cells are clustered weighted by row count.
    The restart with the lowest training cost is used, and segments are numbered in centroid sort order.
    """
    df = materialize(df)
    stddevs = df.agg(*map(F.stddev_pop, feature_cols)).first()
    scales = [
        50 / float(f"{stddev:.6g}") if stddev and stddev > 1e-12 else 0.0
        for stddev in stddevs
    ]
    if not any(scales):
        return df.withColumn("segment", F.lit(0))
    coords = [F.rint(F.col(name) * scale) for name, scale in zip(feature_cols, scales)]
    cells = (
        df.groupBy(F.array(*coords).alias("cell"))
        .count()
        .repartition(2, "cell")
        .sortWithinPartitions("cell")
    )
    points = cells.select(array_to_vector(F.col("cell")).alias("features"), "count")
    fit_tasks = {
        f"start {seed}": partial(
            KMeans(k=k, seed=seed, weightCol="count", tol=0.5).fit, points
        )
        for seed in range(KMEANS_RESTARTS)
    }
    best_model = min(
        run_concurrently(df.sparkSession, fit_tasks).values(),
        key=lambda model: round(model.summary.trainingCost),
    )
    centroids = sorted(
        centroid.round(6).tolist() for centroid in best_model.clusterCenters()
    )
    distances = F.array(
        *[sum((x - c) ** 2 for x, c in zip(coords, centroid)) for centroid in centroids]
    )
    return df.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )
