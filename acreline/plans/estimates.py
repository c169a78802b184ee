"""Estimation and prediction jobs, used to size batches and prioritise provider support."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acreline import defaults
from acreline.operators import learning, sketches
from acreline.operators.entities import assemble_dataset
from acreline.operators.quality import provider_rates
from acreline.sources.parquet import write_table
from acreline.sources.scratch import materialize, resolve_output_folder
from acreline.sources.tables import read_table, read_tables


def approx_entity_counts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct entity and resource counts per dataset and week. Rows with a null week hold overall counts.

    The weekly sketches are stored, so that any longer period can be estimated without reading the facts again.
    """
    weekly_sketches = sketches.build_weekly_sketches(
        read_table(spark, source, "fact_store")
    )
    stored_sketches = write_table(
        weekly_sketches, f"{resolve_output_folder(spark, output)}/weekly_sketch"
    )
    weekly_counts = sketches.estimate_counts(stored_sketches, ["dataset", "week_start"])
    return weekly_counts.unionByName(
        sketches.estimate_counts(stored_sketches), allowMissingColumns=True
    )


def approx_fetch_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate quantiles of resource size and fetch duration per collection."""
    return sketches.compute_fetch_quantiles(read_table(spark, source, "fetch_log"))


def predict_fetch_failure(
    spark: SparkSession, source: str, *, cutoff: datetime = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Train on fetches before ``cutoff`` and predict the failure probability of each later fetch."""
    return learning.predict_failures(read_table(spark, source, "fetch_log"), cutoff)


def predict_transform_seconds(
    spark: SparkSession, source: str, *, cutoff: datetime = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Train on transform runs before ``cutoff`` and predict the duration of each later run."""
    return learning.predict_durations(
        read_table(spark, source, "transform_runs"), cutoff
    )


def suggest_entity_category(
    spark: SparkSession, source: str, *, hold_out_every: int = 5
) -> DataFrame:
    """Suggest a category for named, uncategorised entities based on the text of their names and notes.

    Entities whose ID is divisible by ``hold_out_every`` are held out of training and also get a suggestion, so
    that accuracy can be measured from the result.
    """
    fields = ["name", "notes", "category"]
    facts = read_table(spark, source, "fact_store").filter(F.col("field").isin(fields))
    named_entities = assemble_dataset(facts, fields).filter(F.col("name").isNotNull())
    entities = materialize(named_entities.select("dataset", "entity", *fields))
    is_training_row = F.col("category").isNotNull() & (
        F.col("entity") % hold_out_every != 0
    )
    return learning.suggest_categories(
        entities.filter(is_training_row), entities.filter(~is_training_row)
    )


def segment_providers(spark: SparkSession, source: str, *, k: int = 4) -> DataFrame:
    """Cluster providers by issue rate and fetch failure rate."""
    rates = provider_rates(
        *read_tables(spark, source, "fact_store", "issue_store", "fetch_log")
    )
    return learning.with_segments(rates, ["issue_rate", "failure_rate"], k)


JOBS = [
    approx_entity_counts,
    approx_fetch_quantiles,
    predict_fetch_failure,
    predict_transform_seconds,
    suggest_entity_category,
    segment_providers,
]
