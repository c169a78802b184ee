"""Provenance, history, change feed, conflict and completeness reports derived from facts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acreline.functions.times import timestamp_literal
from acreline.model import ENTITY_KEY, FIELDS, FIELD_KEY
from acreline.operators.aggregates import aggregate_by, order_sort_keys, reduce_by_key
from acreline.operators.entities import current_values, precedence_struct
from acreline.sources.scratch import materialize


def build_provenance(facts: DataFrame) -> DataFrame:
    """Return one row per field key and value, with its sources, collection times and an ``is_current`` flag."""
    return reduce_by_key(
        facts,
        ENTITY_KEY,
        _build_provenance_with_windows,
        frequent=_build_provenance_with_join,
    )


def _build_provenance_with_windows(facts: DataFrame) -> DataFrame:
    """Build provenance for facts already partitioned by entity, where window functions need no shuffle."""
    field_keys = order_sort_keys(FIELD_KEY)

    def is_first_per_source(source_col: str) -> Column:
        time_window = Window.partitionBy(*field_keys, "value", source_col).orderBy(
            F.asc_nulls_last("collected_at")
        )
        return F.col(source_col).isNotNull() & (F.row_number().over(time_window) == 1)

    earliest = F.min(
        F.when(F.col("new_resource"), F.struct("collected_at", "resource"))
    )
    provenance = (
        facts.withColumn("new_organisation", is_first_per_source("organisation"))
        .withColumn("new_resource", is_first_per_source("resource"))
        .groupBy(*field_keys, "value")
        .agg(
            F.count_if("new_resource").alias("n_resources"),
            F.count_if("new_organisation").alias("n_organisations"),
            earliest["resource"].alias("first_resource"),
            earliest["collected_at"].alias("first_collected_at"),
            F.max("collected_at").alias("last_collected_at"),
            F.max(precedence_struct("value")).alias("best"),
        )
    )
    value_keys = [*FIELD_KEY, "value"]
    is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in value_keys))
    is_current = is_complete & F.col("best").eqNullSafe(
        F.max("best").over(Window.partitionBy(field_keys))
    )
    return provenance.select(
        *value_keys,
        *provenance.drop(*value_keys, "best").columns,
        is_current.alias("is_current"),
    )


def _build_provenance_with_join(facts: DataFrame) -> DataFrame:
    """Build provenance for entities of any size, using partial aggregation before every shuffle.

    The join to the current values includes the value in its key. Both sides are unique on that key, so it cannot skew.
    """
    value_keys = [*FIELD_KEY, "value"]
    source_cols = ["resource", "organisation"]
    by_source = facts.groupingSets(
        [[*value_keys, name] for name in source_cols], *value_keys, *source_cols
    ).agg(
        F.min("collected_at").alias("first_at"), F.max("collected_at").alias("last_at")
    )
    earliest = F.min(
        F.when(F.col("resource").isNotNull(), F.struct("first_at", "resource"))
    )
    provenance = aggregate_by(
        by_source,
        value_keys,
        F.count("resource").alias("n_resources"),
        F.count("organisation").alias("n_organisations"),
        earliest["resource"].alias("first_resource"),
        earliest["first_at"].alias("first_collected_at"),
        F.max("last_at").alias("last_collected_at"),
    )
    current = current_values(facts).select(*value_keys, F.lit(True).alias("wins"))
    joined = provenance.join(current, order_sort_keys(value_keys), "left")
    return joined.select(
        *provenance.columns, F.col("wins").isNotNull().alias("is_current")
    )


def build_field_history(facts: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each field. ``valid_to`` is exclusive, and null for the latest version.

    Facts are reduced to one per field and day first, so window partition size is bounded by the number of days.
    """
    dated = facts.filter(F.col("entry_date").isNotNull()).withColumn(
        "valid_from", F.col("entry_date")
    )
    daily = aggregate_by(
        dated,
        [*FIELD_KEY, "valid_from"],
        F.max(precedence_struct("value"))["value"].alias("value"),
    )
    date_window = Window.partitionBy(order_sort_keys(FIELD_KEY)).orderBy("valid_from")
    versions = daily.withColumn(
        "starts", ~F.lag("value").over(date_window).eqNullSafe(F.col("value"))
    ).filter("starts")
    return versions.select(
        *FIELD_KEY,
        F.row_number().over(date_window).cast("bigint").alias("version_no"),
        "value",
        "valid_from",
        F.lead("valid_from").over(date_window).alias("valid_to"),
    )


def get_old_and_new_values(facts: DataFrame, since: datetime) -> DataFrame:
    """Return each field's ``old_value`` from facts collected before ``since`` and ``new_value`` from all facts."""
    old = F.max(
        F.when(
            F.col("collected_at") < timestamp_literal(since), precedence_struct("value")
        )
    )
    new = F.max(precedence_struct("value"))
    aggregates = [
        old["value"].alias("old_value"),
        new["value"].alias("new_value"),
        new["resource"].alias("resource"),
    ]
    return aggregate_by(facts, FIELD_KEY, *aggregates)


def has_changed() -> Column:
    return ~F.col("old_value").eqNullSafe(F.col("new_value"))


def build_change_feed(facts: DataFrame, since: datetime) -> DataFrame:
    """Return current values that differ from those at ``since``, labelled 'new_entity', 'new_field' or 'changed'."""
    changes = get_old_and_new_values(facts, since).filter(has_changed())
    existing = facts.filter(F.col("collected_at") < timestamp_literal(since)).select(
        *ENTITY_KEY, F.lit(True).alias("existed")
    )
    change_type = (
        F.when(F.isnull("existed"), "new_entity")
        .when(F.isnull("old_value"), "new_field")
        .otherwise("changed")
    )
    return changes.join(
        existing.distinct(), order_sort_keys(ENTITY_KEY), "left"
    ).select(*changes.columns, change_type.alias("change_type"))


def find_conflicts(facts: DataFrame) -> DataFrame:
    """Return the fields where providers' latest values conflict, along with the published value.

    Most entities have a single provider, so a scan of three narrow columns first finds those with several. Only
    these are ranked.
    """
    attributed = facts.filter(F.col("organisation").isNotNull())
    provider_counts = attributed.groupBy(ENTITY_KEY).agg(
        F.count_distinct("organisation").alias("n")
    )
    candidates = attributed.join(
        materialize(provider_counts.filter(F.col("n") > 1)), ENTITY_KEY, "left_semi"
    )
    by_provider = aggregate_by(
        candidates,
        [*FIELD_KEY, "organisation"],
        F.max(precedence_struct("value")).alias("opinion"),
    )
    by_value = aggregate_by(
        by_provider.withColumn("value", F.col("opinion.value")),
        [*FIELD_KEY, "value"],
        F.count("*").alias("n_agreeing"),
        F.max(F.struct("opinion", "organisation")).alias("leader"),
    )
    top_ranked = F.max(F.struct("leader", "value", "n_agreeing"))
    by_field = aggregate_by(
        by_value,
        FIELD_KEY,
        F.sum("n_agreeing").alias("n_organisations"),
        F.count("*").alias("n_values"),
        top_ranked["value"].alias("winning_value"),
        top_ranked["leader"]["organisation"].alias("winning_organisation"),
        top_ranked["n_agreeing"].alias("n_agreeing"),
    )
    return by_field.filter(F.col("n_values") > 1)


def compute_completeness(facts: DataFrame) -> DataFrame:
    """Compute the fill rate and value statistics per dataset and field, including unused fields."""
    frequencies = current_values(facts).groupBy("dataset", "field", "value").count()
    profiles = frequencies.groupBy("dataset", "field").agg(
        F.sum("count").alias("n_filled"),
        F.count("*").alias("n_distinct"),
        F.max(F.length("value")).cast("bigint").alias("max_length"),
        F.min(F.struct(-F.col("count"), "value"))["value"].alias("top_value"),
        F.max("count").alias("top_count"),
    )
    entity_counts = facts.groupBy("dataset").agg(
        F.count_distinct("entity").alias("n_entities")
    )
    return (
        entity_counts.withColumn("field", F.explode(F.lit(FIELDS)))
        .join(profiles, ["dataset", "field"], "left")
        .fillna(0, ["n_filled", "n_distinct", "top_count"])
        .select(
            "dataset",
            "field",
            "n_entities",
            "n_filled",
            (F.col("n_filled") / F.col("n_entities")).alias("fill_rate"),
            "n_distinct",
            "max_length",
            "top_value",
            "top_count",
        )
    )
