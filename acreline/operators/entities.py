"""Build entities from facts. Each field takes its value from the fact with the highest precedence.

That fact is selected with ``max`` over a struct rather than a window, so each task partially aggregates its facts
before the shuffle and an entity with millions of facts does not cause skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acreline.functions.values import try_cast_field
from acreline.model import ENTITY_KEY, FIELDS, FIELD_KEY, FIELD_TYPES, PRECEDENCE
from acreline.operators.aggregates import aggregate_by


def precedence_struct(*columns: Column | str) -> Column:
    """Build a struct that sorts by fact precedence, with the given columns as tiebreakers."""
    return F.struct(*PRECEDENCE, *columns)


def current_values(facts: DataFrame, *keep: str) -> DataFrame:
    """Return the highest-precedence fact per (dataset, entity, field). Ties take the greatest ``keep`` values."""
    top_facts = aggregate_by(
        facts, FIELD_KEY, F.max(precedence_struct("value", *keep)).alias("winner")
    )
    return top_facts.select(
        *FIELD_KEY, *[f"winner.{name}" for name in ("value", *PRECEDENCE, *keep)]
    )


def get_current_field(facts: DataFrame, field: str, *keep: str) -> DataFrame:
    """Return the entities that have ``field``, with its current value in a column of that name."""
    values = current_values(facts.filter(F.col("field") == field), *keep)
    return values.select(*ENTITY_KEY, F.col("value").alias(field), *keep)


def assemble_dataset(
    facts: DataFrame, fields: Sequence[str] = tuple(FIELDS)
) -> DataFrame:
    """Pivot facts to one row per (dataset, entity) with the current value of each field, in a single shuffle.

    ``organisation`` and ``entry_date`` come from the entity's highest-precedence fact across all fields.
    """
    provenance_aggs = [
        F.max(precedence_struct("organisation"))[name].alias(name)
        for name in ("organisation", "entry_date")
    ]
    field_aggs = [
        F.max(F.when(F.col("field") == field, precedence_struct("value")))[
            "value"
        ].alias(field)
        for field in fields
    ]
    return aggregate_by(facts, ENTITY_KEY, *provenance_aggs, *field_aggs)


def cast_fields(
    entities: DataFrame, field_types: Mapping[str, str] = FIELD_TYPES
) -> DataFrame:
    """Cast each field to its type. Invalid values become null, with no fallback to an older value."""
    return entities.withColumns(
        {
            field: try_cast_field(F.col(field), field_type)
            for field, field_type in field_types.items()
        }
    )


def change_type(existed: Column, exists: Column, has_changed: Column) -> Column:
    return (
        F.when(~existed, "inserted")
        .when(~exists, "deleted")
        .when(has_changed, "updated")
        .otherwise("unchanged")
    )


def diff_entities(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every entity in either snapshot with its ``change_type`` and new values, which are null if deleted."""
    old_df = before.select(*ENTITY_KEY, F.struct(*FIELDS).alias("_old"))
    new_df = after.withColumn("_exists", F.lit(True))
    change = change_type(
        F.col("_old").isNotNull(),
        F.col("_exists").isNotNull(),
        F.col("_old") != F.struct(*FIELDS),
    )
    return new_df.join(old_df, ENTITY_KEY, "full").select(
        *after.columns, change.alias("change_type")
    )


def build_download_manifest(exported: DataFrame) -> DataFrame:
    """Count the rows, non-empty values, characters and files in each download, per dataset and file format."""
    lengths = [F.coalesce(F.length(field), F.lit(0)).cast("bigint") for field in FIELDS]
    return exported.groupBy("dataset", "file_format").agg(
        F.count("*").alias("n_rows"),
        F.sum(sum((length > 0).cast("int") for length in lengths)).alias("n_values"),
        F.sum(sum(lengths)).alias("n_chars"),
        F.count_distinct("file").alias("n_files"),
    )
