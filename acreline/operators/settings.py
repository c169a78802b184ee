"""Resolve collection settings and schedule due dates."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from acreline.functions.recurrence import RULES, SERIES_START, Recurrence, is_due
from acreline.functions.times import utc_date
from acreline.operators.calendar import expand_occurrences, parse_rules

# Defaults for settings that a collection does not override.
DEFAULT_SETTINGS = {
    "cpu": 8192,
    "memory": 32768,
    "transformed_jobs": 8,
    "dataset_jobs": 8,
    "transform_batch_size": 200,
    "max_executors": None,
    "incremental_loading_override": False,
    "regenerate_log_override": False,
    "force_reprocessing": False,
    "schedule_rrule": "FREQ=DAILY",
    "weight": 10,
}

# Defaults for the attributes that prioritise and classify a collection.
DEFAULT_COLLECTION_ATTRIBUTES = {
    "priority_rank": None,
    "listed": False,
    "large_run": False,
    "skip_package": False,
}

# Nightly run overrides for collections marked large_run. These take precedence over the collection's own settings.
LARGE_RUN_VALUES = {"cpu": 16384, "transformed_jobs": 16}

# Collection selection mode for each environment's scheduled runs.
SCHEDULED_SELECTION = {
    "development": "explicit",
    "staging": "explicit",
    "production": "all",
}


def with_overrides(
    df: DataFrame,
    overrides: DataFrame,
    defaults: Mapping[str, Any],
    key: str,
    run_overrides: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a column per entry in ``defaults``, in order of precedence: run override, per-key override, default.

    Only null falls through to the next level. Zero, false and '' are valid overrides.
    """
    run_overrides = run_overrides or {}
    resolved = {
        name: F.coalesce(run_overrides.get(name, F.lit(None)), name, F.lit(default))
        for name, default in defaults.items()
    }
    return df.join(overrides.select(key, *defaults), key, "left").withColumns(resolved)


def with_settings(df: DataFrame, settings: DataFrame) -> DataFrame:
    """Add the effective settings of each row's collection, and a ``forced`` flag for reprocessing 'done' resources."""
    run_overrides = {
        name: F.when(F.col("large_run"), value)
        for name, value in LARGE_RUN_VALUES.items()
    }
    resolved = with_overrides(
        df,
        settings,
        DEFAULT_SETTINGS | DEFAULT_COLLECTION_ATTRIBUTES,
        "collection",
        run_overrides,
    )
    return resolved.withColumn(
        "forced", F.col("force_reprocessing") | F.col("incremental_loading_override")
    )


def filter_recurrence(
    df: DataFrame, time_col: str, rule: Recurrence, start_date: date = SERIES_START
) -> DataFrame:
    """Keep the rows whose date (in UTC for timestamps) is an occurrence of the recurrence rule."""
    row_date = (
        utc_date(time_col)
        if df.schema[time_col].dataType == TimestampType()
        else F.to_date(time_col)
    )
    return df.filter(rule.occurs_on(row_date, start_date))


def explode_due_dates(
    collections: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Explode each row's ``schedule_rrule`` (any RFC 5545 rule) to one row per ``run_date`` in the inclusive range."""
    if end_date < start_date:
        raise ValueError(
            f"the period ends on {end_date}, before it begins on {start_date}"
        )
    occurrences = expand_occurrences(collections, "schedule_rrule", end_date).toDF(
        "schedule_rrule", "run_date"
    )
    return collections.join(
        occurrences.filter(F.col("run_date") >= start_date), "schedule_rrule"
    )


def filter_due_on(collections: DataFrame, run_date: date) -> DataFrame:
    """Keep the collections that are due on ``run_date``, as defined by ``explode_due_dates``.

    Common rules need only date arithmetic, and a string without a frequency is not a valid rule. Calendar expansion
    takes seconds to plan, so it runs only if some other rule is present.
    """
    rule = F.col("schedule_rrule")
    if collections.filter(~rule.isin(*RULES) & rule.ilike("%FREQ=%")).isEmpty():
        return collections.filter(is_due(rule, F.lit(run_date)))
    return explode_due_dates(collections, run_date, run_date).select(
        collections.columns
    )


def find_invalid_rules(collections: DataFrame) -> DataFrame:
    """Return (collection, problem) for collections that can never be due because their schedule rule is invalid."""
    problem = F.concat(F.lit("unreadable schedule rule: "), "schedule_rrule")
    invalid_rules = parse_rules(collections, "schedule_rrule").filter(
        ~F.col("is_valid")
    )
    invalid_collections = collections.join(
        invalid_rules, F.col("schedule_rrule") == F.col("rule")
    )
    return invalid_collections.select("collection", problem.alias("problem"))


def find_invalid_batch_sizes(collections: DataFrame) -> DataFrame:
    """Return (collection, problem) for collections whose ``transform_batch_size`` is below 1."""
    problem = F.format_string("batch size %d is below 1", "transform_batch_size")
    return collections.filter(F.col("transform_batch_size") < 1).select(
        "collection", problem.alias("problem")
    )
