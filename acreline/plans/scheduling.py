"""Jobs that tell a scheduler which collections to run, when, in which order and with what settings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acreline import defaults
from acreline.functions.recurrence import is_due
from acreline.operators import catalog, settings
from acreline.operators.fetches import count_daily_fetches
from acreline.plans.catalog import read_catalog_datasets, read_collected_datasets
from acreline.sources.problems import report_problems
from acreline.sources.scratch import resolve_output_folder
from acreline.sources.tables import read_table

# Always runs first because other collections reference the organisation register.
ORGANISATION_COLLECTION = "organisation"


def effective_settings(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each collection's settings from the nightly run's values, its own overrides and the defaults."""
    collections = read_collected_datasets(spark, source).select("collection").distinct()
    resolved_settings = settings.with_settings(
        collections, read_table(spark, source, "collection_settings")
    )
    return resolved_settings.select("collection", *settings.DEFAULT_SETTINGS)


def collection_run_order(
    spark: SparkSession, source: str, *, selection: str | None = None
) -> DataFrame:
    """Rank each environment's collections by priority and flag those selected by its schedule.

    ``selection`` ('all', 'explicit' or 'none') overrides the selection mode of every environment.
    """
    datasets = read_catalog_datasets(spark, source)
    visible_collections = catalog.prune_collections(
        catalog.group_collections(datasets), datasets
    )
    collections_with_settings = settings.with_settings(
        visible_collections, read_table(spark, source, "collection_settings")
    )
    selection_flags = [
        F.when(
            F.col("env") == environment,
            catalog.is_selected(selection or mode, F.col("listed")),
        )
        for environment, mode in settings.SCHEDULED_SELECTION.items()
    ]
    ranked_collections = catalog.with_run_order(
        collections_with_settings, first=[ORGANISATION_COLLECTION], within=["env"]
    )
    return ranked_collections.select(
        "env", "collection", "run_order", F.coalesce(*selection_flags).alias("selected")
    )


def run_calendar(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    first_day: date = defaults.CALENDAR_FIRST_DAY,
    last_day: date = defaults.CALENDAR_LAST_DAY,
) -> DataFrame:
    """List each collection's scheduled run dates in the date range, and report invalid recurrence rules."""
    collections = effective_settings(spark, source)
    report_problems(
        settings.find_invalid_rules(collections),
        resolve_output_folder(spark, output),
        "schedule",
    )
    return settings.explode_due_dates(collections, first_day, last_day).select(
        "collection", "run_date", "schedule_rrule"
    )


def fetch_schedule_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count each collection's fetches per day and flag whether it was due, to detect off-schedule fetches."""
    fetch_log = read_table(spark, source, "fetch_log")
    overrides = read_table(spark, source, "collection_settings")
    due = is_due(F.col("schedule_rrule"), F.col("fetch_date"))
    daily_counts = settings.with_settings(count_daily_fetches(fetch_log), overrides)
    return daily_counts.select(
        "collection", "fetch_date", due.alias("due"), "n_fetches", "n_endpoints"
    )


JOBS = [effective_settings, collection_run_order, run_calendar, fetch_schedule_audit]
