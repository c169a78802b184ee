"""Catalog operators: dataset listing, collection membership, ordering and visibility per environment.

The catalog is a manually maintained list with one row per dataset. It does not grow with the data, so member
arrays and windows partitioned by environment stay small.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acreline.functions.paths import dataset_path, state_path
from acreline.functions.text import empty_to_null, is_one_of, is_non_empty
from acreline.model import ENVIRONMENTS
from acreline.operators.ordered import deduplicate_keep_last

SELECTION_MODES = ("all", "explicit", "none")


def get_latest_datasets(catalog: DataFrame) -> DataFrame:
    """Return the last catalog row for each named dataset, keeping the position of its first row."""
    return deduplicate_keep_last(catalog.filter(is_non_empty("dataset")), "dataset")


def is_available(released_to: Column, environment: Column) -> Column:
    """Check whether a dataset released to one environment is visible in another. False for an unknown release."""
    tiers = F.lit(ENVIRONMENTS)
    tier_position = F.array_position(tiers, environment)
    is_visible = (released_to == ENVIRONMENTS[-1]) | tier_position.between(
        1, F.array_position(tiers, released_to)
    )
    return F.coalesce(is_visible, F.lit(False))


def filter_available(datasets: DataFrame, environment: str) -> DataFrame:
    return datasets.filter(is_available(F.col("environment"), F.lit(environment)))


def filter_catalog(
    datasets: DataFrame,
    realm: str | None = None,
    typology: str | None = None,
    has_collection: bool = False,
) -> DataFrame:
    """Keep the datasets that match all the given filters."""
    if realm is not None:
        datasets = datasets.filter(F.col("realm") == realm)
    if typology is not None:
        datasets = datasets.filter(F.col("typology") == typology)
    return datasets.filter(is_non_empty("collection")) if has_collection else datasets


def get_collected_datasets(
    catalog: DataFrame, environment: str | None = None, typology: str | None = None
) -> DataFrame:
    """Return the datasets that belong to a collection, optionally filtered by environment or typology."""
    datasets = filter_catalog(
        get_latest_datasets(catalog), typology=typology, has_collection=True
    )
    return datasets if environment is None else filter_available(datasets, environment)


def filter_by_datasets(df: DataFrame, datasets: Collection[str] | None) -> DataFrame:
    """Keep the rows of the given datasets, or all rows if ``datasets`` is None."""
    return df if datasets is None else df.filter(is_one_of("dataset", datasets))


def is_selected(mode: str, is_listed: Column) -> Column:
    """Build the predicate for a selection mode: true for 'all', false for 'none' and ``is_listed`` for 'explicit'."""
    if mode not in SELECTION_MODES:
        raise ValueError(f"selection must be one of {SELECTION_MODES}, not {mode!r}")
    return (
        F.coalesce(is_listed, F.lit(False))
        if mode == "explicit"
        else F.lit(mode == "all")
    )


def filter_selected(
    df: DataFrame,
    key: str,
    mode: str,
    include: Collection[str] = (),
    exclude: Collection[str] = (),
) -> DataFrame:
    """Keep all keys, none or those in ``include``, depending on ``mode``. Keys in ``exclude`` are always dropped."""
    is_excluded = F.coalesce(F.col(key).isin(*exclude), F.lit(False))
    return df.filter(is_selected(mode, F.col(key).isin(*include)) & ~is_excluded)


def group_collections(
    df: DataFrame,
    key: str = "collection",
    member_col: str = "dataset",
    order_col: str = "first_row",
) -> DataFrame:
    """Collect each key's members into the ordered array ``datasets``, with the ``first_row`` of its first member."""
    return (
        df.filter(is_non_empty(key) & is_non_empty(member_col))
        .groupBy(key)
        .agg(
            _collect_ordered(member_col, order_col).alias("datasets"),
            F.min(order_col).alias("first_row"),
        )
    )


def _collect_ordered(member_col: str, order_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, member_col)))[member_col]


def flatten_collections(collections: DataFrame) -> DataFrame:
    """Explode collections into one row per ``dataset``, with a 1-based ``member_no``. Duplicates are kept."""
    members = collections.select(
        "*", F.posexplode("datasets").alias("member_no", "dataset")
    )
    return members.withColumn("member_no", F.col("member_no").cast("bigint") + 1).drop(
        "datasets"
    )


def prune_collections(
    collections: DataFrame,
    datasets: DataFrame,
    environments: Sequence[str] = tuple(ENVIRONMENTS),
) -> DataFrame:
    """Restrict each collection to the members available in each ``env``. Collections left empty are dropped."""
    visible = (
        visibility(datasets, environments).filter("available").select("dataset", "env")
    )
    return (
        flatten_collections(collections)
        .join(visible, "dataset")
        .groupBy("env", "collection", "first_row")
        .agg(_collect_ordered("dataset", "member_no").alias("datasets"))
    )


def visibility(
    datasets: DataFrame, environments: Sequence[str] = tuple(ENVIRONMENTS)
) -> DataFrame:
    """Return one row per dataset and ``env``, with an ``available`` flag."""
    pairs = datasets.select(
        "dataset", F.explode(F.lit(list(environments))).alias("env"), "environment"
    )
    return pairs.withColumn(
        "available", is_available(F.col("environment"), F.col("env"))
    )


def lookup_collection(
    df: DataFrame, collections: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Add the first ``collection`` that contains each row's dataset, or null. Aliases override the catalog."""
    lookup = (
        flatten_collections(collections)
        .groupBy("dataset")
        .agg(F.min_by("collection", "first_row").alias("_home"))
    )
    overrides = [
        F.when(F.col("dataset") == dataset, collection)
        for dataset, collection in (aliases or {}).items()
    ]
    return (
        df.join(lookup, "dataset", "left")
        .withColumn("collection", F.coalesce(*overrides, "_home"))
        .drop("_home")
    )


def get_loadable_datasets(
    datasets: DataFrame, extra_names: Sequence[str] = ()
) -> DataFrame:
    """Return the datasets that have a collection, followed by ``extra_names``, without deduplicating."""
    catalog_datasets = filter_catalog(datasets, has_collection=True).select(
        "dataset", F.lit(False).alias("is_extra")
    )
    extra_col = F.explode(F.lit(list(extra_names)).cast("array<string>"))
    return catalog_datasets.union(
        datasets.sparkSession.range(0, 1, numPartitions=1).select(
            extra_col, F.lit(True)
        )
    )


def with_artifact_paths(
    datasets: DataFrame, root: str = "", extension: str = "sqlite3"
) -> DataFrame:
    """Add ``dataset_path`` and ``state_path``, both null for a dataset without a collection."""
    collection_dir = F.concat(
        F.lit(f"{root.rstrip('/')}/" if root else ""), empty_to_null("collection")
    )
    return datasets.withColumns(
        {
            "dataset_path": dataset_path(collection_dir, "dataset", extension),
            "state_path": state_path(collection_dir),
        }
    )


def with_run_order(
    collections: DataFrame, first: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``run_order``: the collections in ``first``, then by ``priority_rank`` if that column exists.

    The rest are sorted by their ``datasets`` array, not by name. Ties keep catalog order.
    """
    explicit_rank = F.nullif(
        F.array_position(F.lit(list(first)).cast("array<string>"), F.col("collection")),
        F.lit(0),
    )
    priority_rank = (
        F.col("priority_rank")
        if "priority_rank" in collections.columns
        else F.lit(None).cast("bigint")
    )
    sort_keys = [
        explicit_rank.asc_nulls_last(),
        priority_rank.asc_nulls_last(),
        F.when(priority_rank.isNull(), F.col("datasets")),
        "first_row",
    ]
    run_order = F.row_number().over(Window.partitionBy(*within).orderBy(*sort_keys))
    return collections.withColumn("run_order", run_order.cast("bigint"))
