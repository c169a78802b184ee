"""Jobs that list the catalog's datasets, their collections and their visibility per environment."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acreline.functions.text import empty_to_null, is_non_empty
from acreline.operators import catalog
from acreline.sources.scratch import collect_small
from acreline.sources.tables import read_catalog_file, read_catalog_rows

# The consolidated database is loaded like a dataset, but is produced by the cross-collection build.
EXTRA_DATASETS = {"consolidated": "consolidated-builder"}


def read_catalog_datasets(spark: SparkSession, source: str) -> DataFrame:
    return catalog.get_latest_datasets(read_catalog_rows(spark, source))


def read_collected_datasets(
    spark: SparkSession,
    source: str,
    environment: str | None = None,
    typology: str | None = None,
) -> DataFrame:
    return catalog.get_collected_datasets(
        read_catalog_rows(spark, source), environment, typology
    )


def collect_dataset_names(datasets: DataFrame) -> list[str]:
    """Collect the dataset names into a sorted list. Filtering on it allows predicate pushdown and partition pruning."""
    return sorted(
        row.dataset for row in collect_small(datasets.select("dataset"), "datasets")
    )


def get_dataset_collections(
    spark: SparkSession,
    source: str,
    environment: str | None = None,
    typology: str | None = None,
) -> dict[str, str]:
    """Map each dataset that has a collection to that collection, optionally filtered by environment or typology."""
    datasets = read_collected_datasets(spark, source, environment, typology).select(
        "dataset", "collection"
    )
    return dict(sorted(collect_small(datasets, "datasets")))


def build_collection_lookup(spark: SparkSession, homes: Mapping[str, str]) -> DataFrame:
    """Convert the dataset-to-collection mapping ``homes`` into a (dataset, collection) lookup table."""
    columns = {
        "dataset": pa.array(homes, pa.string()),
        "collection": pa.array(homes.values(), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog CSV, keeping the last row per dataset. ``place`` ranks the datasets by first occurrence."""
    datasets = catalog.get_latest_datasets(read_catalog_file(spark, path))
    position = F.row_number().over(Window.orderBy("first_row")).cast("bigint")
    other_columns = [
        datasets[f"`{name}`"]
        for name in datasets.columns
        if name not in ("dataset", "first_row")
    ]
    return datasets.select("dataset", position.alias("place"), *other_columns)


def dataset_visibility(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each dataset is available in each environment."""
    return catalog.visibility(read_catalog_datasets(spark, source))


def geography_datasets(spark: SparkSession, source: str) -> DataFrame:
    """List the geography datasets and whether each has a collection, which is required to build map tiles."""
    return catalog.filter_catalog(
        read_catalog_datasets(spark, source), typology="geography"
    ).select(
        "dataset",
        empty_to_null("collection").alias("collection"),
        F.col("realm").eqNullSafe("dataset").alias("in_dataset_realm"),
        is_non_empty("collection").alias("can_tile"),
    )


def group_collections(spark: SparkSession, source: str) -> DataFrame:
    """List each collection with the names of its datasets in catalog order."""
    return catalog.group_collections(read_catalog_datasets(spark, source)).select(
        "collection",
        F.array_join("datasets", ",").alias("datasets"),
        F.size("datasets").cast("bigint").alias("n_datasets"),
        "first_row",
    )


def visible_collection_members(spark: SparkSession, source: str) -> DataFrame:
    """Number the datasets visible in each environment, both within their collection and overall."""
    datasets = read_catalog_datasets(spark, source)
    members = catalog.flatten_collections(
        catalog.prune_collections(catalog.group_collections(datasets), datasets)
    )
    list_no = F.row_number().over(
        Window.partitionBy("env").orderBy("first_row", "member_no")
    )
    return members.select(
        "env",
        "dataset",
        "collection",
        "member_no",
        list_no.cast("bigint").alias("list_no"),
    )


def loadable_dataset_paths(spark: SparkSession, source: str) -> DataFrame:
    """List the datasets that can be loaded manually, with their collections and artifact paths."""
    datasets = read_catalog_datasets(spark, source)
    loadable = catalog.get_loadable_datasets(datasets, list(EXTRA_DATASETS))
    with_collection = catalog.lookup_collection(
        loadable, catalog.group_collections(datasets), EXTRA_DATASETS
    )
    return catalog.with_artifact_paths(with_collection)


JOBS = [
    read_catalog,
    dataset_visibility,
    geography_datasets,
    group_collections,
    visible_collection_members,
    loadable_dataset_paths,
]
