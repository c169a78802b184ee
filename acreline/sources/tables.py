"""Readers for a job's input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from acreline.functions import formats
from acreline.functions.text import empty_to_null
from acreline.model import SCHEMAS
from acreline.sources import files
from acreline.sources.parquet import (
    create_empty_dataframe,
    restore_empty_partition_values,
)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<source>/<name>.parquet``: a single file, a folder of files or a folder partitioned by dataset."""
    return _restore_declared_schema(
        spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet"), name
    )


def _restore_declared_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Undo the side effects of partitioning, which moves partition columns last and turns the dataset '' into null."""
    columns = [definition.split()[0] for definition in SCHEMAS[table_name].split(",")]
    if df.columns == columns:
        return df
    return restore_empty_partition_values(
        df, ["dataset"] if "dataset" in columns else []
    ).select(columns)


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source, name) for name in names]


def read_if_present(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an optional input table, returning an empty DataFrame if it does not exist."""
    table_exists = files.exists(spark, f"{source}/{name}.parquet")
    return (
        read_table(spark, source, name)
        if table_exists
        else create_empty_dataframe(spark, SCHEMAS[name])
    )


def read_table_stream(
    spark: SparkSession,
    source: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a stream of the Parquet files arriving in its folder."""
    reader = create_stream_reader(spark).schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{source}/{name}.parquet"
    if files.glob_files(spark, path):
        # The table is a single file, which the streaming file source only accepts through a glob pattern.
        path = f"{source}/{{{name}.parquet}}"
    return _restore_declared_schema(reader.parquet(path), name)


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts files of any age. By default, Spark skips those a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_catalog_rows(spark: SparkSession, source: str) -> DataFrame:
    """The catalog of an input folder: the file ``dataset_catalog.csv`` if there is one, or else the table."""
    path = f"{source}/dataset_catalog.csv"
    if not files.exists(spark, path):
        return read_table(spark, source, "dataset_catalog")
    empty_df = create_empty_dataframe(spark, SCHEMAS["dataset_catalog"])
    return empty_df.unionByName(
        read_catalog_file(spark, path), allowMissingColumns=True
    ).select(empty_df.columns)


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog CSV as string columns, with empty cells as null and a ``row_no`` column in file order.

    Spark's CSV reader is not used because it neither numbers rows nor preserves line breaks within cells.
    """
    raw_df = spark.read.text(path, wholetext=True)
    if len(raw_df.inputFiles()) != 1:
        raise ValueError(
            f"the catalog {path} must be one file, because the order of its rows matters"
        )
    text = formats.strip_bom(F.col("value"))
    lines = formats.split_csv_rows(text)
    column_names = F.transform(formats.csv_cells(F.get(lines, 0)), formats.header_name)
    is_valid, header = raw_df.select(
        formats.has_valid_csv_quoting(text), column_names
    ).first() or (True, None)
    if not is_valid:
        raise ValueError(f"the catalog {path} has broken quoting or line ends")
    if "dataset" not in (header or []):
        raise ValueError(
            f"the catalog {path} has no dataset column; its header is {header}"
        )
    parsed_df = raw_df.select(
        F.posexplode(F.transform(lines, formats.csv_cells)).alias("row_no", "cells")
    )
    columns = [
        empty_to_null(F.get("cells", index)).alias(name)
        for index, name in enumerate(header)
    ]
    return parsed_df.filter(F.col("row_no") > 0).select(
        F.col("row_no").cast("bigint"), *columns
    )
