"""Discover the Parquet tables under a folder and compact them without a predefined schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acreline.functions.paths import is_hidden
from acreline.sources import files
from acreline.sources.folders import list_folder
from acreline.sources.parquet import overwrite
from acreline.sources.scratch import materialize
from acreline.sources.versions import VersionedTable

# Matches the table path, then one Hive-style folder per partition column, then the file name.
_DATA_FILE = r"\A([^=]+)((?:/[^/=]+=[^/]*)*)/[^/]+\.parquet\z"


def list_data_files(spark: SparkSession, root: str) -> DataFrame:
    """List the non-hidden Parquet files under ``root`` with their ``table_name`` and partition columns (``by``)."""
    listing_df = list_folder(spark, root).filter(
        F.col("path").rlike(_DATA_FILE) & ~is_hidden(F.col("path"))
    )
    partition_by = F.regexp_extract_all(
        F.regexp_extract("path", _DATA_FILE, 2), F.lit("/([^/=]+)=")
    )
    table_name = F.regexp_extract("path", _DATA_FILE, 1)
    return listing_df.select(
        table_name.alias("table_name"), partition_by.alias("by"), "path", "n_bytes"
    )


def rewrite_table(
    spark: SparkSession,
    path: str,
    target: str,
    partition_by: list[str],
    bytes_per_file: int,
) -> DataFrame:
    """Compact a table into ``target``, one file per ``bytes_per_file`` in each partition, and return the copy.

    Partition values are read as strings to preserve folder names. Whole input splits are assigned to output files,
    so duplicate rows cannot cause task skew. Versions committed in the source are also committed in the copy.
    """
    schema = spark.read.parquet(
        files.escape_glob(path), mergeSchema=True, recursiveFileLookup=True
    ).schema
    for name in partition_by:
        schema.add(name, "string")
    df = spark.read.schema(schema).parquet(files.escape_glob(path))
    split_id = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    partition_key = F.to_json(F.array(F.lit(""), *partition_by))
    tagged_df = df.withColumns(
        {
            "_folder": partition_key,
            "_split": split_id,
            "_bytes": F.col("_metadata.file_block_length"),
        }
    )
    splits_by_partition = (
        tagged_df.select("_folder", "_split", "_bytes").distinct().groupBy("_folder")
    )
    file_counts_df = materialize(
        splits_by_partition.agg(
            F.ceil(F.sum("_bytes") / bytes_per_file).alias("_files")
        )
    )
    repartitioned_df = tagged_df.join(file_counts_df, "_folder").repartition(
        "_folder", F.pmod("_split", "_files")
    )
    overwrite(
        repartitioned_df.drop("_folder", "_split", "_bytes", "_files"),
        target,
        partition_by,
    )

    for version in VersionedTable(spark, path, schema).versions():
        VersionedTable(spark, target, schema).commit(version)
    return spark.read.schema(schema).parquet(files.escape_glob(target))
