"""Parquet table I/O. Whole-table writers read the table back and return it, so results reflect the stored data."""

from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from acreline.sources import files
from acreline.sources.scratch import materialize

ROWS_PER_FILE = 1_000_000
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(ArrayType(to_struct_type(schema)))))
        .limit(0)
    )


def read_partitioned_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read a table partitioned by the given columns. Return an empty DataFrame if the path does not exist."""
    if not files.exists(spark, path):
        return create_empty_dataframe(spark, schema)
    df = spark.read.schema(schema).parquet(path)
    return (
        restore_empty_partition_values(df, partition_by).select(
            to_struct_type(schema).names
        )
        if partition_by
        else df
    )


def restore_empty_partition_values(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Restore empty strings, which Spark writes to the null partition. Assumes the original values were non-null."""
    string_columns = [
        name for name in partition_by if df.schema[name].dataType == StringType()
    ]
    return df.withColumns(
        {name: F.coalesce(name, F.lit("")) for name in string_columns}
    )


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite everything at the path, even if the session defaults to dynamic partition overwrite."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=list(partition_by)
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a whole table and read it back."""
    overwrite(
        df.hint("rebalance", *partition_by) if partition_by else df, path, partition_by
    )
    return read_partitioned_table(df.sparkSession, path, df.schema, partition_by)


def append_new(df: DataFrame, path: str, key_columns: list[str]) -> DataFrame:
    """Append one row per key that is not already in the table, so reruns are idempotent."""
    spark = df.sparkSession
    new_df = df.dropDuplicates(key_columns).join(
        read_partitioned_table(spark, path, df.schema), key_columns, "left_anti"
    )
    new_df.select(df.columns).write.parquet(path, mode="append")
    return read_partitioned_table(spark, path, df.schema)


def list_dataset_partitions(spark: SparkSession, path: str) -> dict[str, str]:
    """Return a mapping from dataset name to partition path for a table."""
    folders = [
        name for name in files.list_names(spark, path) if name.startswith("dataset=")
    ]
    partition_paths = {
        unquote(folder.removeprefix("dataset=")): f"{path}/{folder}"
        for folder in folders
    }
    return {
        "" if name == NULL_PARTITION else name: folder
        for name, folder in partition_paths.items()
    }


def write_dataset(
    df: DataFrame,
    path: str,
    datasets: Collection[str] = (),
    subpartition_by: Sequence[str] = (),
    rebalance: bool = True,
) -> None:
    """Overwrite the dataset partitions present in ``df``, leaving all others unchanged.

    Datasets listed in ``datasets`` are overwritten even if they now have no rows. ``subpartition_by`` adds partition
    columns. Rebalancing coalesces small datasets into one file each and splits large ones across tasks.
    """
    spark = df.sparkSession
    partition_by = ["dataset", *subpartition_by]
    folders = [
        folder
        for name, folder in list_dataset_partitions(spark, path).items()
        if name in datasets
    ]
    for _ in subpartition_by:
        folders = [
            f"{folder}/{name}"
            for folder in folders
            for name in files.list_names(spark, folder)
        ]
    old_files = {folder: files.find_any_data_file(spark, folder) for folder in folders}

    writer = (df.hint("rebalance", *partition_by) if rebalance else df).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)

    # Dynamic overwrite skips partitions that receive no rows. Detect them by a remaining old file and clear them.
    for folder, old_file in old_files.items():
        if old_file and files.exists(spark, old_file):
            create_empty_dataframe(spark, df.schema).drop(*partition_by).write.parquet(
                folder, mode="overwrite"
            )


def compact_table(
    spark: SparkSession,
    path: str,
    target: str,
    schema: StructType | str,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact a dataset-partitioned table into ``target``, in about as few files as ``rows_per_file`` allows.

    The source is not modified, and the target must not exist. Rows are assigned to files by scan position rather
    than content, so duplicate rows cannot cause task skew, and the assignment is stable across task retries.
    """
    files.require_disjoint_paths(spark, path, target)
    df = read_partitioned_table(spark, path, schema, ["dataset"])
    file_counts_df = materialize(
        df.groupBy("dataset").agg(F.ceil(F.count("*") / rows_per_file).alias("_files"))
    )
    repartitioned_df = (
        df.withColumn("_place", F.monotonically_increasing_id())
        .join(file_counts_df, "dataset")
        .repartition("dataset", F.pmod(F.xxhash64("_place"), "_files"))
        .select(df.columns)
    )
    repartitioned_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        target, partitionBy="dataset"
    )
    return read_partitioned_table(spark, target, schema, ["dataset"])
