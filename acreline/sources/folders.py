"""Distributed file listing and reading.

Spark's built-in readers skip empty files and names that start with '_' or '.', and hold their listing on the driver.
Here the listing is a DataFrame that includes every file. Tasks access storage through PyArrow file systems.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acreline.session import get_shuffle_partitions
from acreline.sources import files
from acreline.sources.scratch import materialize
from acreline.sources.tables import read_table

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "path string, landed_at timestamp, n_bytes bigint"

# The listing is repartitioned at each level down to this depth. Below it, each task lists its subtrees recursively.
SHARED_LEVELS = 4
BYTES_PER_BATCH = 16 << 20

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def list_folder(
    spark: SparkSession, folder: str, max_depth: int | None = None
) -> DataFrame:
    """List every file under a folder as (path, landed_at, n_bytes), with paths relative to the folder."""
    uri = _arrow_uri(spark, folder)
    entries_df = spark.sql(
        "SELECT '' AS path, timestamp(NULL) AS landed_at, bigint(NULL) AS n_bytes"
    )
    for level in range(1, (max_depth or SHARED_LEVELS) + 1):
        expand_level = partial(
            _expand_folders, uri, max_depth is None and level == SHARED_LEVELS
        )
        entries_df = entries_df.repartition(
            get_shuffle_partitions(spark), "path"
        ).mapInArrow(expand_level, LISTING_SCHEMA)
    return materialize(entries_df.filter(F.col("n_bytes").isNotNull()))


def with_content(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read the listed files as (path, landed_at, content), skipping any deleted since they were listed."""
    spark = listing_df.sparkSession
    paths_df = listing_df.select("path", "landed_at").repartition(
        get_shuffle_partitions(spark), "path"
    )
    schema = "path string, landed_at timestamp, content binary"
    return paths_df.mapInArrow(
        partial(_read_contents, _arrow_uri(spark, folder)), schema
    )


def read_files(
    spark: SparkSession,
    source: str,
    table: str,
    folder: str | None,
    suffix: str,
    max_depth: int | None = None,
) -> DataFrame:
    """Read the files in ``folder`` that end with ``suffix``, or the input table if no folder is given."""
    if not folder:
        return read_table(spark, source, table)
    return with_content(
        list_folder(spark, folder, max_depth).filter(F.col("path").endswith(suffix)),
        folder,
    )


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    if not files.exists(spark, folder):
        raise FileNotFoundError(folder)
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", files.qualify_path(spark, folder)
    ).groups("")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"


def _expand_folders(
    uri: str, recursive: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass file rows through and replace each folder row (null ``n_bytes``) with the folder's entries."""
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        yield batch.filter(batch["n_bytes"].is_valid())
        for folder in batch["path"].filter(batch["n_bytes"].is_null()).to_pylist():
            selector = FileSelector(
                f"{root}/{folder}".rstrip("/"),
                allow_not_found=True,
                recursive=recursive,
            )
            entries = [
                {
                    "path": entry.path[len(root) + 1 :],
                    "landed_at": entry.mtime,
                    "n_bytes": entry.size,
                }
                for entry in fs.get_file_info(selector)
            ]
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


def _read_contents(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        schema = batch.schema.append(pa.field("content", pa.binary()))
        buffered_rows = []
        n_bytes = 0
        for file in batch.to_pylist():
            with suppress(FileNotFoundError), fs.open_input_file(
                f"{root}/{file['path']}"
            ) as stream:
                buffered_rows.append(file | {"content": stream.read()})
                n_bytes += stream.size()
            if n_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                buffered_rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)
