"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession

from acreline.session import is_single_process
from acreline.sources import files

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"
MAX_COLLECTED_ROWS = 100_000


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="acreline-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch folder shared by all executors."""
    root = (
        spark.conf.get(SCRATCH_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {SCRATCH_DIR_SETTING} to a folder that all executors can reach"
            )
        root = Path(_get_local_temp_folder().name).as_uri()
    return f"{root.rstrip('/')}/acreline/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the job's output folder, defaulting to a new scratch path."""
    return output.rstrip("/") if output else new_scratch_path(spark, "output")


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back. The files are deleted when the application exits.

    This truncates lineage, freezes non-deterministic values and gives the optimizer accurate size statistics. The
    result is read with ``spark``, which defaults to the DataFrame's own session.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path, mode="errorifexists")
    files.delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def collect_small(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect job control data, such as dataset names, to the driver. Raise rather than truncate above ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows
