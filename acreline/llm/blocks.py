"""Store consecutive documents in bucketed blocks, so that only the results derived from them are shuffled.

Multi-pass operators would otherwise shuffle the whole corpus on every pass.
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from acreline.llm.tasks import Batches, parallelism, slice_batches
from acreline.session import get_shuffle_partitions
from acreline.sources import files
from acreline.sources.scratch import new_scratch_path

BLOCK_BYTES = 16 << 20


def block_slices(
    batches: Batches, block_bytes: int
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield (block id, byte offset within the block, batch) for each slice of a task's documents."""
    block_id = TaskContext.get().partitionId() << 32
    byte_offset = 0
    for batch in slice_batches(batches, size=max(block_bytes // 16, 1)):
        if byte_offset >= block_bytes:
            block_id, byte_offset = block_id + 1, 0
        yield block_id, byte_offset, batch
        byte_offset += batch.nbytes


def write_bucketed_blocks(df: DataFrame) -> DataFrame:
    """Write rows to shared scratch storage, bucketed by ``block`` so that grouping by it needs no shuffle.

    Materializing the rows also keeps the assignment of documents to blocks stable across later task retries.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "blocks")
    table_name = f"acreline_blocks_{uuid.uuid4().hex}"
    target_buckets = max(get_shuffle_partitions(spark), 4 * parallelism(spark))
    n_buckets = min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    df.write.bucketBy(n_buckets, "block").saveAsTable(
        table_name, "parquet", path=path, compression="zstd"
    )
    files.delete_on_exit(spark, path)
    try:
        return spark.table(table_name)
    finally:
        # Bucketing requires a catalog table. The resolved plan retains the bucket spec, so the table can be dropped.
        spark.sql(f"DROP TABLE {table_name}")
