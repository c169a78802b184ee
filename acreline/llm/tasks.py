"""Helpers for running NumPy code on bounded-size Arrow batches inside Spark tasks.

Each user function yields one sequence of columns per output batch, in schema order.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from acreline.llm.arrays import single
from acreline.session import get_shuffle_partitions

SLICE_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]
Columns = Iterable[Sequence]


def extend_schema(df: DataFrame, columns: Sequence[str], extra_ddl: str) -> StructType:
    """Build a nullable schema from the given ``columns`` of ``df``, followed by the fields in ``extra_ddl``."""
    fields = [StructField(name, df.schema[name].dataType) for name in columns]
    return StructType(fields + StructType.fromDDL(extra_ddl).fields).toNullable()


def _make_batch_converter(
    schema: StructType | str,
) -> tuple[pa.Schema, Callable[[Columns], Batches]]:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def to_array(column: Sequence, dtype: pa.DataType) -> pa.Array:
        return (
            single(column).cast(dtype)
            if isinstance(column, pa.Array | pa.ChunkedArray)
            else pa.array(column, dtype)
        )

    def to_batches(results: Columns) -> Batches:
        yield from (
            pa.record_batch(
                list(map(to_array, columns, arrow_schema.types)), schema=arrow_schema
            )
            for columns in results
        )
        # Workers are reused across tasks, so an idle one would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    return arrow_schema, to_batches


def map_batches(
    df: DataFrame, func: Callable[[Batches], Columns], schema: StructType | str
) -> DataFrame:
    _, to_batches = _make_batch_converter(schema)
    return df.mapInArrow(lambda batches: to_batches(func(batches)), schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must ensure group sizes are bounded."""
    arrow_schema, to_batches = _make_batch_converter(schema)
    grouped = df.groupBy(key)
    return grouped.applyInArrow(
        lambda group: pa.Table.from_batches(to_batches(func(group)), arrow_schema),
        schema,
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each cogroup; either side may be empty. The caller must ensure group sizes are bounded."""
    arrow_schema, to_batches = _make_batch_converter(schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda a, b: pa.Table.from_batches(to_batches(func(a, b)), arrow_schema), schema
    )


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty slices with about ``size`` bytes in ``column``."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        split_points = np.flatnonzero(np.diff(end_offsets // size)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def repartition_round_robin(df: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Distribute integer keys from 0 to ``n_keys`` - 1 across partitions in round-robin order.

    Hash partitioning a few equally sized keys would cause skew, giving some tasks several keys and others none.
    """
    spark = df.sparkSession
    return df.repartitionById(
        min(n_keys, max(get_shuffle_partitions(spark), parallelism(spark))), F.col(key)
    )


def ensure_min_partitions(scan: DataFrame) -> DataFrame:
    """Repartition a table scan to one partition per core if it has fewer; otherwise return it unchanged."""
    n_cores = parallelism(scan.sparkSession)
    return scan.repartition(n_cores) if scan.rdd.getNumPartitions() < n_cores else scan
