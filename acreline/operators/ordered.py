"""Order-dependent calculations that scale to skewed keys.

A plain window puts all rows of a key into one task. Here rows are first range-partitioned by (key, order) into
evenly sized blocks, so a hot key spans many blocks. Windows then run within each block, and their results are
combined with the aggregates of the preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acreline.operators.joins import join_null_safe
from acreline.sources.scratch import materialize


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add sums and maxima over all preceding rows of the same key. A key's first row gets 0 and null respectively.

    ``order_cols`` must be unique within a key. The maximum of a struct that starts with the order columns gives the
    previous row or, combined with ``when``, the last preceding row that meets a condition.
    """
    sums, maxima = sums or {}, maxima or {}
    inputs = {**sums, **maxima}
    agg_funcs = {name: F.sum if name in sums else F.max for name in inputs}
    block_keys = [*keys, "_block"]

    # Range boundaries are sampled, so materialize to give both downstream plans the same blocks.
    blocks = materialize(
        df.repartitionByRange(*keys, *order_cols).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = (
        blocks.groupBy(block_keys)
        .agg(*[agg_funcs[name](column).alias(name) for name, column in inputs.items()])
        .select(
            *block_keys,
            F.count("*").over(preceding_blocks).alias("_n_earlier"),
            *[
                agg_funcs[name](name).over(preceding_blocks).alias(f"_{name}")
                for name in inputs
            ],
        )
        .filter(F.col("_n_earlier") > 0)
    )

    preceding_rows = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def merge_aggregates(name: str) -> Column:
        local = agg_funcs[name](inputs[name]).over(preceding_rows)
        prefix = F.col(f"_{name}")
        return (
            F.coalesce(local, F.lit(0)) + F.coalesce(prefix, F.lit(0))
            if name in sums
            else F.greatest(local, prefix)
        )

    # Only a block's first key can have rows in earlier blocks, so the broadcast has at most one row per partition.
    joined = join_null_safe(blocks, F.broadcast(block_prefixes), block_keys, "left")
    return joined.select(
        *df.columns, *[merge_aggregates(name).alias(name) for name in inputs]
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``place``, a zero-based row index within each key."""
    return with_preceding_aggregates(df, keys, order_cols, sums={"place": F.lit(1)})


def deduplicate_keep_last(
    df: DataFrame, key: str, order_col: str = "row_no"
) -> DataFrame:
    """Keep the last row per key, with the key's minimum ``order_col`` as ``first_row`` and row count as ``n_rows``."""
    value_cols = [
        df[f"`{name}`"] for name in df.columns if name not in (key, order_col)
    ]
    return (
        df.groupBy(key)
        .agg(
            F.max_by(F.struct(order_col, *value_cols), order_col).alias("_last"),
            F.min(order_col).alias("first_row"),
            F.count("*").alias("n_rows"),
        )
        .select(key, "_last.*", "first_row", "n_rows")
        .drop(order_col)
    )
