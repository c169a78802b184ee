"""Aggregation helpers shared across operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acreline.functions.evaluation import with_pushdown_barrier
from acreline.functions.text import fingerprint
from acreline.session import get_shuffle_partitions
from acreline.sources.scratch import materialize

# A key with more rows than this is a hot key, and its rows are never shuffled to a single task.
MAX_GATHERED_ROWS = 100_000

# Use several salt values per shuffle partition so that hash partitioning distributes a hot key evenly.
SALTS_PER_PARTITION = 16

Reducer = Callable[[DataFrame], DataFrame]


def order_sort_keys(keys: Sequence[str]) -> list[str]:
    """Move the low-cardinality ``dataset`` key last, because ties on the leading key slow down sorting."""
    return sorted(keys, key=lambda key: key == "dataset")


def aggregate_by(df: DataFrame, keys: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Run ``groupBy(keys).agg(agg_exprs)``, tuned for the sort-based aggregation Spark uses on strings and structs."""
    grouped = df.groupBy(order_sort_keys(keys)).agg(*agg_exprs)
    return grouped.select(*keys, *grouped.columns[len(keys) :])


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: Column | int = 1
) -> DataFrame | None:
    """Eagerly count rows per key and return the hashes of the hot keys, or None if there are none.

    ``weight`` is the number of rows that each input row represents.
    """
    key_counts = df.groupBy(F.xxhash64(*keys).alias("_key")).agg(
        F.sum(F.lit(weight)).alias("count")
    )
    hot_keys = key_counts.filter(F.col("count") > MAX_GATHERED_ROWS).select("_key")
    return None if hot_keys.isEmpty() else materialize(hot_keys)


def hot_key_flag_name(keys: Sequence[str]) -> str:
    """Return the name of the column that ``flag_hot_keys`` adds."""
    return "_".join(["_frequent", *keys])


def flag_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame | None
) -> DataFrame:
    """Flag rows whose key is in the given ``find_hot_keys`` result, so downstream operators can share one count."""
    if hot_keys is None:
        return df.withColumn(hot_key_flag_name(keys), F.lit(False))
    joined = df.join(F.broadcast(hot_keys), F.xxhash64(*keys) == F.col("_key"), "left")
    return joined.withColumn(hot_key_flag_name(keys), F.col("_key").isNotNull()).drop(
        "_key"
    )


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    reducer: Reducer,
    frequent: Reducer | None = None,
    presort: bool = False,
    ranged: bool = True,
) -> DataFrame:
    """Apply ``reducer`` with a single shuffle instead of one per grouping. All its groupings must include ``keys``.

    Rows are range-partitioned by key, so adjacent keys stay together and compress well in shuffle and output files.
    Hot keys skip this repartition and go through every shuffle of the ``frequent`` reducer, which defaults to
    ``reducer``. They are detected eagerly, unless ``df`` comes from ``flag_hot_keys``, and only their hashes are
    broadcast.

    Use ``presort`` for unordered input: sorting lets the values repeated within a key compress well.
    Sampling the range boundaries evaluates the input an extra time. ``ranged=False`` avoids that by hash partitioning.
    """

    def repartition_and_reduce(subset: DataFrame) -> DataFrame:
        # The optimizer eliminates a sort before a shuffle unless there is a generator between them.
        prepared = (
            subset.sortWithinPartitions(order_sort_keys(keys)).select(
                with_pushdown_barrier("*")
            )
            if presort
            else subset
        )
        return reducer(
            prepared.repartitionByRange(*keys)
            if ranged
            else prepared.repartition(*keys)
        )

    flag_col = hot_key_flag_name(keys)
    if flag_col in df.columns:
        has_hot_keys = not df.filter(F.col(flag_col)).isEmpty()
    else:
        hot_keys = find_hot_keys(df, keys)
        df = flag_hot_keys(df, keys, hot_keys)
        has_hot_keys = hot_keys is not None
    if not has_hot_keys:
        return repartition_and_reduce(df.drop(flag_col))
    regular_df = df.filter(~F.col(flag_col)).drop(flag_col)
    hot_df = df.filter(F.col(flag_col)).drop(flag_col)
    return repartition_and_reduce(regular_df).unionByName(
        (frequent or reducer)(hot_df.select(with_pushdown_barrier("*")))
    )


def distinct_by_key(
    df: DataFrame, keys: Sequence[str], presort: bool = False, ranged: bool = True
) -> DataFrame:
    """Return the distinct rows, partitioned by key: by range if ``ranged``, otherwise by hash."""
    return reduce_by_key(
        df, keys, lambda subset: subset.distinct(), presort=presort, ranged=ranged
    )


def distinct_with_counts(df: DataFrame, *output_cols: str) -> DataFrame:
    """Deduplicate rows, returning ``output_cols`` and the number of ``copies`` for each distinct row.

    Intended for counting. The other columns, which can be large, are shuffled only as a fingerprint. The generator
    hides the input partitioning, so that an upstream skewed join on the output columns can still be split.

    If ``flag_hot_keys`` was applied to a prefix of ``output_cols``, rows are partitioned by that key instead of by
    fingerprint. Long keys then compress well, and a subsequent count per key shuffles one row per key. Only hot keys
    are salted across all tasks.
    """
    fingerprint_cols = fingerprint(
        *[name for name in df.columns if name not in output_cols]
    )
    keys = next(
        (
            output_cols[:n]
            for n in range(1, len(output_cols) + 1)
            if hot_key_flag_name(output_cols[:n]) in df.columns
        ),
        None,
    )
    if keys:
        # Triple the partition count, because each task holds its rows in two hash tables and key sizes vary.
        num_partitions = 3 * get_shuffle_partitions(df.sparkSession)
        num_salts = F.when(
            F.col(hot_key_flag_name(keys)), SALTS_PER_PARTITION * num_partitions
        ).otherwise(1)
        salt = F.pmod("high", num_salts).alias("_salt")
        projected = (
            df.select("*", *fingerprint_cols)
            .select("high", "low", *output_cols, salt)
            .repartition(num_partitions, *keys, "_salt")
        )
    else:
        projected = df.select(with_pushdown_barrier(*fingerprint_cols, *output_cols))
    return (
        projected.groupBy(projected.columns)
        .agg(F.count("*").alias("copies"))
        .select(*output_cols, "copies")
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    combined = dfs[0]
    for df in dfs[1:]:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined


def sum_counts(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum the count columns of several DataFrames per key, treating a missing key or column as 0.

    Equivalent to a null-safe full outer join of the aggregates, in a single shuffle.
    """
    combined = union_all(dfs)
    return combined.groupBy(*keys).agg(
        *[total(name) for name in combined.columns if name not in keys]
    )


def to_counts(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Select the keys and a count of 1 per row in column ``name``, as input for ``sum_counts``."""
    return df.select(*keys, F.lit(1).alias(name))


def to_distinct_counts(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Like ``to_counts``, but count duplicate rows once."""
    return to_counts(distinct_with_counts(df, *keys), keys, name)


def total(name: str) -> Column:
    """Sum a column, keeping its name and returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)
