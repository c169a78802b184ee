"""Streaming ingestion from landed files to entity values. Late data is always accepted, so there are no watermarks.

Each function processes the data that arrived since its last call with the same ``output`` and returns its table.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acreline.concurrency import run_concurrently
from acreline.functions.text import digest
from acreline.model import FIELD_KEY, PRECEDENCE, RESOURCE_KEY
from acreline.operators.aggregates import sum_counts, to_counts
from acreline.operators.entities import current_values
from acreline.operators.landing import identify_resources
from acreline.operators.ledger import select_incremental
from acreline.operators.transform import transform_records
from acreline.sources.scratch import materialize
from acreline.sources.versions import VersionedTable
from acreline.streaming.sinks import LARGE_TABLE_FOLD, run_available_now, upsert_stream


def stream_resources(files: DataFrame, output: str) -> DataFrame:
    """Append each (dataset, resource) in the incoming files to a table exactly once.

    File content is dropped before the shuffle, and the deduplication state holds only the two key columns.
    """
    spark = files.sparkSession
    path = f"{output}/new_resource"
    resources = (
        identify_resources(files)
        .select(*RESOURCE_KEY, "n_bytes", "path")
        .dropDuplicates(RESOURCE_KEY)
    )
    run_available_now(
        spark,
        resources.writeStream.format("parquet").option("path", f"{path}/table"),
        f"{path}/checkpoint",
    )
    return spark.read.schema(resources.schema).parquet(f"{path}/table")


def stream_transform(records: DataFrame, runs: DataFrame, output: str) -> DataFrame:
    """Transform incoming records, append to the fact and issue tables, and return the counts per resource.

    Records of resources marked done in ``runs`` are skipped. Records are deduplicated across micro-batches by
    their hash, which is kept in the state store.
    """
    spark = records.sparkSession
    path = f"{output}/transformed"
    deduped = (
        records.withColumn("digest", F.unhex(digest(*records.columns)))
        .dropDuplicates(["digest"])
        .drop("digest")
    )

    def build_outputs(df: DataFrame) -> dict[str, DataFrame]:
        outcomes = transform_records(df)
        is_fact = F.col("outcome") == "fact"
        progress = df.groupBy(RESOURCE_KEY).agg(F.count("*").alias("n_records"))
        return {
            "fact": outcomes.filter(is_fact),
            "issue": outcomes.filter(~is_fact),
            "progress": progress,
        }

    tables = {
        name: VersionedTable(spark, f"{path}/{name}", df.schema)
        for name, df in build_outputs(deduped).items()
    }

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to each table idempotently, using the batch id as the version."""
        # Adaptive execution is disabled in a stateful stream's session, so it could not split a skewed resource join.
        materialized_df = materialize(batch_df, spark)
        outputs = build_outputs(materialize(select_incremental(materialized_df, runs)))
        pending = [
            name for name, table in tables.items() if batch_id not in table.versions()
        ]
        run_concurrently(
            spark,
            {
                name: partial(tables[name].write, outputs[name], batch_id)
                for name in pending
            },
        )

    run_available_now(
        spark, deduped.writeStream.foreachBatch(append_batch), f"{path}/checkpoint"
    )
    facts, issues, progress = (table.read_all() for table in tables.values())
    return sum_counts(
        RESOURCE_KEY,
        progress,
        to_counts(facts, RESOURCE_KEY, "n_facts"),
        *[
            to_counts(
                issues.filter(F.col("outcome") == kind), RESOURCE_KEY, f"n_{kind}"
            )
            for kind in ("missing", "invalid")
        ],
    )


def stream_current_values(facts: DataFrame, output: str) -> DataFrame:
    """Upsert the highest-precedence fact per (dataset, entity, field). Lower-precedence facts never overwrite it."""
    candidates = facts.select(*FIELD_KEY, "value", *PRECEDENCE)
    return upsert_stream(
        candidates, f"{output}/current_value", current_values, LARGE_TABLE_FOLD
    )
