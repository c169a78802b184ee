"""Idempotent streaming sinks. Spark may replay a micro-batch after a restart; these sinks apply it only once."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from acreline.sources.versions import VersionedTable

# Compaction interval, in micro-batches, for tables whose size grows with the data.
LARGE_TABLE_FOLD = 16

# There are no watermarks, so state grows without bound. RocksDB keeps it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = Lock()


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> None:
    """Process all available data, then stop. The next call resumes from the checkpoint.

    A streaming query copies the session config when it starts, so any ``STATE_SETTINGS`` not already set on the
    session are applied only during startup.
    """
    with _stream_start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_SETTINGS[key])
            query = (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(availableNow=True)
                .start()
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
    query.awaitTermination()


def _skip_batch(batch_df: DataFrame) -> None:
    """Skip a micro-batch that is already written. It must still be evaluated for Spark to commit its state."""
    batch_df.write.format("noop").mode("overwrite").save()


class UpsertTable:
    """A Parquet table with upserts by key, whose write cost scales with the micro-batch rather than the table.

    ``merge`` reduces any mix of existing and new rows to the rows the table should hold. Micro-batches are stored as
    deltas and merged on read. Every ``compaction_interval`` micro-batches, they are compacted into a new snapshot.
    """

    def __init__(
        self,
        df: DataFrame,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        compaction_interval: int = 1,
    ):
        self.merge = merge
        self.fold_every = compaction_interval
        self._snapshots = VersionedTable(df.sparkSession, f"{path}/snapshot", df.schema)
        self._deltas = VersionedTable(df.sparkSession, f"{path}/delta", df.schema)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot_ids, delta_ids = self._parts()
        if batch_id <= max(snapshot_ids + delta_ids, default=-1):
            _skip_batch(batch_df)
        elif len(delta_ids) + 1 < self.fold_every:
            self._deltas.write(self.merge(batch_df), batch_id)
        else:
            self._snapshots.write(
                self.merge(batch_df.unionByName(self._stored(snapshot_ids, delta_ids))),
                batch_id,
            )

    def read(self) -> DataFrame:
        snapshot_ids, delta_ids = self._parts()
        stored_df = self._stored(snapshot_ids, delta_ids)
        return self.merge(stored_df) if delta_ids else stored_df

    def _parts(self) -> tuple[list[int], list[int]]:
        """Return the batch ids of the latest snapshot, if any, and of the deltas written after it."""
        snapshot_ids = self._snapshots.versions()[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self._deltas.versions()
            if [batch_id] > snapshot_ids
        ]

    def _stored(self, snapshot_ids: list[int], delta_ids: list[int]) -> DataFrame:
        return (
            self._snapshots.read_versions(snapshot_ids)
            .unionByName(self._deltas.read_versions(delta_ids))
            .drop("version")
        )


def upsert_stream(
    df: DataFrame,
    path: str,
    merge: Callable[[DataFrame], DataFrame],
    compaction_interval: int = 1,
) -> DataFrame:
    """Upsert all available data from a stream into the table at ``path``, and return the table."""
    table = UpsertTable(df, path, merge, compaction_interval)
    run_available_now(
        df.sparkSession, df.writeStream.foreachBatch(table.upsert), f"{path}/checkpoint"
    )
    return table.read()
