"""Merge-on-read store that combines a job's input facts, issues and runs with those written by jobs since."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acreline.model import ENTITY_KEY, RESOURCE_KEY, SCHEMAS
from acreline.operators.aggregates import flag_hot_keys, find_hot_keys
from acreline.operators.joins import bloom_filter_anti_join
from acreline.sources.parquet import restore_empty_partition_values
from acreline.sources.scratch import materialize, resolve_output_folder
from acreline.sources.tables import read_table
from acreline.sources.versions import VersionedTable

_RESOURCE_SCHEMA = "dataset string, resource string, collected_at timestamp"
_OUTCOME_SCHEMA = (
    "dataset string, resource string, entry_number bigint, organisation string, entity bigint, entry_date date, "
    "field string, value string, outcome string, table string"
)


@dataclass(frozen=True)
class Batch:
    """The resources processed by one transform. ``number`` is None for an empty batch."""

    number: int | None
    resources: DataFrame

    @property
    def numbers(self) -> list[int]:
        return [] if self.number is None else [self.number]


class FactStore:
    """Replaces the facts and issues of individual resources without modifying the input tables.

    Each transform appends a batch: a manifest of its resources, plus fact and issue tables partitioned by dataset.
    A resource's rows come from the latest batch that lists it, falling back to the input. As a result, write cost
    scales with the new data, both tables are committed atomically, and reprocessing a resource never creates
    duplicates. Concurrent writers to the same output folder are not supported.

    Use ``dated=False`` for counting: the store returns the same rows but skips the ``collected_at`` lookup for batches.
    """

    def __init__(
        self, spark: SparkSession, source: str, output: str | None, dated: bool = True
    ):
        self.spark = spark
        self.source = source
        self.dated = dated
        self.output = resolve_output_folder(spark, output)
        self._resources = VersionedTable(
            spark, f"{self.output}/store/resource", _RESOURCE_SCHEMA
        )
        self._outcomes = VersionedTable(
            spark, f"{self.output}/store/outcome", _OUTCOME_SCHEMA
        )
        self._runs = VersionedTable(
            spark, f"{self.output}/store/run", SCHEMAS["transform_runs"]
        )
        self._overlays: dict[tuple, DataFrame] = {}

    def facts(self, dated: bool = True) -> DataFrame:
        """Return the current facts. With ``dated=False``, batch rows get a null ``collected_at`` to avoid a shuffle.

        All rows of a resource in a batch share one timestamp, so this does not change which rows are duplicates.
        """
        return self._current("fact_store", "fact", dated)

    def issues(self, dated: bool = True) -> DataFrame:
        """Return the current issues. See ``facts`` for the meaning of ``dated``."""
        return self._current("issue_store", "issue", dated)

    def prepare_for_reuse(self) -> None:
        """Precompute the work shared by readers of ``issues()`` and ``facts(dated=False)``. Valid until the next batch.

        Facts are not materialized: their replaced resources are looked up, and ``flag_hot_keys`` flags their hot
        entity keys. Issues are materialized with ``collected_at``, since joining it in requires a shuffle.
        """
        batch_ids = self._outcomes.versions()
        facts = self._overlay("fact_store", "fact", batch_ids, dated=False, reused=True)
        flagged_facts = flag_hot_keys(
            facts, ENTITY_KEY, find_hot_keys(facts, ENTITY_KEY)
        )
        self._overlays["fact_store", False, *batch_ids] = flagged_facts
        if batch_ids:
            issues = materialize(self.issues())
            self._overlays |= {
                ("issue_store", dated, *batch_ids): issues for dated in (True, False)
            }

    def runs(self) -> DataFrame:
        return read_table(self.spark, self.source, "transform_runs").unionByName(
            self.own_runs()
        )

    def own_runs(self) -> DataFrame:
        """Return the runs recorded in the output folder, excluding the input's runs."""
        return self._runs.read_all()

    def replace(
        self, resources: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> Batch:
        """Replace all rows for each given (dataset, resource, collected_at), even if it now produces no rows.

        ``transform`` receives the persisted manifest and must return the facts and issues for exactly those resources.
        """
        batch_id = self._outcomes.next_version()
        manifest = self._resources.write(resources, batch_id)
        if manifest.isEmpty():
            return Batch(None, manifest.limit(0))
        target_table = F.when(F.col("outcome") == "fact", "fact").otherwise("issue")
        self._outcomes.write(
            transform(manifest).withColumn("table", target_table),
            batch_id,
            by=("table", "dataset"),
        )
        return Batch(batch_id, manifest)

    def outcomes(self, batch: Batch) -> DataFrame:
        """Return the facts and issues written by a batch."""
        return self._written(batch.numbers).drop("table", "version")

    def mark_done(self, batch: Batch) -> None:
        """Record a 'done' run for each resource. Call this last: until then, a restart reprocesses the resources."""
        if batch.number is None:
            return
        runs = batch.resources.withColumns(
            {
                "run_id": F.xxhash64(F.current_timestamp(), *RESOURCE_KEY),
                "started_at": F.current_timestamp(),
                "status": F.lit("done"),
                "n_bytes": F.lit(None).cast("bigint"),
                "seconds_taken": F.lit(None).cast("double"),
            }
        )
        self._runs.write(runs, batch.number)

    def batch_tables(self) -> list[DataFrame]:
        """Return the facts, issues and runs of all batches, including superseded rows, with a ``batch_id`` column."""
        batch_ids = self._outcomes.versions()
        tables = [
            self._dated(name, batch_ids, self._resources.read_versions(batch_ids))
            for name in ("fact", "issue")
        ]
        tables.append(self._runs.read_versions(self._runs.versions()))
        return [df.withColumnRenamed("version", "batch_id") for df in tables]

    def _written(self, batch_ids: list[int]) -> DataFrame:
        return restore_empty_partition_values(
            self._outcomes.read_versions(batch_ids), ["dataset"]
        )

    def _undated(self, table: str, batch_ids: list[int]) -> DataFrame:
        df = self._written(batch_ids).filter(
            (F.col("table") == table) & F.col("resource").isNotNull()
        )
        return df.withColumnRenamed("outcome", "issue_type")

    def _dated(
        self, table: str, batch_ids: list[int], manifest: DataFrame
    ) -> DataFrame:
        """Return the batch rows for the resource versions in ``manifest``, joined with their ``collected_at``."""
        return self._undated(table, batch_ids).join(
            manifest, [*RESOURCE_KEY, "version"]
        )

    def _current(self, input_table: str, delta_table: str, dated: bool) -> DataFrame:
        """Return the merged table. Batches are immutable, so its file listing and plan are cached per set of batches."""
        batch_ids = self._outcomes.versions()
        if (cache_key := (input_table, dated, *batch_ids)) not in self._overlays:
            self._overlays[cache_key] = self._overlay(
                input_table, delta_table, batch_ids, dated
            )
        return self._overlays[cache_key]

    def _overlay(
        self,
        input_table: str,
        delta_table: str,
        batch_ids: list[int],
        dated: bool,
        reused: bool = False,
    ) -> DataFrame:
        base_df = read_table(self.spark, self.source, input_table)
        if not batch_ids:
            return base_df
        manifest = self._resources.read_versions(batch_ids)
        latest = manifest.groupBy(RESOURCE_KEY).agg(
            F.max("version").alias("version"),
            F.max_by("collected_at", "version").alias("collected_at"),
        )
        if dated and self.dated:
            delta_df = self._dated(
                delta_table, batch_ids, latest if len(batch_ids) > 1 else manifest
            )
        else:
            delta_df = self._undated(delta_table, batch_ids).withColumn(
                "collected_at", F.lit(None).cast("timestamp")
            )
            join_keys = [*RESOURCE_KEY, "version"]
            if not self.dated:
                # A missing dataset is read back as ''. Keep these rows only if their batch's manifest also uses ''.
                is_empty_name = F.col("dataset") == ""
                matched_df = delta_df.filter(is_empty_name).join(
                    manifest.filter(is_empty_name), join_keys, "left_semi"
                )
                delta_df = delta_df.filter(~is_empty_name).unionByName(matched_df)
            if len(batch_ids) > 1:
                delta_df = bloom_filter_anti_join(
                    delta_df,
                    manifest.join(latest, join_keys, "left_anti"),
                    join_keys,
                    reused,
                )
        return delta_df.select(base_df.columns).unionByName(
            bloom_filter_anti_join(base_df, manifest, RESOURCE_KEY, reused)
        )
