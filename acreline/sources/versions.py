"""Versioned tables, stored as one numbered Parquet folder per version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from acreline.sources import files
from acreline.sources.parquet import to_struct_type, create_empty_dataframe, overwrite


class VersionedTable:
    """A table of ``version=<n>`` folders. Only versions with a commit marker in ``_log`` are visible.

    The marker is written after the data, so a partial write is invisible and safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self._listed: dict[tuple[int, ...], DataFrame] = {}

    def versions(self) -> list[int]:
        return sorted(
            int(name)
            for name in files.list_names(self.spark, f"{self.path}/_log")
            if name.isdigit()
        )

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def write(self, df: DataFrame, version: int, by: Sequence[str] = ()) -> DataFrame:
        """Write and commit a version, partitioned by the ``by`` columns, then read it back."""
        self._listed.clear()
        overwrite(df.select(*self.schema.names), self._folder(version), by)
        self.commit(version)
        return self.read_versions([version]).drop("version")

    def commit(self, version: int) -> None:
        """Mark a version as committed. Its data, if any, must already be in its folder."""
        files.make_folder(self.spark, self._folder(version))
        files.write_text(self.spark, f"{self.path}/_log/{version:08d}", "")

    def read(self, version: int | None = None) -> DataFrame:
        """Read one version, by default the latest. A table with no versions reads as empty."""
        committed = self.versions()
        if version is not None and version not in committed:
            raise ValueError(f"{self.path} has no version {version}")
        return self.read_versions(
            committed[-1:] if version is None else [version]
        ).drop("version")

    def read_all(self) -> DataFrame:
        """Read the union of all versions, for append-only tables where each version holds only new rows."""
        return self.read_versions(self.versions()).drop("version")

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read several versions in one scan, with a ``version`` column. The file listing is cached."""
        schema = StructType(list(self.schema.fields)).add("version", "long")
        cache_key = tuple(versions)
        if not versions:
            return create_empty_dataframe(self.spark, schema)
        if cache_key not in self._listed:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            self._listed[cache_key] = reader.parquet(
                *map(self._folder, versions)
            ).select(*schema.names)
        return self._listed[cache_key]

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"
