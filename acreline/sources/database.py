"""JDBC access to the serving database."""

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import pairwise
from threading import Lock
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acreline.session import is_single_process
from acreline.sources import files
from acreline.sources.scratch import collect_small

URL_SETTING = "spark.acreline.database.url"
WRITERS_SETTING = "spark.acreline.database.writers"
READERS_SETTING = "spark.acreline.database.readers"
MAX_NAME_LENGTH = 2000
STAGING_ATTEMPTS = 3
PART = "_staged_part"

# Entity tables are reloaded by dataset and read by entity number range.
ENTITY_INDEXES = (("dataset", "entity"), ("entity",))


def quoted(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


class Database:
    """JDBC client that loads a staging table in parallel, then publishes it atomically in one transaction."""

    def __init__(self, spark: SparkSession, url: str):
        self.spark = spark
        self.url = url
        self.writers = int(spark.conf.get(WRITERS_SETTING, "8"))
        self.readers = int(spark.conf.get(READERS_SETTING, "4"))
        self._is_derby = url.startswith("jdbc:derby")
        # Tables load concurrently, but creates and swaps are serialized to avoid deadlocks on the catalog.
        self._turn = Lock()

    def replace_table(
        self,
        df: DataFrame,
        table: str,
        varchar_columns: Sequence[str] = (),
        indexes: Sequence[Sequence[str]] = (),
    ) -> None:
        """Create or replace the table with the schema and rows of ``df``.

        Strings have no length limit, except in ``varchar_columns``: non-null names that the database must compare.
        """
        staging = self._stage(df, table, varchar_columns)
        rename_sql = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        with self._transaction() as connection:
            for columns in indexes:
                index = quoted(f"index_{uuid.uuid4().hex}")
                _execute(
                    connection,
                    f"CREATE INDEX {index} ON {staging} ({', '.join(map(quoted, columns))})",
                )
            if _has_table(connection, table):
                _execute(connection, f"DROP TABLE {quoted(table)}")
            _execute(connection, rename_sql.format(staging, quoted(table)))

    def replace_datasets(
        self,
        df: DataFrame,
        table: str,
        datasets: Collection[str],
        varchar_columns: Sequence[str] = ("dataset",),
    ) -> None:
        """Replace the entities of the given datasets, leaving other datasets unchanged."""
        if not self.has_table(table):
            self.replace_table(df, table, varchar_columns, ENTITY_INDEXES)
            return
        staging = self._stage(df, table, varchar_columns)
        columns = ", ".join(map(quoted, df.columns))
        with self._transaction() as connection:
            # The first predicate uses the index. The second is exact even if the database ignores trailing spaces.
            condition = """"dataset" = ? AND "dataset" || '.' = ?"""
            for dataset in datasets:
                _execute(
                    connection,
                    f"DELETE FROM {quoted(table)} WHERE {condition}",
                    dataset,
                    f"{dataset}.",
                )
            _execute(
                connection,
                f"INSERT INTO {quoted(table)} ({columns}) SELECT {columns} FROM {staging}",
            )
            _execute(connection, f"DROP TABLE {staging}")

    def has_table(self, table: str) -> bool:
        with self._transaction() as connection:
            return _has_table(connection, table)

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, in parallel range partitions if ``split_by`` names an indexed, non-null integer column."""
        predicates = self._ranges(quoted(table), quoted(split_by)) if split_by else None
        # Derby cannot compare CLOB columns, so disable predicate pushdown there and filter in Spark.
        options = {"fetchsize": "10000", "pushDownPredicate": str(not self._is_derby)}
        return self.spark.read.jdbc(
            self.url, quoted(table), predicates=predicates, properties=options
        )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.spark.read.format("jdbc").options(url=self.url, query=sql).load()

    def _stage(self, df: DataFrame, table: str, varchar_columns: Sequence[str]) -> str:
        """Load ``df``, which must come from a stored table, into a staging table exactly once.

        Each task is one transaction, but a task lost after committing is retried and writes duplicate rows.
        """
        staging = quoted(f"{table}__staging")
        self._create(df, staging, varchar_columns)
        self._append(df, staging)
        if self._number(f"SELECT COUNT(*) FROM {staging}") != df.count():
            self._stage_in_parts(df, staging, varchar_columns)
        return staging

    def _stage_in_parts(
        self, df: DataFrame, staging: str, varchar_columns: Sequence[str]
    ) -> None:
        """Slower fallback for lost tasks: tag rows by partition ID and retry only partitions with count mismatches."""
        tagged_df = pending_df = df.withColumn(PART, F.spark_partition_id())
        expected_counts = dict(collect_small(tagged_df.groupBy(PART).count(), "parts"))
        count_sql = f"SELECT {quoted(PART)}, COUNT(*) AS n FROM {staging} GROUP BY {quoted(PART)}"
        self._create(tagged_df, staging, varchar_columns)
        for _ in range(STAGING_ATTEMPTS):
            self._append(pending_df, staging)
            actual_counts = dict(collect_small(self.query(count_sql), "parts"))
            retry_ids = [
                part_id
                for part_id in expected_counts
                if actual_counts.get(part_id) != expected_counts[part_id]
            ]
            with self._transaction() as connection:
                if not retry_ids:
                    _execute(
                        connection, f"ALTER TABLE {staging} DROP COLUMN {quoted(PART)}"
                    )
                    return
                _execute(
                    connection,
                    f"DELETE FROM {staging} WHERE {quoted(PART)} IN ({', '.join(map(str, retry_ids))})",
                )
            pending_df = tagged_df.filter(F.col(PART).isin(retry_ids))
        raise RuntimeError(
            f"could not stage the parts {retry_ids} of {staging} exactly once"
        )

    def _create(
        self, df: DataFrame, quoted_table: str, varchar_columns: Sequence[str]
    ) -> None:
        column_types = ", ".join(
            f"{name} VARCHAR({MAX_NAME_LENGTH})" for name in varchar_columns
        )
        writer = df.limit(0).write.options(
            **({"createTableColumnTypes": column_types} if column_types else {})
        )
        with self._turn:
            writer.jdbc(self.url, quoted_table, mode="overwrite")

    def _append(self, df: DataFrame, quoted_table: str) -> None:
        df.write.options(numPartitions=self.writers, batchsize=2_000).jdbc(
            self.url, quoted_table, mode="append"
        )

    def _ranges(self, quoted_table: str, column: str) -> list[str]:
        """Return predicates that split the column's current range evenly, with the first and last open-ended."""
        low, high = (
            self._number(f"SELECT {agg_func}({column}) FROM {quoted_table}")
            for agg_func in ("MIN", "MAX")
        )
        bounds = {
            low + (high - low) * i // self.readers for i in range(1, self.readers)
        } | {-(2**63), 2**63}
        return [
            f"{column} BETWEEN {start} AND {end - 1}"
            for start, end in pairwise(sorted(bounds))
        ]

    def _number(self, sql: str) -> int:
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as statement:
            result = statement.executeQuery(sql)
            result.next()
            return result.getLong(1)

    @contextmanager
    def _transaction(self) -> Iterator:
        with self._turn, closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def get_shared_database(spark: SparkSession, url: str | None) -> Database | None:
    """Return the database at ``url``, falling back to the session config, or None if neither is set."""
    url = url or spark.conf.get(URL_SETTING, None)
    return Database(spark, url) if url else None


def open_database(spark: SparkSession, url: str | None, output: str) -> Database:
    """Open the shared database, falling back to an embedded one under ``output``.

    The embedded database is Derby, which ships with Spark and needs no server. It is only accessible in-process,
    so cluster jobs must configure a shared database. If ``output`` is not on a local disk, Derby runs in memory.
    """
    if database := get_shared_database(spark, url):
        return database
    if not is_single_process(spark):
        raise ValueError(
            f"executors cannot reach an embedded database; name a shared one in {URL_SETTING}"
        )
    folder = files.qualify_path(spark, f"{output}/database")
    # Stop Derby from writing a log to the working directory. Its errors still surface as exceptions.
    disable_log_property = (
        "derby.stream.error.method",
        "java.io.OutputStream.nullOutputStream",
    )
    spark._jvm.System.getProperties().putIfAbsent(*disable_log_property)
    db_name = (
        folder.removeprefix("file:")
        if folder.startswith("file:")
        else f"memory:{quote(folder, safe='')}"
    )
    return Database(spark, f"jdbc:derby:{db_name};create=true")


def _execute(connection, sql: str, *parameters: str) -> None:
    with closing(connection.prepareStatement(sql)) as statement:
        for index, parameter in enumerate(parameters, start=1):
            statement.setString(index, parameter)
        statement.executeUpdate()


def _has_table(connection, table: str) -> bool:
    with closing(
        connection.getMetaData().getTables(None, connection.getSchema(), table, None)
    ) as matches:
        while matches.next():
            if matches.getString("TABLE_NAME") == table:
                return True
    return False
