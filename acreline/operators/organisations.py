"""Build the organisation register's package and roll up metrics over its hierarchy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acreline.functions.formats import is_json_object, get_json_member
from acreline.functions.text import is_non_empty
from acreline.model import RESOURCE_KEY
from acreline.operators.aggregates import total, union_all
from acreline.operators.entities import change_type
from acreline.operators.graph import find_ancestors
from acreline.operators.ordered import deduplicate_keep_last
from acreline.operators.quality import count_rows, with_quality

# Member-specific columns published in the package.
PACKAGE_ATTRIBUTES = [
    "website",
    "remit",
    "seats",
    "area_code",
    "start_date",
    "end_date",
]

MEMBER_COLUMNS = ["organisation", "name", "parent", "boundary", "attributes"]


def read_member_rows(parsed_files: DataFrame) -> DataFrame:
    """Explode the register's parsed files into rows of raw values. A rejected file yields one row with a ``problem``.

    A missing or invalid ``row_no`` defaults to the row's one-based position in its file.
    """
    is_key_missing = (F.size("names") > 0) & ~F.array_contains("names", "organisation")
    problem = F.coalesce("problem", F.when(is_key_missing, "no organisation column"))
    exploded = F.posexplode_outer(F.when(problem.isNull(), F.col("records"))).alias(
        "place", "record"
    )
    file_cols = [*RESOURCE_KEY, "path", "collected_at"]
    record = F.col("record")
    row_no = F.coalesce(record["row_no"].try_cast("bigint"), F.col("place") + 1)
    return (
        parsed_files.select(*file_cols, problem.alias("problem"), exploded)
        .filter(F.col("place").isNotNull() | F.col("problem").isNotNull())
        .select(
            *file_cols,
            "problem",
            "place",
            row_no.alias("row_no"),
            *[record[c].alias(c) for c in MEMBER_COLUMNS]
        )
    )


def get_latest_member_rows(member_rows: DataFrame) -> DataFrame:
    """Return the most recently collected row per (dataset, row_no), so newer versions supersede older ones."""
    latest = F.max_by(
        F.struct(*MEMBER_COLUMNS), F.struct("collected_at", "resource", "place")
    ).alias("latest")
    deduplicated = (
        member_rows.filter(F.col("problem").isNull())
        .groupBy("row_no", "dataset")
        .agg(latest)
    )
    return deduplicated.select("row_no", "dataset", "latest.*")


def with_change_type(package: DataFrame, previous: DataFrame, key: str) -> DataFrame:
    """Add ``change_type`` ('inserted', 'updated' or 'unchanged') relative to a previous version of the package."""
    old = previous.select(key, F.struct(*package.columns).alias("_old"))
    change = change_type(
        F.col("_old").isNotNull(),
        F.lit(True),
        F.col("_old") != F.struct(*package.columns),
    )
    return package.join(old, key, "left").select(
        *package.columns, change.alias("change_type")
    )


def get_latest_organisations(member_rows: DataFrame) -> DataFrame:
    """Return the last row for each non-empty organisation code."""
    return deduplicate_keep_last(
        member_rows.filter(is_non_empty("organisation")), "organisation"
    )


def build_package(
    members: Sequence[DataFrame], key: str, order_col: str = "row_no"
) -> DataFrame:
    """Union tables with different schemas and deduplicate to one row per non-empty key, with its ``n_rows``.

    The last row from the last member with that key is kept as is: its nulls are not filled from earlier rows.
    """
    indexed = [
        df.withColumn(order_col, F.struct(F.lit(i).alias("member"), order_col))
        for i, df in enumerate(members)
    ]
    return deduplicate_keep_last(
        union_all(indexed).filter(is_non_empty(key)), key, order_col
    ).drop("first_row")


def with_attributes(
    df: DataFrame, names: Sequence[str] = tuple(PACKAGE_ATTRIBUTES)
) -> DataFrame:
    """Flatten the JSON object in ``attributes`` into one string column per name, all null if it is malformed."""
    raw_json = F.col("attributes")
    parsed = df.withColumn(
        "attributes",
        F.when(is_json_object(raw_json), F.from_json(raw_json, "map<string,string>")),
    )
    attribute_cols = {
        name: get_json_member(F.col("attributes"), F.lit(name)) for name in names
    }
    return parsed.withColumns(attribute_cols).drop("attributes")


def roll_up_quality(
    member_rows: DataFrame, facts: DataFrame, issues: DataFrame
) -> DataFrame:
    """Roll up fact and issue counts over each organisation and all of its descendants.

    Facts and issues are pre-aggregated to one row per organisation; only the register is traversed recursively.
    """
    organisations = get_latest_organisations(member_rows)
    codes = organisations.select("organisation")
    ancestors = find_ancestors(
        organisations.select(F.col("organisation").alias("node"), "parent")
    )
    closure_table = (
        ancestors.withColumnRenamed("ancestor", "organisation")
        .join(codes, "organisation", "left_semi")
        .unionByName(codes.withColumn("node", F.col("organisation")))
    )
    node_counts = count_rows(facts, issues, ["organisation"]).withColumnRenamed(
        "organisation", "node"
    )
    return with_quality(
        closure_table.join(node_counts, "node", "left")
        .groupBy("organisation")
        .agg(F.count("*").alias("n_family"), total("n_facts"), total("n_issues"))
    )
