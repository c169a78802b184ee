"""Jobs that maintain the organisation register, which all other collections reference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acreline.model import SCHEMAS
from acreline.operators import landing, organisations
from acreline.operators.catalog import filter_by_datasets
from acreline.plans.catalog import read_collected_datasets, collect_dataset_names
from acreline.plans.collecting import Landed
from acreline.plans.scheduling import ORGANISATION_COLLECTION
from acreline.sources.files import encode_path_segment
from acreline.sources.parquet import (
    read_partitioned_table,
    list_dataset_partitions,
    write_dataset,
    write_table,
)
from acreline.sources.scratch import materialize, resolve_output_folder
from acreline.sources.tables import read_if_present


def list_member_datasets(
    spark: SparkSession,
    source: str,
    environment: str,
    package: str = ORGANISATION_COLLECTION,
) -> list[str]:
    return collect_dataset_names(
        read_collected_datasets(spark, source, environment).filter(
            F.col("collection") == package
        )
    )


def publish_members(landed_files: Landed, members: list[str], output: str) -> None:
    """Log the member datasets' landed files, quarantine unreadable files, and publish each non-empty member.

    Members are rebuilt from all their logged resources, so redelivered content is counted only once. This is a no-op
    if there are no landed files for any member.
    """
    if landed_files.of(members).isEmpty():
        return
    log, contents = landed_files.store_and_log(output, members)
    resources = contents.join(
        landing.first_files(filter_by_datasets(log, members)), "resource"
    )
    parsed_rows = materialize(
        organisations.read_member_rows(landing.parse_resources(resources))
    )
    write_table(landing.rejected_files(parsed_rows), f"{output}/register/quarantine")
    write_dataset(
        organisations.get_latest_member_rows(parsed_rows), f"{output}/register/member"
    )


def _read_published_members(spark: SparkSession, output: str) -> DataFrame:
    return read_partitioned_table(
        spark, f"{output}/register/member", SCHEMAS["organisation_rows"], ["dataset"]
    )


def _build_package(member_rows: DataFrame) -> DataFrame:
    return organisations.build_package(
        [organisations.with_attributes(member_rows)], "organisation"
    )


def write_package(
    spark: SparkSession,
    source: str,
    output: str,
    members: list[str],
    package: str = ORGANISATION_COLLECTION,
) -> DataFrame:
    """Write the package from the published member datasets, falling back to source rows for unpublished members."""
    published_datasets = list_dataset_partitions(spark, f"{output}/register/member")
    member_rows = filter_by_datasets(
        read_if_present(spark, source, "organisation_rows"),
        set(members) - set(published_datasets),
    )
    if published_datasets:
        member_rows = member_rows.unionByName(
            filter_by_datasets(_read_published_members(spark, output), members)
        )
    return write_table(
        _build_package(member_rows), f"{output}/package/{encode_path_segment(package)}"
    )


def build_organisation_package(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    package: str = ORGANISATION_COLLECTION,
    environment: str = "production",
) -> DataFrame:
    """Merge the member datasets of the package's collection, whose schemas differ, into one register."""
    members = list_member_datasets(spark, source, environment, package)
    return write_package(
        spark, source, resolve_output_folder(spark, output), members, package
    )


def organisation_collection_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    environment: str = "production",
    landing_folder: str | None = None,
) -> DataFrame:
    """Ingest the organisation collection, publish its member datasets, and build the package from them.

    Publishing first ensures that the package includes this run's files. Returns the package, with each row's change
    type relative to the previous package.
    """
    output = resolve_output_folder(spark, output)
    members = list_member_datasets(spark, source, environment)
    publish_members(Landed(spark, source, landing_folder), members, output)
    package = _build_package(
        filter_by_datasets(_read_published_members(spark, output), members)
    )
    path = f"{output}/package/{ORGANISATION_COLLECTION}"
    previous_package = materialize(read_partitioned_table(spark, path, package.schema))
    return organisations.with_change_type(
        write_table(package, path), previous_package, "organisation"
    )


JOBS = [organisation_collection_run, build_organisation_package]
