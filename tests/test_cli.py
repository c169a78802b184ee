from datetime import UTC, date, datetime

import pytest

from acreline import cli
from acreline.plans.batching import slice_transform_batch
from tests.compare import to_multiset


def test_options_are_parsed_using_job_parameter_types():
    command = "nightly_run --source in --run-date 2025-04-07 --collections water farms"
    args = cli.build_parser().parse_args(command.split())
    assert (args.run_date, args.collections, args.output) == (
        date(2025, 4, 7),
        ["water", "farms"],
        None,
    )


def test_cli_defaults_to_current_time_and_strict_mode():
    start = datetime.now(UTC)
    parser = cli.build_parser()
    maintenance_args = parser.parse_args(["maintain_tables", "--source", "in"])
    assert maintenance_args.as_of >= start and maintenance_args.retention_hours == 168
    assert parser.parse_args(["reload_dataset", "--source", "in"]).strict


@pytest.mark.parametrize("name", cli.JOBS)
def test_help_shows_job_docstring(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert cli.JOBS[name].__doc__.split()[0] in capsys.readouterr().out


def test_job_runs_and_saves_result(spark, small_source, output):
    cli.main(
        [
            "slice_transform_batch",
            "--source",
            small_source,
            "--offset",
            "1",
            "--limit",
            "2",
            "--save",
            output,
        ]
    )
    assert to_multiset(spark.read.parquet(output)) == to_multiset(
        slice_transform_batch(spark, small_source, offset=1, limit=2)
    )
