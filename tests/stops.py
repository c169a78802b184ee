"""Simulate a job crash after a table's rows are written but before they are committed."""

from unittest.mock import patch

from acreline.sources import files


class SimulatedCrash(Exception):
    pass


def crash_before_commit(table: str):
    original_write_text = files.write_text

    def fail_on_log_write(spark, path: str, text: str) -> None:
        if f"/{table}/_log/" in path:
            raise SimulatedCrash(path)
        original_write_text(spark, path, text)

    return patch.object(files, "write_text", fail_on_log_write)
