"""Run independent Spark actions concurrently to improve cluster utilization and isolate failures."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_STEPS = 8


class StepsFailedError(RuntimeError):
    """One or more steps failed while the rest completed. ``errors`` maps each failed step's name to its exception."""

    def __init__(self, errors: Mapping[str, Exception]):
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in errors.items())
        )
        self.errors = dict(errors)
        self.__cause__ = next(iter(errors.values()))


def try_run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Any]]
) -> tuple[dict[str, Any], dict[str, Exception]]:
    """Run all steps concurrently and return ``(results, errors)``, each keyed by step name."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    errors = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    return {
        name: future.result() for name, future in futures.items() if name not in errors
    }, errors


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Any]]
) -> dict[str, Any]:
    """Run all steps concurrently and return their results by name. Failures are raised after all steps finish."""
    results, errors = try_run_concurrently(spark, steps)
    if errors:
        raise StepsFailedError(errors)
    return results
