"""Spark session setup for the CLI and the tests. Jobs can run in any session."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
MAX_CONCURRENT_ACTIONS = 8


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the value passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("rxassay").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@cache
def skip_low_column_ids(spark: SparkSession) -> None:
    """Work around a Spark 4.1 bug that only affects the first query plans in a new JVM.

    When comparing expressions, Spark numbers lambda variables from 0, so they can collide with a column that has the
    same low expression ID ("key not found"). A throwaway projection consumes those IDs.
    """
    spark.range(0).selectExpr(f"struct({', '.join(['0 AS unused'] * 500)})")


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that short ones don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
