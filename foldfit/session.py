"""SparkSession setup for the CLI, and job-scoped configuration overrides."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The JIT skips methods above this bytecode size, so fall back from whole-stage codegen there.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session() -> SparkSession:
    """Master, memory and ``spark.checkpoint.dir`` are left to ``spark-submit`` and the cluster."""
    return SparkSession.builder.appName("foldfit").config(map=SETTINGS).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like ``overriding``, but only apply settings that are not already set on the session."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return overriding(spark, missing_settings)


def run_in_threads(
    spark: SparkSession, funcs: Iterable[Callable], parallelism: int = 8
) -> list:
    """Run independent callables in a thread pool and return their results in order.

    Small Spark jobs leave cores idle when run sequentially.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]
