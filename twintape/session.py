"""SparkSession helpers with defaults tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share their initial stages, so a larger cache lets them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Maps each overridden (session, key) to its original value, followed by the values of the active `with` blocks.
_config_overrides: dict[tuple[SparkSession, str], list[str | int]] = {}
_config_overrides_lock = Lock()


def build_session(
    master: str | None = None, config: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("twintape").config(
        map={**DEFAULT_SPARK_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Override a session config value within a `with` block. Blocks on different threads may exit in any order."""
    with _config_overrides_lock:
        values = _config_overrides.setdefault((spark, key), [spark.conf.get(key)])
        values.append(value)
    try:
        spark.conf.set(key, value)
        yield
    finally:
        with _config_overrides_lock:
            del values[values.index(value, 1)]
            spark.conf.set(key, values[-1])
            if len(values) == 1:
                del _config_overrides[spark, key]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results. Errors are raised only after all steps finish."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
