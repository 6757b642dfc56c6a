"""Configure Spark sessions and run independent actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Let each task keep one writer open per year partition instead of buffering all its rows to sort them by year.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# Performance tuning only: these settings do not affect job results.
TUNING_CONF = {
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # CSV chunks fill Arrow's default 64 MB batches, which use 200 MB of direct memory per task.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    **CONCURRENT_WRITER_CONF,
    # Recording the call site of every column expression costs more than planning the wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Number of active `default_settings` contexts using each (session, config key) pair.
_CONF_REF_COUNTS = Counter()
_CONF_REF_COUNTS_LOCK = Lock()


def session_builder(app_name: str = "roadmart") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master and resources are left to the caller or spark-submit."""
    return SparkSession.builder.appName(app_name).config(map=TUNING_CONF)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session.

    Settings are reference-counted, so if contexts overlap across threads, each is unset only when the last one exits.
    """
    # Key on the JVM session, since multiple Python objects can wrap the same one.
    jvm_session = spark._jsparkSession
    with _CONF_REF_COUNTS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        acquired_keys = [
            key
            for key in settings
            if key in unset_keys or _CONF_REF_COUNTS[jvm_session, key]
        ]
        _CONF_REF_COUNTS.update((jvm_session, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _CONF_REF_COUNTS_LOCK:
            for key in acquired_keys:
                _CONF_REF_COUNTS[jvm_session, key] -= 1
                if not _CONF_REF_COUNTS[jvm_session, key]:
                    del _CONF_REF_COUNTS[jvm_session, key]
                    spark.conf.unset(key)


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish, then returns their results in order or raises the first failure.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
    return [future.result() for future in futures]
