"""Test helpers for comparing results, inspecting query plans and files, and injecting job failures."""

import json
import math
import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Disable automatic broadcast joins and partition coalescing so that small tables are planned like large ones.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def rows_of(rows) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as tuples, sorted by a key that ignores floating-point noise."""

    def normalize(value):
        return f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)

    def sort_key(row):
        return sorted(
            (
                (isinstance(value, float), index, normalize(value))
                for index, value in enumerate(row)
            )
        )

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_same_rows(actual, expected, context: str = "") -> None:
    """Assert that the rows match in any order, including duplicates. Doubles must agree to nine significant digits."""

    def values_equal(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{context}\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{context}: {len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if the DataFrame has been collected."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def counted_scans(spark, location: str):
    """Yield a list that is populated on exit with the row count of each file scan whose path contains `location`."""

    def get_accumulator_ids(node: dict) -> set[int]:
        metrics = (
            node["metrics"] if location in node["metadata"].get("Location", "") else []
        )
        accumulator_ids = {
            metric["accumulatorId"]
            for metric in metrics
            if metric["name"] == "number of output rows"
        }
        return accumulator_ids.union(*map(get_accumulator_ids, node["children"]))

    row_counts = []
    with _capture_event_log(spark) as events, settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield row_counts
    accumulator_ids = set().union(
        *(
            get_accumulator_ids(event["sparkPlanInfo"])
            for event in events
            if "sparkPlanInfo" in event
        )
    )
    stages = (
        event["Stage Info"]
        for event in events
        if event["Event"] == "SparkListenerStageCompleted"
    )
    row_counts += (
        int(acc["Value"])
        for stage in stages
        for acc in stage["Accumulables"]
        if acc["ID"] in accumulator_ids
    )


@contextmanager
def sorted_columns(spark):
    """Yield a set that is populated on exit with every column used as a sort key in the block's query plans."""

    def get_sort_keys(node: dict) -> set[str]:
        sort_keys = (
            re.findall(r"(\w+)#\d+", node["simpleString"])
            if node["nodeName"] == "Sort"
            else []
        )
        return set(sort_keys).union(*map(get_sort_keys, node["children"]))

    columns = set()
    with _capture_event_log(spark) as events:
        yield columns
    columns.update(
        *(
            get_sort_keys(event["sparkPlanInfo"])
            for event in events
            if "sparkPlanInfo" in event
        )
    )


@contextmanager
def task_memory(spark):
    """Yield a list that is populated on exit with each task's peak execution memory in bytes."""
    peak_bytes = []
    with _capture_event_log(spark) as events:
        yield peak_bytes
    peak_bytes += (
        event["Task Metrics"]["Peak Execution Memory"]
        for event in events
        if "Task Metrics" in event
    )


@contextmanager
def writing_tasks(spark):
    """Yield a list that is populated on exit with (records written, peak execution memory in bytes) per write task.

    Unlike `task_memory`, this includes the fallback sort of a task that reaches its limit of open output files.
    """
    tasks = []
    with _capture_event_log(spark) as events:
        yield tasks
    for metrics in (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ):
        if rows := metrics["Output Metrics"]["Records Written"]:
            tasks.append((rows, metrics["Peak On Heap Execution Memory"]))


@contextmanager
def _capture_event_log(spark):
    """Yield a list that is populated on exit with the Spark events logged during the block."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    events = []
    conf = (
        jvm.SparkConf(False)
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield events
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events += map(json.loads, Path(log_dir, "log").read_bytes().splitlines())


def largest_task_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        row.task for row in rows.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def read_file_contents(directory) -> dict[str, bytes]:
    """Recursively read every file under `directory` and return the contents keyed by path."""
    return {
        str(path): path.read_bytes()
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def unchanged_file_share(before: dict[str, bytes], directory) -> float:
    """Return the fraction of Parquet files from an earlier `read_file_contents(directory)` that are unchanged."""
    parquet_files = {
        path: content for path, content in before.items() if path.endswith(".parquet")
    }
    return len(parquet_files.items() & read_file_contents(directory).items()) / len(
        parquet_files
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stop(Exception):
    """Raised to simulate the application being killed."""


def stop(*args, **kwargs):
    """Raise `Stop`. Patch a job step with this stub to simulate a crash at that step."""
    raise Stop
