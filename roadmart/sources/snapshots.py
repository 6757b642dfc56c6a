"""The raw layer: immutable, dated CSV snapshots named `snapshot_<date>`."""

from collections.abc import Callable
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.session import run_concurrently
from roadmart.sources import files
from roadmart.sources.csv_files import read_csv_by_header, write_csv

SNAPSHOT_PREFIX = "snapshot_"


class NoSnapshotError(FileNotFoundError):
    """Raised when a job requires a raw snapshot and none exists."""


def list_snapshots(spark: SparkSession, raw_dir: str) -> list[str]:
    """Return the paths of the completed snapshots in `raw_dir`."""
    names = files.list_names(spark, raw_dir)
    return [
        f"{raw_dir.rstrip('/')}/{name}"
        for name in names
        if name.startswith(SNAPSHOT_PREFIX)
    ]


def parse_snapshot_date(snapshot_path: str) -> date:
    """Parse the date from a snapshot's name."""
    return date.fromisoformat(
        snapshot_path.rpartition(SNAPSHOT_PREFIX)[2].removesuffix(".csv")
    )


def find_latest_snapshot(spark: SparkSession, raw_dir: str) -> str:
    """Return the path of the snapshot with the most recently modified file, breaking ties by name descending."""
    snapshots = list_snapshots(spark, raw_dir)
    if not snapshots:
        raise NoSnapshotError(f"no {SNAPSHOT_PREFIX}* in {raw_dir}")

    def get_last_modified(snapshot_path: str) -> int:
        return (
            files.list_file_metadata(spark, snapshot_path)
            .agg(F.max(F.unix_millis("modificationTime")))
            .first()[0]
            or 0
        )

    return (
        snapshots[0]
        if len(snapshots) == 1
        else max(snapshots, key=lambda path: (get_last_modified(path), path))
    )


def find_latest_snapshot_in_listing(listing_df: DataFrame) -> str:
    """Return the latest snapshot in a file listing by `modified_at`, then `folder`, without reading file contents."""
    candidates_df = listing_df.filter(
        F.col("folder").startswith(SNAPSHOT_PREFIX)
    ).select("modified_at", "folder")
    latest_row = candidates_df.orderBy(F.desc("modified_at"), F.desc("folder")).first()
    if latest_row is None:
        raise NoSnapshotError(f"no file lies in a folder called {SNAPSHOT_PREFIX}*")
    return latest_row.folder


def write_snapshot(
    raw_df: DataFrame,
    raw_dir: str,
    snapshot_date: date,
    *concurrent_actions: Callable[[], object],
) -> bool:
    """Write the snapshot for `snapshot_date` unless one exists for any date. Return whether it was written.

    The directory is renamed to its final path only after the write and all `concurrent_actions` succeed, so an
    interrupted write never exposes a partial snapshot.
    """
    spark = raw_df.sparkSession
    if list_snapshots(spark, raw_dir):
        return False
    name = f"{SNAPSHOT_PREFIX}{snapshot_date.isoformat()}"
    temp_dir = f"{raw_dir}/temp_{name}_{uuid4().hex[:12]}"
    run_concurrently(spark, lambda: write_csv(raw_df, temp_dir), *concurrent_actions)
    files.rename_new(spark, temp_dir, f"{raw_dir}/{name}")
    return True


def read_snapshot(
    spark: SparkSession, snapshot_path: str, spread: bool = True
) -> DataFrame:
    """Read a snapshot as string columns. The rows and schema do not depend on how the data is split across files.

    An unsplit file is read by a single task. If that leaves cores idle, `spread` rebalances the records to increase
    downstream parallelism. Disable it to avoid the shuffle when the records are only passed through.
    """
    records_df = read_csv_by_header(spark, snapshot_path)
    if not spread:
        return records_df
    num_cores = spark.sparkContext.defaultParallelism
    has_idle_cores = (
        len(records_df.inputFiles()) < num_cores
        and records_df.rdd.getNumPartitions() < num_cores
    )
    return records_df.hint("rebalance") if has_idle_cores else records_df
