"""Ingestion queries over the input tables in a data directory."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.domain import SNAPSHOT_DAY
from roadmart.operators.unions import union_all
from roadmart.plans.folders import Folders
from roadmart.plans.ingest import extracts
from roadmart.plans.inputs import read_raw
from roadmart.sources import snapshots
from roadmart.sources.archives import extract_archive_records, inspect_archives
from roadmart.sources.csv_contents import decode_csv
from roadmart.sources.tables import read_table

log = logging.getLogger(__name__)


def ingest_raw_snapshot(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Ingest all downloaded archives into a single dated raw snapshot and return ingestion counts.

    The snapshot is the immutable source for all downstream loads. Returns one row per year plus a 'total' row, with
    counts of `archives` found, archives `skipped` as unusable, and `records` written. If all archives are skipped, logs
    an error and writes no snapshot.
    """
    archives = read_table(spark, data_dir, "extract_archives")
    try:
        inventory = extracts.ingest_archives(archives, Folders.scratch(spark), day)
    except extracts.NoUsableArchiveError as error:
        log.error("%s", error)
        inventory = error.inventory
    return extracts.count_records_by_year(inventory)


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each archive so that unusable ones can be downloaded again.

    Returns one row per archive. `status` is 'ok', 'no_csv' or 'unreadable'. `member` (the first CSV file) and the
    `records` count are only populated for 'ok' archives.
    """
    return inspect_archives(read_table(spark, data_dir, "extract_archives")).drop(
        "header"
    )


def stack_yearly_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records of all usable archives into a common schema, preserving the raw string values.

    Each file is parsed using its own header, so reordered, renamed, missing or added columns cannot misalign values.
    Returns one row per record, with `archive_id` and `extract_year` as the first columns.
    """
    return extract_archive_records(read_table(spark, data_dir, "extract_archives"))


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect source schema drift by reporting missing, added and reordered columns in each year's extracts.

    Returns one row per year and column name, for all `expected` raw columns and any others in that year's headers.
    """
    return extracts.detect_header_drift(read_table(spark, data_dir, "extract_archives"))


def read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all files in the most recently modified snapshot, keeping values as strings.

    Returns one row per record, with `file_id` as the first column. If no snapshot exists, logs an error and returns an
    empty DataFrame.
    """
    listing = read_table(spark, data_dir, "snapshot_files")
    try:
        latest_files = listing.filter(
            F.col("folder") == snapshots.find_latest_snapshot_in_listing(listing)
        )
    except snapshots.NoSnapshotError as error:
        log.error("nothing to read: %s", error)
        latest_files = listing.limit(0)
    return decode_csv(latest_files, ["file_id"])


def write_snapshot_once(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Write the raw rows as a snapshot, rerun with a date one week later, and read back all snapshots.

    Demonstrates the raw layer's two guarantees: reruns never overwrite data, and strings round-trip unchanged. The only
    exceptions are '', which is read back as null, and characters outside Latin-1, which become '?'.
    """
    raw = read_raw(spark, data_dir)
    raw_dir = Folders.scratch(spark).raw
    for run_date in (day, day + timedelta(weeks=1)):
        snapshots.write_snapshot(raw, raw_dir, run_date)
    # No need to repartition: each file is already sized for one task, and the records need no further processing.
    snapshot_dfs = (
        snapshots.read_snapshot(spark, path, spread=False).select(
            F.lit(snapshots.parse_snapshot_date(path)).alias("snapshot_date"), "*"
        )
        for path in snapshots.list_snapshots(spark, raw_dir)
    )
    return union_all(*snapshot_dfs)
