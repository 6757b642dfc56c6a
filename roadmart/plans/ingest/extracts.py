"""Ingest the yearly extracts into a single raw snapshot and report on the contents of the archives."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.functions.columns import sum_if, sum_or_zero
from roadmart.layouts import RAW_COLUMNS
from roadmart.plans.folders import Folders
from roadmart.sources.archives import (
    OK,
    inspect_archives,
    select_inventory,
    select_records,
    unpack_archives,
)
from roadmart.sources.layers import Layer
from roadmart.sources.scratch import temporary_table
from roadmart.sources.snapshots import list_snapshots, write_snapshot

log = logging.getLogger(__name__)

INVENTORY_TABLE = "archive_inventory"
ALL_YEARS = "total"


class NoUsableArchiveError(FileNotFoundError):
    """Raised when no downloaded archive is usable. `inventory` holds the failure status of each archive."""

    def __init__(self, inventory: DataFrame, folder: str):
        super().__init__(f"no usable archive, so no snapshot was written; see {folder}")
        self.inventory = inventory


def ingest_archives(
    archives: DataFrame, folders: Folders, snapshot_date: date
) -> DataFrame | None:
    """Write the records of all usable archives to the `snapshot_date` snapshot, unpacking and parsing each only once.

    Returns the inventory, which records each archive's status and is written to <reports>/ingest. If a snapshot already
    exists for any date, writes nothing and returns None. Raises `NoUsableArchiveError` instead of writing an empty
    snapshot, which would block later runs from writing one.
    """
    spark = archives.sparkSession
    if list_snapshots(spark, folders.raw):
        log.info("%s already holds a snapshot; nothing was written", folders.raw)
        return None
    reports = Layer(spark, f"{folders.reports}/ingest")
    with temporary_table(unpack_archives(archives)) as unpacked:

        def publish_inventory() -> None:
            reports.replace(INVENTORY_TABLE, select_inventory(unpacked))
            reports.publish()

        usable_count, skipped_count = unpacked.agg(
            F.count_if(F.col("status") == OK), F.count_if(F.col("status") != OK)
        ).first()
        if not usable_count:
            publish_inventory()
            raise NoUsableArchiveError(
                reports.read(INVENTORY_TABLE), reports.path(INVENTORY_TABLE)
            )
        write_snapshot(
            select_records(unpacked).select(*RAW_COLUMNS),
            folders.raw,
            snapshot_date,
            publish_inventory,
        )
    if skipped_count:
        log.warning(
            "unusable archives skipped: %d; see %s",
            skipped_count,
            reports.path(INVENTORY_TABLE),
        )
    return reports.read(INVENTORY_TABLE)


def count_records_by_year(inventory: DataFrame) -> DataFrame:
    """Count `archives`, unusable (`skipped`) archives and `records` per `period`: each year plus a 'total' row."""
    yearly_counts = inventory.groupBy(
        F.col("extract_year").cast("string").alias("period")
    ).agg(
        F.count("*").alias("archives"),
        F.count_if(F.col("status") != OK).alias("skipped"),
        sum_or_zero("records").alias("records"),
    )
    total_exprs = [
        sum_or_zero(name).alias(name) for name in ("archives", "skipped", "records")
    ]
    return yearly_counts.unionByName(
        yearly_counts.agg(F.lit(ALL_YEARS).alias("period"), *total_exprs)
    )


def detect_header_drift(archives: DataFrame) -> DataFrame:
    """Count the usable archives with and without each column per year, and report its min and max header position.

    If a header has duplicate column names, the first occurrence is used, matching how records are read.
    """
    usable_archives = inspect_archives(archives, count_records=False).filter(
        F.col("status") == OK
    )
    header_counts = usable_archives.groupBy("extract_year", "header").agg(
        F.count("*").alias("archives")
    )
    actual_and_expected_names = F.array_remove(
        F.array_union("header", F.lit(list(RAW_COLUMNS))), ""
    )
    position = F.nullifzero(F.array_position("header", F.col("column_name"))).cast(
        "int"
    )
    column_stats = (
        header_counts.withColumn("column_name", F.explode(actual_and_expected_names))
        .groupBy("extract_year", "column_name")
        .agg(
            F.sum("archives").alias("archives_asked"),
            sum_if(position.isNotNull(), "archives").alias("archives_with"),
            F.min(position).alias("first_position"),
            F.max(position).alias("last_position"),
        )
    )
    # Every archive is checked for the expected columns, so the maximum equals the year's usable archive count.
    archives_per_year = F.max("archives_asked").over(Window.partitionBy("extract_year"))
    return column_stats.select(
        "extract_year",
        "column_name",
        F.col("column_name").isin(*RAW_COLUMNS).alias("expected"),
        "archives_with",
        (archives_per_year - F.col("archives_with")).alias("archives_without"),
        "first_position",
        "last_position",
    )
