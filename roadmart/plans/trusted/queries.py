"""Cleaning, quarantine and data contract queries over the input tables in a data folder."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.plans.folders import Folders
from roadmart.plans.inputs import read_raw
from roadmart.plans.trusted import cleaning, feed, history, revisions, storage
from roadmart.plans.trusted.load import ContractViolation, load_trusted
from roadmart.session import run_concurrently
from roadmart.sources.csv_contents import decode_csv
from roadmart.sources.scratch import make_scratch_folder
from roadmart.sources.snapshots import NoSnapshotError, find_latest_snapshot_in_listing
from roadmart.sources.tables import read_table

log = logging.getLogger(__name__)

_RUN_REPORT_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "rows_read": pa.int64(),
        "accepted": pa.int64(),
        "quarantined": pa.int64(),
        "published": pa.bool_(),
        "csv_mb": pa.float64(),
        "parquet_mb": pa.float64(),
        "reduction_pct": pa.float64(),
    }
)


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and normalise every raw row to the trusted schema.

    No rows are dropped and malformed values never fail the job. An unparseable id, date or coordinate becomes null,
    an unparseable count 0, a missing identifier '0' and a missing category 'nao_informado'.
    """
    return cleaning.clean(read_raw(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that a load would read, accept and quarantine.

    This is a dry run: it reads only the id and date columns and writes nothing.
    """
    required_cols_df = cleaning.clean(
        read_raw(spark, data_dir), columns=cleaning.REQUIRED_COLUMNS
    )
    return required_cols_df.agg(*cleaning.build_row_count_aggregates())


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine cleaned rows without a parseable id or date, and return the stored quarantine table.

    The rejection reason is in `motivo_quarentena`. Other data quality issues are left to the data contract.
    """
    rejected_df = cleaning.rejects(clean_records(spark, data_dir))
    return storage.write_quarantine(rejected_df, Folders.scratch(spark).quarantine)


def build_trusted_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rows into the trusted layer and return the published table.

    Unparseable rows are quarantined. If any other row violates the data contract, the failures are logged and stored,
    nothing is published, and the result is empty.
    """
    raw_df = read_raw(spark, data_dir)
    folders = Folders.scratch(spark)
    try:
        load_trusted(raw_df, folders)
    except ContractViolation:
        # load_trusted has already logged and stored the failures.
        return cleaning.clean(raw_df).limit(0)
    return storage.read_trusted(spark, folders.trusted)


def transform_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the most recently modified snapshot into the trusted layer and return a run report.

    The report is one row with row counts, outcome and storage savings. `parquet_mb` and `reduction_pct` are null unless
    the load was `published`. If there is no snapshot, an error is logged, nothing is written and the result is empty.
    """
    listing_df = read_table(spark, data_dir, "snapshot_files")
    try:
        folder = find_latest_snapshot_in_listing(listing_df)
    except NoSnapshotError as error:
        log.error("nothing to load: %s", error)
        return spark.createDataFrame(_RUN_REPORT_SCHEMA.empty_table())
    snapshot_files_df = listing_df.filter(F.col("folder") == folder)
    (csv_bytes,) = snapshot_files_df.agg(F.sum(F.octet_length("content"))).first()
    try:
        report = load_trusted(
            decode_csv(snapshot_files_df, ["file_id"]),
            Folders.scratch(spark),
            folder,
            csv_bytes,
        )
    except ContractViolation as violation:
        report = violation.report
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [{"folder": folder, **report.as_dict()}], _RUN_REPORT_SCHEMA
        )
    )


def contract_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed against the data contract and return the result of each check.

    Returns one row per check, passed or failed, over the feed's deduplicated, parseable records. `first_record_id` is
    the lowest failing record id, as a starting point for debugging.
    """
    return feed.check_feed(read_table(spark, data_dir, "report_feed"))


def gate_feed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed's valid batches, so that one bad upload does not block the others.

    Returns one row per batch, where `rows_read` is `accepted` plus `quarantined`. A batch is `published` in full if its
    accepted records have no `violations`.
    """
    return feed.publish_valid_batches(
        read_table(spark, data_dir, "report_feed"), Folders.scratch(spark)
    )


def upsert_revised_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected reports into a stored copy of the trusted table, and return that table.

    An accident's latest published report replaces all of its rows, so people omitted from a correction are deleted.
    `batch_id` identifies that report and is null for unrevised rows.
    """
    folders = Folders.scratch(spark)
    gated_feed, _ = run_concurrently(
        spark,
        lambda: feed.GatedFeed.of(read_table(spark, data_dir, "report_feed")),
        lambda: storage.write_trusted(
            read_table(spark, data_dir, "trusted_persons"), folders.trusted
        ),
    )
    revisions.upsert_trusted(gated_feed, folders)
    return revisions.read_revised_trusted(spark, folders.trusted)


def accident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the SCD Type 2 history of each accident, so that metrics from before a revision can be reproduced.

    Returns one row per version, valid from `valid_from` (inclusive, null for rows from the trusted table) to `valid_to`
    (exclusive, null for the current version). A report with no changes does not create a new version.
    """
    gated_feed = feed.GatedFeed.of(read_table(spark, data_dir, "report_feed"))
    trusted_df = read_table(spark, data_dir, "trusted_persons")
    return history.store_history(
        trusted_df, gated_feed, make_scratch_folder(spark, "history")
    )
