"""End-to-end pipeline: ingest archives into a raw snapshot, load the trusted layer and build the mart."""

from datetime import date

from pyspark.sql import DataFrame

from roadmart.plans.folders import Folders
from roadmart.plans.ingest.extracts import ingest_archives
from roadmart.plans.mart.star import Mart, build_mart
from roadmart.plans.trusted.load import load_latest_snapshot


def run_all_stages(archives: DataFrame, folders: Folders, snapshot_date: date) -> Mart:
    """Run the ingestion, cleaning and modelling stages, each reading the previous stage's persisted output.

    Tables from earlier loads are overwritten. An interrupted run can be retried and reuses any completed snapshot.
    Raises `ContractViolation` if the data contract fails, in which case only the quarantine is overwritten. Raises
    `NoUsableArchiveError`, leaving the tables unchanged, if there is nothing to load.
    """
    spark = archives.sparkSession
    ingest_archives(archives, folders, snapshot_date)
    load_latest_snapshot(spark, folders)
    return build_mart(spark, folders.trusted, folders.mart)
