"""Reload existing layers from new archives and report the row changes per table."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.functions.columns import sum_or_zero
from roadmart.operators.unions import labelled_union, union_all
from roadmart.plans.folders import Folders
from roadmart.plans.ingest.extracts import NoUsableArchiveError
from roadmart.plans.mart.end_to_end import run_all_stages
from roadmart.plans.mart.star import DIMENSION_KEYS, FACT_TABLE
from roadmart.plans.trusted.load import ContractViolation
from roadmart.plans.trusted.storage import QUARANTINE_TABLE, TRUSTED_TABLE
from roadmart.session import run_concurrently
from roadmart.sources import files
from roadmart.sources.layers import read_as_of_scan
from roadmart.sources.scratch import materialize

log = logging.getLogger(__name__)


def reload_archives(
    archives: DataFrame, folders: Folders, snapshot_date: date
) -> DataFrame:
    """Run all stages against existing layers. The raw directory must be new, since snapshots are immutable.

    Returns `rows_before` and `rows_after` per `table_name`, as seen by a plain Parquet read, along with `rows_added`
    and `rows_removed` from a multiset diff. A load that violates its data contract or has no usable archive is logged,
    and the report shows the tables as unchanged.
    """
    spark = archives.sparkSession
    paths = {
        "trusted": f"{folders.trusted}/{TRUSTED_TABLE}",
        "quarantine": f"{folders.quarantine}/{QUARANTINE_TABLE}",
        **{table: f"{folders.mart}/{table}" for table in (*DIMENSION_KEYS, FACT_TABLE)},
    }
    scans_before = run_concurrently(
        spark, *(partial(_read_table_or_empty, spark, path) for path in paths.values())
    )
    try:
        run_all_stages(archives, folders, snapshot_date)
    except (NoUsableArchiveError, ContractViolation) as error:
        log.error("the trusted and mart tables stay as they were: %s", error)
    tables = zip(paths.items(), scans_before, strict=True)
    changes = {
        name: _count_row_changes(
            read_as_of_scan(scan, path), _read_table_or_empty(spark, path)
        )
        for (name, path), scan in tables
    }
    # Materialize the report because the superseded files it reads may be deleted after the reload.
    return materialize(labelled_union(changes, "table_name"))


def _read_table_or_empty(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.parquet(path)
        if files.exists(spark, path)
        else spark.range(0).toDF("absent")
    )


def _count_row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    unioned = union_all(
        before.withColumn("is_later", F.lit(False)),
        after.withColumn("is_later", F.lit(True)),
    )
    row_counts = unioned.groupBy(unioned.drop("is_later").columns).agg(
        F.count_if(~F.col("is_later")).alias("before"),
        F.count_if("is_later").alias("after"),
    )
    unchanged_count = F.least("before", "after")
    return row_counts.agg(
        sum_or_zero("before").alias("rows_before"),
        sum_or_zero("after").alias("rows_after"),
        sum_or_zero(F.col("after") - unchanged_count).alias("rows_added"),
        sum_or_zero(F.col("before") - unchanged_count).alias("rows_removed"),
    )
