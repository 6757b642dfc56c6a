"""Readers for the input tables in a data directory, each a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from roadmart import layouts

# `raw_persons` has no declared schema: it is subject to schema drift, and the audit reports its actual schema.
SCHEMAS = {
    "trusted_persons": layouts.TRUSTED_SCHEMA,
    "report_feed": layouts.FEED_SCHEMA,
    "extract_archives": layouts.ARCHIVE_SCHEMA,
    "snapshot_files": layouts.SNAPSHOT_FILE_SCHEMA,
    "state_regions": layouts.REGION_SCHEMA,
    "holiday_periods": layouts.HOLIDAY_SCHEMA,
    "dashboard_selections": layouts.SELECTION_SCHEMA,
}

MICRO_BATCH_BYTES = 64 * 2**30


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Read an input table as a file stream, processing any backlog in micro-batches of about `batch_bytes`."""
    # The file stream source rejects a single-file path but accepts a glob, which matches either a file or a directory.
    pattern = f"{data_dir}/{{{table}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )
