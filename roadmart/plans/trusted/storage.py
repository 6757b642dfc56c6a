"""Read and write the trusted and quarantine tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.layouts import TRUSTED_COLUMNS, TRUSTED_SCHEMA
from roadmart.plans.trusted.cleaning import TRUSTED_CONTRACT
from roadmart.sources import files
from roadmart.sources.layers import Layer, publish_tables

TRUSTED_TABLE = "trusted_persons"
QUARANTINE_TABLE = "quarantine"

# Tracks which report was applied to each revised accident in the trusted table.
APPLIED_TABLE = "applied_reports"
APPLIED_SCHEMA = "id bigint, sent_at timestamp_ntz, batch_id bigint"

# Feed records are stored separately from the tables that a full load overwrites.
FEED_TRUSTED_TABLE = f"feed_{TRUSTED_TABLE}"
FEED_QUARANTINE_TABLE = f"feed_{QUARANTINE_TABLE}"

# Large tables are partitioned by accident year, because queries filter on it and revisions cluster by it.
YEAR_COLUMN = "ano"
DATE_COLUMN = "data_inversa"


def with_year(trusted_df: DataFrame) -> DataFrame:
    """Add the year partition column."""
    return trusted_df.withColumn(YEAR_COLUMN, F.year(DATE_COLUMN))


def write_trusted(trusted_df: DataFrame, trusted_dir: str) -> Layer:
    """Overwrite the trusted table."""
    layer = Layer(trusted_df.sparkSession, trusted_dir)
    layer.replace_by_year(
        TRUSTED_TABLE, with_year(trusted_df), YEAR_COLUMN, DATE_COLUMN, ["id"]
    )
    publish_full_load(layer)
    return layer


def publish_full_load(layer: Layer) -> None:
    """Publish a staged trusted table and truncate the applied reports table, since a full load has no revisions yet."""
    if APPLIED_TABLE in layer:
        layer.replace(APPLIED_TABLE, layer.read(APPLIED_TABLE, APPLIED_SCHEMA).limit(0))
    layer.publish()


def write_quarantine(rejected_df: DataFrame, quarantine_dir: str) -> DataFrame:
    """Overwrite the quarantine table, even if `rejected_df` is empty, and return the stored table."""
    return publish_tables(
        rejected_df.sparkSession, quarantine_dir, {QUARANTINE_TABLE: rejected_df}
    ).read(QUARANTINE_TABLE)


def read_trusted(spark: SparkSession, trusted_dir: str) -> DataFrame:
    """Read the trusted columns from a published layer or a Parquet folder, such as the layer's table folder.

    Raises `MissingTableError` if neither exists.
    """
    entry_names = set(files.list_names(spark, trusted_dir))
    if entry_names and entry_names.isdisjoint({TRUSTED_TABLE, FEED_TRUSTED_TABLE}):
        stored_df = spark.read.parquet(trusted_dir).withColumn(
            "data_inversa", F.to_date("data_inversa")
        )
    else:
        stored_df = Layer(spark, trusted_dir).read(TRUSTED_TABLE, TRUSTED_SCHEMA)
    return TRUSTED_CONTRACT.conform(stored_df).select(*TRUSTED_COLUMNS)
