"""Shared helpers for loading the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadmart.plans.mart.star import Mart
from roadmart.plans.persons import person_rows
from roadmart.sources.scratch import make_scratch_folder
from roadmart.sources.tables import read_table


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed string rows of `raw_persons`."""
    return read_table(spark, data_dir, "raw_persons")


def read_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `trusted_persons` as person rows."""
    return person_rows(read_table(spark, data_dir, "trusted_persons"))


def store_scratch_mart(spark: SparkSession, data_dir: str) -> str:
    """Build the mart from `trusted_persons` in an application-scoped temporary directory and return its path."""
    mart_dir = make_scratch_folder(spark, "mart")
    Mart.of(read_table(spark, data_dir, "trusted_persons")).store(mart_dir)
    return mart_dir
