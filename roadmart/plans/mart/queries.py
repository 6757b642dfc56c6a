"""Dimensional modelling queries over the input tables in a data directory."""

import logging
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.domain import SNAPSHOT_DAY
from roadmart.layouts import KEY_COLUMNS
from roadmart.plans.folders import Folders
from roadmart.plans.ingest.extracts import NoUsableArchiveError
from roadmart.plans.inputs import read_persons, read_raw, store_scratch_mart
from roadmart.plans.mart import normalize, summaries, tables
from roadmart.plans.mart.end_to_end import run_all_stages
from roadmart.plans.mart.integrity import check_referential_integrity
from roadmart.plans.mart.refresh import refresh_mart
from roadmart.plans.mart.reload import reload_archives
from roadmart.plans.mart.star import Mart, build_mart
from roadmart.plans.trusted.feed import GatedFeed
from roadmart.plans.trusted.load import ContractViolation, load_trusted
from roadmart.plans.trusted.revisions import get_latest_reports
from roadmart.session import run_concurrently
from roadmart.sources.scratch import make_scratch_folder
from roadmart.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

_WIDE_COLUMNS = (
    "id_acidente_original",
    "id_veiculo_original",
    "id_data",
    "ano",
    "mes",
    "trimestre",
    "dia_da_semana",
    "br",
    "uf",
    "latitude",
    "longitude",
    "tipo_envolvido",
    "is_fatal",
    "total_veiculos_no_acidente",
)


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension: one row per day with its year, month, quarter and weekday.

    The range covers the study period and is extended by whole years to include every accident date, so joining to it
    drops no rows. Sunday is weekday 0.
    """
    return tables.calendar(_read_trusted_persons(spark, data_dir), "data_inversa")


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension: one row per distinct state, latitude and longitude.

    The surrogate key hashes all three values, so it is stable across loads. Rows with null coordinates are included.
    """
    return tables.locations(_read_trusted_persons(spark, data_dir))


def dim_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the role dimension, which describes how a person was involved in an accident.

    Returns one row per distinct stored role, keyed by the MD5 hash of its text.
    """
    return tables.roles(_read_trusted_persons(spark, data_dir))


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: each trusted row with its dimension keys, a fatal flag and its accident's vehicle count.

    Sum `qtd_registros_envolvidos` to count the people involved. `total_veiculos_no_acidente` repeats on all rows of an
    accident and must not be summed.
    """
    return tables.fact(_read_trusted_persons(spark, data_dir)).drop(
        *tables.SCOPE_COLUMNS
    )


def cyclic_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a synthetic date to each trusted row, for a mart in which the real dates must not be used.

    Rows are numbered from 1 by accident, vehicle and person, then distributed round-robin over 1825 days from
    2021-01-01. The result does not depend on input partitioning.
    """
    dated = tables.with_cyclic_dates(
        _read_trusted_persons(spark, data_dir).select(*KEY_COLUMNS)
    )
    return dated.select("row_no", *KEY_COLUMNS, F.col("data_inversa").alias("id_data"))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to its three dimensions to give analysts one denormalized table.

    Returns exactly one row per trusted row, including rows with missing coordinates or outlier dates.
    """
    mart = Mart.of(
        _read_trusted_persons(spark, data_dir)
    ).with_materialized_dimensions()
    return mart.joined().select(*_WIDE_COLUMNS)


def kpi_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart's KPI view: accidents and people involved per state, over all dates."""
    return summaries.compute_state_totals(read_persons(spark, data_dir))


def build_star_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, register its tables and view for SQL, and return the row count of each table.

    The four tables are plain Parquet directories. They are replaced together, and only once all four have been written.
    """
    return build_mart(
        spark,
        table_path(data_dir, "trusted_persons"),
        make_scratch_folder(spark, "mart"),
    ).table_sizes()


def mart_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and check that each fact row matches exactly one row in each dimension.

    Returns one row per dimension. `sound` is true if it has no `repeated_keys` and the fact table has no `orphan_rows`.
    """
    return check_referential_integrity(
        Mart.load(spark, store_scratch_mart(spark, data_dir))
    )


def archives_to_mart(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Run ingestion, cleaning and modelling in order, and return each state's fatality rate from the resulting mart.

    Each stage reads the stored output of the previous one. If no archive is usable or the data contract is violated, no
    mart is built and the result is empty.
    """
    archives = read_table(spark, data_dir, "extract_archives")
    try:
        persons = run_all_stages(archives, Folders.scratch(spark), day).person_rows()
    except (NoUsableArchiveError, ContractViolation) as error:
        log.error("no mart was built: %s", error)
        persons = spark.createDataFrame([], "id bigint, uf string, fatal boolean")
    return summaries.compute_state_fatality_rates(persons)


def reload_layers(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Run an initial load from the raw rows, reload the same tables from the archives, and report changes per table.

    Returns six rows: trusted, quarantine and the four mart tables. `rows_after` equals `rows_before` plus `rows_added`
    minus `rows_removed`. All counts reflect a plain Parquet read of the table directory.
    """
    folders = Folders.scratch(spark)
    # Safe to suppress: a failed load has already logged and stored its violations.
    with suppress(ContractViolation):
        load_trusted(read_raw(spark, data_dir), folders)
        build_mart(spark, folders.trusted, folders.mart)
    return reload_archives(
        read_table(spark, data_dir, "extract_archives"), folders, day
    )


def refresh_mart_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart, then incrementally upsert the feed's revised accidents.

    Returns control totals of the refreshed fact table per year and state, which match those of a full rebuild.
    """
    feed = read_table(spark, data_dir, "report_feed")
    mart_dir, revised = run_concurrently(
        spark,
        lambda: store_scratch_mart(spark, data_dir),
        lambda: get_latest_reports(GatedFeed.of(feed).published_records()),
    )
    return summaries.compute_control_totals(
        refresh_mart(revised, mart_dir).person_rows()
    )


def normalize_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated accident, person, vehicle and cause tables that can be aggregated without double counting.

    Returns the accidents table. Conflicting dates, states or highways resolve to the accident's most frequent value.
    """
    layer = normalize.normalize(
        read_persons(spark, data_dir), make_scratch_folder(spark, "normalized")
    )
    return layer.read(normalize.ACCIDENTS_TABLE)


def _read_trusted_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trusted_persons")
