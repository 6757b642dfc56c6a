"""Build the three dimension tables and the fact table from trusted rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.domain import FIRST_YEAR, LAST_YEAR, WEEKDAY_NAMES
from roadmart.functions import dates
from roadmart.functions.keys import location_key, role_key
from roadmart.functions.labels import code_to_label
from roadmart.functions.predicates import is_fatal
from roadmart.layouts import KEY_COLUMNS
from roadmart.operators.joins import with_distinct_count
from roadmart.operators.ordering import number_rows
from roadmart.sources.scratch import materialize

# Dimension attributes denormalized into the fact table. Every dashboard query filters on them, and the location
# dimension grows with the fact table, so joining to it for the state would shuffle both tables each time.
SCOPE_COLUMNS = ("uf", "ano")

_LOCATION_COLUMNS = ("uf", "latitude", "longitude")


def calendar(
    df: DataFrame,
    date_column: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return one row per day in the given year range, extended by whole years to cover all dates in `date_column`."""
    date_range = df.agg(
        dates.year_start(F.least(F.year(F.min(date_column)), F.lit(first_year))).alias(
            "first_day"
        ),
        dates.year_end(F.greatest(F.year(F.max(date_column)), F.lit(last_year))).alias(
            "last_day"
        ),
    )
    year = F.year("id_data")
    month = F.month("id_data")
    weekday = dates.weekday("id_data")
    return date_range.select(
        dates.explode_date_range("first_day", "last_day").alias("id_data")
    ).withColumns(
        {
            "data_completa": F.to_timestamp_ntz("id_data"),
            "ano": year,
            "mes": month,
            "mes_ano": dates.format_month_year(month, year),
            "trimestre": F.quarter("id_data"),
            "dia_da_semana": weekday,
            "nome_dia_semana": code_to_label(weekday, WEEKDAY_NAMES),
        }
    )


def extract_dimension_values(trusted: DataFrame) -> DataFrame:
    """Materialize the distinct location, role and year combinations, so all three dimensions share a single scan."""
    year_start = dates.year_start(F.year("data_inversa")).alias("data_inversa")
    return materialize(
        trusted.select(*_LOCATION_COLUMNS, "tipo_envolvido", year_start).distinct()
    )


def locations(trusted: DataFrame) -> DataFrame:
    """Return each distinct state, latitude and longitude with its surrogate key, including null coordinates."""
    return (
        trusted.select(*_LOCATION_COLUMNS)
        .distinct()
        .select(location_key().alias("id_localidade"), *_LOCATION_COLUMNS)
    )


def roles(trusted: DataFrame) -> DataFrame:
    """Return each distinct role of a person in an accident with its surrogate key."""
    return (
        trusted.select("tipo_envolvido")
        .distinct()
        .select(role_key().alias("id_envolvido"), "tipo_envolvido")
    )


def fact(trusted: DataFrame) -> DataFrame:
    """Return one fact row per trusted row with its dimension keys and measures, followed by the scope columns.

    `qtd_registros_envolvidos` is additive. `total_veiculos_no_acidente` is non-additive because it repeats on all rows
    of an accident; it counts the placeholder '0' as one vehicle.
    """
    fatal_flag = is_fatal().cast("int").alias("is_fatal")
    # Add the long hash keys after the join to keep them out of the shuffle.
    projected = trusted.select(
        "id",
        "id_veiculo",
        "br",
        "data_inversa",
        "tipo_envolvido",
        *_LOCATION_COLUMNS,
        fatal_flag
    )
    return with_distinct_count(
        projected, "id", "id_veiculo", "total_veiculos_no_acidente"
    ).select(
        F.col("id").alias("id_acidente_original"),
        F.col("id_veiculo").alias("id_veiculo_original"),
        "br",
        F.col("br").alias("rodovia_original"),
        "latitude",
        "longitude",
        F.col("data_inversa").alias("id_data"),
        location_key().alias("id_localidade"),
        role_key().alias("id_envolvido"),
        F.lit(1).alias("qtd_registros_envolvidos"),
        "is_fatal",
        "total_veiculos_no_acidente",
        "uf",
        F.year("data_inversa").alias("ano"),
    )


def with_cyclic_dates(
    trusted: DataFrame, start: date = date(FIRST_YEAR, 1, 1), period_days: int = 1825
) -> DataFrame:
    """Number the rows in key order as `row_no`, and replace each date with `start` plus `row_no % period_days` days.

    This spreads rows evenly over the calendar when real dates must not be used. Time series built on it are meaningless.
    """
    offset = (F.col("row_no") % period_days).cast("int")
    return number_rows(trusted, KEY_COLUMNS).withColumn(
        "data_inversa", F.date_add(F.lit(start), offset)
    )
