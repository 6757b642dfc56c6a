"""Row-level cleaning and the trusted data contract. Shuffle-free, so it works for both batch and streaming."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.domain import QUARANTINE_REASON, STATE_CODES
from roadmart.functions import parsing
from roadmart.functions.columns import split_codegen
from roadmart.layouts import (
    CATEGORIES,
    COUNTERS,
    RAW_ALIASES,
    TRUSTED_COLUMNS,
    TRUSTED_TYPES,
)
from roadmart.operators.checks import DataContract, at_least_zero, in_domain, not_null
from roadmart.sources.drift import with_raw_columns

TRUSTED_CONTRACT = DataContract(
    types=TRUSTED_TYPES,
    checks=(
        *(
            not_null(name)
            for name in TRUSTED_COLUMNS
            if name not in ("latitude", "longitude")
        ),
        in_domain("uf", STATE_CODES),
        *(at_least_zero(name) for name in ("idade", *COUNTERS)),
    ),
)

# A row is quarantined if any of these columns cannot be parsed.
REQUIRED_COLUMNS = ("id", "data_inversa")

# Maps each trusted column to the function that parses its raw text.
_CLEANERS = {
    "id": parsing.parse_id,
    "id_veiculo": parsing.clean_identifier,
    "pesid": parsing.clean_identifier,
    "data_inversa": parsing.parse_date,
    "uf": parsing.clean_code,
    "br": parsing.clean_numeric_code,
    "latitude": parsing.parse_number,
    "longitude": parsing.parse_number,
    **dict.fromkeys(CATEGORIES, parsing.clean_category),
    **dict.fromkeys(("idade", *COUNTERS), parsing.parse_count),
}

# The trusted layer spells the weather column correctly; the raw layer mostly does not.
_RAW_NAMES = {alias: name for name, alias in RAW_ALIASES.items()}


def clean(
    raw: DataFrame, keep: Sequence[str] = (), columns: Sequence[str] = TRUSTED_COLUMNS
) -> DataFrame:
    """Parse raw rows into the typed, normalised trusted `columns`, preceded by the pass-through columns in `keep`.

    Absent columns are treated as missing values. An `id` that is already an integer is left unchanged.
    """
    raw = with_raw_columns(raw)
    exprs = {name: _CLEANERS[name](_RAW_NAMES.get(name, name)) for name in columns}
    if dict(raw.dtypes)["id"] == TRUSTED_TYPES["id"]:
        exprs.pop("id", None)
    # An `is_accepted` filter re-evaluates the required columns, and would do so twice if their codegen were split.
    optional_exprs = {
        name: expr for name, expr in exprs.items() if name not in REQUIRED_COLUMNS
    }
    return raw.withColumns(exprs | split_codegen(optional_exprs)).select(
        *keep, *columns
    )


def is_accepted() -> Column:
    """Return true for cleaned rows whose accident id and date were parsed successfully."""
    return reduce(operator.and_, map(F.isnotnull, REQUIRED_COLUMNS))


def rejects(cleaned: DataFrame) -> DataFrame:
    """Return the rejected rows, with the quarantine reason in `motivo_quarentena`."""
    return cleaned.filter(~is_accepted()).withColumn(
        "motivo_quarentena", F.lit(QUARANTINE_REASON)
    )


def build_row_count_aggregates() -> list[Column]:
    """Build count aggregates for cleaned rows, where `rows_read` = `accepted` + `quarantined`."""
    accepted = is_accepted()
    return [
        F.count("*").alias("rows_read"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(~accepted).alias("quarantined"),
    ]
