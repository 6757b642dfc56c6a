"""Shared filter predicates for accident rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadmart.domain import (
    BRAZIL_BBOX,
    FATAL_OUTCOMES,
    UNKNOWN_CATEGORY,
    UNKNOWN_ID,
    WITNESS,
    BoundingBox,
)
from roadmart.functions import dates
from roadmart.functions.columns import ColumnOrName, as_column


def is_fatal(
    outcome: ColumnOrName = "estado_fisico", labels: Sequence[str] = FATAL_OUTCOMES
) -> Column:
    """Return true if the outcome matches a fatal label, ignoring case. Never null; the `mortos` counter is not used."""
    # Check the length first to skip costly Unicode case mapping on longer strings.
    could_match = F.length(outcome) <= max(len(label) for label in labels)
    return F.when(could_match, F.lower(outcome).isin(*labels)).otherwise(False)


def in_bounding_box(bbox: BoundingBox = BRAZIL_BBOX) -> Column:
    """Return true if `latitude` and `longitude` are within the bounding box; never true for null or NaN."""
    return F.col("latitude").between(bbox.south, bbox.north) & F.col(
        "longitude"
    ).between(bbox.west, bbox.east)


def has_coordinates(drop_zero: bool = True) -> Column:
    """Return true if both coordinates are present. Zero usually means "not recorded" and is excluded by default."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    if drop_zero:
        return (latitude != 0) & (longitude != 0)
    return latitude.isNotNull() & longitude.isNotNull()


def has_highway() -> Column:
    """Return true if `br` identifies a highway."""
    return ~F.col("br").isin("", UNKNOWN_ID)


def has_role(excluded: Sequence[str] = (UNKNOWN_CATEGORY, WITNESS)) -> Column:
    """Return true if `tipo_envolvido` is not an excluded role. By default, only known participants match."""
    return ~F.col("tipo_envolvido").isin(*excluded)


def is_known_id(id_col: ColumnOrName = "pesid") -> Column:
    """Return true if a cleaned person or vehicle id is not the `UNKNOWN_ID` placeholder."""
    return as_column(id_col) != UNKNOWN_ID


def in_year_range(
    first_year: int, last_year: int, date_col: ColumnOrName = "data_inversa"
) -> Column:
    """Return true for dates in the inclusive year range. Unlike `year()`, a date range is pushed down to Parquet."""
    return as_column(date_col).between(
        dates.year_start(F.lit(first_year)), dates.year_end(F.lit(last_year))
    )
