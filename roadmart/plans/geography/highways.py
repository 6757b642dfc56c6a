"""Accident analysis by highway kilometre. Kilometres reset in each state, so the key is (state, highway)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.domain import BRAZIL_BBOX, BoundingBox
from roadmart.functions import parsing
from roadmart.functions.predicates import has_coordinates, has_highway, in_bounding_box
from roadmart.operators.counting import count_accidents
from roadmart.operators.nearest import nearest_join
from roadmart.plans.raw_accidents import Cleaner, extract_accident_facts
from roadmart.sources.scratch import materialize

# No highway is this long, so values at or above this limit are data entry errors.
KM_LIMIT = 10_000

_HIGHWAY_KEY = ("uf", "br")


def rank_critical_segments(
    raw: DataFrame, length_km: int = 10, top_n: int = 10
) -> DataFrame:
    """Return each state's `top_n` segments of `length_km`, ranked by fatal accidents, then total accidents."""
    whole_km = F.floor("km").cast("int")
    segment_accidents = (
        _extract_highway_accidents(raw, data_inversa=parsing.parse_date)
        .filter(F.col("data_inversa").isNotNull())
        .withColumn("km_from", whole_km - whole_km % length_km)
    )
    # Spark also applies the rank limit before the shuffle, so each state's window partition stays small.
    rank_window = Window.partitionBy("uf").orderBy(
        F.desc("fatal_accidents"), F.desc("accidents"), "br", "km_from"
    )
    return (
        count_accidents(segment_accidents, [*_HIGHWAY_KEY, "km_from"])
        .select(
            "uf",
            F.row_number().over(rank_window).alias("place"),
            "br",
            "km_from",
            "accidents",
            "fatal_accidents",
        )
        .filter(F.col("place") <= top_n)
    )


def impute_coordinates_by_kilometre(
    raw: DataFrame, max_gap_metres: int = 5_000, bbox: BoundingBox = BRAZIL_BBOX
) -> DataFrame:
    """Impute missing or invalid coordinates from the nearest accident with valid coordinates on the same highway.

    The coordinates and `gap_metres` are null if there is no match within `max_gap_metres`.
    """
    # Cast to decimal so that half a metre rounds up; a floating-point product could fall just below the midpoint.
    metre = (F.col("km").try_cast("decimal(8, 3)") * 1000).cast("bigint")
    has_valid_coords = F.coalesce(
        has_coordinates() & in_bounding_box(bbox), F.lit(False)
    )
    facts = _extract_highway_accidents(
        raw, latitude=parsing.parse_number, longitude=parsing.parse_number
    )
    positions = materialize(
        facts.select(
            "id",
            *_HIGHWAY_KEY,
            metre.alias("metre"),
            "latitude",
            "longitude",
            has_valid_coords.alias("located"),
        )
    )
    to_impute = (
        positions.filter(~F.col("located"))
        .select("id", *_HIGHWAY_KEY, "metre")
        .distinct()
    )
    donors = positions.filter("located").select(
        *_HIGHWAY_KEY, "metre", "latitude", "longitude"
    )
    distance = F.abs(F.col("metre") - F.col("donor.metre"))
    return nearest_join(
        to_impute, donors, _HIGHWAY_KEY, "metre", max_gap_metres
    ).select(
        *to_impute.columns,
        "donor.latitude",
        "donor.longitude",
        distance.alias("gap_metres"),
    )


def _extract_highway_accidents(raw: DataFrame, **cleaners: Cleaner) -> DataFrame:
    """Extract accident facts with a non-null state, a known highway and a kilometre within the valid range."""
    location_cleaners = {
        "uf": parsing.clean_code,
        "br": parsing.clean_numeric_code,
        "km": parsing.parse_number,
    }
    is_valid_km = (F.col("km") >= 0) & (F.col("km") < KM_LIMIT)
    return extract_accident_facts(raw, **location_cleaners, **cleaners).filter(
        F.col("uf").isNotNull() & has_highway() & is_valid_km
    )
