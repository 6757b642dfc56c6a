"""KPI cube over all geographic and time levels, precomputed because distinct accident counts are not additive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.functions import dates
from roadmart.functions.ratios import lethality_pct
from roadmart.operators.counting import (
    preaggregate_accidents,
    count_preaggregated_accidents,
)
from roadmart.operators.joins import lookup_join

# Labels for the grand total period or area, and for states with no region mapping.
ALL = "all"
NO_REGION = "sem_regiao"


def kpi_cube(persons_df: DataFrame, state_regions_df: DataFrame) -> DataFrame:
    """Compute exact KPIs for each `period` (all, year, quarter) and `area` (country, region, state)."""
    preaggregated_df = preaggregate_accidents(
        persons_df.withColumn("quarter", F.quarter("data_inversa")),
        ["ano", "quarter", "uf"],
    )
    periods = F.array(
        F.lit(ALL),
        dates.format_year("ano"),
        F.format_string("%04d-Q%d", "ano", "quarter"),
    )
    areas = F.map_from_arrays(
        F.lit(["country", "region", "state"]),
        F.array(F.lit(ALL), F.coalesce("regiao", F.lit(NO_REGION)), "uf"),
    )
    exploded_df = (
        lookup_join(preaggregated_df, state_regions_df, ["uf"], "left")
        .withColumn("period", F.explode(periods))
        .select("*", F.explode(areas).alias("area_level", "area"))
    )
    return count_preaggregated_accidents(
        exploded_df, ["period", "area_level", "area"]
    ).withColumn("lethality_pct", lethality_pct())
