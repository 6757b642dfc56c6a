"""A one-dimensional nearest-neighbour join, for example on the kilometre markers of a highway."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.operators.joins import salted_join

# Bucket width as a multiple of `max_gap`. Wider buckets replicate fewer donors to adjacent buckets.
_GAPS_PER_BUCKET = 8


def nearest_join(
    df: DataFrame,
    donors: DataFrame,
    keys: Sequence[str],
    position_col: str,
    max_gap: int,
) -> DataFrame:
    """Add a `donor` struct to each row, holding the donor with the same `keys` and the nearest integer `position_col`.

    It is null if no donor is within `max_gap`. Ties are broken by the smaller position, then by the donors' remaining
    columns in ascending order. Both sides are deduplicated and bucketed by position, so each window partition has a
    bounded number of rows regardless of key skew.
    """
    position = F.col(position_col)
    bucket_width = _GAPS_PER_BUCKET * max(max_gap, 1)
    buckets = F.sequence(
        F.floor((position - max_gap) / bucket_width),
        F.floor((position + max_gap) / bucket_width),
    )
    payload_cols = [
        name for name in donors.columns if name not in (*keys, position_col)
    ]
    candidates = (
        donors.groupBy(*keys, position_col)
        .agg(F.min(F.struct(position_col, *payload_cols)).alias("donor"))
        .withColumn("_section", F.explode(buckets))
    )
    probes = (
        df.select(*keys, position_col)
        .distinct()
        .withColumn("_section", F.floor(position / bucket_width))
    )
    positions = candidates.unionByName(probes, allowMissingColumns=True)
    return salted_join(
        df,
        _find_nearest_donors(positions, keys, position_col, max_gap),
        [*keys, position_col],
        "left",
    )


def _find_nearest_donors(
    positions: DataFrame, keys: Sequence[str], position_col: str, max_gap: int
) -> DataFrame:
    """Forward- and backward-fill donors per bucket, and pick the nearer within `max_gap` for rows with no `donor`."""
    position = F.col(position_col)
    is_probe = F.col("donor").isNull()
    window = Window.partitionBy(*keys, "_section").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_donor = F.last("donor", ignorenulls=True)
    filled = positions.withColumns(
        {
            "below": last_donor.over(window.orderBy(position.asc(), is_probe)),
            "above": last_donor.over(window.orderBy(position.desc(), is_probe)),
        }
    )
    below, above = F.col("below"), F.col("above")
    gap_below = position - below[position_col]
    gap_above = above[position_col] - position
    nearest = F.when(gap_below <= F.least(gap_above, F.lit(max_gap)), below).when(
        gap_above <= max_gap, above
    )
    return filled.filter(is_probe).select(*keys, position_col, nearest.alias("donor"))
