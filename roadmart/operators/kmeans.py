"""Per-group k-means clustering of geographic points, where group sizes may be heavily skewed.

MLlib fits one model per call. Here each Lloyd iteration is a single aggregation over all groups, and converged groups
are excluded from later iterations. With good initial centres, convergence usually takes one or two scans.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.operators.joins import lookup_join
from roadmart.operators.kmeans_start import compute_initial_centres
from roadmart.operators.ordering import number_rows
from roadmart.operators.unions import union_all
from roadmart.sources.scratch import materialize, temporary_tables

MAX_ITERATIONS = 200


def kmeans_by_group(
    points: DataFrame, group_col: str, k: int, tolerance: float
) -> DataFrame:
    """Fit `k` centres to the `latitude` and `longitude` of each non-null group, or one per distinct position if fewer.

    Returns one row per centre with its group, `centre_no` (from 1 by latitude, then longitude), coordinates, number of
    assigned `points`, their total `squared_distance`, and `group_points`. Each centre is within `tolerance` of the mean
    of its points. The fit is never worse than splitting the group into `k` latitude bands of equal point count.
    """
    numbered = number_rows(
        points.select(group_col, "latitude", "longitude"),
        ["latitude", "longitude"],
        [group_col],
    )
    with temporary_tables() as materialize_temp:
        active_centres = materialize_temp(
            compute_initial_centres(numbered, group_col, k)
        )
        converged_fits = []
        for _ in range(MAX_ITERATIONS):
            clusters = _assign_clusters(
                lookup_join(numbered, active_centres, [group_col]), group_col, k
            )
            fits = materialize_temp(_update_centres(clusters, group_col, k, tolerance))
            converged_fits.append(fits.filter("settled"))
            active_centres = fits.filter(~F.col("settled")).select(group_col, "centres")
            if active_centres.isEmpty():
                return _explode_centres(
                    materialize(union_all(*converged_fits)), group_col
                )
    raise RuntimeError(
        f"centres still move by more than {tolerance} after {MAX_ITERATIONS} iterations"
    )


def _assign_clusters(points: DataFrame, group_col: str, k: int) -> DataFrame:
    """Assign each point to the nearest of its `centres`, taking the first on ties, and aggregate per `centre`.

    A cluster with several distinct positions also returns its `farthest` one as a candidate for an additional centre.
    """
    centres = {f"distance_{index}": F.get("centres", index) for index in range(k)}
    distances = {name: _squared_distance(centre) for name, centre in centres.items()}
    centre_if_nearest = [
        F.when(F.col(name) == F.col("distance"), centre)
        for name, centre in centres.items()
    ]
    clusters = (
        points.withColumns(distances)
        .withColumn("distance", F.array_min(F.array(*distances)))
        .withColumn("centre", F.coalesce(*centre_if_nearest))
        .groupBy(group_col, "centre")
    )
    has_multiple_positions = (F.min("latitude") < F.max("latitude")) | (
        F.min("longitude") < F.max("longitude")
    )
    farthest = _make_position_struct(
        F.max_by("latitude", "distance"), F.max_by("longitude", "distance")
    )
    return clusters.agg(
        F.count("*").alias("points"),
        F.sum("distance").alias("squared_distance"),
        _make_position_struct(F.avg("latitude"), F.avg("longitude")).alias("mean"),
        F.when(has_multiple_positions & (F.max("distance") > 0), farthest).alias(
            "farthest"
        ),
    )


def _update_centres(
    clusters: DataFrame, group_col: str, k: int, tolerance: float
) -> DataFrame:
    """Return each group's `clusters` (at most `k`), convergence flag (`settled`) and next `centres`."""
    centre_shift = F.hypot(
        *(
            F.col(f"mean.{axis}") - F.col(f"centre.{axis}")
            for axis in ("latitude", "longitude")
        )
    )
    has_all_centres = (F.count("*") == k) | (F.count("farthest") == 0)
    candidates = F.concat(
        F.collect_list("mean"), F.sort_array(F.collect_list("farthest"))
    )
    return clusters.groupBy(group_col).agg(
        F.sort_array(
            F.collect_list(F.struct("centre", "points", "squared_distance"))
        ).alias("clusters"),
        F.sum("points").alias("group_points"),
        ((F.max(centre_shift) <= tolerance) & has_all_centres).alias("settled"),
        F.sort_array(F.slice(candidates, 1, k)).alias("centres"),
    )


def _explode_centres(fits: DataFrame, group_col: str) -> DataFrame:
    clusters = fits.select(
        group_col, "group_points", F.posexplode("clusters").alias("place", "cluster")
    )
    return clusters.select(
        group_col,
        (F.col("place") + 1).alias("centre_no"),
        "cluster.centre.*",
        "cluster.points",
        "group_points",
        "cluster.squared_distance",
    )


def _squared_distance(centre: Column) -> Column:
    delta_lat = F.col("latitude") - centre["latitude"]
    delta_lon = F.col("longitude") - centre["longitude"]
    return delta_lat * delta_lat + delta_lon * delta_lon


def _make_position_struct(latitude: Column, longitude: Column) -> Column:
    return F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
