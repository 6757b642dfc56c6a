"""Geospatial queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadmart.plans.geography import highways, maps
from roadmart.plans.inputs import read_persons
from roadmart.sources.tables import read_table


def critical_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most dangerous 10 km highway segments in each state.

    Segments are ranked by fatal accidents, then total accidents. Reads the raw layer because no other layer has `km`.
    """
    return highways.rank_critical_segments(read_table(spark, data_dir, "raw_persons"))


def locate_by_kilometre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid coordinates so that the affected accidents can be mapped.

    Values come from the nearest row with valid coordinates in the same state and on the same highway, if there is one
    within 5 km. `gap_metres` is the distance to that row.
    """
    return highways.impute_coordinates_by_kilometre(
        read_table(spark, data_dir, "raw_persons")
    )


def fatal_heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a smoothed fatality heatmap grid at three zoom levels, small enough to render on a map.

    Smoothing spreads values to neighbouring cells and preserves the total, so `heat` sums to the fatal row count at
    each level.
    """
    return maps.build_heatmap_grid(read_persons(spark, data_dir))


def dense_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corridors of adjacent grid cells with above-average accident counts, and count the accidents in each.

    Returns one row per corridor, identified by its first cell in a 1/8-degree grid.
    """
    return maps.find_dense_corridors(read_persons(spark, data_dir))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arbitrarily shaped accident hotspots using exact density-based clustering.

    Returns one row per geolocated accident, labelled 'core' if at least five accidents are within 500 m, 'border' if
    it neighbours a core point, and otherwise 'noise' with a null `cluster_id`.
    """
    return maps.find_hotspots(read_persons(spark, data_dir))


def enforcement_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five patrol sites per state by running k-means on accident locations.

    Returns one row per site with its assigned accident count. States with fewer than five distinct locations get one
    site per location.
    """
    return maps.compute_patrol_sites(read_persons(spark, data_dir))
