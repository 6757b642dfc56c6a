"""Accident analysis by coordinates. Each analysis takes person rows and excludes those outside the bounding box."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.domain import BRAZIL_BBOX, BoundingBox
from roadmart.functions.columns import sum_if, integer_divide
from roadmart.functions.predicates import in_bounding_box
from roadmart.operators import grid
from roadmart.operators.components import connect_cells
from roadmart.operators.counting import count_accidents
from roadmart.operators.density import cluster_by_density
from roadmart.operators.joins import lookup_join
from roadmart.operators.kmeans import kmeans_by_group
from roadmart.sources.scratch import materialize


def build_heatmap_grid(
    persons: DataFrame,
    zoom_levels: Sequence[int] = (1, 8, 64),
    bbox: BoundingBox = BRAZIL_BBOX,
) -> DataFrame:
    """Count fatal rows per grid cell at each zoom level (cells per degree) and compute the smoothed `heat`.

    Smoothing uses a 3x3 kernel with weights of 1/4 for the centre, 1/8 for each edge and 1/16 for each corner.
    """
    zoom = F.col("cells_per_degree")
    cell_counts = (
        persons.filter(F.col("fatal") & in_bounding_box(bbox))
        .withColumn("cells_per_degree", F.explode(F.lit(list(zoom_levels))))
        .groupBy(
            zoom,
            F.floor(F.col("latitude") * zoom).cast("int").alias("y"),
            F.floor(F.col("longitude") * zoom).cast("int").alias("x"),
        )
        .agg(F.count("*").alias("deaths"))
    )
    dy, dx = F.col("dy"), F.col("dx")
    kernel_weight = (2 - F.abs(dy)) * (2 - F.abs(dx))
    return (
        cell_counts.withColumn("dy", F.explode(F.lit([-1, 0, 1])))
        .withColumn("dx", F.explode(F.lit([-1, 0, 1])))
        .groupBy(
            zoom, (F.col("y") + dy).alias("cell_y"), (F.col("x") + dx).alias("cell_x")
        )
        .agg(
            sum_if((dy == 0) & (dx == 0), "deaths").alias("fatal_rows"),
            (F.sum(F.col("deaths") * kernel_weight) / 16).alias("heat"),
        )
    )


def find_dense_corridors(
    persons: DataFrame, cells_per_degree: int = 8, bbox: BoundingBox = BRAZIL_BBOX
) -> DataFrame:
    """Find corridors (connected components of dense grid cells) and count the accidents in each.

    A cell is dense if its accident count exceeds the mean over non-empty cells. Each corridor is identified by its
    southernmost cell, with ties broken by the westernmost.
    """
    geolocated = persons.filter(in_bounding_box(bbox)).withColumn(
        "cell", grid.get_cell_id(cells_per_degree)
    )
    cell_accidents = materialize(
        geolocated.groupBy("cell", "id").agg(F.bool_or("fatal").alias("fatal"))
    )
    dense_cells = materialize(
        _find_dense_cells(cell_accidents).withColumn("label", F.col("cell"))
    )
    edges = grid.explode_forward_neighbours(dense_cells, reach=1).join(
        dense_cells.toDF("other_cell", "other_label"), "other_cell"
    )
    corridors = materialize(
        connect_cells(
            dense_cells, edges, grid.get_extent_in_cells(bbox, cells_per_degree)
        )
    )
    corridor_sizes = corridors.groupBy("label").agg(F.count("*").alias("cells"))
    accident_counts = count_accidents(
        lookup_join(cell_accidents, corridors, ["cell"]), ["label"]
    )
    return accident_counts.join(corridor_sizes, "label").select(
        grid.get_cell_row("label").alias("cell_y"),
        grid.get_cell_column("label").alias("cell_x"),
        "cells",
        "accidents",
        "fatal_accidents",
    )


def find_hotspots(
    persons: DataFrame,
    radius_metres: float = 500,
    min_accidents: int = 5,
    bbox: BoundingBox = BRAZIL_BBOX,
) -> DataFrame:
    """Cluster geolocated accidents by density, labelling each as 'core', 'border' or 'noise' with its `cluster_id`.

    If an accident's rows have conflicting coordinates, the minimum (latitude, longitude) pair is used.
    """
    min_position = F.min(F.struct("latitude", "longitude"))
    positions = (
        persons.filter(in_bounding_box(bbox))
        .groupBy("id")
        .agg(min_position.alias("position"))
    )
    return cluster_by_density(
        positions.select("id", "position.*"), radius_metres, min_accidents, bbox
    )


def compute_patrol_sites(
    persons: DataFrame,
    sites_per_state: int = 5,
    tolerance: float = 0.009,
    bbox: BoundingBox = BRAZIL_BBOX,
) -> DataFrame:
    """Compute `sites_per_state` patrol sites in each state with k-means, using squared distance in degrees.

    Each site is within `tolerance` degrees (about 1 km by default) of the centroid of the accidents assigned to it.
    """
    points = (
        persons.filter(in_bounding_box(bbox))
        .select("id", "uf", "latitude", "longitude")
        .distinct()
    )
    return kmeans_by_group(points, "uf", sites_per_state, tolerance).withColumnsRenamed(
        {
            "centre_no": "site_no",
            "points": "site_points",
            "group_points": "state_points",
        }
    )


def _find_dense_cells(cell_accidents: DataFrame) -> DataFrame:
    """Return cells with more accidents than the mean over non-empty cells. Expects one row per cell and accident."""
    cell_counts = cell_accidents.groupBy("cell").agg(F.count("*").alias("accidents"))
    # Integer division is safe: an integer exceeds the mean if and only if it exceeds the floor of the mean.
    mean_count = cell_counts.agg(
        integer_divide(F.sum("accidents"), F.count("*"))
    ).scalar()
    return cell_counts.filter(F.col("accidents") > mean_count).select("cell")
