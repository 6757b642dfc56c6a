"""Exact density-based clustering (DBSCAN) of geographic points, based on Gan and Tao's grid method (SIGMOD 2015).

Points with identical coordinates are aggregated into one weighted position. Cells are small enough that all positions
in a cell are neighbours, so every point in a dense cell is core and neighbour counts are needed only for sparse cells.
Clusters are the connected components of the core cell graph. Points in a hotspot are never compared pairwise, so its
cost is linear in its size rather than quadratic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.domain import BoundingBox
from roadmart.operators import grid
from roadmart.operators.cell_links import build_cell_graph
from roadmart.operators.components import connect_cells
from roadmart.operators.joins import HotKeys
from roadmart.operators.sphere import AXES, RadiusSearch, unit_vector
from roadmart.sources.scratch import materialize

CORE = "core"
BORDER = "border"
NOISE = "noise"

_COORDINATE_COLUMNS = ["latitude", "longitude"]


def cluster_by_density(
    points: DataFrame, radius_metres: float, min_points: int, box: BoundingBox
) -> DataFrame:
    """Run DBSCAN on points that have a unique `id` and a `latitude` and `longitude` inside `box`.

    Returns `id`, `kind` and `cluster_id`. A 'core' point has at least `min_points` points, including itself, within the
    radius. Connected core points form a cluster, identified by its smallest core id. A 'border' point is assigned the
    smallest cluster id among its core neighbours. All other points are 'noise'.
    """
    search = RadiusSearch(radius_metres, box)
    cell = grid.get_cell_id(search.cells_per_degree)
    points = materialize(
        points.withColumns({"cell": cell, "block": search.block_of(cell)})
    )
    # The block is part of the join key in every join of points or positions, so hot blocks are detected only once.
    hot_keys = HotKeys.find(points, ["block"])

    positions = materialize(_aggregate_by_position(points))
    non_core = materialize(
        _find_non_core_positions(positions, min_points, search, hot_keys)
    )
    core = positions.join(non_core.select("spot"), "spot", "left_anti")
    cells, edges = build_cell_graph(core, search, hot_keys)
    clusters = connect_cells(
        cells, edges, grid.get_extent_in_cells(box, search.cells_per_degree)
    )
    classified = _classify_non_core_positions(
        non_core, _find_neighbours(non_core, core, search, hot_keys), clusters
    )

    labelled_points = hot_keys.join(points, clusters, ["block", "cell"], "left")
    is_core = F.col("kind").isNull()
    return hot_keys.join(
        labelled_points, classified, ["block", *_COORDINATE_COLUMNS], "left"
    ).select(
        "id",
        F.when(is_core, CORE).otherwise(F.col("kind")).alias("kind"),
        F.when(is_core, F.col("label")).otherwise(F.col("joined")).alias("cluster_id"),
    )


def _aggregate_by_position(points: DataFrame) -> DataFrame:
    """Return each distinct position with its smallest id (`spot`), point count (`weight`) and unit vector."""
    return (
        points.groupBy("block", "cell", *_COORDINATE_COLUMNS)
        .agg(F.min("id").alias("spot"), F.count("*").alias("weight"))
        .withColumns(unit_vector())
    )


def _find_non_core_positions(
    positions: DataFrame, min_points: int, search: RadiusSearch, hot_keys: HotKeys
) -> DataFrame:
    """Return the positions with too few neighbours to be core. Only positions in sparse cells are candidates."""
    points_nearby = F.sum("weight").alias("points_nearby")
    below_min_points = F.col("points_nearby") < min_points
    sparse_cells = (
        positions.groupBy("block", "cell").agg(points_nearby).filter(below_min_points)
    )
    candidates = hot_keys.join(positions, sparse_cells, ["block", "cell"], "left_semi")
    neighbour_counts = (
        _find_neighbours(candidates, positions, search, hot_keys)
        .groupBy("probe")
        .agg(points_nearby)
    )
    return neighbour_counts.filter(below_min_points).select("probe.*")


def _find_neighbours(
    probes: DataFrame, positions: DataFrame, search: RadiusSearch, hot_keys: HotKeys
) -> DataFrame:
    """Join each position to every `probe` within the radius. Probes come from sparse cells, so fan-out is bounded."""
    blocks = F.explode(search.blocks_in_reach(F.col("cell")))
    probes_by_block = probes.select(F.struct("*").alias("probe"), blocks.alias("block"))
    offsets = [F.col(axis) - F.col(f"probe.{axis}") for axis in AXES]
    return hot_keys.join(positions, probes_by_block, ["block"]).filter(
        search.within_radius(offsets)
    )


def _classify_non_core_positions(
    non_core: DataFrame, core_neighbours: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Classify each non-core position as border or noise (`kind`), with its cluster id, if any, in `joined`."""
    nearby_cells = core_neighbours.select(
        "probe.latitude", "probe.longitude", "cell"
    ).distinct()
    borders = (
        nearby_cells.join(clusters, "cell")
        .groupBy(_COORDINATE_COLUMNS)
        .agg(F.min("label").alias("joined"))
    )
    kind = F.when(F.col("joined").isNull(), NOISE).otherwise(BORDER)
    return non_core.join(borders, _COORDINATE_COLUMNS, "left").select(
        "block", *_COORDINATE_COLUMNS, kind.alias("kind"), "joined"
    )
