"""Radius search on a sphere.

Positions are converted to unit vectors, so great-circle distance is tested by chord length, without trigonometry per
pair. A hierarchical grid prunes the search: blocks contain cells, and cells are recursively divided into subcells.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadmart.domain import BoundingBox
from roadmart.operators import grid

EARTH_RADIUS_METRES = 6_371_000

AXES = ("x", "y", "z")

# Number of subcells per side at each level of subdivision.
CELL_SUBDIVISIONS = 4

# Anything above the square root of 2 keeps a cell's diagonal within the radius.
_CELLS_PER_RADIUS = 1.5


def unit_vector() -> dict[str, Column]:
    """Convert `latitude` and `longitude` to the unit vector columns `x`, `y` and `z`."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return {
        "x": F.cos(latitude) * F.cos(longitude),
        "y": F.cos(latitude) * F.sin(longitude),
        "z": F.sin(latitude),
    }


@dataclass(frozen=True)
class RadiusSearch:
    """A search grid over `box`, sized so that all points in a cell are within the radius of each other."""

    radius_metres: float
    box: BoundingBox

    @property
    def cells_per_degree(self) -> float:
        """The grid resolution."""
        return _CELLS_PER_RADIUS / math.degrees(self._angle)

    @property
    def reach(self) -> int:
        """The maximum distance between neighbours, in cells. Cells are narrowest farthest from the equator."""
        longitude_scale = math.cos(
            math.radians(max(abs(self.box.south), abs(self.box.north)))
        )
        degrees_of_longitude = math.degrees(
            2 * math.asin(math.sin(self._angle / 2) / longitude_scale)
        )
        return math.ceil(degrees_of_longitude * self.cells_per_degree)

    def block_of(self, cell: Column) -> Column:
        """Return the cell's block id. Blocks are tiles sized so that any cell's neighbourhood spans at most 2 by 2."""
        return grid.get_tile_id(cell, (2 * self.reach - 1).bit_length())

    def blocks_in_reach(self, cell: Column) -> Column:
        """Return an array of the one to four blocks that can contain neighbours of the cell's points."""
        bounds = (-self.reach, self.reach)
        corners = [
            cell + grid.get_cell_offset(rows, columns)
            for rows in bounds
            for columns in bounds
        ]
        return F.array_distinct(F.array(*map(self.block_of, corners)))

    def part_at(self, depth: int) -> Column:
        """Return the index of a position's subcell within its parent, at subdivision level `depth`."""
        subcells_per_degree = self.cells_per_degree * CELL_SUBDIVISIONS**depth
        row = F.pmod(
            F.floor(F.col("latitude") * subcells_per_degree), CELL_SUBDIVISIONS
        )
        column = F.pmod(
            F.floor(F.col("longitude") * subcells_per_degree), CELL_SUBDIVISIONS
        )
        return row * CELL_SUBDIVISIONS + column

    def within_radius(self, offsets: Sequence[Column]) -> Column:
        """Check whether two unit vectors are within the radius, given their offsets along the three axes."""
        x, y, z = offsets
        chord = 2 * math.sin(self._angle / 2)
        return x * x + y * y + z * z <= chord**2

    @property
    def _angle(self) -> float:
        return self.radius_metres / EARTH_RADIUS_METRES
