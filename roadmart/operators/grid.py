"""A square latitude/longitude grid for spatial indexing.

A cell's row and column are packed into one integer id in row-major order, so a neighbouring cell is found by adding an
offset and the enclosing tile by applying a bit mask.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.domain import BoundingBox

_ROW_BITS = 32
_ROW_STRIDE = 2**_ROW_BITS

# Added to row and column indices so that both are positive anywhere on the globe.
_ORIGIN_OFFSET = 2**30

# A tile that is 2**WHOLE_GRID_BITS cells wide covers the whole grid.
WHOLE_GRID_BITS = 31


def get_cell_id(cells_per_degree: float) -> Column:
    """Return the id of the cell containing `latitude` and `longitude`."""
    row = F.floor(F.col("latitude") * cells_per_degree) + _ORIGIN_OFFSET
    column = F.floor(F.col("longitude") * cells_per_degree) + _ORIGIN_OFFSET
    return row * _ROW_STRIDE + column


def get_cell_row(cell_col: str) -> Column:
    """Extract the row index, `floor(latitude * cells_per_degree)`, from a cell id."""
    return (F.shiftright(cell_col, _ROW_BITS) - _ORIGIN_OFFSET).cast("int")


def get_cell_column(cell_col: str) -> Column:
    """Extract the column index, `floor(longitude * cells_per_degree)`, from a cell id."""
    return (F.col(cell_col) % _ROW_STRIDE - _ORIGIN_OFFSET).cast("int")


def get_cell_offset(rows: int, columns: int) -> int:
    """Return the offset that shifts a cell id by the given number of rows and columns."""
    return rows * _ROW_STRIDE + columns


def get_tile_id(cell: Column, bits: int) -> Column:
    """Return the id of the enclosing tile of `2**bits` by `2**bits` cells, which is the tile's smallest cell id."""
    return cell.bitwiseAND(~get_cell_offset(2**bits - 1, 2**bits - 1))


def get_extent_in_cells(box: BoundingBox, cells_per_degree: float) -> float:
    """Return the length of the bounding box's longer side, in cells."""
    return max(box.north - box.south, box.east - box.west) * cells_per_degree


def explode_forward_neighbours(cells: DataFrame, reach: int) -> DataFrame:
    """Explode each row into one per `other_cell` within `reach` rows and columns whose id is greater than `cell`.

    Joining the result back to the cells yields each pair of nearby cells exactly once.
    """
    span = range(-reach, reach + 1)
    offsets = [
        get_cell_offset(rows, columns)
        for rows in span
        for columns in span
        if get_cell_offset(rows, columns) > 0
    ]
    exploded = cells.withColumn("_step", F.explode(F.lit(offsets)))
    return exploded.withColumn("other_cell", F.col("cell") + F.col("_step")).drop(
        "_step"
    )
