"""Connected components of grid cells.

Links only connect nearby cells. Components are resolved within small tiles first, and only links that cross a tile
boundary carry over to the next tile size. Geometry therefore bounds each task's input, and the number of passes is
independent of the graph's diameter.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.operators import grid
from roadmart.sources.scratch import materialize

# Tiles are 2**bits cells wide.
_TILE_BITS = (8, 14, 20)


def connect_cells(cells: DataFrame, links: DataFrame, extent: float) -> DataFrame:
    """Replace each cell's unique `label` with the minimum label in its connected component.

    `links` has `cell`, `label`, `other_cell` and `other_label` of nearby cells; `extent` is the grid's width in cells.
    """
    tile_bits = [bits for bits in _TILE_BITS if 2**bits < extent]
    for bits in [*tile_bits, grid.WHOLE_GRID_BITS]:
        tile = grid.get_tile_id(F.col("cell"), bits)
        is_same_tile = tile == grid.get_tile_id(F.col("other_cell"), bits)
        tile_links = (
            links.where(is_same_tile)
            .select(tile.alias("tile"), "label", "other_label")
            .distinct()
        )
        label_mapping = materialize(
            tile_links.groupBy("tile").applyInPandas(
                _merge_labels, "old bigint, new bigint"
            )
        )
        cells = _relabel(cells, "label", label_mapping)
        links = _relabel(
            _relabel(links.where(~is_same_tile), "label", label_mapping),
            "other_label",
            label_mapping,
        )
    return cells


def _relabel(df: DataFrame, label_col: str, label_mapping: DataFrame) -> DataFrame:
    joined_df = df.join(
        label_mapping.withColumnRenamed("old", label_col), label_col, "left"
    )
    return joined_df.withColumn(label_col, F.coalesce("new", label_col)).drop("new")


def _merge_labels(links: pd.DataFrame) -> pd.DataFrame:
    """Map each label in a tile to its component's minimum using union-find, omitting unchanged labels."""
    labels, endpoints = np.unique(
        np.concatenate([links["label"], links["other_label"]]), return_inverse=True
    )
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(labels))
    while (root[left] != root[right]).any():
        # Attach the larger root of each link to the smaller one, then apply path compression.
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    is_changed = labels != labels[root]
    return pd.DataFrame({"old": labels[is_changed], "new": labels[root][is_changed]})
