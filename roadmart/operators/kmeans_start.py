"""Initial k-means centres that are close to convergence, so that few full scans are needed.

Spark pre-aggregates each group into bins: one weighted mean per latitude band and small grid cell. The number of bins
is bounded by the grid rather than the data volume, so several initializations can be tried within a single task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.functions.columns import integer_divide
from roadmart.operators import grid

# Centres fitted at this resolution rarely need further iterations, and points along roads occupy few cells.
_CELLS_PER_DEGREE = 64

_RANDOM_STARTS = 4
_MAX_ITERATIONS = 200


def compute_initial_centres(numbered: DataFrame, group_col: str, k: int) -> DataFrame:
    """Return at most `k` sorted `centres` per group. The points must be numbered by latitude with `number_rows`."""
    cell = grid.get_cell_id(_CELLS_PER_DEGREE)
    bins = numbered.groupBy(
        group_col, _assign_latitude_band(k).alias("band"), cell.alias("cell")
    ).agg(
        F.count("*").alias("weight"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
    )

    def fit_group(key: tuple, group_bins: pd.DataFrame) -> pd.DataFrame:
        centres = _fit_best_centres(group_bins.sort_values(["band", "cell"]), k)
        return pd.DataFrame(centres, columns=["latitude", "longitude"]).assign(
            **{group_col: key[0]}
        )

    fitted = bins.groupBy(group_col).applyInPandas(
        fit_group, bins.select(group_col, "latitude", "longitude").schema
    )
    return fitted.groupBy(group_col).agg(
        F.sort_array(F.collect_list(F.struct("latitude", "longitude"))).alias("centres")
    )


def _assign_latitude_band(k: int) -> Column:
    """Assign each numbered point to one of `k` near-equal bands, larger bands first, like a zero-based `ntile`."""
    row_index = F.col("row_no") - 1
    band_size = integer_divide("group_total", F.lit(k))
    remainder = F.col("group_total") % k
    return F.greatest(
        integer_divide(row_index, band_size + 1),
        integer_divide(row_index - remainder, band_size),
    )


def _fit_best_centres(bins: pd.DataFrame, k: int) -> np.ndarray:
    """Return the centres with the lowest weighted inertia across one band-based and several k-means++ runs."""
    points = bins[["latitude", "longitude"]].to_numpy()
    weights = bins["weight"].to_numpy()
    rng = np.random.default_rng(0)
    inits = [bins["band"].to_numpy()] + [
        _init_kmeans_plus_plus(points, weights, k, rng) for _ in range(_RANDOM_STARTS)
    ]
    fits = [_run_lloyd(points, weights, labels) for labels in inits]
    return min(
        fits,
        key=lambda centres: weights @ _squared_distances(points, centres).min(axis=1),
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return initial cluster labels from weighted k-means++ seeding, which favours points far from earlier seeds."""
    seed_indices, sampling_weights = [], weights
    while len(seed_indices) < k and sampling_weights.sum() > 0:
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[seed_indices]
        ).min(axis=1)
    return _squared_distances(points, points[seed_indices]).argmin(axis=1)


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm from the initial cluster `labels` and return the final centres."""
    for _ in range(_MAX_ITERATIONS):
        cluster_masks = [labels == label for label in np.unique(labels)]
        centres = np.array(
            [
                np.average(points[mask], axis=0, weights=weights[mask])
                for mask in cluster_masks
            ]
        )
        previous_labels, labels = labels, _squared_distances(points, centres).argmin(
            axis=1
        )
        if (previous_labels == labels).all():
            break
    return centres


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points[:, :1] - centres[:, 0]) ** 2 + (points[:, 1:] - centres[:, 1]) ** 2
