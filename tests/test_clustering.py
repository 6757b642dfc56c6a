"""Tests for hotspot clustering against a brute-force reference and for patrol site invariants. Generated points are synthetic."""

import math

import numpy as np
import pandas as pd
import pytest

from roadmart.operators.kmeans import kmeans_by_group
from roadmart.plans.geography import maps, queries
from tests.made_up import trusted_row, write_tables
from tests.support import assert_same_rows

DEGREES_PER_METRE = math.degrees(1 / 6_371_000)


def load_geolocated_points(data_dir: str) -> pd.DataFrame:
    persons = pd.read_parquet(
        f"{data_dir}/trusted_persons.parquet",
        columns=["id", "uf", "latitude", "longitude"],
    )
    in_bounds = persons[
        persons.latitude.between(-34, 6) & persons.longitude.between(-74, -34)
    ]
    return in_bounds.drop_duplicates().sort_values(["latitude", "longitude", "id"])


def brute_force_clusters(points: pd.DataFrame) -> list[tuple]:
    ids = points.id.to_numpy()
    lat = np.radians(points.latitude.to_numpy())[:, None]
    lon = np.radians(points.longitude.to_numpy())[:, None]
    haversine = (
        np.sin((lat - lat.T) / 2) ** 2
        + np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    )
    is_neighbour = 2 * 6_371_000 * np.arcsin(np.sqrt(haversine)) <= 500
    is_core = is_neighbour.sum(axis=1) >= 5
    noise_label = np.iinfo(np.int64).max
    labels = np.where(is_core, ids, noise_label)
    while (
        (
            propagated := np.where(is_neighbour & is_core, labels, noise_label).min(
                axis=1, initial=noise_label
            )
        )
        != labels
    ).any():
        labels = propagated
    kinds = np.where(
        is_core, "core", np.where(labels == noise_label, "noise", "border")
    ).tolist()
    return list(
        zip(
            ids.tolist(),
            kinds,
            [None if label == noise_label else label for label in labels.tolist()],
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def shapes_dir(tmp_path_factory):
    """Write dense lines spaced just under and over the clustering radius, a long chain, and points near the density threshold."""
    rng = np.random.default_rng(2)
    points = []
    for base_lon, gap in ((-50, 499.9), (-51, 500.1)):
        for offset in (0, gap / math.sqrt(2)):
            points += [
                (
                    (position + offset) * DEGREES_PER_METRE,
                    base_lon + (position - offset) * DEGREES_PER_METRE,
                )
                for position in rng.uniform(0, 200, 350)
            ]
    points += [
        (-20 + n * 150 * DEGREES_PER_METRE, -45 + n * 150 * DEGREES_PER_METRE)
        for n in range(900)
    ]
    points += [
        (-34 + y * DEGREES_PER_METRE, -53 + x * DEGREES_PER_METRE)
        for y, x in rng.uniform(0, 12_000, (650, 2))
    ]
    points += [(-10.0, -40.0)] * 5 + [(-11.0, -40.0)] * 4
    ids = rng.permutation(len(points)).tolist()
    rows = [
        trusted_row(id=n, latitude=y, longitude=x)
        for n, (y, x) in zip(ids, points, strict=True)
    ]
    return write_tables(tmp_path_factory.mktemp("shapes"), trusted_persons=rows)


@pytest.fixture(scope="module")
def few_places_dir(tmp_path_factory):
    """Write states with fewer distinct locations than sites, with one dominant location, and with locations metres apart."""
    coords_by_state = {
        "ac": [(-9.1, -70.1)] * 3,
        "al": [(-9.1, -36.1)] * 40 + [(-9.2, -36.2), (-9.3, -36.3)],
        "am": [(-3.1, -60.1)] * 200 + [(-3.1 + n * 1e-5, -60.1) for n in range(1, 8)],
        "ap": [(1.0 + n % 3 * 1e-4, -51.03 + n * 1e-4) for n in range(30)]
        + [(-30.0, -51.0)],
    }
    points = [
        (uf, *coord) for uf, coords in coords_by_state.items() for coord in coords
    ]
    rows = [
        trusted_row(id=n, uf=uf, latitude=y, longitude=x)
        for n, (uf, y, x) in enumerate(points)
    ]
    return write_tables(tmp_path_factory.mktemp("few"), trusted_persons=rows)


@pytest.mark.parametrize(
    "folder", ["shapes_dir", "sample_dir", "awkward_dir", "empty_dir"]
)
def test_hotspots_match_brute_force_clustering(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = brute_force_clusters(
        load_geolocated_points(data_dir).drop_duplicates("id")
    )
    assert_same_rows(queries.hotspot_clusters(spark, data_dir), expected)


def test_hotspot_too_large_for_brute_force_forms_one_cluster(spark):
    dense_points = spark.range(300_000).selectExpr(
        "id",
        "-15 + id % 547 * 1e-5 AS latitude",
        "-47 + id div 547 * 1e-5 AS longitude",
    )
    assert_same_rows(
        maps.find_hotspots(dense_points).groupBy("kind", "cluster_id").count(),
        [("core", 0, 300_000)],
    )


@pytest.mark.parametrize(
    "folder", ["few_places_dir", "sample_dir", "awkward_dir", "empty_dir"]
)
def test_patrol_sites_are_centroids_and_no_worse_than_latitude_bands(
    spark, request, folder
):
    assert_valid_sites(spark, request.getfixturevalue(folder))


def test_large_scattered_state_does_not_affect_sites_in_other_states(spark, sample_dir):
    points = spark.createDataFrame(
        load_geolocated_points(sample_dir)[["uf", "latitude", "longitude"]]
    )
    # Five well-separated square clusters covering 125,000 grid cells.
    scattered = spark.range(125_000).selectExpr(
        "'zz'", "id div 5 % 125 / 60 - 20", "id % 5 * 8 + id div 625 / 60 - 73"
    )
    baseline_sites, combined_sites = (
        kmeans_by_group(df, "uf", 5, 0.005) for df in (points, points.union(scattered))
    )
    assert_same_rows(combined_sites.where("uf != 'zz'"), baseline_sites)
    assert_same_rows(
        combined_sites.where("uf = 'zz'").select("points"), [(25_000,)] * 5
    )


def assert_valid_sites(spark, data_dir: str) -> None:
    points = load_geolocated_points(data_dir)
    sites = queries.enforcement_sites(spark, data_dir).toPandas()
    assert set(sites.uf) == set(points.uf)
    for uf, state_sites in sites.sort_values(["latitude", "longitude"]).groupby("uf"):
        coords = points.loc[points.uf == uf, ["latitude", "longitude"]].to_numpy()
        centroids = state_sites[["latitude", "longitude"]].to_numpy()
        squared_distances = ((coords[:, None] - centroids) ** 2).sum(axis=2)
        assert state_sites.site_no.tolist() == list(
            range(1, min(5, len(np.unique(coords, axis=0))) + 1)
        )
        for n, site in enumerate(state_sites.itertuples()):
            is_assigned = squared_distances.argmin(axis=1) == n
            assert (site.site_points, site.state_points) == (
                is_assigned.sum(),
                len(coords),
            )
            assert site.squared_distance == pytest.approx(
                squared_distances[is_assigned, n].sum()
            )
            assert (
                np.linalg.norm(coords[is_assigned].mean(axis=0) - centroids[n]) <= 0.01
            )
        baseline_inertia = sum(
            ((band - band.mean(axis=0)) ** 2).sum()
            for band in np.array_split(coords, 5)
            if len(band)
        )
        assert state_sites.squared_distance.sum() <= baseline_inertia + 1e-9
