"""Tests for highway segments, coordinate imputation, heatmaps and corridors, using synthetic data verifiable by hand."""

from roadmart.plans.geography import highways, maps
from tests.made_up import make_df, make_persons_df, raw_row, trusted_row
from tests.support import assert_same_rows


def test_segment_with_one_fatal_accident_outranks_two_non_fatal(spark):
    rows = [
        raw_row(km="10"),
        raw_row(id="2", km="19,9"),
        raw_row(id="3", km="20", estado_fisico="Morto"),
    ]
    segments = highways.rank_critical_segments(make_df(spark, "raw_persons", rows))
    assert_same_rows(segments, [("ma", 1, "135", 20, 1, 1), ("ma", 2, "135", 10, 2, 0)])


def test_coordinates_are_imputed_from_nearest_kilometre_on_same_highway_and_state(
    spark,
):
    donor_rows = [raw_row(km="10", latitude="-1"), raw_row(km="14", latitude="-2")]
    unlocated_rows = [
        raw_row(id="2", km="12", latitude="0"),
        raw_row(id="3", km="19", latitude=None),
        raw_row(id="4", km="19,001", latitude="48"),
        raw_row(id="5", km="10", latitude="0", uf="PI"),
    ]
    imputed = highways.impute_coordinates_by_kilometre(
        make_df(spark, "raw_persons", donor_rows + unlocated_rows)
    )
    expected = [(2, -1.0, 2000), (3, -2.0, 5000), (4, None, None), (5, None, None)]
    assert_same_rows(imputed.select("id", "latitude", "gap_metres"), expected)


def test_heatmap_smooths_over_eight_neighbouring_cells(spark):
    deaths = make_persons_df(
        spark, [trusted_row(latitude=-0.5, longitude=-50.5, estado_fisico="morto")] * 16
    )
    heat_by_cell = {
        (cell.cell_y, cell.cell_x): cell.heat
        for cell in maps.build_heatmap_grid(deaths, zoom_levels=[1]).collect()
    }
    assert len(heat_by_cell) == 9
    assert [[heat_by_cell[y, x] for x in (-52, -51, -50)] for y in (-2, -1, 0)] == [
        [1, 2, 1],
        [2, 4, 2],
        [1, 2, 1],
    ]


def test_dense_cells_connect_diagonally_but_not_through_sparse_cell(spark):
    accidents_per_cell = {(-9, -50): 3, (-8, -49): 3, (-7, -48): 1, (-6, -47): 3}
    points = [
        (y + 0.5, x + 0.5)
        for (y, x), count in accidents_per_cell.items()
        for _ in range(count)
    ]
    rows = [
        trusted_row(id=n, latitude=y, longitude=x) for n, (y, x) in enumerate(points)
    ]
    corridors = maps.find_dense_corridors(
        make_persons_df(spark, rows), cells_per_degree=1
    )
    assert_same_rows(corridors, [(-9, -50, 2, 6, 0), (-6, -47, 1, 3, 0)])
