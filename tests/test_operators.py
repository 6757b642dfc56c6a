"""Tests comparing the shared operators with naive reference implementations on skewed data."""

import random
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roadmart.operators import grid, joins
from roadmart.operators.components import connect_cells
from roadmart.operators.joins import (
    HotKeys,
    lookup_join,
    salted_join,
    with_distinct_count,
)
from roadmart.operators.nearest import nearest_join
from roadmart.operators.ordering import number_rows, running_total
from roadmart.operators.quantiles import Distribution
from roadmart.sources.scratch import materialize, temporary_tables
from tests.support import (
    FORCE_SHUFFLE_CONF,
    Stop,
    assert_same_rows,
    largest_task_share,
    plan_of,
    settings,
    stop,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows are exact duplicates with key 7."""
    return spark.range(8000, numPartitions=32).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 501 != 0 THEN id % 1000 END AS key",
        "if(id % 2 = 0, 0, id) AS value",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 1200, 7).selectExpr(
        "int(id % 700) AS key", "id AS label"
    )
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_only_skewed_keys_are_detected_as_hot(spark, skewed):
    assert len(HotKeys.find(skewed, ["key"]).hashes) == 1
    assert not HotKeys.find(spark.range(1000), ["id"]).hashes


def test_lookup_is_broadcast_only_when_size_is_known_and_within_limit(spark, skewed):
    unknown_size_df = spark.range(9).toDF("key")
    materialized_df = materialize(unknown_size_df)
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert "Broadcast" in plan_of(lookup_join(skewed, materialized_df, ["key"]))
        assert "Broadcast" not in plan_of(lookup_join(skewed, unknown_size_df, ["key"]))
        shuffle_join_df = lookup_join(skewed, materialized_df, ["key"], limit_bytes=10)
        assert "Broadcast" not in plan_of(shuffle_join_df)
        assert_same_rows(shuffle_join_df, skewed.join(unknown_size_df, "key"))


def test_lookup_size_check_handles_special_characters_in_path(spark, tmp_path):
    lookup_path = str(tmp_path / "relatórios 100%")
    spark.range(9).write.parquet(lookup_path)
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert "Broadcast" in plan_of(
            lookup_join(spark.range(9), spark.read.parquet(lookup_path), ["id"])
        )


def test_join_spreads_hot_key_duplicates_across_tasks(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert (
            largest_task_share(skewed.join(skewed.groupBy("key").count(), "key")) > 0.5
        )
        assert (
            largest_task_share(with_distinct_count(skewed, "key", "value", "values"))
            < 0.3
        )


def test_row_numbering_spreads_hot_key_duplicates_across_tasks(spark, skewed):
    with settings(spark, FORCE_SHUFFLE_CONF):
        numbered_df = number_rows(skewed, [F.desc("key"), "value"])
        assert largest_task_share(numbered_df) < 0.3
    assert_same_rows(
        numbered_df,
        skewed.selectExpr("*", "row_number() OVER (ORDER BY key DESC, value)", "8000"),
    )


def test_row_numbers_and_running_totals_are_computed_per_group(spark):
    df = spark.range(500).selectExpr(
        "id", "least(id % 7, 2) AS team", "id % 5 AS weight"
    )
    teams = [[n for n in range(500) if min(n % 7, 2) == team] for team in range(3)]
    with settings(spark, FORCE_SHUFFLE_CONF):
        numbered_df = number_rows(df, ["id"], ["team"]).select(
            "id", "row_no", "group_total"
        )
        totals_df = running_total(df, ["id"], "weight", ["team"]).select(
            "id", "running_total"
        )
    assert_same_rows(
        numbered_df,
        [
            (n, row_no, len(team))
            for team in teams
            for row_no, n in enumerate(team, start=1)
        ],
    )
    assert_same_rows(
        totals_df,
        [
            pair
            for team in teams
            for pair in zip(team, accumulate(n % 5 for n in team), strict=True)
        ],
    )


def test_quartiles_are_interpolated_and_value_at_iqr_bound_is_not_an_outlier(spark):
    df = spark.sql(
        """SELECT *, double(NULL) AS none
           FROM VALUES (1, 0, 5), (2, 1, NULL), (4, 1, NULL), (10, 2, NULL), (NULL, 5, NULL) AS made_up(a, b, single)"""
    )
    distribution = Distribution.of(df, df.columns)
    expected = [
        ("a", 4, 1.75, 5.5, 16.75, 0),
        ("b", 5, 1.0, 2.0, 5.0, 0),
        ("single", 1, 5.0, 5.0, 5.0, 0),
    ]
    assert_same_rows(distribution.outlier_counts(3), expected)
    assert_same_rows(
        distribution.box_plots(1.5).filter("metric = 'b'"),
        [("b", 0.0, 1.0, 1.0, 2.0, 2.0, 1)],
    )


def test_nearest_join_matches_brute_force_search(spark):
    rng = random.Random(5)
    donors = [
        (rng.choice("ab"), rng.randrange(-100, 300), rng.randrange(3))
        for _ in range(90)
    ]
    query_points = [(line, pos) for line in "abc" for pos in range(-110, 310)] + [
        ("a", 40)
    ] * 400

    def find_nearest(line, pos):
        candidates = [
            (abs(donor_pos - pos), donor_pos, tag)
            for donor_line, donor_pos, tag in donors
            if donor_line == line and abs(donor_pos - pos) <= 5
        ]
        return min(candidates)[1:] if candidates else (None, None)

    joined_df = nearest_join(
        spark.createDataFrame(query_points, "line string, at bigint"),
        spark.createDataFrame(donors, "line string, at bigint, tag int"),
        ["line"],
        "at",
        max_gap=5,
    )
    assert_same_rows(
        joined_df.select("line", "at", "donor.*"),
        [(*point, *find_nearest(*point)) for point in query_points],
    )


def test_connected_components_span_all_tile_sizes(spark):
    length, split_index = 40_000, 25_000
    diagonal_df = spark.range(length).selectExpr(
        "id", "id - 300 AS latitude", "300 - id AS longitude"
    )
    cells_df = diagonal_df.select(
        "id",
        grid.get_cell_id(1).alias("cell"),
        F.expr(f"(id + 1) * 7919 % {length} AS label"),
    )
    next_cells_df = cells_df.selectExpr(
        "id - 1 AS id", "cell AS other_cell", "label AS other_label"
    )
    components_df = connect_cells(
        cells_df,
        cells_df.join(next_cells_df, "id").filter(f"id != {split_index - 1}"),
        extent=length,
    )
    expected = [
        (min((n + 1) * 7919 % length for n in component), len(component))
        for component in (range(split_index), range(split_index, length))
    ]
    assert_same_rows(components_df.groupBy("label").count(), expected)


def test_temporary_tables_cleans_up_only_its_own_tables_on_failure(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(Stop), temporary_tables() as materialize_temp:
        assert (
            materialize_temp(materialize_temp(materialized_df).filter("id > 0")).count()
            == 2
        )
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2
        stop()
    assert (
        set(checkpoint_dir.iterdir()) == paths_before and materialized_df.count() == 3
    )
