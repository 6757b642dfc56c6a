"""Tests for dashboard scopes and panel metric definitions. All records are synthetic."""

from functools import partial

import pytest

from roadmart.domain import STATE_CODES
from roadmart.plans.dashboard import panels, queries
from roadmart.plans.dashboard.scope import Scope
from roadmart.session import run_concurrently
from roadmart.sources.tables import read_table
from tests.made_up import make_persons_df, trusted_row, write_tables
from tests.support import assert_same_rows, plan_of, settings


def test_states_override_regions_and_empty_selection_disables_state_filter():
    assert Scope(regions=["Sul"], states=["ma", "ma"]).resolve_states() == ["ma"]
    assert Scope(regions=["Sul", "Atlântida"]).resolve_states() == ["pr", "rs", "sc"]
    assert Scope(regions=["Atlântida"]).resolve_states() is None
    assert Scope(regions=[]).resolve_states() is None
    assert Scope().resolve_states() == list(STATE_CODES)


@pytest.mark.parametrize("years", [[], [None], None])
def test_scope_requires_at_least_one_year(years):
    with pytest.raises(ValueError, match="year"):
        Scope(years=years)


def test_saved_selection_kpis_match_equivalent_scope(spark, sample_dir, awkward_dir):
    def assert_kpis_match(data_dir: str, selection) -> None:
        scope_kpis = queries.kpi_summary(
            spark, data_dir, Scope(selection.anos, selection.regioes, selection.ufs)
        ).first()
        assert scope_kpis[:4] == selection[1:5], selection

    for data_dir in (sample_dir, awkward_dir):
        selections = read_table(spark, data_dir, "dashboard_selections")
        selection_kpis = (
            queries.selection_kpis(spark, data_dir)
            .join(selections, "selection_id")
            .collect()
        )
        run_concurrently(
            spark,
            *(
                partial(assert_kpis_match, data_dir, selection)
                for selection in selection_kpis
            )
        )


def test_scope_filters_are_pushed_down_to_parquet_scan(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(
            queries.kpi_summary(spark, sample_dir, Scope(years=[2023], regions=["Sul"]))
        )
    assert "GreaterThanOrEqual(data_inversa,2023-01-01)" in plan
    assert "In(uf, [pr,rs,sc])" in plan
    assert (
        "ReadSchema: struct<id:bigint,data_inversa:date,uf:string,estado_fisico:string>"
        in plan
    )


def test_without_regions_default_scope_is_empty_but_options_list_all_states(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, trusted_persons=[trusted_row()])
    assert_same_rows(queries.kpi_summary(spark, data_dir), [(0, 0, 0, 0.0, "0", "0")])
    assert_same_rows(
        queries.filter_options(spark, data_dir).filter("filter_name != 'ano'"),
        [("uf", "ma", 1)],
    )


def test_selected_regions_restrict_state_options(spark, sample_dir):
    state_options = queries.filter_options(spark, sample_dir, ["Sul"]).filter(
        "filter_name = 'uf'"
    )
    assert_same_rows(state_options, [("uf", "pr", 1), ("uf", "rs", 2), ("uf", "sc", 3)])


def test_lethality_is_per_accident_in_kpi_summary_and_per_person_by_state(spark):
    persons = make_persons_df(
        spark, [trusted_row(estado_fisico="óbito"), *[trusted_row()] * 3]
    )
    assert panels.kpi_summary(persons).first().lethality_pct == 100.0
    assert panels.lethality_by_state(persons).first().fatal_pct == 25.0


def test_state_share_breaks_ties_by_state_code_and_includes_all_states_in_total(spark):
    shares = panels.state_share(
        make_persons_df(spark, [trusted_row(uf=uf) for uf in STATE_CODES[:11]])
    )
    assert_same_rows(
        shares,
        [
            (rank, uf.upper(), 1, 9.09)
            for rank, uf in enumerate(STATE_CODES[:10], start=1)
        ],
    )


def test_unknown_highway_is_mapped_and_ranked_by_deaths_but_not_by_accidents(spark):
    persons = make_persons_df(spark, [trusted_row(br="0", estado_fisico="morto")])
    assert panels.accident_points(persons).first().highway == "BR-000"
    assert panels.top_fatal_highways(persons).first().br == "0"
    assert panels.top_highways(persons).isEmpty()
