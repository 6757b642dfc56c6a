"""Tests for severity analyses, using synthetic datasets small enough to verify by hand."""

from datetime import date

from roadmart.plans.severity import conditions, victims
from tests.made_up import make_df, make_persons_df, raw_row, trusted_row
from tests.support import assert_same_rows


def fatal_row(**overrides) -> dict:
    return trusted_row(estado_fisico="óbito", **overrides)


def test_one_death_on_three_rows_has_inflation_factor_of_three(spark):
    rows = [
        fatal_row(),
        fatal_row(),
        fatal_row(causa_acidente="chuva"),
        trusted_row(pesid="12"),
        trusted_row(pesid="0"),
    ]
    assert_same_rows(
        victims.compute_victim_inflation(make_persons_df(spark, rows)),
        [(2023, "ma", 5, 4, 2, 3, 1, 3.0, 0.5)],
    )


def test_relative_risk_and_chi_square_for_2x2_contingency_table(spark):
    night_rows = [
        fatal_row(id=1, fase_dia="noite"),
        trusted_row(id=2, fase_dia="noite"),
    ]
    day_rows = [fatal_row(id=3), *(trusted_row(id=n) for n in (4, 5, 6))]
    risks_df = conditions.compute_relative_risks(
        make_persons_df(spark, night_rows + day_rows), ["fase_dia"]
    )
    assert_same_rows(
        risks_df,
        [
            ("fase_dia", "noite", 2, 1, 2.0, 0.375),
            ("fase_dia", "dia", 4, 1, 0.5, 0.375),
        ],
    )


def test_death_on_any_row_marks_accident_as_fatal_for_every_cause(spark):
    rows = [fatal_row(causa_acidente="sono"), trusted_row(causa_acidente="chuva")]
    risks_df = conditions.compute_relative_risks(
        make_persons_df(spark, rows), ["causa_acidente"]
    ).drop("factor")
    assert_same_rows(
        risks_df, [("sono", 1, 1, None, None), ("chuva", 1, 1, None, None)]
    )


def test_state_with_low_volume_and_high_fatality_rate_is_flagged(spark):
    rows = [
        fatal_row(uf="ma"),
        fatal_row(uf="mg"),
        trusted_row(uf="mg"),
        trusted_row(uf="MG"),
    ]
    ranked_df = victims.rank_states_by_volume_and_fatality_rate(
        make_persons_df(spark, rows), top=1
    )
    assert_same_rows(
        ranked_df,
        [("MA", 1, 1, 1.0, 2.0, 2, 1, True), ("MG", 3, 1, 1 / 3, 2 / 3, 1, 2, False)],
    )


def test_highway_ranking_breaks_ties_by_months_with_pedestrian_deaths(spark):
    one_month_rows = [
        fatal_row(id=n, br="101", tipo_envolvido="pedestre") for n in (1, 2)
    ]
    two_month_rows = [
        fatal_row(
            id=n, br="116", tipo_envolvido="pedestre", data_inversa=date(2023, n, 1)
        )
        for n in (3, 4)
    ]
    no_pedestrian_death_rows = [
        fatal_row(id=5, br="40"),
        trusted_row(id=5, br="40", tipo_envolvido="pedestre"),
    ]
    ranked_df = victims.rank_highways_by_fatal_accidents(
        make_persons_df(
            spark, one_month_rows + two_month_rows + no_pedestrian_death_rows
        )
    )
    assert_same_rows(ranked_df, [(1, "116", 2, 2, 2), (2, "101", 2, 2, 1)])


def test_accident_is_counted_once_per_road_feature(spark):
    rows = [
        raw_row(tracado_via="Curva; PONTE;curva", estado_fisico=" Óbito"),
        raw_row(id="2", tracado_via=";"),
    ]
    severity_df = conditions.compute_road_layout_severity(
        make_df(spark, "raw_persons", rows)
    ).drop("uf", "tipo_pista")
    assert_same_rows(
        severity_df,
        [("curva", 1, 1, 100.0), ("ponte", 1, 1, 100.0), ("nao_informado", 1, 0, 0.0)],
    )
