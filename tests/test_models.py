"""Tests for model holdout performance, data leakage and degenerate training data. Hand-built records are synthetic."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadmart.plans.inputs import read_persons
from roadmart.plans.models import age, factor_effects, fatality_risk, fitting, queries
from roadmart.plans.persons import person_rows
from roadmart.plans.trends.forecast import forecast
from roadmart.plans.trends.monthly import count_monthly_accidents
from roadmart.plans.trends.queries import monthly_accident_forecast
from roadmart.sources.layers import Layer
from roadmart.sql_text import sql_for
from tests.made_up import make_df, trusted_row
from tests.support import assert_same_rows, connect_duckdb

PEOPLE_SQL = f"""
    SELECT id, pesid, bool_or(fatal) AS died, max(idade) FILTER (idade BETWEEN 1 AND 110) AS known_age,
           min(min(ano)) OVER (PARTITION BY id) >= 2025 AS held_out
    FROM ({sql_for("person_rows")}) GROUP BY id, pesid QUALIFY pesid <> '0'
"""


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(sql).fetchall()


def modify_holdout_rows(persons_df, **overrides: str):
    is_holdout = "min(ano) OVER (PARTITION BY id) >= 2025"
    return persons_df.withColumns(
        {
            name: F.expr(f"if({is_holdout}, {value}, {name})")
            for name, value in overrides.items()
        }
    )


def test_fatality_risk_auc_and_log_loss_on_holdout_set(spark, large_dir, tmp_path):
    scored_df = fatality_risk.train_and_score(
        read_persons(spark, large_dir), str(tmp_path)
    )
    assert_same_rows(
        scored_df.drop("risk"),
        query_duckdb(
            large_dir, f"SELECT id, pesid, died FROM ({PEOPLE_SQL}) WHERE held_out"
        ),
    )
    [(death_rate,)] = query_duckdb(
        large_dir, f"SELECT avg(died::INT) FROM ({PEOPLE_SQL}) WHERE NOT held_out"
    )
    scored_pdf = scored_df.toPandas()
    deaths = scored_pdf.died.sum()
    auc = (
        (scored_pdf.risk.rank()[scored_pdf.died].sum() - deaths * (deaths + 1) / 2)
        / deaths
        / (len(scored_pdf) - deaths)
    )
    log_loss, baseline_loss = (
        -np.log(np.where(scored_pdf.died, risk, 1 - risk)).mean()
        for risk in (scored_pdf.risk, death_rate)
    )
    assert auc >= 0.66 and log_loss < baseline_loss
    metrics = Layer(spark, str(tmp_path)).read(fatality_risk.QUALITY_TABLE).first()
    assert tuple(metrics) == pytest.approx(
        (len(scored_pdf), auc, log_loss, baseline_loss), rel=1e-3
    )
    rescored_df = fatality_risk.score(read_persons(spark, large_dir), str(tmp_path))
    assert_same_rows(
        rescored_df.join(scored_df, ["id", "pesid"], "left_semi"), scored_df
    )


def test_holdout_outcomes_do_not_leak_into_risk_scores(spark, awkward_dir, tmp_path):
    def collect_risks(scored_df) -> dict:
        return {(row.id, row.pesid): row.risk for row in scored_df.collect()}

    persons_df = read_persons(spark, awkward_dir)
    modified_df = modify_holdout_rows(
        persons_df, fatal="true", mortos="9", classificacao_acidente="'x'"
    )
    original_risks = collect_risks(queries.fatality_risk_model(spark, awkward_dir))
    assert original_risks
    assert collect_risks(
        fatality_risk.train_and_score(modified_df, str(tmp_path))
    ) == pytest.approx(original_risks, rel=1e-7)


def test_risk_is_a_valid_probability_without_training_data(spark, tmp_path):
    holdout_row = trusted_row(
        data_inversa=date(2025, 1, 1), idade=0, latitude=None, tipo_envolvido=""
    )
    persons_df = person_rows(make_df(spark, "trusted_persons", [holdout_row]))
    [person] = fatality_risk.train_and_score(persons_df, str(tmp_path)).collect()
    assert 0 < person.risk < 1


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_odds_ratios_match_newtons_method(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    with connect_duckdb(data_dir) as conn:
        persons_pdf = (
            conn.sql(sql_for("person_rows"))
            .filter("tipo_envolvido NOT IN ('nao_informado', 'testemunha')")
            .df()
        )
    design_matrix = pd.get_dummies(
        persons_pdf[list(factor_effects.FACTORS)].assign(intercept="intercept"),
        prefix_sep="=",
        dtype=float,
    )
    x = design_matrix.to_numpy()
    y = persons_pdf.fatal.to_numpy()
    l2_penalty = np.where(design_matrix.columns == "intercept=intercept", 0, 0.0001)
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x / len(y) + np.diag(l2_penalty),
            x.T @ (p - y) / len(y) + l2_penalty * weights,
        )
    fitted_terms = {
        f"{row.factor}={row.factor_value}": row
        for row in queries.fatality_factor_effects(spark, data_dir).collect()
    }
    assert {
        term: row.row_count for term, row in fitted_terms.items()
    } == design_matrix.sum().to_dict()
    assert [
        fitted_terms[term].odds_ratio for term in design_matrix.columns
    ] == pytest.approx(np.exp(weights), rel=0.005)


def test_odds_ratios_are_empty_for_single_class_data(spark):
    rows = [
        trusted_row(),
        trusted_row(estado_fisico="morto", tipo_envolvido="testemunha"),
    ]
    assert factor_effects.estimate_odds_ratios(
        person_rows(make_df(spark, "trusted_persons", rows))
    ).isEmpty()


def test_age_imputation_beats_mean_baseline_on_holdout_set(spark, large_dir):
    labeled_pdf = (
        queries.impute_missing_age(spark, large_dir)
        .where("known_age IS NOT NULL")
        .toPandas()
    )
    test_pdf = labeled_pdf[labeled_pdf.held_out]
    mean_age = labeled_pdf.known_age[~labeled_pdf.held_out].mean()
    assert len(test_pdf) >= 1000
    assert np.linalg.norm(
        test_pdf.estimated_age - test_pdf.known_age
    ) <= 0.9 * np.linalg.norm(mean_age - test_pdf.known_age)


def test_age_imputation_covers_all_persons_without_holdout_leakage(spark, awkward_dir):
    ages_df = queries.impute_missing_age(spark, awkward_dir)
    expected = query_duckdb(
        awkward_dir, f"SELECT id, pesid, known_age, held_out, true FROM ({PEOPLE_SQL})"
    )
    is_valid = "estimated_age BETWEEN 1 AND 110 AND filled_age = coalesce(known_age, estimated_age)"
    assert_same_rows(
        ages_df.selectExpr("id", "pesid", "known_age", "held_out", is_valid), expected
    )
    modified_ages_df = age.impute_ages(
        modify_holdout_rows(read_persons(spark, awkward_dir), idade="99")
    )
    assert_same_rows(
        *(
            df.select("id", "pesid", "estimated_age")
            for df in (ages_df, modified_ages_df)
        )
    )


def test_age_is_imputed_when_all_ages_are_missing(spark):
    persons_df = person_rows(make_df(spark, "trusted_persons", [trusted_row(idade=0)]))
    assert 1 <= age.impute_ages(persons_df).first().filled_age <= 110


@pytest.mark.parametrize(
    "query", [queries.fatality_risk_model, queries.fatality_factor_effects]
)
def test_fit_raises_when_not_converged(spark, sample_dir, monkeypatch, query):
    monkeypatch.setattr(fitting, "MAX_ITERATIONS", 2)
    with pytest.raises(fitting.NotConvergedError):
        query(spark, sample_dir)


def test_too_many_factor_values_raise_instead_of_being_truncated(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(factor_effects, "MAX_TERMS", 5)
    with pytest.raises(ValueError, match="more than 5 values"):
        queries.fatality_factor_effects(spark, sample_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, folder):
    forecast_pdf = monthly_accident_forecast(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().sum() < 0.9 * (
        forecast_pdf.prior_year - forecast_pdf.actual
    ).abs().sum()


def test_forecast_covers_states_with_history_without_target_year_leakage(
    spark, awkward_dir
):
    forecast_df = monthly_accident_forecast(spark, awkward_dir)
    expected_sql = f"""
        SELECT uf, mes, accidents, prior_accidents, true FROM ({sql_for("year_over_year")})
        QUALIFY ano = 2025 AND sum(accidents) FILTER (ano < 2025) OVER (PARTITION BY uf) > 0
    """
    assert_same_rows(
        forecast_df.withColumn("forecast", F.col("forecast").between(0, 1e6)),
        query_duckdb(awkward_dir, expected_sql),
    )
    history_only_forecast_df = forecast(
        count_monthly_accidents(read_persons(spark, awkward_dir).where("ano < 2025"))
    )
    assert_same_rows(
        history_only_forecast_df.drop("actual"), forecast_df.drop("actual")
    )


@pytest.mark.parametrize(
    ("accidents", "error"),
    [
        ("500 + if(uf = 'ma', 100, -100) * (ano - 2021)", 0.002),
        ("if(id = 25, 1000000, 500)", 1.1),
    ],
    ids=["opposite trends are followed", "a one-off spike is cut"],
)
def test_forecast_is_within_tolerance_on_synthetic_series(spark, accidents, error):
    series_df = spark.range(120).selectExpr(
        "id",
        "if(id < 60, 'ma', 'pi') AS uf",
        "2021 + int(id % 60 div 12) AS ano",
        "int(id % 12) + 1 AS mes",
    )
    forecast_df = forecast(series_df.withColumn("accidents", F.expr(accidents)))
    assert forecast_df.where(f"abs(forecast / actual - 1) < {error}").count() == 24
