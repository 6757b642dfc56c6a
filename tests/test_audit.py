"""Tests for the persisted audit, schemas with missing columns and approximate queries. Inline records are synthetic."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadmart.plans.audit import consistency, queries, report, structure
from roadmart.plans.dashboard import queries as dashboard
from roadmart.plans.dashboard import selections
from roadmart.sources.tables import read_table
from roadmart.sql_text import sql_for
from tests.made_up import make_df, raw_row
from tests.support import assert_same_rows, counted_scans, connect_duckdb, plan_of

AUDIT_QUERIES = """
    key_cardinality key_repetition missing_profile missing_by_year missing_by_state consistency_rules invalid_states
    category_cardinality outlier_fences box_plot_summary future_dates date_gaps monthly_raw_volume
""".split()


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_audit_uses_four_scans_and_matches_reference_sql(spark, awkward_dir, tmp_path):
    with counted_scans(spark, "raw_persons") as scans:
        audit_layer = report.audit(
            read_table(spark, awkward_dir, "raw_persons"),
            str(tmp_path),
            date(2026, 1, 1),
        )
    assert len(scans) == 4
    query_by_table = {table_name: table_name for table_name in AUDIT_QUERIES} | {
        "column_types": "infer_raw_schema"
    }
    with connect_duckdb(awkward_dir) as conn:
        for table_name, query_name in query_by_table.items():
            assert_same_rows(
                audit_layer.read(table_name),
                conn.sql(sql_for(query_name)).fetchall(),
                table_name,
            )


def test_audits_csv_extract_with_missing_and_unknown_columns(spark, tmp_path):
    (tmp_path / "extract.csv").write_bytes("id;nº.posto\n1;NA\n1;7\n".encode("latin-1"))
    audit_layer = report.audit_snapshot(
        spark, str(tmp_path / "extract.csv"), str(tmp_path / "audit"), date(2026, 1, 1)
    )
    assert_same_rows(
        audit_layer.read(report.HEADLINE_TABLE),
        [(2, 1, 0, "nº.posto", 1, 0, 0, 2, None, None, 0, 0)],
    )
    assert_same_rows(
        audit_layer.read("column_types"),
        [("id", 1, 2, "bigint", 0), ("nº.posto", 2, 1, "bigint", 0)],
    )


def test_skips_rules_that_require_missing_total_columns(spark):
    raw_df = make_df(
        spark, "raw_persons", [raw_row(), raw_row(latitude=None, longitude="-80")]
    ).drop("pessoas", "feridos")
    violations = dict(consistency.count_rule_violations(raw_df).collect())
    assert violations == {
        1: 0,
        2: 0,
        3: None,
        4: None,
        5: 0,
        6: 0,
        7: 1,
        consistency.ANY_RULE: 1,
    }


def test_accepts_person_id_column_alias(spark):
    raw_df = make_df(spark, "raw_persons", [raw_row(), raw_row(), raw_row(pesid=None)])
    counts_df = structure.raw_value_counts(
        raw_df.withColumnRenamed("pesid", "id_envolvido"), ["pesid"]
    )
    assert_same_rows(
        structure.compute_rows_per_key(counts_df).filter("key_name = 'pesid'"),
        [("pesid", 2, 1.5, 2)],
    )


def test_counts_one_person_per_row_when_person_id_column_is_missing(spark):
    raw_df = make_df(spark, "raw_persons", [raw_row()] * 3).drop("pesid")
    rows_per_key_df = structure.compute_rows_per_key(
        structure.raw_value_counts(raw_df, ["pesid"]), raw_df.columns
    )
    assert_same_rows(
        rows_per_key_df.filter("key_name = 'pesid'"), [("pesid", 3, 1.0, 1)]
    )


def test_schema_inference_does_not_shuffle_values(spark, sample_dir):
    plan = plan_of(queries.infer_raw_schema(spark, sample_dir))
    shuffles = [line for line in plan.splitlines() if "Exchange" in line]
    assert shuffles and not any("value" in line for line in shuffles)


def test_each_rule_flags_only_violating_rows(spark):
    injured = {
        "ilesos": "0",
        "feridos_leves": "1",
        "feridos": "1",
        "classificacao_acidente": "Com Vítimas Feridas",
    }
    rows = {
        "": raw_row(),
        "1": raw_row(ilesos="-1", pessoas="-1"),
        "2": raw_row(**injured, id_veiculo="0"),
        "3": raw_row(feridos="2"),
        "4": raw_row(pessoas="2"),
        "5": raw_row(classificacao_acidente="Com Vítimas MORTAS"),
        "6": raw_row(**injured | {"classificacao_acidente": "sem vitimas"}),
        "7": raw_row(latitude="0,0"),
        "3,4,7": raw_row(feridos="2", pessoas="2", longitude="2,35"),
    }
    raw_df = make_df(
        spark, "raw_persons", [row | {"id": expected} for expected, row in rows.items()]
    )
    assert_same_rows(
        consistency.flag_rule_violations(raw_df).select("id", "broken_rules"),
        zip(rows, rows, strict=True),
    )


def test_casts_to_inferred_types_and_nulls_invalid_values(spark):
    valid_row = ("040", "2,5", "4/3/2023", " Sol", None)
    invalid_row = ("1.5", "x", "31/02/2023", "NA", "")
    raw_df = spark.createDataFrame(
        [valid_row] * 99 + [invalid_row],
        "whole string, `km.1` string, day string, sky string, no string",
    )
    typed_df = structure.cast_to_inferred_types(raw_df)
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "date",
        "string",
        "string",
    ]
    assert_same_rows(
        typed_df, [(40, 2.5, date(2023, 3, 4), " Sol", None)] * 99 + [(None,) * 5]
    )


def test_casting_sample_data_nulls_only_type_mismatches(spark, sample_dir):
    typed_df = queries.typed_raw_records(spark, sample_dir)
    non_null_counts = typed_df.agg(*map(F.count, typed_df.columns)).first()
    with connect_duckdb(sample_dir) as conn:
        expected = conn.sql(sql_for("infer_raw_schema")).select(
            "column_name, column_type, present - misfits"
        )
        assert_same_rows(
            (
                (*column, n)
                for column, n in zip(typed_df.dtypes, non_null_counts, strict=True)
            ),
            expected.fetchall(),
        )


def test_dates_are_parsed_after_grouping_and_not_per_row(spark, sample_dir, capsys):
    queries.monthly_raw_volume(spark, sample_dir).explain("formatted")
    before_shuffle, _, after_shuffle = capsys.readouterr().out.partition(") Exchange")
    assert "RLIKE" in after_shuffle
    assert "RLIKE" not in before_shuffle


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    estimates = queries.approx_column_cardinality(spark, data_dir).collect()
    with connect_duckdb(data_dir) as conn:
        assert [row.column_name for row in estimates] == conn.table(
            "raw_persons"
        ).columns
        for name, non_null_count, estimate in estimates:
            [exact] = conn.sql(
                f"SELECT count({name}), count(DISTINCT {name}) FROM raw_persons"
            ).fetchall()
            assert non_null_count == exact[0] and is_within_tolerance(
                estimate, exact[1]
            ), name


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    with connect_duckdb(data_dir) as conn:
        values_by_metric = (
            conn.sql(sql_for("accident_rollup"))
            .df()[["people", "vehicles"]]
            .to_dict("series")
        )
        for name in ("idade", "km", "latitude", "longitude"):
            parse_as_km_sql = f"WITH unclean AS (SELECT {name} AS km FROM raw_persons) FROM ({sql_for('cleaned_rows')})"
            values_by_metric[name] = (
                conn.sql(parse_as_km_sql).select("km").df()["km"].dropna()
            )
    estimates = queries.approx_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * sum(
        len(values) > 0 for values in values_by_metric.values()
    )
    for metric, percentile, value_count, estimate in estimates:
        values = values_by_metric[metric]
        ranks = np.arange((values < estimate).sum(), (values <= estimate).sum()) + 1
        assert value_count == len(values)
        assert (
            np.abs(ranks - percentile * value_count / 100).min()
            <= 0.002 * value_count + 1
        )


def test_frequent_keys_match_exact_counts_at_one_percent_threshold(spark, data_dir):
    reference_sql = """
        SELECT name, value, count(*), (SELECT count(*) FROM raw_persons)
        FROM raw_persons UNPIVOT (value FOR name IN (id, pesid, id_veiculo, br, uf, causa_acidente))
        GROUP BY name, value HAVING 100 * count(*) >= (SELECT count(*) FROM raw_persons)
    """
    with connect_duckdb(data_dir) as conn:
        assert_same_rows(
            queries.approx_frequent_keys(spark, data_dir),
            conn.sql(reference_sql).fetchall(),
        )


def test_selection_estimates_are_within_tolerance(spark, data_dir):
    estimates = sorted(dashboard.approx_selection_accidents(spark, data_dir).collect())
    with connect_duckdb(data_dir) as conn:
        exact = sorted(conn.sql(sql_for("selection_kpis")).fetchall())
    for estimate, (selection_id, accidents, fatal_accidents, involved, _) in zip(
        estimates, exact, strict=True
    ):
        assert estimate[:2] == (selection_id, involved)
        assert is_within_tolerance(estimate.accidents_estimate, accidents)
        assert is_within_tolerance(estimate.fatal_accidents_estimate, fatal_accidents)


def test_sketch_size_is_bounded_and_equivalent_selections_get_equal_estimates(
    spark, tmp_path
):
    persons_df = spark.range(1_200_000).selectExpr(
        "id", "2021 + int(id % 3) AS ano", "'ma' AS uf", "id % 10 = 0 AS fatal"
    )
    sketches_df = selections.store_sketches(persons_df, str(tmp_path))
    assert sketches_df.agg(F.max(F.length("accidents"))).first()[0] < 300_000
    selections_df = spark.sql(
        """SELECT * FROM VALUES (1, array(2021, 2022, 2023), array('ma')), (2, array(2023, 1999, 2022, 2021), array())
           AS made_up(selection_id, anos, ufs)"""
    )
    first, second = (
        selections.estimate_selection_accidents(sketches_df, selections_df)
        .drop("selection_id")
        .collect()
    )
    assert first == second
    assert is_within_tolerance(
        first.accidents_estimate, 1_200_000
    ) and is_within_tolerance(first.fatal_accidents_estimate, 120_000)
