"""Check queries on a few synthetic records against hand-computed results, independent of any errors in the SQL."""

from datetime import date, datetime

import pytest

from roadmart.catalog import QUERIES
from tests.made_up import feed_row, raw_row, trusted_row, write_tables
from tests.support import assert_same_rows

MARCH = date(2023, 3, 4)
APRIL = date(2023, 4, 1)
NEW_YEAR = date(2026, 1, 1)
FATAL_FIELDS = {"estado_fisico": "óbito"}
NULL_COORDINATES = {"latitude": None, "longitude": None}

# Accident 1 has a duplicate row, a pedestrian fatality with no vehicle, and one row with a different state and month.
# Accident 2 has null coordinates. Accident 3 falls after the analysis period and has two conflicting rows.
TRUSTED = [
    trusted_row(),
    trusted_row(),
    trusted_row(pesid="12", id_veiculo="0", tipo_envolvido="pedestre", **FATAL_FIELDS),
    trusted_row(pesid="13", id_veiculo="22", uf="pi", data_inversa=APRIL),
    trusted_row(
        id=2, pesid="14", id_veiculo="23", uf="rs", **FATAL_FIELDS, **NULL_COORDINATES
    ),
    trusted_row(
        id=3,
        pesid="0",
        id_veiculo="24",
        data_inversa=NEW_YEAR,
        tipo_envolvido="testemunha",
    ),
    trusted_row(id=3, pesid="15", id_veiculo="24", data_inversa=NEW_YEAR, br="10"),
]

# Accident 1 reports one person but has two. Accident 2 is labelled casualty-free, and its person uninjured and dead.
RAW = [
    raw_row(data_inversa="2026-01-01", idade="NA"),
    raw_row(
        data_inversa="1/1/2026",
        pesid="12",
        id_veiculo="0",
        causa_acidente=" SONO",
        feridos_leves="2",
    ),
    raw_row(
        id="2",
        data_inversa="2026-01-02",
        pesid="13",
        id_veiculo="0",
        uf="XX",
        mortos="1",
        idade=None,
        sexo="",
    ),
    raw_row(id="3", data_inversa="2026-01-05", pesid="14", id_veiculo="23", uf=" ma"),
    raw_row(
        id="4",
        data_inversa="2025-12-31",
        pesid="15",
        id_veiculo="24",
        causa_acidente="Chuva",
    ),
    raw_row(id="5", data_inversa="ontem", pesid="16", id_veiculo="25", idade=""),
]

# Accident 1 is reported as uninjured and then as fatal, but the reports arrive out of order. Record 3 is duplicated.
FEED = [
    feed_row(1, 2, estado_fisico="Óbito"),
    feed_row(2, 1),
    *[feed_row(3, 1, id=2, data_inversa="2023-01-01", idade="NA")] * 2,
    feed_row(4, 24, id=None, uf="XX"),
]
FIRST_SENT = datetime(2023, 3, 5, 1)
SECOND_SENT = datetime(2023, 3, 5, 2)

# Maps each query name to the columns to check (None for all) and the expected rows.
EXAMPLES = {
    "fact_table": (
        "id_acidente_original id_veiculo_original is_fatal total_veiculos_no_acidente qtd_registros_envolvidos",
        [
            *[(1, "21", 0, 3, 1), (3, "24", 0, 1, 1)] * 2,
            (1, "0", 1, 3, 1),
            (1, "22", 0, 3, 1),
            (2, "23", 1, 1, 1),
        ],
    ),
    "star_join": (
        "id_acidente_original trimestre dia_da_semana uf latitude tipo_envolvido",
        [
            *[(1, 1, 6, "ma", -2.53, "condutor")] * 2,
            (1, 1, 6, "ma", -2.53, "pedestre"),
            (1, 2, 6, "pi", -2.53, "condutor"),
            (2, 1, 6, "rs", None, "condutor"),
            (3, 1, 4, "ma", -2.53, "testemunha"),
            (3, 1, 4, "ma", -2.53, "condutor"),
        ],
    ),
    "kpi_by_state": (None, [("ma", 2, 5), ("pi", 1, 1), ("rs", 1, 1)]),
    "normalize_accidents": (
        "id data_inversa uf br people vehicles deaths source_rows",
        [
            (1, MARCH, "ma", "135", 3, 2, 1, 4),
            (2, MARCH, "rs", "135", 1, 1, 1, 1),
            (3, NEW_YEAR, "ma", "10", 1, 1, 0, 2),
        ],
    ),
    "severity_by_role": (
        "role_name involved role_pct",
        [("Condutor", 3, 75.0), ("Condutor", 1, 25.0), ("Pedestre", 1, 100.0)],
    ),
    "top_highways": (None, [(1, "135", "BR-135", "MA, PI, RS", 2)]),
    "fatal_density": (None, [(-2.53, -44.3, "ma", 1)]),
    "overall_lethality": (None, [(5, 2, 40.0)]),
    "monthly_seasonality": (None, [("2023", 3, "Mar", 2), ("2023", 4, "Abr", 1)]),
    "kpi_cube": (
        "accidents fatal_accidents involved",
        # National, Nordeste, ma, pi, Sul and rs totals for all time, 2023, 2023 Q1, 2023 Q2, 2026 and 2026 Q1.
        [(3, 2, 7), (2, 1, 6), (2, 1, 5), (1, 0, 1), (1, 1, 1), (1, 1, 1)]
        + [(2, 2, 5), (1, 1, 4), (1, 1, 3), (1, 0, 1), (1, 1, 1), (1, 1, 1)]
        + [(2, 2, 4), (1, 1, 3), (1, 1, 3), (1, 1, 1), (1, 1, 1)]
        + [(1, 0, 1)] * 3
        + [(1, 0, 2)] * 6,
    ),
    "selection_kpis": (
        None,
        [(1, 2, 1, 6, 50.0), (2, 1, 0, 1, 0.0), (3, 0, 0, 0, 0.0)],
    ),
    "mean_vehicles_by_role": (
        None,
        [(1, "pedestre", 1, 3.0), (2, "condutor", 5, 2.2), (3, "testemunha", 1, 1.0)],
    ),
    "monthly_series": (
        None,
        [(2023, 3, "03/2023", 2), (2023, 4, "04/2023", 1), (2026, 1, "01/2026", 1)],
    ),
    "fatality_by_role": (
        None,
        [(1, "Condutor", 5, 1, 20.0), (2, "Pedestre", 1, 1, 100.0)],
    ),
    "modelling_report": (
        "label amount measure",
        [("ma", 5, 71.43), ("pi", 1, 14.29), ("rs", 1, 14.29)]
        + [("pedestre", 1, 3.0), ("condutor", 5, 2.2), ("testemunha", 1, 1.0)]
        + [("03/2023", 2, None), ("04/2023", 1, None), ("01/2026", 1, None)],
    ),
    "accident_conflicts": ("id odd_rows", [(1, 1), (1, 1), (3, 1)]),
    "placeholder_ids": (None, [("id_veiculo", "0", 2, 2, 2 / 6)]),
    "worst_column": (None, [("idade", 3, 50.0, "50.00%")]),
    "missing_by_year": (
        None,
        [
            ("idade", 2026, 4, 2, 50.0),
            ("idade", 2025, 1, 0, 0.0),
            ("idade", None, 1, 1, 100.0),
        ],
    ),
    "missing_by_state": (
        None,
        [
            ("idade", "MA", 4, 2, 50.0),
            ("idade", "XX", 1, 1, 100.0),
            ("idade", " ma", 1, 0, 0.0),
        ],
    ),
    "missing_patterns": (
        None,
        [("", 0, 3, 3 / 6), ("idade", 1, 2, 2 / 6), ("idade,sexo", 2, 1, 1 / 6)],
    ),
    "accident_level_rules": (
        "id totals_differ label_differs",
        [(1, True, True), (2, True, True)],
    ),
    "invalid_states": (None, [("XX", 1, 1)]),
    "category_cardinality": (
        None,
        [("causa_acidente", 3, 2), ("condicao_meteorologica", 1, 1)]
        + [("fase_dia", 1, 1), ("classificacao_acidente", 1, 1)],
    ),
    "accident_rollup": (
        "id people vehicles deaths slight deaths_per_slight",
        [
            ("1", 2, 2, 0, 2, 0.0),
            ("2", 1, 1, 1, 0, None),
            *((name, 1, 1, 0, 0, None) for name in "345"),
        ],
    ),
    "outlier_accidents": (
        None,
        [("1", "people", 2.0, 1.0), ("1", "vehicles", 2.0, 1.0)],
    ),
    "date_coverage": (
        None,
        [(1, date(2025, 12, 31), date(2026, 1, 5), "31/12/2025", "05/01/2026")],
    ),
    "future_dates": (
        None,
        [
            ("2026-01-02", date(2026, 1, 2), 1, 2),
            ("2026-01-05", date(2026, 1, 5), 1, 2),
        ],
    ),
    "date_gaps": (None, [(date(2026, 1, 3),), (date(2026, 1, 4),)]),
    "monthly_raw_volume": (None, [("2025-12", 1), ("2026-01", 4)]),
    "accident_history": (
        None,
        [
            (1, 1, None, FIRST_SENT, None, 4, 1),
            (1, 2, FIRST_SENT, SECOND_SENT, 1, 1, 0),
            (1, 3, SECOND_SENT, None, 2, 1, 1),
            (2, 1, None, FIRST_SENT, None, 1, 1),
            (2, 2, FIRST_SENT, None, 1, 1, 0),
            (3, 1, None, None, None, 2, 0),
        ],
    ),
    "stream_monthly_kpis": (
        None,
        [("ma", "2023-03", 2, 1, 1, 100.0), ("ma", "2023-01", 1, 1, 0, 0.0)],
    ),
    "stream_quality_monitor": (
        None,
        [
            (date(2023, 2, 27), 4, 3, 0, 0, 1, 1, 0),
            (date(2023, 3, 6), 1, 1, 1, 1, 0, 0, 0),
        ],
    ),
    "stream_accident_status": (
        None,
        [(1, 2, 2, SECOND_SENT, 1, 1, True), (2, 1, 1, FIRST_SENT, 1, 0, False)],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    regions = {"ma": "Nordeste", "pi": "Nordeste", "rs": "Sul"}
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        trusted_persons=TRUSTED,
        raw_persons=RAW,
        report_feed=FEED,
        state_regions=[{"uf": uf, "regiao": region} for uf, region in regions.items()],
        dashboard_selections=[
            {"selection_id": 1, "anos": [2023, 2026], "regioes": ["Nordeste"]},
            {"selection_id": 2, "anos": [2023], "regioes": ["Sul"], "ufs": ["pi"]},
            {"selection_id": 3, "anos": [2022]},
            {"selection_id": 4, "anos": []},
        ],
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_results(spark, data_dir, name):
    columns, expected = EXAMPLES[name]
    assert_same_rows(
        QUERIES[name](spark, data_dir).select((columns or "*").split()), expected
    )
