"""Builders for test input tables. All records are synthetic, and many values are intentionally malformed."""

import io
import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roadmart.domain import REGIONS, STATE_CODES
from roadmart.layouts import COUNTERS, RAW_COLUMNS
from roadmart.plans.persons import person_rows
from roadmart.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}
_SCHEMAS = {
    **SCHEMAS,
    "raw_persons": ", ".join(f"{name} string" for name in RAW_COLUMNS),
}

_MISSING_VALUES = [None, "", "NA", " NA ", "  ", "na"]


def table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Missing columns are null and extra columns are dropped."""
    fields = (field.split() for field in _SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields})
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(table(table_name, rows))


def make_persons_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Convert trusted rows to the persons DataFrame used by the analyses."""
    return person_rows(make_df(spark, "trusted_persons", rows))


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table to `folder` as Parquet. Tables with no rows given are written empty."""
    folder.mkdir(exist_ok=True)
    for name in _SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
            write_statistics=False,
        )
    return str(folder)


def raw_row(**overrides) -> dict:
    """Return a raw row that passes all validation rules, with optional overrides."""
    return {
        "id": "1",
        "pesid": "11",
        "data_inversa": "2023-03-04",
        "horario": "08:30:00",
        "uf": "MA",
        "br": "135",
        "km": "12,5",
        "causa_acidente": "Sono",
        "tipo_acidente": "Batida",
        "classificacao_acidente": "Sem Vítimas",
        "fase_dia": "Dia",
        "condicao_metereologica": "Chuva",
        "tipo_pista": "Simples",
        "tracado_via": "Reta",
        "id_veiculo": "21",
        "tipo_envolvido": "Condutor",
        "estado_fisico": "Ileso",
        "idade": "40",
        "sexo": "Feminino",
        "ilesos": "1",
        "feridos_leves": "0",
        "feridos_graves": "0",
        "mortos": "0",
        "ignorados": "0",
        "feridos": "0",
        "pessoas": "1",
        "latitude": "-2,53",
        "longitude": "-44,3",
        **overrides,
    }


def trusted_row(**overrides) -> dict:
    """Return the cleaned equivalent of `raw_row()`, with optional overrides."""
    return {
        "id": 1,
        "id_veiculo": "21",
        "pesid": "11",
        "data_inversa": date(2023, 3, 4),
        "uf": "ma",
        "br": "135",
        "latitude": -2.53,
        "longitude": -44.3,
        "causa_acidente": "sono",
        "classificacao_acidente": "sem vítimas",
        "condicao_meteorologica": "chuva",
        "fase_dia": "dia",
        "sexo": "feminino",
        "estado_fisico": "ileso",
        "tipo_envolvido": "condutor",
        "idade": 40,
        "mortos": 0,
        "feridos_leves": 0,
        "feridos_graves": 0,
        "ilesos": 1,
        "ignorados": 0,
        **overrides,
    }


def feed_row(record_id: int, batch_id: int, **overrides) -> dict:
    """Return a valid feed record. Unless overridden, `sent_at` increases with `batch_id`."""
    sent_at = datetime(2023, 3, 5) + timedelta(hours=batch_id)
    envelope = {
        "record_id": record_id,
        "batch_id": batch_id,
        "sent_at": sent_at,
        "id": 1,
    }
    return raw_row(condicao_meteorologica="Chuva") | envelope | overrides


def csv_bytes(
    rows: list[dict], header=RAW_COLUMNS, line_terminator: str = "\n"
) -> bytes:
    lines = [list(header), *([row.get(name) for name in header] for row in rows)]
    quoted_lines = (
        ['"' + (value or "").replace('"', '""') + '"' for value in line]
        for line in lines
    )
    return "".join(";".join(line) + line_terminator for line in quoted_lines).encode(
        "latin-1"
    )


def zip_bytes(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def archive_row(archive_id: int, content: bytes | None, year: int = 2023) -> dict:
    return {
        "archive_id": archive_id,
        "extract_year": year,
        "fetched_at": datetime(2026, 1, 2),
        "content": content,
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build small tables with edge-case values and ties, skewed towards one accident, location, batch and row."""
    rng = random.Random(seed)
    raw_rows = [_make_edge_case_raw_row(rng) for _ in range(1200)]
    trusted_rows = [_make_edge_case_trusted_row(rng) for _ in range(1500)]
    periods = [
        ("2022-12-24", "2023-01-03"),
        ("2023-01-01", "2023-03-31"),
        ("2024-05-02", "2024-05-01"),
    ]
    periods += [
        ("2021-01-01", "2021-12-31"),
        ("2030-01-01", "2030-01-01"),
        ("2025-06-01", "2025-09-30"),
    ]
    selections = [
        ([2021, 2021, None, 2024], None, None),
        ([2023], ["Sul", "Sul", None], []),
        ([2023, 2027], ["Sul"], ["ma", "ma", None, "MA"]),
        ([2022], ["Atlântida"], [None]),
        ([2022], [], ["zz"]),
        ([1999], [], []),
        ([None], ["Sul"], []),
        ([], [], ["ma"]),
        (None, None, None),
    ]
    return {
        "raw_persons": raw_rows + raw_rows[:1] * 400 + [{}, {}],
        "trusted_persons": trusted_rows + trusted_rows[:1] * 400,
        "report_feed": _make_edge_case_feed(rng),
        "state_regions": [
            {"uf": uf, "regiao": region}
            for region, states in REGIONS.items()
            for uf in states
            if uf != "ap"
        ],
        "holiday_periods": [
            {
                "holiday_id": n,
                "holiday_name": "Festa",
                "first_date": date.fromisoformat(start),
                "last_date": date.fromisoformat(end),
            }
            for n, (start, end) in enumerate(periods)
        ],
        "dashboard_selections": [
            {"selection_id": n, "anos": years, "regioes": regions, "ufs": states}
            for n, (years, regions, states) in enumerate(selections)
        ],
    }


def _sample_accident(rng: random.Random) -> tuple[int, random.Random]:
    """Return an accident id and an RNG seeded so that most of that accident's rows share the same attributes."""
    accident_id = (
        7 if rng.random() < 0.35 else rng.choice([-1, 0, 2**62, *range(100, 350)])
    )
    return accident_id, random.Random(
        accident_id if rng.random() < 0.8 else rng.random()
    )


def _make_edge_case_trusted_row(rng: random.Random) -> dict:
    accident_id, accident_rng = _sample_accident(rng)
    typical_coords = [
        (
            round(accident_rng.uniform(-0.9, -0.1), 2),
            round(accident_rng.uniform(-51, -49), 2),
        )
    ] * 14
    edge_case_coords = [
        (None, None),
        (None, -50.0),
        (0.0, None),
        (0.0, 0.0),
        (-0.0, -50.0),
        (0.0, -50.0),
        (float("nan"), -50.0),
    ]
    latitude, longitude = accident_rng.choice(
        [
            *typical_coords,
            *edge_case_coords,
            (6.0, -34.0),
            (-34.0, -74.0),
            (48.85, 2.35),
        ]
    )
    return trusted_row(
        id=accident_id,
        data_inversa=date(2020, 11, 1) + timedelta(days=accident_rng.randrange(2300)),
        uf=accident_rng.choice([*STATE_CODES[:12], "ma", "ma", "MA", "rs", "xx", ""]),
        br=accident_rng.choice(["0", "", "10", "101", "1010", "9", "40", "116"]),
        latitude=latitude,
        longitude=longitude,
        condicao_meteorologica=accident_rng.choice(
            ["chuva", "sol", "nao_informado", ""]
        ),
        fase_dia=accident_rng.choice(["dia", "noite", "na"]),
        causa_acidente=rng.choice(
            [
                "sono",
                "Sono",
                "nao_informado",
                "",
                "a=b",
                "texto\nlongo " * 300 + rng.choice("ab"),
            ]
        ),
        id_veiculo=rng.choice(["0", "10", "9", "é", "Z", str(rng.randrange(40))]),
        pesid=rng.choice(["0", "1", "😀", "Ａ", str(rng.randrange(400))]),
        tipo_envolvido=rng.choice(
            [
                "condutor",
                "CONDUTOR",
                "pedestre",
                "pedestre",
                "testemunha",
                "nao_informado",
                "",
                "é o tal",
            ]
        ),
        estado_fisico=rng.choice(
            ["ileso"] * 9 + ["óbito", "ÓBITO", "Morto", "obito", " morto", "mortos"]
        ),
        sexo=rng.choice(["feminino", "masculino", ""]),
        idade=rng.choice([0, 1, 30, 70, 110, 111, 1990]),
        mortos=rng.randrange(2),
    )


def _make_edge_case_raw_row(rng: random.Random) -> dict:
    accident_id, accident_rng = _sample_accident(rng)
    day = date(2025, 9, 1) + timedelta(days=accident_rng.randrange(150))
    nonstandard_dates = [
        f"{day:%d/%m/%Y}",
        f"\xa0{day.day}/{day.month}/{day.year} ",
        f"{day:%Y/%m/%d}",
        f"{day} 7:5:9",
    ]
    date_strings = [f"{day}"] * 12 + nonstandard_dates
    counts = (
        ["0"] * 12
        + ["1"] * 6
        + ["2.5", " 1 ", "1e1", "x", "1,0", "99999999999", *_MISSING_VALUES]
    )
    raw_id = rng.choice(
        [str(accident_id)] * 30
        + [
            f" {accident_id}.0",
            f"{accident_id}e0",
            "x1",
            "1e30",
            "1.5",
            *_MISSING_VALUES,
        ]
    )
    has_invalid_id = raw_id in ("x1", *_MISSING_VALUES)
    return raw_row(
        id=raw_id,
        data_inversa=accident_rng.choice(
            [
                *date_strings * 2,
                "31/02/2023",
                "2023",
                "0000-01-01",
                f"{day}\t",
                "04/03/23",
                *_MISSING_VALUES,
            ]
        ),
        horario=accident_rng.choice(
            [
                "08:30:00",
                "8:30:00",
                " 23:59:59 ",
                "00:00:00",
                "24:00:00",
                "8:3:0",
                "10:60:00",
                None,
            ]
        ),
        uf=(
            rng.choice(["XX", "M A", *_MISSING_VALUES])
            if has_invalid_id
            else accident_rng.choice(["MA", "MA", " ma\xa0", "Rs", "AP"])
        ),
        br=accident_rng.choice(
            ["040", "40", "40.0", "4e1", "6.5", "7.5", "40,0", "0", "1e12", "s/n", None]
        ),
        km=accident_rng.choice(
            [f"{accident_rng.randrange(90)},5"] * 12
            + ["0", "9.9995", "39,9996", "-1", "10000", "9999,9", "1e400", None]
        ),
        latitude=accident_rng.choice(
            [f"-{accident_rng.randrange(1, 30)},25"] * 9
            + ["-34", "6.1", "0", "-0,0", "1.234,5", "NaN", None]
        ),
        longitude=accident_rng.choice(["-44,3"] * 8 + ["-74", "-80", " -50.5 ", "NA"]),
        causa_acidente=rng.choice(
            [
                "Sono",
                " SONO",
                'diz "parou"; e\r\nseguiu\n',
                "€ 😀",
                "#",
                "\\",
                *_MISSING_VALUES,
            ]
        ),
        classificacao_acidente=accident_rng.choice(
            [
                "Sem Vítimas",
                "SEM VITIMAS",
                "Com Vítimas Mortas",
                "Com Vítimas Feridas",
                None,
            ]
        ),
        tipo_pista=accident_rng.choice(
            ["Simples", " simples ", "Dupla", *_MISSING_VALUES]
        ),
        tracado_via=accident_rng.choice(
            ["Reta", "Curva;Reta", " reta ; RETA;;", ";", "NA;Ponte", *_MISSING_VALUES]
        ),
        id_veiculo=rng.choice(
            [f"{accident_id}{rng.randrange(3)}"] * 20 + ["0", " 0", *_MISSING_VALUES]
        ),
        pesid=rng.choice(
            [f"{accident_id}{rng.randrange(50)}"] * 20
            + ["0", " 5 ", "5", *_MISSING_VALUES]
        ),
        estado_fisico=rng.choice(
            ["Ileso"] * 12
            + [" ÓBITO\xa0", "Morto", "obito", "morto\t", *_MISSING_VALUES]
        ),
        idade=rng.choice(
            ["-3" if has_invalid_id else "3", "40", "40 anos", *_MISSING_VALUES]
        ),
        mortos=rng.choice(["-1" if has_invalid_id else "-0.4", *counts]),
        **{name: rng.choice(counts) for name in (*COUNTERS[1:], "feridos", "pessoas")},
    )


def _make_edge_case_feed(rng: random.Random) -> list[dict]:
    records = []
    for record_id in range(1600):
        batch_id = 1 if rng.random() < 0.45 else rng.randrange(2, 60)
        row = _make_edge_case_raw_row(rng) | {
            "id": rng.choice([_sample_accident(rng)[0]] * 20 + [None, 5000 + batch_id])
        }
        if batch_id % 7:
            row |= {
                "uf": rng.choice(["MA", "rs "]),
                "idade": rng.choice(["30", "NA"]),
                "mortos": "0",
            }
        sent_at = datetime(2025, 10, 5, 23, 30) + timedelta(
            days=batch_id * 37 % 20 * 5, hours=record_id % 11 // 10
        )
        records.append(feed_row(record_id, batch_id, **row, sent_at=sent_at))
    deliveries = records + rng.sample(records, 150) + records[:1] * 400
    rng.shuffle(deliveries)
    return deliveries
