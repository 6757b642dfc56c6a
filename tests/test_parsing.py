"""Tests for parsing numbers, dates and codes. Inputs are synthetic, and most are intentionally malformed."""

import math
import random
import re
from datetime import date
from fractions import Fraction

import pyarrow as pa
import pytest

from roadmart.functions import parsing
from tests.support import settings

CASES = {
    parsing.parse_id: {
        "42": 42,
        "1e+05": 100_000,
        "\xa0-12.5 ": -13,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807.4": 2**63 - 1,
        "9223372036854775807.5": None,
        "-9223372036854775808": -(2**63),
        "0.49999999999999999999999999999999999999999": 0,
        "0" * 60 + "7": 7,
        "1e-999999999999": 0,
        "0e999999999999": 0,
        **dict.fromkeys(
            [
                "1e999999999999",
                "NA",
                "",
                None,
                "1\n",
                "\t1",
                "1,0",
                "١",
                "0x10",
                "1d",
                "1_000",
                ".",
            ]
        ),
    },
    parsing.parse_count: {
        "2.5": 3,
        "-2.5": -3,
        "2147483647": 2**31 - 1,
        "2147483648": 0,
        "x": 0,
        None: 0,
        "+.5": 1,
    },
    parsing.parse_number: {
        "-2,53": -2.53,
        " -2.53 ": -2.53,
        "5.": 5.0,
        "1,5e2": 150.0,
        **dict.fromkeys(
            ["1.234,5", "NaN", "Infinity", "1e400", "9" * 400, "1f", "-2,5°", None]
        ),
    },
    parsing.is_whole_number: {
        **dict.fromkeys(
            ["040", "1.0", "1e+05", "2.5e1", "100e-2", "-0.0", ".0", "0e-9"], True
        ),
        **dict.fromkeys(
            ["2.5", "1e-400", "1." + "0" * 50 + "1", "105e-2", "1e19", "1,0", None],
            False,
        ),
    },
    parsing.parse_date: {
        **dict.fromkeys(
            ["2023-03-04", "2023-3-4", "2023/3/04", "04/03/2023", " 4/3/2023\xa0"],
            date(2023, 3, 4),
        ),
        "2023-10-01 0:30:0": date(2023, 10, 1),
        "0001-01-01": date.min,
        "31/12/9999": date.max,
        "1582-10-10": date(1582, 10, 10),
        "29/02/2024": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "29/02/1900",
                "31/02/2023",
                "2023",
                "2023-03",
                "04/03/23",
                "0000-01-01",
                "12023-01-01",
                None,
            ]
        ),
        **dict.fromkeys(
            [
                "2023-03-04T10:00:00",
                "2023-03-04 24:00:00",
                "2023-03-04\n",
                "2023/03/04 1:1:1",
                "2023-13-1",
            ]
        ),
    },
    parsing.parse_hour: {
        "08:30:00": 8,
        " 0:00:59": 0,
        "23:59:59": 23,
        "24:00:00": None,
        "8:3:0": None,
        "8h30": None,
    },
    parsing.clean_identifier: {
        " 7 ": "7",
        " NA ": "0",
        "  ": "0",
        None: "0",
        "na": "na",
        "\t7": "\t7",
    },
    parsing.clean_code: {"AP\xa0": "ap", "NA": "na", "": "", None: None},
    parsing.clean_numeric_code: {
        "040": "40",
        "116.0": "116",
        "7.6": "8",
        "6.5": "6",
        "2147483647": "2147483647",
        **dict.fromkeys(["-0.4", "3e9", "2147483648", "1e400", "4,0", None], "0"),
    },
    parsing.clean_category: {
        " ÓBITO ": "óbito",
        "NA": "nao_informado",
        None: "nao_informado",
        " NA ": "na",
        "  ": "",
    },
    parsing.is_missing: {
        None: True,
        "": True,
        "NA": True,
        " NA": False,
        "na": False,
        " ": False,
    },
}


def apply(spark, texts, *parsers) -> dict:
    df = spark.createDataFrame(pa.table({"odd `name`": pa.array(texts, pa.string())}))
    return {
        text: tuple(parsed)
        for text, *parsed in df.select(
            "*", *(parse("odd `name`") for parse in parsers)
        ).collect()
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parser", CASES, ids=lambda parser: parser.__name__)
def test_parser_returns_expected_values(spark, parser, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, list(CASES[parser]), parser) == {
            text: (value,) for text, value in CASES[parser].items()
        }


def test_numeric_parsers_match_exact_arithmetic_on_random_input(spark):
    def parse_exact(text: str) -> tuple:
        if not re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text
        ) or math.isinf(float(text)):
            return None, None, False
        value = Fraction(text)
        rounded = math.floor(abs(value) + Fraction(1, 2)) * (1 if value > 0 else -1)
        fits_int64 = -(2**63) <= rounded < 2**63
        return (
            float(text),
            rounded if fits_int64 else None,
            fits_int64 and value == rounded,
        )

    rng = random.Random(1)
    texts = list(
        {
            "".join(rng.choices("00155949..e+- ", k=rng.randint(1, 6)))
            for _ in range(6000)
        }
    )
    actual = apply(
        spark, texts, parsing.parse_number, parsing.parse_id, parsing.is_whole_number
    )
    assert actual == {text: parse_exact(text) for text in texts}
