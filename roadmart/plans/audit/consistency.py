"""Row-level consistency checks. The rules flag a raw row when:

1. A count column or the total number of people is negative.
2. There are victims but no vehicle.
3. Slight and serious injuries do not sum to the total injured.
4. The five count columns do not sum to the total number of people.
5. The classification indicates deaths, but the row has none.
6. The classification indicates no victims, but the row has some.
7. A coordinate is zero or lies outside the country.

Rules 3 and 4 are skipped if the source schema lacks the corresponding total column.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.domain import (
    BRAZIL_BBOX,
    DEATHS_LABEL,
    NO_VICTIMS_LABEL,
    UNKNOWN_ID,
    BoundingBox,
)
from roadmart.functions import parsing
from roadmart.functions.columns import split_codegen, sum_if
from roadmart.layouts import COUNTERS, KEY_COLUMNS, TOTALS
from roadmart.operators.profiling import aggregate_findings, parse_distinct
from roadmart.sources.drift import with_raw_columns

RULE_NUMBERS = range(1, 8)

# Sentinel `rule_no` for rows that violate at least one rule.
ANY_RULE = 0

_CLASSIFICATION_COLUMN = "classificacao_acidente"


@dataclass(frozen=True)
class RuleSettings:
    """Valid coordinate bounds, and regexes matching lowercase classifications that indicate deaths or no victims."""

    box: BoundingBox = BRAZIL_BBOX
    deaths_label: str = DEATHS_LABEL
    no_victims_label: str = NO_VICTIMS_LABEL


DEFAULT_SETTINGS = RuleSettings()


def count_rule_violations(
    raw_df: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the violating rows for each `rule_no` and for `ANY_RULE`. `violations` is null for skipped rules.

    A single scan pre-aggregates the rows to the few distinct combinations of rule inputs.
    """
    count_exprs = _parse_count_columns()
    flagged_df = _with_row_flags(raw_df, settings.box)
    distinct_df = parse_distinct(
        flagged_df,
        [*count_exprs, _CLASSIFICATION_COLUMN, "no_vehicle", "misplaced"],
        count_exprs,
    )
    rules = _build_violation_conditions(raw_df.columns, settings)
    rules[ANY_RULE] = F.greatest(*rules.values())
    findings = [
        {
            "rule_no": rule_no,
            "violations": (
                sum_if(rules[rule_no], "row_count") if rule_no in rules else None
            ),
        }
        for rule_no in (*RULE_NUMBERS, ANY_RULE)
    ]
    return aggregate_findings(distinct_df, findings)


def flag_rule_violations(
    raw_df: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag each raw row with the rules it violates, so that violation counts can be traced to source records.

    Returns the raw keys and classification, the parsed counts and coordinates, and `broken_rules`, a comma-separated
    list of violated rule numbers.
    """
    count_exprs = _parse_count_columns()
    rules = _build_violation_conditions(raw_df.columns, settings)
    broken_rules = F.concat_ws(
        ",",
        *(F.when(is_violated, str(rule_no)) for rule_no, is_violated in rules.items())
    )
    parsed_df = _with_row_flags(raw_df, settings.box).withColumns(
        split_codegen(count_exprs)
    )
    return parsed_df.select(
        *KEY_COLUMNS,
        _CLASSIFICATION_COLUMN,
        *count_exprs,
        "latitude",
        "longitude",
        broken_rules.alias("broken_rules")
    )


def _build_violation_conditions(
    source_columns: Collection[str], settings: RuleSettings
) -> dict[int, Column]:
    """Map each applicable rule number to a predicate that is true for parsed rows violating the rule."""
    has_victims = F.greatest("mortos", "feridos_leves", "feridos_graves") > 0
    classification = F.lower(_CLASSIFICATION_COLUMN)
    rules = {
        1: F.least(*COUNTERS, "pessoas") < 0,
        2: has_victims & F.col("no_vehicle"),
        3: F.col("feridos_leves") + F.col("feridos_graves") != F.col("feridos"),
        4: sum(map(F.col, COUNTERS)) != F.col("pessoas"),
        5: classification.rlike(settings.deaths_label) & (F.col("mortos") == 0),
        6: classification.rlike(settings.no_victims_label) & has_victims,
        7: F.col("misplaced"),
    }
    if "feridos" not in source_columns:
        del rules[3]
    if "pessoas" not in source_columns:
        del rules[4]
    return rules


def _parse_count_columns() -> dict[str, Column]:
    return {name: parsing.parse_count(name) for name in (*COUNTERS, *TOTALS)}


def _with_row_flags(raw_df: DataFrame, bbox: BoundingBox) -> DataFrame:
    """Parse the coordinates and reduce the high-cardinality columns to the `no_vehicle` and `misplaced` flags."""
    coordinates = {
        name: parsing.parse_number(name) for name in ("latitude", "longitude")
    }
    flags = {
        "no_vehicle": parsing.is_missing("id_veiculo")
        | (F.col("id_veiculo") == UNKNOWN_ID),
        "misplaced": _is_invalid_coordinate("latitude", bbox.south, bbox.north)
        | _is_invalid_coordinate("longitude", bbox.west, bbox.east),
    }
    return with_raw_columns(raw_df).withColumns(coordinates).withColumns(flags)


def _is_invalid_coordinate(
    column: str, lower_bound: float, upper_bound: float
) -> Column:
    degrees = F.col(column)
    return (degrees == 0) | ~degrees.between(lower_bound, upper_bound)
