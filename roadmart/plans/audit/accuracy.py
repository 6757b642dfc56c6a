"""Accuracy checks: domain violations, inconsistent category spellings, and accident size and severity outliers.

`counts_df` is the output of `structure.raw_value_counts` and must cover the columns being checked.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.domain import STATE_CODES
from roadmart.functions import parsing
from roadmart.functions.columns import sum_if
from roadmart.layouts import RAW_ALIASES
from roadmart.operators.joins import with_total
from roadmart.operators.profiling import aggregate_findings
from roadmart.operators.quantiles import Distribution, unpivot_metrics
from roadmart.sources.drift import with_raw_columns
from roadmart.sources.scratch import materialize

# IQR multipliers for the extreme outlier fence above the third quartile and for the box plot whiskers.
EXTREME_IQR_MULTIPLIER = 3.0
WHISKER_IQR_MULTIPLIER = 1.5

KEY_CATEGORIES = (
    "causa_acidente",
    "condicao_metereologica",
    "fase_dia",
    "classificacao_acidente",
)

# Victim counts map to their raw columns, and severity ratios to their (numerator, denominator).
_VICTIM_COLUMNS = {
    "deaths": "mortos",
    "serious": "feridos_graves",
    "slight": "feridos_leves",
}
_SEVERITY_RATIOS = {
    "deaths_per_slight": ("deaths", "slight"),
    "deaths_per_serious": ("deaths", "serious"),
    "serious_per_slight": ("serious", "slight"),
}

METRICS = ("people", "vehicles", *_SEVERITY_RATIOS)


def find_domain_violations(
    counts_df: DataFrame, column: str = "uf", allowed: Sequence[str] = STATE_CODES
) -> DataFrame:
    """Return each non-null `raw_value` not in `allowed` with its row count, ignoring case and surrounding spaces."""
    is_allowed = F.upper(parsing.trim_spaces("value")).isin(
        [code.upper() for code in allowed]
    )
    invalid_df = counts_df.filter((F.col("column_name") == column) & ~is_allowed)
    return with_total(
        invalid_df.select(F.col("value").alias("raw_value"), "row_count"),
        "row_count",
        "total_rows",
    )


def category_cardinality(
    counts_df: DataFrame, columns: Sequence[str] = KEY_CATEGORIES
) -> DataFrame:
    """Count the distinct values of each categorical column before (`spellings`) and after (`categories`) cleaning."""
    column = F.col("column_name")
    categories_df = (
        counts_df.filter(column.isin(*columns))
        .groupBy(column, parsing.clean_category("value"))
        .agg(F.count("value").alias("spellings"))
    )
    findings = [
        {
            "column_name": RAW_ALIASES.get(name, name),
            "spellings": sum_if(column == name, "spellings"),
            "categories": F.count_if(column == name),
        }
        for name in columns
    ]
    return aggregate_findings(categories_df, findings)


def accident_rollup(raw_df: DataFrame) -> DataFrame:
    """Return one row per raw accident id with distinct people and vehicle counts, victim totals and severity ratios.

    A ratio is null unless its denominator is positive. Rows are deliberately not deduplicated, so duplicate person
    records inflate the victim totals.
    """
    victim_counts = {
        name: parsing.parse_count(raw_column)
        for name, raw_column in _VICTIM_COLUMNS.items()
    }
    ratios = {
        name: F.when(F.col(denominator) > 0, F.col(numerator) / F.col(denominator))
        for name, (numerator, denominator) in _SEVERITY_RATIOS.items()
    }
    return (
        with_raw_columns(raw_df)
        .withColumns(victim_counts)
        .groupBy("id")
        .agg(
            F.count_distinct("pesid").alias("people"),
            F.count_distinct("id_veiculo").alias("vehicles"),
            *(F.sum(name).alias(name) for name in victim_counts),
        )
        .withColumns(ratios)
    )


def compute_accident_distribution(raw_df: DataFrame) -> Distribution:
    """Compute the distribution of accident sizes and severity ratios."""
    return Distribution.of(accident_rollup(raw_df), METRICS)


def find_outlier_accidents(
    raw_df: DataFrame, multiplier: float = EXTREME_IQR_MULTIPLIER
) -> DataFrame:
    """Return one row per accident and metric whose value exceeds the metric's IQR fence."""
    metrics_df = materialize(accident_rollup(raw_df).select("id", *METRICS))
    return Distribution.of(metrics_df, METRICS).outliers(
        unpivot_metrics(metrics_df, METRICS, keep=["id"]), multiplier
    )
