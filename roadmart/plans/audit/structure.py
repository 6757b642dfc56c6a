"""Schema inference and key profiling for raw data.

Types are inferred from `count_value_types`, which does not shuffle the values. The key checks take `counts_df`, the
output of `raw_value_counts`, so that a full audit can compute them all from a single scan.
"""

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.domain import UNKNOWN_ID
from roadmart.functions import parsing
from roadmart.functions.columns import as_column, split_codegen, sum_if
from roadmart.layouts import KEY_COLUMNS, RAW_COLUMNS
from roadmart.operators.profiling import aggregate_findings, value_counts
from roadmart.sources.drift import resolve_source_column, with_raw_columns

# Minimum percentage of a column's non-missing values that must match a type for it to be inferred.
MIN_TYPE_MATCH_PCT = 99

_MISSING, _WHOLE, _FRACTION, _DATE, _TEXT = range(5)


def raw_value_counts(
    raw_df: DataFrame, columns: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return `value_counts` for raw columns under their canonical names, regardless of the source schema."""
    return value_counts(with_raw_columns(raw_df), columns, **conditions)


def describe_schema(df: DataFrame) -> DataFrame:
    """Return each `column_name` with its 1-based `position` and declared `column_type`."""
    names, types = zip(*df.dtypes, strict=True)
    positions = pa.array(range(1, len(names) + 1), pa.int32())
    schema_table = pa.table(
        {"column_name": names, "position": positions, "column_type": types}
    )
    return df.sparkSession.createDataFrame(schema_table)


def count_value_types(raw_df: DataFrame) -> DataFrame:
    """Return each column's `position`, `missing` and `present` counts, and number of values matching each type."""
    values_df = raw_df.select(
        F.posexplode(F.array(*map(as_column, raw_df.columns))).alias(
            "column_no", "value"
        )
    )
    # Fast path: the first character or a separator narrows most values to one type, skipping the other regexes.
    value = F.col("value")
    first_char_code = F.ascii("value")
    has_iso_date_separators = (F.substring(value, 5, 1) == "-") & (
        F.substring(value, 8, 1) == "-"
    )
    date_or_text = F.when(parsing.parse_date(value).isNotNull(), _DATE).otherwise(_TEXT)
    narrowest_type = (
        F.when(parsing.is_missing("value"), _MISSING)
        .when(
            first_char_code.between(ord("0"), ord("9"))
            & (F.octet_length("value") == 1),
            _WHOLE,
        )
        .when(first_char_code.between(ord("A"), ord("z")), _TEXT)
        .when(
            value.contains(":") | value.contains("/") | has_iso_date_separators,
            date_or_text,
        )
        .when(
            value.contains(",") & value.rlike(r"^-?[0-9]{1,18}+,[0-9]++\z"), _FRACTION
        )
        .when(parsing.is_whole_number("value"), _WHOLE)
        .when(parsing.parse_number("value").isNotNull(), _FRACTION)
        .otherwise(date_or_text)
    )
    type_counts_df = values_df.groupBy(
        (F.col("column_no") + 1).alias("position"), narrowest_type.alias("kind")
    ).count()
    value_type = F.col("kind")
    conditions = {
        "missing": value_type == _MISSING,
        "present": value_type != _MISSING,
        "bigint": value_type == _WHOLE,
        "double": value_type.isin(_WHOLE, _FRACTION),
        "date": value_type == _DATE,
    }
    pivoted_df = type_counts_df.groupBy("position").agg(
        *(
            sum_if(condition, "count").alias(name)
            for name, condition in conditions.items()
        )
    )
    return (
        describe_schema(raw_df)
        .drop("column_type")
        .join(pivoted_df, "position", "left")
        .fillna(0)
    )


def infer_column_types(
    type_counts_df: DataFrame, min_match_pct: int = MIN_TYPE_MATCH_PCT
) -> DataFrame:
    """Infer the type of each string column from its type counts.

    Picks the first of bigint, double and date that matches at least `min_match_pct` of the non-missing values, falling
    back to string. Unlike Spark's schema inference, this tolerates a few mismatches and counts them in `misfits`.
    """
    best_match = F.coalesce(
        *(
            _build_type_candidate(name, min_match_pct)
            for name in ("bigint", "double", "date")
        )
    )
    return type_counts_df.select(
        "column_name",
        "position",
        "present",
        F.coalesce(best_match["column_type"], F.lit("string")).alias("column_type"),
        F.zeroifnull(best_match["misfits"]).alias("misfits"),
    )


def cast_to_inferred_types(
    raw_df: DataFrame, min_match_pct: int = MIN_TYPE_MATCH_PCT
) -> DataFrame:
    """Cast each raw column to its inferred type, for exploring an extract with an unfamiliar schema.

    Missing and unparseable values become null.
    """
    inferred_types = infer_column_types(
        count_value_types(raw_df), min_match_pct
    ).collect()
    cast_exprs = {
        row.column_name: _parse_as_type(row.column_name, row.column_type)
        for row in inferred_types
    }
    return raw_df.withColumns(split_codegen(cast_exprs))


def compute_key_cardinality(counts_df: DataFrame) -> DataFrame:
    """Return one row with the `row_count` and the number of distinct non-null raw ids of `accidents` and `vehicles`."""
    column = F.col("column_name")
    has_value = F.col("value").isNotNull()
    return counts_df.agg(
        sum_if(column == "id", "row_count").alias("row_count"),
        F.count_if((column == "id") & has_value).alias("accidents"),
        F.count_if((column == "id_veiculo") & has_value).alias("vehicles"),
    )


def compute_rows_per_key(
    counts_df: DataFrame, source_columns: Collection[str] = RAW_COLUMNS
) -> DataFrame:
    """Return each key column's cardinality and mean and max rows per value, to reveal the grain and placeholder ids.

    Rows without a vehicle are excluded from the vehicle statistics. If `source_columns` has no person id, each row
    counts as a distinct person.
    """
    findings = []
    for key in KEY_COLUMNS:
        key_filter = F.col("column_name") == key
        if key == "id_veiculo":
            key_filter &= F.col("value") != UNKNOWN_ID
        row_count = F.when(key_filter, F.col("row_count"))
        cardinality = F.count(row_count)
        if key == "pesid" and not resolve_source_column(key, source_columns):
            cardinality = sum_if(key_filter, "row_count")
            row_count = F.when(key_filter, F.lit(1).cast("bigint"))
        findings.append(
            {
                "key_name": key,
                "key_values": cardinality,
                "avg_rows": F.avg(row_count),
                "max_rows": F.max(row_count),
            }
        )
    return aggregate_findings(counts_df, findings)


def find_shared_ids(raw_df: DataFrame) -> DataFrame:
    """Find person and vehicle ids that occur in multiple accidents, indicating placeholder or reused ids."""
    keys = ["pesid", "id_veiculo"]
    cleaned_keys = {
        "id": parsing.parse_id("id"),
        **{key: parsing.trim_spaces(key) for key in keys},
    }
    valid_df = (
        with_raw_columns(raw_df)
        .withColumns(cleaned_keys)
        .filter(F.col("id").isNotNull())
    )
    return (
        valid_df.unpivot("id", keys, "key_name", "key_value")
        .filter(F.col("key_value").isNotNull())
        .groupBy("key_name", "key_value")
        .agg(F.count_distinct("id").alias("accidents"), F.count("*").alias("row_count"))
        .filter(F.col("accidents") > 1)
        .withColumn("share", F.col("row_count") / valid_df.agg(F.count("*")).scalar())
    )


def _build_type_candidate(type_name: str, min_match_pct: int) -> Column:
    """Return a (`column_type`, `misfits`) struct if enough non-missing values match the type, otherwise null.

    The match count is read from the column named `type_name`.
    """
    present_count = F.col("present")
    match_count = F.col(type_name)
    candidate = F.struct(
        F.lit(type_name).alias("column_type"),
        (present_count - match_count).alias("misfits"),
    )
    return F.when(
        (present_count > 0) & (100 * match_count >= min_match_pct * present_count),
        candidate,
    )


def _parse_as_type(name: str, type_name: str) -> Column:
    match type_name:
        case "bigint":
            return F.when(parsing.is_whole_number(name), parsing.parse_id(name))
        case "double":
            return parsing.parse_number(name)
        case "date":
            return parsing.parse_date(name)
        case _:
            return F.when(~parsing.is_missing(name), as_column(name))
