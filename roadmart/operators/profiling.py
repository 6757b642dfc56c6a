"""Answering many questions about raw text from one scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.functions.columns import ColumnOrName, as_column
from roadmart.functions.labels import code_to_label

# One row of a report: each output column with its constant or aggregate.
type Finding = Mapping[str, Column | str | int | None]


def aggregate_findings(rows: DataFrame, findings: Sequence[Finding]) -> DataFrame:
    """One output row per finding, with its aggregates taken over all `rows`.

    All aggregates share one scan, and every finding is returned even if there are no rows.
    """
    names = list(findings[0])
    columns = [
        F.array(*(F.lit(finding[name]) for finding in findings)).alias(name)
        for name in names
    ]
    return rows.agg(*columns).select(F.inline(F.arrays_zip(*names)))


def value_counts(
    rows: DataFrame, columns: Sequence[str], **conditions: Column
) -> DataFrame:
    """Per `column_name` of the given text columns each distinct `value`, null included, with its `row_count`.

    Each of the `conditions` adds a count of the value's rows that meet it.
    """
    # A column travels through the shuffle as its number, which is cheaper to hash and compare than its name.
    flags = [condition.alias(name) for name, condition in conditions.items()]
    values = rows.select(
        F.posexplode(F.array(*map(as_column, columns))).alias("column_no", "value"),
        *flags,
    )
    tallies = [
        F.count("*").alias("row_count"),
        *(F.count_if(name).alias(name) for name in conditions),
    ]
    counts = values.groupBy("column_no", "value").agg(*tallies)
    return counts.select(
        code_to_label("column_no", columns).alias("column_name"),
        "value",
        "row_count",
        *conditions,
    )


def parse_distinct(
    rows: DataFrame, texts: Sequence[ColumnOrName], parsed: Mapping[str, Column]
) -> DataFrame:
    """The distinct combinations of `texts` with their `row_count`, and the columns `parsed` computed from them.

    Raw text repeats heavily and grouping is far cheaper than parsing, so each spelling is parsed only once. A parsed
    column replaces a text of the same name.
    """
    row_count = F.count("*")
    # Always true. Depending on the count keeps a later filter, and the parsing inside it, from being pushed below it.
    after_grouping = row_count > 0
    values = [
        F.when(after_grouping, value).alias(f"_{name}")
        for name, value in parsed.items()
    ]
    counted = rows.groupBy(*texts).agg(row_count.alias("row_count"), *values)
    return counted.drop(*parsed).withColumnsRenamed(
        {f"_{name}": name for name in parsed}
    )
