"""Data contracts that define a table's required schema and row-level data quality checks."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.functions.columns import as_column
from roadmart.operators.profiling import aggregate_findings
from roadmart.operators.unions import union_all

# Maps a required type to the types that can be losslessly widened to it.
_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "double": ("float", "int", "smallint", "tinyint"),
}


class LayoutError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


@dataclass(frozen=True)
class Check:
    """A named check on one column. `rejects` maps the column to a predicate that is true for invalid values.

    `by_statistics` marks predicates that Parquet statistics can rule out. It affects performance, not the result.
    """

    column: str
    name: str
    rejects: Callable[[Column], Column]
    by_statistics: bool = False

    def fails(self) -> Column:
        """Return a predicate that is true for rows that fail this check."""
        return self.rejects(as_column(self.column))


# Every row fails this check, so its failure count is the total row count.
_ROW_COUNT_CHECK = Check("*", "every_row", lambda _: F.lit(True))


class FailureCounts(NamedTuple):
    """Failing row counts for each failed check, keyed by 'column: check', and the total row count."""

    by_check: dict[str, int]
    rows_checked: int


def not_null(column: str) -> Check:
    """Build a check that the column contains no nulls."""
    return Check(column, "not_null", F.isnull, by_statistics=True)


def in_domain(column: str, allowed: Sequence[str]) -> Check:
    """Build a check that every non-null value in the column is one of `allowed`."""
    return Check(column, "in_domain", lambda value: ~value.isin(*allowed))


def at_least_zero(column: str) -> Check:
    """Build a check that the column contains no negative values."""
    return Check(column, "at_least_zero", lambda value: value < 0, by_statistics=True)


@dataclass(frozen=True)
class DataContract:
    """A table's required columns, their types and its row-level checks."""

    types: Mapping[str, str]
    checks: Sequence[Check]

    def conform(self, df: DataFrame) -> DataFrame:
        """Widen numeric columns as needed, or raise `LayoutError` listing all missing or mistyped columns."""
        actual_types = dict(df.dtypes)
        casts, errors = {}, []
        for name, expected_type in self.types.items():
            actual_type = actual_types.get(name, "absent")
            if actual_type in _NARROWER_TYPES.get(expected_type, ()):
                casts[name] = as_column(name).cast(expected_type)
            elif actual_type != expected_type:
                errors.append(f"{name} must be {expected_type} but is {actual_type}")
        if errors:
            raise LayoutError("; ".join(errors))
        return df.withColumns(casts)

    def is_violated(self) -> Column:
        """Return a predicate that is true for rows that fail any check, and false or null otherwise."""
        return reduce(operator.or_, (check.fails() for check in self.checks))

    def evaluate(self, df: DataFrame, row_id: str | None = None) -> DataFrame:
        """Run all checks in one scan and return each check's `column_name`, `check_name` and number of `failures`.

        If a `row_id` column is given, `first_<row_id>` holds its minimum value among the failing rows.
        """
        results = []
        for check in self.checks:
            is_invalid = check.fails()
            # Avoid `count_if`: it aliases its condition, and above a filter on the same conditions each alias doubles
            # the constraints that the optimizer infers.
            failure_count = F.count(F.when(is_invalid, True))
            result = {
                "column_name": check.column,
                "check_name": check.name,
                "failures": failure_count,
            }
            if row_id:
                result[f"first_{row_id}"] = F.min(F.when(is_invalid, as_column(row_id)))
            results.append(result)
        return aggregate_findings(self.conform(df), results)

    def failures(self, stored_df: DataFrame) -> FailureCounts:
        """Validate a stored table and count its rows in two scans. `by_check` is empty if all checks pass.

        One scan uses predicate pushdown, so that Parquet statistics can rule out nulls and negative values without
        reading any rows. The other reads only the columns needed by the remaining checks and also counts the rows.
        """
        conformed_df = self.conform(stored_df)
        scan = replace(
            self,
            checks=[
                _ROW_COUNT_CHECK,
                *(check for check in self.checks if not check.by_statistics),
            ],
        )
        pushdown = replace(
            self, checks=[check for check in self.checks if check.by_statistics]
        )
        pushdown_results = (
            [pushdown.evaluate(conformed_df.filter(pushdown.is_violated()))]
            if pushdown.checks
            else []
        )
        results = union_all(*pushdown_results, scan.evaluate(conformed_df)).collect()
        counts = {(row.column_name, row.check_name): row.failures for row in results}
        n_rows = counts.pop((_ROW_COUNT_CHECK.column, _ROW_COUNT_CHECK.name))
        return FailureCounts(
            {
                f"{column}: {name}": count
                for (column, name), count in counts.items()
                if count
            },
            n_rows,
        )
