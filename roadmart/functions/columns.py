"""Column reference helpers and shared conditional aggregates."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column or name to a Column. Names are quoted because headers may contain dots or backticks."""
    if isinstance(column, Column):
        return column
    return F.col("`" + column.replace("`", "``") + "`")


def split_codegen(columns: Mapping[str, Column]) -> dict[str, Column]:
    """Make Spark generate a separate Java method for each expression in a large projection. Values are unchanged.

    Spark compiles a whole projection into one method, and the JVM does not JIT-compile methods over 8000 bytes, so they
    run several times slower. Repeating an expression makes subexpression elimination compute it once in its own method.
    """
    return {name: F.greatest(expr, expr) for name, expr in columns.items()}


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum a count column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_if(condition: Column, column: ColumnOrName) -> Column:
    """Sum a count column over the rows matching `condition`, returning 0 if none match."""
    return sum_or_zero(F.when(condition, as_column(column)))


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the integer quotient, exact even beyond double precision, or null if the divisor is zero."""
    return F.call_function("div", dividend, F.nullifzero(divisor))
