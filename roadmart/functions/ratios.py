"""Ratios of counts with exact rounding.

These use integer arithmetic because doubles can round ties the wrong way (0.285 is stored as slightly less than 0.285).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadmart.functions.columns import ColumnOrName, as_column, integer_divide

# Wide enough for a 64-bit count times the scale of a percentage.
_WIDE_INTEGER = "decimal(28, 0)"


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int, factor: int = 1
) -> Column:
    """Return `factor * numerator / denominator` for non-negative counts, rounded half up; null on division by zero."""
    scale = 10**digits
    dividend = as_column(numerator).cast(_WIDE_INTEGER)
    divisor = as_column(denominator).cast(_WIDE_INTEGER)
    # For integers, a / b rounded half up equals floor((2a + b) / 2b).
    return integer_divide(2 * factor * scale * dividend + divisor, 2 * divisor) / float(
        scale
    )


def percent(part: ColumnOrName, total: ColumnOrName, digits: int = 2) -> Column:
    """Return `part` as a percentage of `total`, rounded half up; null if `total` is 0."""
    return rounded_ratio(part, total, digits, factor=100)


def lethality_pct() -> Column:
    """Return `fatal_accidents` as a percentage of `accidents`, to one decimal; 0 if there are no accidents."""
    return F.coalesce(percent("fatal_accidents", "accidents", digits=1), F.lit(0.0))


def fatal_pct() -> Column:
    """Return the per-person fatality percentage (`fatal_rows` / `involved`) to two decimals; null with no rows."""
    return percent("fatal_rows", "involved")
