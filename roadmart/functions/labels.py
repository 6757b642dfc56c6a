"""Column expressions that format values for display."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadmart.functions.columns import ColumnOrName, as_column


def capitalize_first(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest, including subsequent words."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def format_highway(number: ColumnOrName = "br") -> Column:
    """Zero-pad or truncate a highway number to three characters and prefix it with 'BR-': '40' becomes 'BR-040'."""
    return F.concat(F.lit("BR-"), F.lpad(number, 3, "0"))


def format_thousands(count: ColumnOrName) -> Column:
    """Format a count with Brazilian thousands separators: 1234567 becomes '1.234.567'."""
    return F.translate(F.format_number(count, 0), ",", ".")


def format_percent(percentage: ColumnOrName) -> Column:
    """Format a percentage with two decimals: 18.5 becomes '18.50%'."""
    return F.concat(as_column(percentage).cast("decimal(20, 2)"), F.lit("%"))


def format_date(date_col: ColumnOrName) -> Column:
    """Format a date as 'dd/MM/yyyy'."""
    return F.regexp_replace(
        as_column(date_col).cast("string"), "(.+)-(..)-(..)", "$3/$2/$1"
    )


def code_to_label(
    code: ColumnOrName, labels: Sequence[str], first_code: int = 0
) -> Column:
    """Map consecutive integer codes to labels, returning null for an out-of-range code."""
    return F.get(F.lit(list(labels)), as_column(code) - first_code)
