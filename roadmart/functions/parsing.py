"""Parse numbers, dates and codes from dirty strings. Invalid input yields null or a default and never raises.

Every cast is guarded by a regex, because Spark's casts accept more than the extracts allow ('NaN', '1d', a bare year)
and a failed cast costs an exception per row.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadmart.domain import MISSING_TOKENS, UNKNOWN_CATEGORY, UNKNOWN_ID
from roadmart.functions.columns import ColumnOrName, as_column

# Trimming strips spaces and no-break spaces but preserves tabs.
_NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
_PADDING = f" {_NO_BREAK_SPACE}"

_START = f"^[{_PADDING}]*+"
_END = rf"[{_PADDING}]*+\z"
_YEAR = "(?!0000)[0-9]{4}"
_MONTH = "[0-9]{1,2}"
_DAY = "[0-9]{1,2}"
_HOUR = "(?:2[0-3]|[01]?[0-9])"
_ISO_DATE = f"{_YEAR}-{_MONTH}-{_DAY}(?: {_HOUR}:[0-5]?[0-9]:[0-5]?[0-9])?"

_NUMBER_PATTERN = (
    rf"{_START}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_END}"
)
_YEAR_FIRST_PATTERN = f"{_START}(?:{_ISO_DATE}|{_YEAR}/{_MONTH}/{_DAY}){_END}"
_DAY_FIRST_PATTERN = f"{_START}({_DAY})/({_MONTH})/({_YEAR}){_END}"
_TIME_PATTERN = f"{_START}({_HOUR}):[0-5][0-9]:[0-5][0-9]{_END}"

# Fast-path patterns for the common formats, which need no trimming and cannot overflow.
_PLAIN_INTEGER_PATTERN = r"^[0-9]{1,18}\z"
_PLAIN_DECIMAL_PATTERN = r"^-?[0-9]{1,18}+(?:\.[0-9]++)?\z"
_PLAIN_DATE_PATTERN = rf"^{_ISO_DATE}\z"


def trim_spaces(column: ColumnOrName) -> Column:
    """Strip leading and trailing spaces and no-break spaces."""
    text = as_column(column)
    # Trimming plain spaces is several times cheaper, and few values contain a no-break space.
    return F.when(text.contains(_NO_BREAK_SPACE), _strip_padding(text)).otherwise(
        F.trim(text)
    )


def is_missing(column: ColumnOrName) -> Column:
    """Return true for null, '' or exactly 'NA', without trimming."""
    value = as_column(column)
    return F.isnull(value) | value.cast("string").isin(*MISSING_TOKENS)


def parse_number(column: ColumnOrName) -> Column:
    """Parse a finite double, accepting a decimal point or comma and an optional exponent; null if invalid."""
    return _to_double(F.replace(as_column(column), F.lit(","), F.lit(".")))


def parse_id(column: ColumnOrName) -> Column:
    """Parse a number as a bigint ('1e+05' becomes 100000), rounding half away from zero; null if invalid."""
    text = as_column(column)
    trimmed = _strip_padding(text)
    # The double is only used to filter out extreme exponents; the value itself is cast via an exact decimal.
    magnitude = F.abs(trimmed.try_cast("double"))
    rounded = F.when(magnitude < 0.25, 0).when(
        magnitude < 1e19, trimmed.try_cast("decimal(20, 0)").try_cast("bigint")
    )
    return (
        F.when(
            text == "0", 0
        )  # Most counters are zero, and an equality check is cheaper than a regex.
        .when(text.rlike(_PLAIN_INTEGER_PATTERN), text.cast("bigint"))
        .when(text.rlike(_NUMBER_PATTERN), rounded)
    )


def parse_count(column: ColumnOrName, default: int = 0) -> Column:
    """Parse a 32-bit count, rounding half away from zero ('2.5' becomes 3); `default` if invalid.

    The result is a bigint to avoid overflow when summing.
    """
    return F.coalesce(parse_id(column).try_cast("int"), F.lit(default)).cast("bigint")


def is_whole_number(column: ColumnOrName) -> Column:
    """Return true if the string represents an exact 64-bit integer, such as '040', '1.0' or '2.5e1'."""
    text = as_column(column)
    # Inspect the digits directly, since no numeric type represents every value exactly.
    digits = F.replace(F.regexp_extract(text, "[0-9.]+", 0), F.lit("."))
    significant_digits = F.length(F.rtrim(digits, F.lit("0")))
    exponent = F.coalesce(
        F.regexp_substr(text, F.lit("(?<=[eE])[+-]?[0-9]+")).cast("double"), F.lit(0)
    )
    integer_digits = (
        F.length(F.regexp_extract(text, f"{_START}[+-]?([0-9]*)", 1)) + exponent
    )
    return (
        F.when(text.rlike(_PLAIN_INTEGER_PATTERN), True)
        .when(parse_id(text).isNull(), False)
        .otherwise(significant_digits <= F.greatest(integer_digits, F.lit(0)))
    )


def parse_date(column: ColumnOrName) -> Column:
    """Parse a date in yyyy-M-d, yyyy-M-d H:m:s, d/M/yyyy or yyyy/M/d format; null if invalid."""
    text = as_column(column)
    iso_text = (
        F.when(text.rlike(_PLAIN_DATE_PATTERN), text)
        .when(
            text.rlike(_DAY_FIRST_PATTERN),
            F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1"),
        )
        .when(
            text.rlike(_YEAR_FIRST_PATTERN),
            F.replace(_strip_padding(text), F.lit("/"), F.lit("-")),
        )
    )
    return iso_text.try_cast("date")


def parse_hour(column: ColumnOrName) -> Column:
    """Extract the hour from an H:mm:ss time of day; null if invalid."""
    text = as_column(column)
    return F.when(
        text.rlike(_TIME_PATTERN), F.regexp_extract(text, _TIME_PATTERN, 1).cast("int")
    )


def clean_identifier(column: ColumnOrName, default: str = UNKNOWN_ID) -> Column:
    """Trim an identifier, returning `default` if the result is null, empty or 'NA'."""
    text = trim_spaces(column)
    return F.coalesce(F.when(~text.isin(*MISSING_TOKENS), text), F.lit(default))


def clean_code(column: ColumnOrName) -> Column:
    """Trim and lowercase a code, preserving nulls."""
    return F.lower(trim_spaces(column))


def clean_numeric_code(column: ColumnOrName, default: str = UNKNOWN_ID) -> Column:
    """Normalize a numeric code to an integer string, rounding half to even: '040' and '40.0' become '40'."""
    code = F.rint(_to_double(as_column(column))).try_cast("int")
    return F.coalesce(code.cast("string"), F.lit(default))


def clean_category(column: ColumnOrName, default: str = UNKNOWN_CATEGORY) -> Column:
    """Trim and lowercase a category, or return `default` if missing. Accents are preserved, and ' NA ' becomes 'na'."""
    text = as_column(column)
    return F.coalesce(
        F.when(~text.isin(*MISSING_TOKENS), clean_code(text)), F.lit(default)
    )


def _strip_padding(text: Column) -> Column:
    return F.trim(text, F.lit(_PADDING))


def _to_double(text: Column) -> Column:
    value = _strip_padding(text).try_cast("double")
    is_finite_number = text.rlike(_NUMBER_PATTERN) & (F.abs(value) < math.inf)
    return F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), text.cast("double")).when(
        is_finite_number, value
    )
