"""Handle schema drift: some columns have been renamed or omitted in the extracts over the years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.layouts import RAW_ALIASES, RAW_COLUMNS


def resolve_source_column(column: str, header: Sequence[str]) -> str | None:
    """Return the raw column's name if it is in `header`, falling back to its alias, or None if neither is present."""
    return next(
        (name for name in (column, RAW_ALIASES.get(column)) if name in header), None
    )


def with_raw_columns(raw_df: DataFrame) -> DataFrame:
    """Add any missing raw columns, populated from their alias if present and with nulls otherwise."""
    header = raw_df.columns
    fallback_aliases = {
        column: resolve_source_column(column, header)
        for column in RAW_COLUMNS
        if column not in header
    }
    null_col = F.lit(None).cast("string")
    return raw_df.withColumns(
        {
            column: F.col(alias) if alias else null_col
            for column, alias in fallback_aliases.items()
        }
    )
