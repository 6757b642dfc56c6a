"""Extract accident attributes available only in the raw layer, such as kilometre, time of day and road layout."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.functions import parsing
from roadmart.functions.predicates import is_fatal
from roadmart.operators.profiling import parse_distinct
from roadmart.sources.drift import with_raw_columns

# Maps a raw column name to an expression for its cleaned value.
type Cleaner = Callable[[str], Column]


def extract_accident_facts(raw: DataFrame, **cleaners: Cleaner) -> DataFrame:
    """Return `id`, `fatal` and each requested raw column parsed by its cleaner, dropping rows with an unparseable `id`.

    These attributes repeat across the rows of an accident, so rows are deduplicated before parsing.
    """
    cleaners = {"id": parsing.parse_id, **cleaners}
    parsed_columns = {name: cleaner(name) for name, cleaner in cleaners.items()}
    trimmed = with_raw_columns(raw).withColumn(
        "estado_fisico", parsing.trim_spaces("estado_fisico")
    )
    return parse_distinct(
        trimmed, [*cleaners, is_fatal().alias("fatal")], parsed_columns
    ).filter(F.col("id").isNotNull())
