"""The person-row schema that analyses use to read the trusted layer. `Mart.person_rows` provides a compatible schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.functions.predicates import is_fatal


def person_rows(trusted: DataFrame) -> DataFrame:
    """Add the accident's year (`ano`) and month (`mes`) to trusted rows, plus a `fatal` flag for people who died."""
    return trusted.withColumns(
        {
            "ano": F.year("data_inversa"),
            "mes": F.month("data_inversa"),
            "fatal": is_fatal(),
        }
    )
