"""Surrogate keys for the mart. Each is a hash of the natural key, so the fact table needs no dimension lookups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders in the hash input for a null state or role, and for a null coordinate.
_NULL_TEXT = "NI"
_NULL_COORDINATE = "0"


def location_key() -> Column:
    """Return the MD5 of `uf`, `latitude` and `longitude`. A zero coordinate is hashed as '0.0', distinct from null."""
    state = F.coalesce("uf", F.lit(_NULL_TEXT))
    return F.md5(
        F.concat_ws(
            "_",
            state,
            _coordinate_to_string("latitude"),
            _coordinate_to_string("longitude"),
        )
    )


def role_key() -> Column:
    """Return the MD5 of `tipo_envolvido`."""
    return F.md5(F.coalesce("tipo_envolvido", F.lit(_NULL_TEXT)))


def _coordinate_to_string(column_name: str) -> Column:
    # Adding 0.0 normalizes -0.0 to 0.0, since grouping treats them as equal.
    return F.coalesce(
        (F.col(column_name) + 0.0).cast("string"), F.lit(_NULL_COORDINATE)
    )
