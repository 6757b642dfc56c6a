"""Incrementally refresh a stored mart with revised accidents."""

from pyspark.sql import DataFrame

from roadmart.functions import dates
from roadmart.operators.merges import semi_join_on_key, anti_join_on_key, upsert
from roadmart.plans.mart import tables
from roadmart.plans.mart.star import (
    CALENDAR_TABLE,
    FACT_TABLE,
    FACT_KEYS,
    LOCATION_TABLE,
    ROLE_TABLE,
    Mart,
)
from roadmart.plans.trusted.storage import YEAR_COLUMN
from roadmart.session import run_concurrently
from roadmart.sources.layers import Layer
from roadmart.sources.scratch import materialize

_ACCIDENT_KEY = "id_acidente_original"
_FIRST_USES = 100


def refresh_mart(revised: DataFrame, mart_dir: str) -> Mart:
    """Upsert the accidents in `revised`, which must hold all their trusted rows, so the mart matches a full rebuild.

    Lookups in the stored tables are limited to the keys of the revised accidents, and only files with changed rows are
    rewritten. All four tables are published together, and the refresh is idempotent.
    """
    spark = revised.sparkSession
    layer = Layer(spark, mart_dir)
    existing = Mart.load(spark, mart_dir)
    incoming = materialize(tables.fact(revised))
    replaced = materialize(semi_join_on_key(existing.fact, incoming, _ACCIDENT_KEY))

    def find_unreferenced_keys(key: str) -> DataFrame:
        """Materialize the values of `key` that no fact row will reference after the upsert."""

        def find_remaining_references(keys: DataFrame) -> DataFrame:
            references = semi_join_on_key(
                existing.fact.select(key, _ACCIDENT_KEY), keys, key
            )
            return anti_join_on_key(references, incoming, _ACCIDENT_KEY).select(key)

        candidates = materialize(replaced.select(key).subtract(incoming.select(key)))
        # Check a limited number of references first, which rules out common years and roles without a full scan.
        for reduce_refs in (lambda refs: refs.limit(_FIRST_USES), DataFrame.distinct):
            if not candidates.isEmpty():
                candidates = materialize(
                    candidates.subtract(
                        reduce_refs(find_remaining_references(candidates))
                    )
                )
        return candidates

    def refresh_dimension(
        table: str, stored_rows: DataFrame, required_rows: DataFrame, key: str
    ) -> None:
        new_rows = required_rows.join(
            semi_join_on_key(stored_rows, incoming, key), key, "left_anti"
        )
        upsert(
            layer,
            table,
            materialize(new_rows),
            [key],
            dropped=find_unreferenced_keys(key),
        )

    def refresh_calendar() -> None:
        stale = find_unreferenced_keys(YEAR_COLUMN)
        years = (
            existing.calendar.select(YEAR_COLUMN)
            if stale.isEmpty()
            else existing.fact.select(YEAR_COLUMN).distinct().subtract(stale)
        )
        year_starts = years.union(incoming.select(YEAR_COLUMN)).select(
            dates.year_start(YEAR_COLUMN).alias("day")
        )
        layer.replace(CALENDAR_TABLE, tables.calendar(year_starts, "day"))

    run_concurrently(
        spark,
        lambda: upsert(
            layer, FACT_TABLE, incoming, FACT_KEYS, partition_by=YEAR_COLUMN
        ),
        lambda: refresh_dimension(
            LOCATION_TABLE,
            existing.locations,
            tables.locations(revised),
            "id_localidade",
        ),
        lambda: refresh_dimension(
            ROLE_TABLE, existing.roles, tables.roles(revised), "id_envolvido"
        ),
        refresh_calendar,
    )
    layer.publish()
    return Mart.load(spark, mart_dir)
