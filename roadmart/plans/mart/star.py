"""Build, store, load and join the star schema."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.operators.joins import lookup_join, size_aware_join
from roadmart.operators.unions import labelled_union
from roadmart.plans.mart import tables
from roadmart.plans.mart.summaries import compute_state_totals
from roadmart.plans.trusted.storage import YEAR_COLUMN, read_trusted
from roadmart.session import run_concurrently
from roadmart.sources.layers import Layer
from roadmart.sources.scratch import materialize

CALENDAR_TABLE = "dim_calendario"
LOCATION_TABLE = "dim_localidade"
ROLE_TABLE = "dim_envolvido"
FACT_TABLE = "fato_acidentes_veiculos"
STATE_VIEW = "v_kpi_envolvidos_por_uf"

# Join key between the fact table and each dimension.
DIMENSION_KEYS = {
    CALENDAR_TABLE: "id_data",
    LOCATION_TABLE: "id_localidade",
    ROLE_TABLE: "id_envolvido",
}

# An incremental refresh looks up fact rows by accident and by location.
FACT_KEYS = ("id_acidente_original", "id_localidade")


@dataclass(frozen=True)
class Mart:
    """A star schema with three dimensions and a fact table. Each fact row matches exactly one row in each dimension."""

    calendar: DataFrame
    locations: DataFrame
    roles: DataFrame
    fact: DataFrame

    @classmethod
    def of(cls, trusted: DataFrame) -> Self:
        """Build a mart from trusted rows without storing it. Takes one scan for the dimensions and two for the fact."""
        dim_values, fact = run_concurrently(
            trusted.sparkSession,
            lambda: tables.extract_dimension_values(trusted),
            lambda: tables.fact(trusted),
        )
        return cls(
            tables.calendar(dim_values, "data_inversa"),
            tables.locations(dim_values),
            tables.roles(dim_values),
            fact,
        )

    @classmethod
    def load(cls, spark: SparkSession, mart_dir: str) -> Self:
        """Load the latest published mart from `mart_dir`. Raises `MissingTableError` naming a missing table."""
        layer = Layer(spark, mart_dir)
        return cls(
            *run_concurrently(
                spark,
                *(partial(layer.read, name) for name in (*DIMENSION_KEYS, FACT_TABLE))
            )
        )

    def store(self, mart_dir: str) -> Self:
        """Replace the four stored tables together, and return the stored mart."""
        spark = self.fact.sparkSession
        layer = Layer(spark, mart_dir)
        run_concurrently(
            spark,
            lambda: layer.replace_by_year(
                FACT_TABLE, self.fact, YEAR_COLUMN, "id_data", FACT_KEYS
            ),
            lambda: layer.replace_all(
                {
                    CALENDAR_TABLE: self.calendar,
                    LOCATION_TABLE: self.locations,
                    ROLE_TABLE: self.roles,
                }
            ),
        )
        layer.publish()
        return type(self)(*map(layer.read, (*DIMENSION_KEYS, FACT_TABLE)))

    def with_materialized_dimensions(self) -> Self:
        """Materialize the dimensions of an unstored mart so that join strategies can be based on their actual size."""
        dimensions = run_concurrently(
            self.fact.sparkSession,
            lambda: materialize(self.calendar),
            lambda: materialize(self.locations),
            lambda: materialize(self.roles),
        )
        return type(self)(*dimensions, self.fact)

    def by_name(self) -> dict[str, DataFrame]:
        """Return the analyst-facing tables by name, with the scope columns dropped from the fact table."""
        fact = self.fact.drop(*tables.SCOPE_COLUMNS)
        return {
            CALENDAR_TABLE: self.calendar,
            LOCATION_TABLE: self.locations,
            ROLE_TABLE: self.roles,
            FACT_TABLE: fact,
        }

    def register_views(self) -> None:
        """Register the four tables and the per-state KPIs as temporary views for `spark.sql`."""
        for name, df in {
            **self.by_name(),
            STATE_VIEW: compute_state_totals(self.person_rows()),
        }.items():
            df.createOrReplaceTempView(name)

    def table_sizes(self) -> DataFrame:
        """Return the `row_count` for each `table_name`."""
        row_counts = {
            name: df.agg(F.count("*").alias("row_count"))
            for name, df in self.by_name().items()
        }
        return labelled_union(row_counts, "table_name")

    def joined(self) -> DataFrame:
        """Join the fact table to all three dimensions, which should already be stored or materialized."""
        wide = self.fact.drop(*tables.SCOPE_COLUMNS, "latitude", "longitude")
        # Join locations first, while rows are still narrow, since it is the only join likely to shuffle.
        wide = size_aware_join(wide, self.locations, [DIMENSION_KEYS[LOCATION_TABLE]])
        wide = size_aware_join(wide, self.calendar, [DIMENSION_KEYS[CALENDAR_TABLE]])
        return size_aware_join(wide, self.roles, [DIMENSION_KEYS[ROLE_TABLE]])

    def person_rows(self) -> DataFrame:
        """Project the fact table to the person-row schema used by analyses, plus the accident's `vehicles` count."""
        # Grouping proves the key is unique, so Spark can eliminate this join from queries that do not use the role.
        roles = self.roles.groupBy("id_envolvido").agg(
            F.min("tipo_envolvido").alias("tipo_envolvido")
        )
        return lookup_join(self.fact, roles, ["id_envolvido"], "left").select(
            F.col("id_acidente_original").alias("id"),
            F.col("id_data").alias("data_inversa"),
            "ano",
            F.month("id_data").alias("mes"),
            "uf",
            "br",
            "latitude",
            "longitude",
            "tipo_envolvido",
            (F.col("is_fatal") == 1).alias("fatal"),
            F.col("total_veiculos_no_acidente").alias("vehicles"),
        )


def build_mart(
    spark: SparkSession, trusted_dir: str, mart_dir: str, cyclic_dates: bool = False
) -> Mart:
    """Rebuild the stored mart from the stored trusted layer and register its views.

    If `cyclic_dates` is set, real dates are replaced with synthetic dates assigned round-robin over the calendar.
    """
    trusted = read_trusted(spark, trusted_dir)
    if cyclic_dates:
        trusted = tables.with_cyclic_dates(trusted)
    mart = Mart.of(trusted).store(mart_dir)
    mart.register_views()
    return mart
