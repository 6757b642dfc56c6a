"""Associations between accident conditions and fatal outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.domain import UNKNOWN_CATEGORY
from roadmart.functions import parsing
from roadmart.functions.ratios import lethality_pct
from roadmart.operators.counting import count_accidents
from roadmart.operators.joins import salted_join
from roadmart.plans.raw_accidents import extract_accident_facts
from roadmart.sources.scratch import materialize

FACTORS = ("condicao_meteorologica", "fase_dia", "causa_acidente")


def compute_relative_risks(
    persons: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Compute the relative risk of a fatal outcome for accidents with each factor value versus those without it.

    An accident is exposed to every value found in its rows, and is fatal if any row is. `chi_square` is Pearson's
    statistic for the 2x2 contingency table.
    """
    accident_factors = materialize(
        persons.groupBy("id", *factors).agg(F.bool_or("fatal").alias("fatal"))
    )
    fatal_accidents = accident_factors.filter("fatal").select("id", "fatal").distinct()
    exposures = (
        salted_join(accident_factors.drop("fatal"), fatal_accidents, ["id"], "left")
        .fillna({"fatal": False})
        .unpivot(["id", "fatal"], list(factors), "factor", "factor_value")
    )
    overall = (
        count_accidents(accident_factors, [])
        .select(F.struct("accidents", "fatal_accidents"))
        .scalar()
    )
    counts = count_accidents(exposures, ["factor", "factor_value"]).withColumn(
        "overall", overall
    )
    return counts.withColumns(_build_risk_statistics()).drop("involved", "overall")


def compute_road_layout_severity(raw: DataFrame) -> DataFrame:
    """Compute accident counts and fatal accident rates by state, carriageway type and road feature (e.g. a bend)."""
    facts = extract_accident_facts(
        raw,
        data_inversa=parsing.parse_date,
        uf=parsing.clean_category,
        tipo_pista=parsing.clean_category,
        tracado_via=_parse_road_features,
    )
    accident_features = (
        facts.filter(F.col("data_inversa").isNotNull())
        .withColumn("feature", F.explode_outer("tracado_via"))
        .fillna({"feature": UNKNOWN_CATEGORY})
    )
    counts = count_accidents(accident_features, ["uf", "tipo_pista", "feature"])
    return counts.drop("involved").withColumn("lethality_pct", lethality_pct())


def _build_risk_statistics() -> dict[str, Column]:
    """Build relative risk and chi-square from per-value and `overall` counts, using doubles to avoid overflow."""
    exposed_fatal = F.col("fatal_accidents").cast("double")
    exposed = F.col("accidents").cast("double")
    total_fatal = F.col("overall.fatal_accidents")
    total = F.col("overall.accidents")
    unexposed_fatal = total_fatal - exposed_fatal
    unexposed = total - exposed
    determinant = exposed_fatal * unexposed - unexposed_fatal * exposed
    return {
        "relative_risk": F.try_divide(
            exposed_fatal / exposed, F.try_divide(unexposed_fatal, unexposed)
        ),
        "chi_square": F.try_divide(
            total * determinant**2,
            exposed * unexposed * total_fatal * (total - total_fatal),
        ),
    }


def _parse_road_features(column: str) -> Column:
    """Split a ';'-delimited string into trimmed, lower-case, non-empty entries. Return null if it is missing."""
    entries = F.transform(F.split(column, ";"), parsing.clean_code)
    return F.when(~parsing.is_missing(column), F.array_remove(entries, ""))
