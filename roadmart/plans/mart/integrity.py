"""Referential integrity checks for the star schema: fact-to-dimension joins must not drop or duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.functions.columns import sum_if, sum_or_zero
from roadmart.operators.unions import labelled_union
from roadmart.plans.mart.star import DIMENSION_KEYS, Mart


def check_referential_integrity(mart: Mart) -> DataFrame:
    """Return one row of integrity metrics per `dimension`, including the `dimension_rows` and `fact_rows` checked.

    In a join, `repeated_keys` would duplicate fact rows and `orphan_rows` would be dropped; `sound` is true if both are
    zero. `unused_keys`, such as dates with no accidents, are harmless. `busiest_key_rows` indicates join skew.
    """
    tables = mart.by_name()
    checks = {
        name: _compare_keys(mart.fact, tables[name], join_key)
        for name, join_key in DIMENSION_KEYS.items()
    }
    is_valid = (F.col("repeated_keys") == 0) & (F.col("orphan_rows") == 0)
    return labelled_union(checks, "dimension").withColumn("sound", is_valid)


def _compare_keys(fact: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Compare fact and dimension key counts using a union and aggregation, which avoids a skewed join on hot keys."""
    all_keys = fact.select(join_key, F.lit(True).alias("in_fact")).union(
        dimension.select(join_key, F.lit(False))
    )
    key_counts = all_keys.groupBy(join_key).agg(
        F.count_if("in_fact").alias("uses"),
        F.count_if(~F.col("in_fact")).alias("entries"),
    )
    dim_row_count = F.col("entries")
    return key_counts.agg(
        sum_or_zero(dim_row_count).alias("dimension_rows"),
        sum_or_zero("uses").alias("fact_rows"),
        F.count_if(dim_row_count > 1).alias("repeated_keys"),
        sum_if((dim_row_count == 0) | F.col(join_key).isNull(), "uses").alias(
            "orphan_rows"
        ),
        F.count_if(F.col("uses") == 0).alias("unused_keys"),
        F.zeroifnull(F.max("uses")).alias("busiest_key_rows"),
    )
