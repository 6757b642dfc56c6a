"""Distribution drift between a new load and the published one, which data contracts do not detect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.functions.columns import sum_or_zero
from roadmart.functions.labels import code_to_label
from roadmart.layouts import KEY_COLUMNS, TRUSTED_TYPES
from roadmart.operators.ordering import running_total
from roadmart.sources.scratch import materialize

COMPARED_COLUMNS = tuple(name for name in TRUSTED_TYPES if name not in KEY_COLUMNS)

_VALUE_KEY = ("column_no", "text", "number", "whole")


def compute_value_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two trusted loads, returning value counts and a distribution `distance` for each column.

    `appeared` and `vanished` count the distinct values added and removed. The distance, from 0 to 1, is the total
    variation distance for strings and the Kolmogorov-Smirnov statistic for dates and numbers. Both are exact:
    proportions are scaled to a common denominator, and cumulative sums run over range partitions in parallel.
    """
    values_df = _unpivot_values(old_df, is_new=False).union(
        _unpivot_values(new_df, is_new=True)
    )
    count_exprs = F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias(
        "new"
    )
    counts_df = materialize(values_df.groupBy(*_VALUE_KEY).agg(*count_exprs))
    totals_df = counts_df.groupBy("column_no").agg(
        sum_or_zero("old").alias("old_count"),
        sum_or_zero("new").alias("new_count"),
        F.count_if(F.col("old") == 0).alias("appeared"),
        F.count_if(F.col("new") == 0).alias("vanished"),
    )

    # The totals have one row per compared column, so they are safe to broadcast.
    scaled_diff = _cast_to_decimal("old") * _cast_to_decimal(
        "new_count"
    ) - _cast_to_decimal("new") * _cast_to_decimal("old_count")
    diffs_df = counts_df.join(F.broadcast(totals_df), "column_no").select(
        *_VALUE_KEY, scaled_diff.alias("lead")
    )
    total_variation_df = (
        diffs_df.filter(F.col("text").isNotNull())
        .groupBy("column_no")
        .agg((F.sum(F.abs("lead")) / 2).alias("gap"))
    )
    cumulative_df = running_total(
        diffs_df.filter(F.col("text").isNull()),
        ["number", "whole"],
        "lead",
        ["column_no"],
    )
    scaled_distances_df = total_variation_df.union(
        cumulative_df.groupBy("column_no").agg(F.max(F.abs("running_total")))
    )

    columns_df = old_df.sparkSession.range(
        len(COMPARED_COLUMNS), numPartitions=1
    ).select(F.col("id").cast("int").alias("column_no"))
    distance = F.try_divide(
        F.col("gap").cast("double"),
        F.col("old_count").cast("double") * F.col("new_count"),
    )
    stats_df = (
        columns_df.join(totals_df, "column_no", "left")
        .fillna(0)
        .join(scaled_distances_df, "column_no", "left")
    )
    column_name = code_to_label("column_no", COMPARED_COLUMNS).alias("column_name")
    return stats_df.select(
        column_name,
        "old_count",
        "new_count",
        "appeared",
        "vanished",
        distance.alias("distance"),
    )


def _cast_to_decimal(column: str) -> Column:
    return F.col(column).cast("decimal(15, 0)")


def _unpivot_values(df: DataFrame, is_new: bool) -> DataFrame:
    """Unpivot to one row per non-null, non-NaN value, stored in `text`, `number` or `whole` according to its type."""

    def to_value_struct(name: str) -> Column:
        value = F.col(name)
        data_type = TRUSTED_TYPES[name]
        fields = {
            "text": value if data_type == "string" else None,
            "number": F.when(~F.isnan(value), value) if data_type == "double" else None,
            "whole": {"bigint": value, "date": F.unix_date(value).cast("bigint")}.get(
                data_type
            ),
        }
        return F.struct(
            *(F.lit(expr).alias(field_name) for field_name, expr in fields.items())
        )

    values_df = df.select(
        F.posexplode(F.array(*map(to_value_struct, COMPARED_COLUMNS))).alias(
            "column_no", "value"
        )
    )
    return (
        values_df.select("column_no", "value.*")
        .dropna(thresh=2)
        .withColumn("is_new", F.lit(is_new))
    )
