"""Exact quartiles and outlier statistics based on the interquartile range (IQR).

Spark's exact `percentile` keeps all distinct values of a metric in one task. Here they are counted and ranked across
tasks, and only the values at the required ranks are selected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.functions.columns import sum_if
from roadmart.operators.ordering import running_total

# A value this close to a fence is treated as equal to it, to allow for floating-point error in the fence.
FLOAT_TOLERANCE = 1e-9


def unpivot_metrics(
    df: DataFrame, metrics: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the numeric `metrics` into `metric` and `metric_value`, dropping nulls and retaining columns `keep`."""
    value_cols = [F.col(name).cast("double").alias(name) for name in metrics]
    return df.unpivot(list(keep), value_cols, "metric", "metric_value").filter(
        F.col("metric_value").isNotNull()
    )


@dataclass(frozen=True)
class Distribution:
    """The value distributions of a few numeric columns.

    `histogram` has the `frequency` of each `metric_value` of each `metric`. `quartiles` has `value_count` and the
    linearly interpolated `q1`, `q2` and `q3`. It has one row per metric, so it is safe to broadcast.
    """

    histogram: DataFrame
    quartiles: DataFrame

    @classmethod
    def of(cls, df: DataFrame, metrics: Sequence[str]) -> Self:
        """Summarise the columns `metrics` in one pass over `df`. Nulls are ignored."""
        counts = (
            unpivot_metrics(df, metrics)
            .groupBy("metric", "metric_value")
            .agg(F.count("*").alias("frequency"))
        )
        ranked = running_total(counts, ["metric_value"], "frequency", groups=["metric"])
        quartiles = ranked.groupBy("metric").agg(
            F.max("group_total").alias("value_count"),
            _quantile(0.25).alias("q1"),
            _quantile(0.5).alias("q2"),
            _quantile(0.75).alias("q3"),
        )
        return cls(ranked.select(counts.columns), quartiles)

    def fences(self, multiplier: float) -> DataFrame:
        """Return the quartiles with the upper `fence`, `q3 + multiplier * IQR`."""
        return self.quartiles.withColumn(
            "fence", F.col("q3") + multiplier * _interquartile_range()
        )

    def outlier_counts(self, multiplier: float) -> DataFrame:
        """Return each metric's upper fence and the number of `outliers` above it."""
        return (
            self.histogram.join(F.broadcast(self.fences(multiplier)), "metric")
            .groupBy("metric", "value_count", "q1", "q3", "fence")
            .agg(sum_if(_exceeds_fence(), "frequency").alias("outliers"))
        )

    def outliers(self, values: DataFrame, multiplier: float) -> DataFrame:
        """Return the rows of `values`, an output of `unpivot_metrics`, that exceed their metric's `fence`."""
        fences = self.fences(multiplier).select("metric", "fence")
        return (
            values.join(F.broadcast(fences), "metric")
            .filter(_exceeds_fence())
            .select(*values.columns, "fence")
        )

    def box_plots(self, multiplier: float) -> DataFrame:
        """Return each metric's quartiles, whiskers of at most `multiplier` IQRs, and count of `fliers` beyond them."""
        value = F.col("metric_value")
        max_whisker_length = multiplier * _interquartile_range() + FLOAT_TOLERANCE
        within_whiskers = value.between(
            F.col("q1") - max_whisker_length, F.col("q3") + max_whisker_length
        )
        return (
            self.histogram.join(F.broadcast(self.quartiles), "metric")
            .groupBy("metric", "q1", "q2", "q3")
            .agg(
                F.least("q1", F.min(F.when(within_whiskers, value))).alias(
                    "whisker_lo"
                ),
                F.greatest("q3", F.max(F.when(within_whiskers, value))).alias(
                    "whisker_hi"
                ),
                sum_if(~within_whiskers, "frequency").alias("fliers"),
            )
            .select("metric", "whisker_lo", "q1", "q2", "q3", "whisker_hi", "fliers")
        )


def _interquartile_range() -> Column:
    return F.col("q3") - F.col("q1")


def _exceeds_fence() -> Column:
    return F.col("metric_value") - F.col("fence") > FLOAT_TOLERANCE


def _quantile(probability: float) -> Column:
    """Build an aggregate that interpolates a metric's ranked values at zero-based index `probability * (n - 1)`."""
    index = probability * (F.col("group_total") - 1)
    lower = _value_at(F.floor(index))
    upper = _value_at(F.ceil(index))
    return lower + (upper - lower) * F.max(index - F.floor(index))


def _value_at(index: Column) -> Column:
    return F.min(F.when(F.col("running_total") > index, F.col("metric_value")))
