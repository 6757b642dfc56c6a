"""Rankings, row numbers and running totals that never sort a large input in one task.

The input is range-partitioned and sorted in parallel. Each partition is then offset by the size of the preceding ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.functions.columns import ColumnOrName
from roadmart.operators.joins import lookup_join
from roadmart.sources.scratch import materialize

type Order = Sequence[ColumnOrName]


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows with their 1-based rank in a leading `place` column. `order_by` should break all ties."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def number_rows(
    df: DataFrame, order_by: Order, groups: Sequence[str] = ()
) -> DataFrame:
    """Add `row_no`, the 1-based row number in the given order, and `group_total`, the row count.

    With `groups`, which must be non-null, each group is numbered separately. Tied rows get consecutive numbers.
    """
    sorted_df = _partition_by_range(df, [*groups, *order_by]).sortWithinPartitions(
        *groups, *order_by
    )
    # These ids are consecutive within a partition, so subtracting the first gives a row's index in its range.
    partitioned = materialize(
        sorted_df.withColumn("_position", F.monotonically_increasing_id())
    )
    sizes = partitioned.groupBy("_range", *groups).agg(
        F.count("*").alias("_size"), F.min("_position").alias("_first")
    )
    offsets = _compute_range_offsets(sizes, groups)
    if groups:
        with_offsets = lookup_join(
            partitioned, materialize(offsets), ["_range", *groups]
        )
    else:
        # Safe to broadcast: there is at most one offset per shuffle partition.
        with_offsets = partitioned.join(F.broadcast(offsets), "_range")
    row_no = F.col("_start") + F.col("_position") - F.col("_first") + 1
    return with_offsets.select(*df.columns, row_no.alias("row_no"), "group_total")


def running_total(
    df: DataFrame, order_by: Order, weight_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `weight_col`, and `group_total`, its final value.

    With `groups`, which must be non-null, each group is summed separately.
    """
    partitioned = materialize(_partition_by_range(df, [*groups, *order_by]))
    sizes = partitioned.groupBy("_range", *groups).agg(F.sum(weight_col).alias("_size"))
    window = Window.partitionBy("_range", *groups).orderBy(*order_by)
    total = F.col("_start") + F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = partitioned.join(
        _compute_range_offsets(sizes, groups), ["_range", *groups]
    )
    return with_offsets.select(*df.columns, total.alias("running_total"), "group_total")


def _partition_by_range(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition the rows evenly and add the partition id as `_range`. The source partition id breaks ties.

    Spark resamples the boundaries on each execution, so callers must materialize the result before reading it twice.
    """
    return (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .drop("_source")
        .withColumn("_range", F.spark_partition_id())
    )


def _compute_range_offsets(sizes: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Sum each group's `_size` over the preceding ranges (`_start`) and over all ranges (`group_total`)."""
    group_window = Window.partitionBy(*groups)
    return sizes.withColumns(
        {
            "_start": F.sum("_size").over(group_window.orderBy("_range"))
            - F.col("_size"),
            "group_total": F.sum("_size").over(group_window),
        }
    )
