"""Skew-resistant joins, and totals added without a join.

Spark's adaptive skew handling splits a partition only if both sides come directly from a shuffle. The lookups here are
aggregates on the join key, so their hot keys are detected and salted explicitly.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadmart.sources import files
from roadmart.sources.scratch import materialize

# A lookup is broadcast only if its total file size is within this limit.
BROADCAST_LIMIT_BYTES = 4 * 2**20

# A key with fewer rows than this never causes a straggler task.
HOT_KEY_ROWS = 20_000

# Only the top N keys are salted, where N is the larger of this and the shuffle partition count. This bounds what is
# collected to the driver, and no key outside the top N can have more rows than an average task.
MIN_HOT_KEYS = 1_000

# A hot key gets one salt bucket per shuffle partition, and at least this many so that the buckets hash evenly.
MIN_SALT_BUCKETS = 64


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a set of key columns, computed once and reusable in any join that includes them."""

    key: StructType
    hashes: tuple[int, ...]

    @classmethod
    def find(cls, df: DataFrame, on: Sequence[str]) -> Self:
        """Detect hot keys by counting rows per key. Runs one job, which reads only the key columns."""
        counts = df.groupBy(F.xxhash64(*on).alias("key_hash")).agg(
            F.count("*").alias("key_rows")
        )
        return cls.from_counts(counts, df.select(*on).schema)

    @classmethod
    def from_counts(cls, counts: DataFrame, key: StructType) -> Self:
        """Select hot keys from precomputed row counts (`key_rows`) per `key_hash`."""
        ranked = counts.filter(F.col("key_rows") >= HOT_KEY_ROWS).orderBy(
            F.desc("key_rows")
        )
        return cls(
            key,
            tuple(
                row.key_hash
                for row in ranked.take(
                    max(MIN_HOT_KEYS, get_shuffle_partitions(counts))
                )
            ),
        )

    def join(
        self, df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Run a salted equivalent of `df.join(lookup, on, how)` for an inner, left, left semi or left anti join.

        The rows of a hot key are spread over salt buckets, and its few `lookup` rows are replicated to each bucket.
        """
        if not self.hashes:
            return df.join(lookup, list(on), how)
        num_buckets = max(MIN_SALT_BUCKETS, get_shuffle_partitions(df))
        # The partition id spreads even duplicate rows and, unlike a random salt, is stable across task retries.
        salt = F.hash(F.spark_partition_id(), *df.columns)
        salted = df.withColumn(
            "_slice", F.when(self._is_hot(), F.pmod(salt, num_buckets)).otherwise(0)
        )
        max_salt = F.when(self._is_hot(), num_buckets - 1).otherwise(0)
        replicated_lookup = lookup.withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), max_salt))
        )
        return salted.join(replicated_lookup, [*on, "_slice"], how).drop("_slice")

    def _is_hot(self) -> Column:
        # Cast first: the hash depends on the data type, which may differ between the two sides of a join.
        key_cols = [F.col(field.name).try_cast(field.dataType) for field in self.key]
        return F.xxhash64(*key_cols).isin(*self.hashes)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup with few rows per key, salting the hot keys of `df` to avoid skew.

    The salt hashes every column of `df`, so select only the required columns first.
    """
    return HotKeys.find(df, on).join(df, lookup, on, how)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join a large DataFrame to a stored lookup, using a broadcast if its files are small and `salted_join` otherwise.

    `lookup` must be a scan, filter or aggregate of a stored or materialized table, so that its files bound its size.
    """
    if _is_broadcastable(lookup, limit_bytes):
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how)


def size_aware_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a plain scan of a stored table, broadcasting the table if its files are small.

    Otherwise both sides come directly from a shuffle, so Spark handles skew itself without a job to detect hot keys.
    """
    return df.join(
        (
            F.broadcast(table)
            if _is_broadcastable(table, BROADCAST_LIMIT_BYTES)
            else table
        ),
        list(on),
        how,
    )


def with_distinct_count(
    df: DataFrame, key: str, value_col: str, name: str
) -> DataFrame:
    """Add a column `name` with the distinct count of `value_col` per non-null `key`.

    A window would sort all rows of a key in one task, so this aggregates first and joins the counts back. The same
    aggregate identifies the hot keys, so the input is scanned only twice. Each task holds only the counts for its own
    keys and streams the input rows without sorting them.
    """
    counts = materialize(
        df.groupBy(key).agg(
            F.count_distinct(value_col).alias(name), F.count("*").alias("key_rows")
        )
    )
    if _is_broadcastable(counts, BROADCAST_LIMIT_BYTES):
        return df.join(F.broadcast(counts.drop("key_rows")), key, "left")
    hot_keys = HotKeys.from_counts(
        counts.withColumn("key_hash", F.xxhash64(key)), df.select(key).schema
    )
    return hot_keys.join(
        df, counts.drop("key_rows").hint("shuffle_hash"), [key], "left"
    )


def with_total(groups: DataFrame, measure_col: str, name: str) -> DataFrame:
    """Add the grand total of `measure_col` as `name`. The subquery reuses the shuffle that produced `groups`."""
    return groups.withColumn(name, groups.agg(F.sum(measure_col)).scalar())


def _is_broadcastable(df: DataFrame, limit_bytes: int) -> bool:
    """Check that the input files total at most `limit_bytes`. Returns False without files, as the size is unknown."""
    total_bytes = 0
    for uri in df.inputFiles():
        total_bytes += files.size_bytes(df.sparkSession, unquote(uri))
        if total_bytes > limit_bytes:
            return False
    return total_bytes > 0
