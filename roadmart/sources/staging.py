"""Write-audit-publish: rows are written once, and their files move into a layer only if they pass validation."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.domain import LAST_YEAR
from roadmart.session import CONCURRENT_WRITER_CONF, default_settings
from roadmart.sources import files

STAGING_PREFIX = "_staging"

# Distinguishes the files a layer manages from any others in a table directory.
FILE_PREFIX = "part-roadmart"

# Revisions rewrite whole files, so this limits the write amplification of revising one accident.
ROWS_PER_FILE = 2_000_000

# Each open file buffers one row group, so this limits a task's memory use per output partition.
ROW_GROUP_BYTES = 16 * 2**20

# One file per year, plus one for outlier years and one for failed rows, stays below the `CONCURRENT_WRITER_CONF` limit.
EXPECTED_YEARS = range(LAST_YEAR - 24, LAST_YEAR + 5)

# Target row count for tasks that write outlier years, since they may have to sort their rows.
STRAY_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class StagedFiles:
    """Parquet files in `folder` that are not yet part of a table. `rows` is a scan of those files."""

    folder: str
    rows: DataFrame
    partition_by: str | None


def write_table(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    keys: Collection[str] = (),
) -> None:
    """Write Snappy Parquet for a layer. Bloom filters on `keys` let point lookups skip most files.

    Each task writes directly to one open file per partition, without a shuffle or sort. A task sorts its remaining
    rows, spilling to disk if needed, only if it reaches the open file limit in `CONCURRENT_WRITER_CONF`.
    """
    options = {
        "mapreduce.output.basename": FILE_PREFIX,
        "maxRecordsPerFile": ROWS_PER_FILE,
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.bloom.filter.adaptive.enabled": True,
        **{f"parquet.bloom.filter.enabled#{key}": True for key in keys},
    }
    writer = rows.write.options(**options)
    with default_settings(
        rows.sparkSession, CONCURRENT_WRITER_CONF if partition_by else {}
    ):
        writer.parquet(
            folder, mode="append", partitionBy=list(partition_by), compression="snappy"
        )


@contextmanager
def stage_split(
    rows: DataFrame,
    passes: Column,
    parent: str,
    partition_by: str | None = None,
    keys: Collection[str] = (),
    day: str | None = None,
) -> Iterator[tuple[StagedFiles, DataFrame]]:
    """Split `rows` by the `passes` predicate in a single write, so the input is computed only once.

    Yields the passing rows, staged for `Layer.adopt`, and the failing rows without the partition column. `parent` must
    be on the layer's file system. Files that have not been adopted are deleted when the context exits.

    `day` is the date column from which the `partition_by` year is derived. A few mistyped dates could exhaust a task's
    open file limit and force a full sort, so when `day` is set, rows outside `EXPECTED_YEARS` are first written to one
    file and then repartitioned by year.
    """
    spark = rows.sparkSession
    is_direct_write = (
        passes & F.col(partition_by).between(EXPECTED_YEARS[0], EXPECTED_YEARS[-1])
        if day
        else passes
    )
    partition_exprs = (
        {partition_by: F.when(is_direct_write, F.col(partition_by))}
        if partition_by
        else {}
    )
    split_label = (
        F.when(is_direct_write, "passed").when(passes, "stray").otherwise("failed")
    )
    labeled_df = rows.withColumns({"verdict": split_label, **partition_exprs})

    def read_split(split_dir: str) -> DataFrame:
        files.make_folder(spark, split_dir)
        return spark.read.schema(rows.schema).parquet(split_dir).select(rows.columns)

    with files.temporary_folder(spark, parent, STAGING_PREFIX) as folder:
        write_table(labeled_df, f"{folder}/rows", ["verdict", *partition_exprs], keys)
        passed_dir, outlier_dir, failed_dir = (
            f"{folder}/rows/verdict={label}" for label in ("passed", "stray", "failed")
        )
        if files.exists(spark, outlier_dir):
            write_table(
                _repartition_by_year_range(read_split(outlier_dir), partition_by, day),
                passed_dir,
                [partition_by],
                keys,
            )
        yield StagedFiles(passed_dir, read_split(passed_dir), partition_by), read_split(
            failed_dir
        ).drop(*partition_exprs)


def _repartition_by_year_range(staged_df: DataFrame, year: str, day: str) -> DataFrame:
    """Derive `year` and range-partition by it. The file row index splits skewed years, even for duplicate rows."""
    num_partitions = staged_df.count() // STRAY_ROWS_PER_TASK + 1
    with_year_df = staged_df.withColumns(
        {year: F.year(day), "_place": F.col("_metadata.row_index")}
    )
    return with_year_df.repartitionByRange(num_partitions, year, "_place").drop(
        "_place"
    )
