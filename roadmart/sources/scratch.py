"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadmart.sources import files


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, empty folder below `spark.checkpoint.dir` that lasts as long as the application."""
    return files.make_session_folder(spark, _get_checkpoint_dir(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a scan of it.

    This truncates the lineage and lets downstream plans prune columns and choose join strategies by actual size.
    """
    return _write_and_scan(rows, make_scratch_folder(rows.sparkSession, "step"))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` until the context exits, so scratch files do not accumulate across micro-batches."""
    spark = rows.sparkSession
    with files.temporary_folder(spark, _get_checkpoint_dir(spark), "step") as folder:
        yield _write_and_scan(rows, folder)


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames until the context exits, so loops leave no scratch files."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(temporary_table(rows))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset, and gets a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadmart-"))
    return sc.getCheckpointDir()


def _write_and_scan(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
