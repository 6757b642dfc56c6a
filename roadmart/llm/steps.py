"""Checkpointing for multi-step jobs, to tolerate executor loss and free disk space between steps."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadmart.session import default_settings
from roadmart.sources.scratch import temporary_tables

type Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Store]:
    """Yields a function that stores rows below `spark.checkpoint.dir` until the block ends, and returns their scan.

    No later step needs the shuffle files of a stored one, so inside the block Spark removes them at once.
    """
    with (
        default_settings(spark, _SHUFFLE_CLEANUP_CONF),
        temporary_tables() as checkpoint,
    ):
        yield checkpoint
