"""Storage paths for the data layers."""

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from roadmart.sources.scratch import make_scratch_folder


@dataclass(frozen=True)
class Folders:
    """The directory of each layer, on any file system accessible to Spark."""

    raw: str
    trusted: str
    quarantine: str
    mart: str
    reports: str

    @classmethod
    def under(cls, root: str) -> "Folders":
        """Build one subdirectory path per layer under `root`."""
        return cls(*(f"{root.rstrip('/')}/{field.name}" for field in fields(cls)))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Folders":
        """Return empty, application-scoped temporary directories for runs that only need the final result."""
        return cls.under(make_scratch_folder(spark, "layers"))
