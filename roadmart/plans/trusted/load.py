"""All-or-nothing full load of the trusted layer. A single row that violates the data contract blocks publishing."""

import json
import logging
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roadmart.plans.folders import Folders
from roadmart.plans.trusted.cleaning import (
    TRUSTED_CONTRACT,
    clean,
    is_accepted,
    rejects,
)
from roadmart.plans.trusted.storage import (
    DATE_COLUMN,
    TRUSTED_TABLE,
    YEAR_COLUMN,
    publish_full_load,
    write_quarantine,
    with_year,
)
from roadmart.session import run_concurrently
from roadmart.sources import files
from roadmart.sources.layers import Layer
from roadmart.sources.snapshots import find_latest_snapshot, read_snapshot
from roadmart.sources.staging import stage_split

log = logging.getLogger(__name__)

_MEGABYTE = 2**20


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one load. `failures` maps each failed check, as 'column: check', to its failing row count."""

    source: str | None
    accepted: int
    quarantined: int
    failures: dict[str, int]
    csv_mb: float | None
    parquet_mb: float | None

    @property
    def rows_read(self) -> int:
        """Total input row count: accepted plus quarantined."""
        return self.accepted + self.quarantined

    @property
    def published(self) -> bool:
        """Whether the trusted table was replaced."""
        return not self.failures

    @property
    def reduction_pct(self) -> float | None:
        """Percentage size reduction from the snapshot to the trusted table, if both sizes are known."""
        if not self.csv_mb or self.parquet_mb is None:
            return None
        return 100 * (self.csv_mb - self.parquet_mb) / self.csv_mb

    def as_dict(self) -> dict:
        """Return all fields and derived metrics as a dict."""
        derived_metrics = {
            "rows_read": self.rows_read,
            "published": self.published,
            "reduction_pct": self.reduction_pct,
        }
        return asdict(self) | derived_metrics


class ContractViolation(Exception):
    """Raised when accepted rows violate the data contract. The existing trusted table is left unchanged."""

    def __init__(self, report: LoadReport):
        super().__init__(
            f"trusted table not published; rows failing each check: {report.failures}"
        )
        self.report = report


def load_trusted(
    raw_df: DataFrame,
    folders: Folders,
    source: str | None = None,
    csv_bytes: int | None = None,
) -> LoadReport:
    """Clean raw rows, overwrite the quarantine table, and overwrite the trusted table if contract validation passes.

    The rows are read, cleaned and written to a staging folder in a single pass, validated there, and promoted to the
    trusted table with a rename. Raises `ContractViolation` if validation fails. In both cases the report is written as
    JSON to the reports folder; `source` and `csv_bytes` are snapshot metadata for that report.
    """
    spark = raw_df.sparkSession
    trusted_layer = Layer(spark, folders.trusted)
    cleaned_df = with_year(clean(raw_df))
    with stage_split(
        cleaned_df,
        is_accepted(),
        trusted_layer.folder,
        YEAR_COLUMN,
        ["id"],
        DATE_COLUMN,
    ) as (accepted, rejected_df):
        (failures, accepted_count), quarantined_count = run_concurrently(
            spark,
            lambda: TRUSTED_CONTRACT.failures(accepted.rows),
            lambda: write_quarantine(rejects(rejected_df), folders.quarantine).count(),
        )
        if not failures:
            trusted_layer.adopt(TRUSTED_TABLE, accepted)
            publish_full_load(trusted_layer)
    report = LoadReport(
        source=source,
        accepted=accepted_count,
        quarantined=quarantined_count,
        failures=failures,
        csv_mb=None if csv_bytes is None else csv_bytes / _MEGABYTE,
        parquet_mb=(
            None if failures else trusted_layer.size_bytes(TRUSTED_TABLE) / _MEGABYTE
        ),
    )
    _store_report(spark, report, folders.reports)
    if failures:
        raise ContractViolation(report)
    return report


def load_latest_snapshot(spark: SparkSession, folders: Folders) -> LoadReport:
    """Load the most recently modified snapshot. Raises `NoSnapshotError` and writes nothing if none exists."""
    snapshot_path = find_latest_snapshot(spark, folders.raw)
    return load_trusted(
        read_snapshot(spark, snapshot_path),
        folders,
        snapshot_path,
        files.size_bytes(spark, snapshot_path),
    )


def _store_report(spark: SparkSession, report: LoadReport, reports_dir: str) -> None:
    path = f"{reports_dir}/trusted_load_{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}.json"
    files.write_new_text(spark, path, json.dumps(report.as_dict(), indent=2))
    log.log(
        logging.INFO if report.published else logging.ERROR,
        "trusted load: %s",
        report.as_dict(),
    )
