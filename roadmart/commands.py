"""CLI command handlers. Each may return a small summary DataFrame for display."""

from argparse import Namespace
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.catalog import QUERIES
from roadmart.domain import REGIONS
from roadmart.plans.audit.report import HEADLINE_TABLE, audit_snapshot
from roadmart.plans.dashboard.refresh import compute_panel_totals, refresh_dashboard
from roadmart.plans.dashboard.scope import Scope, collect_states_by_region
from roadmart.plans.folders import Folders
from roadmart.plans.ingest.extracts import ingest_archives, count_records_by_year
from roadmart.plans.mart.end_to_end import run_all_stages
from roadmart.plans.mart.integrity import check_referential_integrity
from roadmart.plans.mart.refresh import refresh_mart
from roadmart.plans.mart.reload import reload_archives
from roadmart.plans.mart.star import Mart, build_mart
from roadmart.plans.models import fatality_risk
from roadmart.plans.persons import person_rows
from roadmart.plans.reports import sections
from roadmart.plans.trusted.feed import GatedFeed, publish_valid_batches
from roadmart.plans.trusted.history import read_rows_as_of, store_history
from roadmart.plans.trusted.load import load_latest_snapshot
from roadmart.plans.trusted.revisions import upsert_trusted
from roadmart.plans.trusted.storage import read_trusted
from roadmart.sources import files
from roadmart.sources.archives import read_archive_folder
from roadmart.sources.layers import Layer, publish_tables
from roadmart.sources.snapshots import find_latest_snapshot
from roadmart.sources.tables import read_table, stream_table
from roadmart.streaming import loads, monitors, status

# Maps each streaming job name to its function and source table.
STREAMS = {
    "archive-ingest": (loads.ingest_archives, "extract_archives"),
    "trusted-load": (loads.load_feed, "report_feed"),
    "monthly-kpis": (monitors.monthly_kpis, "report_feed"),
    "quality-monitor": (monitors.weekly_quality, "report_feed"),
    "accident-status": (status.track_accidents, "report_feed"),
}


def ingest(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Combine the downloaded archives into a dated raw snapshot, unless one already exists."""
    inventory_df = ingest_archives(
        read_archive_folder(spark, args.archives), _resolve_layer_paths(args), args.date
    )
    return (
        None
        if inventory_df is None
        else count_records_by_year(inventory_df).orderBy("period")
    )


def transform(spark: SparkSession, args: Namespace) -> None:
    """Load the latest raw snapshot into the trusted and quarantine tables."""
    load_latest_snapshot(spark, _resolve_layer_paths(args))


def mart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the star schema from the trusted layer."""
    paths = _resolve_layer_paths(args)
    return build_mart(spark, paths.trusted, paths.mart, args.cyclic_dates).table_sizes()


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run ingest, transform and mart in order; safe to rerun after an interruption."""
    return run_all_stages(
        read_archive_folder(spark, args.archives), _resolve_layer_paths(args), args.date
    ).table_sizes()


def reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reload existing tables from new archives, using a new raw folder, and show the changes per table."""
    return reload_archives(
        read_archive_folder(spark, args.archives), _resolve_layer_paths(args), args.date
    )


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit a raw snapshot and write the findings to <reports>/audit."""
    paths = _resolve_layer_paths(args)
    snapshot_path = args.snapshot or find_latest_snapshot(spark, paths.raw)
    return audit_snapshot(
        spark, snapshot_path, f"{paths.reports}/audit", args.date
    ).read(HEADLINE_TABLE)


def integrity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check referential integrity: each stored fact row must match exactly one row in each dimension."""
    return check_referential_integrity(
        Mart.load(spark, _resolve_layer_paths(args).mart)
    )


def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the nine panels for the selected years, regions and states to <reports>/dashboard."""
    paths = _resolve_layer_paths(args)
    scope = Scope(args.years, args.regions, args.states)
    regions = (
        collect_states_by_region(spark.read.parquet(args.region_table))
        if args.region_table
        else REGIONS
    )
    return compute_panel_totals(
        refresh_dashboard(
            spark, paths.mart, f"{paths.reports}/dashboard", scope, regions
        )
    )


def reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the modelling and executive reports to <reports>/mart."""
    paths = _resolve_layer_paths(args)
    persons_df = Mart.load(spark, paths.mart).person_rows()
    report_tables = {
        "modelling_report": sections.modelling_report(persons_df),
        "executive_report": sections.executive_report(persons_df, *args.state),
    }
    report_layer = publish_tables(spark, f"{paths.reports}/mart", report_tables)
    return report_layer.read("executive_report").orderBy("section", F.desc("pct"))


def gate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the valid batches of the report feed, and show the rejected ones."""
    batch_results_df = publish_valid_batches(
        read_table(spark, args.data_dir, "report_feed"), _resolve_layer_paths(args)
    )
    return batch_results_df.filter(~F.col("published"))


def revise(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the report feed into the trusted table, then refresh the mart."""
    paths = _resolve_layer_paths(args)
    upsert_result = upsert_trusted(
        GatedFeed.of(read_table(spark, args.data_dir, "report_feed")), paths
    )
    return refresh_mart(upsert_result, paths.mart).table_sizes()


def history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write each accident's version history, built from the unrevised trusted layer and the report feed."""
    feed = GatedFeed.of(read_table(spark, args.data_dir, "report_feed"))
    versions_df = store_history(
        read_trusted(spark, _resolve_layer_paths(args).trusted), feed, args.output
    )
    return (
        versions_df.groupBy("version_no")
        .agg(F.count("*").alias("accidents"))
        .orderBy("version_no")
    )


def recall(spark: SparkSession, args: Namespace) -> None:
    """Export the trusted rows as of a given time from a stored version history."""
    read_rows_as_of(spark, args.history, args.time).write.parquet(args.output)


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the fatality risk model on the trusted layer, save it and show its holdout metrics."""
    persons_df = person_rows(read_trusted(spark, _resolve_layer_paths(args).trusted))
    fatality_risk.train_and_score(persons_df, args.model, args.held_out_from)
    return Layer(spark, args.model).read(fatality_risk.QUALITY_TABLE)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score each person in the trusted layer with a saved fatality risk model, and write to <reports>/risk."""
    paths = _resolve_layer_paths(args)
    scores_df = fatality_risk.score(
        person_rows(read_trusted(spark, paths.trusted)), args.model
    )
    publish_tables(spark, f"{paths.reports}/risk", {"fatality_risk": scores_df})


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from the checkpoint in the output folder if there is one."""
    job, source_table = STREAMS[args.job]
    job(stream_table(spark, args.data_dir, source_table), args.output, args.every)


def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a built-in query on a folder of input tables."""
    result_df = QUERIES[args.name](spark, args.data_dir)
    if not args.output:
        return result_df
    result_df.write.parquet(args.output)
    return None


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files from repeated appends into a few large files."""
    layer = Layer(spark, args.layer)
    partition_cols = {
        name.partition("=")[0]
        for name in files.list_names(spark, layer.path(args.table))
        if "=" in name
    }
    layer.replace(
        args.table,
        layer.read(args.table).hint("rebalance", *map(F.col, partition_cols)),
        *partition_cols,
    )
    layer.publish()


def unused(spark: SparkSession, args: Namespace) -> None:
    """List a layer's folders that contain superseded or unpublished files and can be deleted."""
    for folder in Layer(spark, args.layer).unused_folders():
        print(folder)


def _resolve_layer_paths(args: Namespace) -> Folders:
    """Return the default layer paths under the root, with any per-layer overrides applied."""
    overrides = {
        field.name: path
        for field in fields(Folders)
        if (path := getattr(args, field.name, None))
    }
    return replace(Folders.under(args.root), **overrides)
