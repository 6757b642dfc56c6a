"""Tests for loading and upserting the trusted layer. All records are synthetic."""

import json
import re
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadmart.catalog import QUERIES
from roadmart.layouts import TRUSTED_COLUMNS
from roadmart.operators.checks import LayoutError
from roadmart.plans.folders import Folders
from roadmart.plans.trusted import feed, history, queries, revisions
from roadmart.plans.trusted.cleaning import TRUSTED_CONTRACT, clean
from roadmart.plans.trusted.load import (
    ContractViolation,
    load_latest_snapshot,
    load_trusted,
)
from roadmart.plans.trusted.storage import (
    QUARANTINE_TABLE,
    TRUSTED_TABLE,
    read_trusted,
    write_trusted,
)
from roadmart.sources import staging
from roadmart.sources.layers import Layer
from roadmart.sources.snapshots import NoSnapshotError
from tests.made_up import (
    csv_bytes,
    feed_row,
    make_df,
    raw_row,
    trusted_row,
    write_tables,
)
from tests.support import (
    Stop,
    assert_same_rows,
    counted_scans,
    read_file_contents,
    unchanged_file_share,
)


@pytest.fixture
def folders(tmp_path):
    return Folders.under(str(tmp_path))


def upsert_deliveries(spark, deliveries: list[dict], folders: Folders) -> None:
    revisions.upsert_trusted(
        feed.GatedFeed.of(make_df(spark, "report_feed", deliveries)), folders
    )


def test_clean_handles_schema_drift(spark):
    raw_df = make_df(spark, "raw_persons", [raw_row()])
    assert (
        clean(raw_df.withColumn("condicao_meteorologica", F.lit("Sol")))
        .first()
        .asDict()
        == trusted_row()
    )
    renamed_df = raw_df.withColumnsRenamed(
        {"condicao_metereologica": "condicao_meteorologica", "pesid": "id_envolvido"}
    )
    assert clean(renamed_df.drop("idade", "ilesos")).first().asDict() == trusted_row(
        idade=0, ilesos=0
    )


@pytest.mark.parametrize(
    "name", ["clean_records", "audit_projection", "typed_raw_records"]
)
def test_parsing_uses_single_codegen_stage_within_jit_limit(
    spark, sample_dir, capsys, name
):
    QUERIES[name](spark, sample_dir).explain("codegen")
    [method_bytes] = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert int(method_bytes) <= 8000


def test_contract_widens_numeric_types_and_rejects_schema_mismatch(spark):
    trusted_df = make_df(spark, "trusted_persons", [])
    assert (
        TRUSTED_CONTRACT.conform(trusted_df.withColumn("idade", F.lit(1))).dtypes
        == trusted_df.dtypes
    )
    with pytest.raises(
        LayoutError,
        match="id must be bigint but is string; sexo must be string but is absent",
    ):
        TRUSTED_CONTRACT.evaluate(trusted_df.drop("sexo").withColumn("id", F.lit("1")))


def test_load_overwrites_both_tables_but_only_quarantine_on_contract_violation(
    spark, folders
):
    def load(*rows):
        return load_trusted(make_df(spark, "raw_persons", list(rows)), folders)

    def count_quarantined():
        return spark.read.parquet(f"{folders.quarantine}/{QUARANTINE_TABLE}").count()

    rows = [
        raw_row(data_inversa="0001-01-01"),
        raw_row(data_inversa="31/12/9999"),
        raw_row(id="x", uf="XX"),
    ]
    for _ in range(2):
        report = load(*rows)
        assert (
            report.rows_read,
            report.accepted,
            report.quarantined,
            report.published,
        ) == (3, 2, 1, True)
        assert_same_rows(
            read_trusted(spark, folders.trusted).select("data_inversa"),
            [(date.min,), (date.max,)],
        )
        assert (
            count_quarantined() == 1
            and read_trusted(spark, f"{folders.trusted}/{TRUSTED_TABLE}").count() == 2
        )
    part_file = next(Path(folders.trusted).rglob("*.parquet"))
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "SNAPPY"

    files_before = read_file_contents(folders.trusted)
    with pytest.raises(ContractViolation) as exc_info:
        load(raw_row(), raw_row(uf="xx"), raw_row(uf=None), raw_row(uf="", idade="-1"))
    assert exc_info.value.report.failures == {
        "uf: not_null": 1,
        "uf: in_domain": 2,
        "idade: at_least_zero": 1,
    }
    assert read_file_contents(folders.trusted) == files_before
    assert count_quarantined() == 0
    reports = [
        json.loads(path.read_text())
        for path in sorted(Path(folders.reports).glob("*.json"))
    ]
    assert [report["published"] for report in reports] == [True, True, False]


@pytest.mark.parametrize("copies", [0, 50])
def test_successful_load_validates_and_counts_staged_rows_in_one_scan(
    spark, folders, copies
):
    rows = [raw_row(latitude=None), raw_row(id=None, uf=None)] * copies
    with counted_scans(spark, "verdict=passed") as scans:
        report = load_trusted(make_df(spark, "raw_persons", rows), folders)
    assert (report.accepted, report.quarantined, report.failures) == (
        copies,
        copies,
        {},
    )
    assert sum(scans) == copies


@pytest.mark.parametrize(
    ("kinds", "expected"),
    [
        ((), {}),
        (("in_domain",), {"uf: in_domain": 2}),
        (
            ("not_null", "at_least_zero"),
            {"uf: not_null": 2, "idade: not_null": 2, "idade: at_least_zero": 2},
        ),
    ],
)
def test_contract_counts_invalid_and_duplicate_rows_for_any_subset_of_checks(
    spark, kinds, expected
):
    rows = [
        trusted_row(),
        trusted_row(uf=None, idade=-1),
        trusted_row(uf="xx", idade=None),
    ] * 2
    contract = replace(
        TRUSTED_CONTRACT,
        checks=[check for check in TRUSTED_CONTRACT.checks if check.name in kinds],
    )
    assert contract.failures(make_df(spark, "trusted_persons", rows)) == (expected, 6)


def test_missing_snapshot_writes_nothing(spark, folders, tmp_path, empty_dir):
    with pytest.raises(NoSnapshotError):
        load_latest_snapshot(spark, folders)
    assert not read_file_contents(tmp_path)
    assert queries.transform_latest_snapshot(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(("state", "published"), [("MA", True), ("XX", False)])
def test_run_report_includes_parquet_size_only_when_published(
    spark, tmp_path, state, published
):
    content = csv_bytes([raw_row(uf=state), raw_row(), raw_row(data_inversa="ontem")])
    listing = [
        {
            "file_id": 1,
            "folder": "snapshot_a",
            "modified_at": datetime(2026, 1, 1),
            "content": content,
        }
    ]
    report = queries.transform_latest_snapshot(
        spark, write_tables(tmp_path, snapshot_files=listing)
    ).first()
    assert report[:6] == ("snapshot_a", 3, 2, 1, published, len(content) / 2**20)
    if published:
        assert report.parquet_mb > 0
        assert report.reduction_pct == pytest.approx(
            100 - 100 * report.parquet_mb / report.csv_mb
        )
    else:
        assert report[6:] == (None, None)


def test_feed_publishes_only_valid_batches_and_is_idempotent(spark, folders):
    initial_rows = [feed_row(1, 1), feed_row(1, 1), feed_row(2, 1, id=None, uf="XX")]
    initial_rows += [
        feed_row(3, 2),
        feed_row(4, 2, mortos="-1"),
        feed_row(5, 2, data_inversa=""),
    ]
    for deliveries in (initial_rows, [*initial_rows, feed_row(6, 3)]):
        feed.publish_valid_batches(make_df(spark, "report_feed", deliveries), folders)
    published_df = (
        Layer(spark, folders.trusted)
        .read(feed.FEED_TRUSTED_TABLE)
        .select("record_id", *TRUSTED_COLUMNS)
    )
    assert_same_rows(
        published_df, [(record_id, *trusted_row().values()) for record_id in (1, 6)]
    )
    quarantined_df = Layer(spark, folders.quarantine).read(feed.FEED_QUARANTINE_TABLE)
    assert_same_rows(quarantined_df.select("record_id"), [(2,), (5,)])


def test_late_arriving_report_does_not_overwrite_newer_report(spark, folders):
    existing_rows = [trusted_row(), trusted_row(pesid="12"), trusted_row(id=2)]
    write_trusted(make_df(spark, "trusted_persons", existing_rows), folders.trusted)
    newer_batch = [feed_row(1, 9, pesid="new", data_inversa="2024-01-01")]
    older_batch = [feed_row(2, 3, pesid="old"), feed_row(3, 3, id=3)]
    for deliveries in (newer_batch, older_batch, newer_batch):
        upsert_deliveries(spark, deliveries, folders)
    assert_same_rows(
        read_trusted(spark, folders.trusted).select("id", "pesid"),
        [(1, "new"), (2, "11"), (3, "11")],
    )


def test_upserting_one_accident_per_year_leaves_most_files_unchanged(
    spark, folders, monkeypatch
):
    monkeypatch.setattr(staging, "ROWS_PER_FILE", 10)
    existing_rows = [
        trusted_row(id=n, data_inversa=date(2021 + n % 3, 3, 4)) for n in range(300)
    ]
    write_trusted(make_df(spark, "trusted_persons", existing_rows), folders.trusted)
    files_before = read_file_contents(
        table_path := f"{folders.trusted}/{TRUSTED_TABLE}"
    )
    upsert_deliveries(
        spark,
        [
            feed_row(n, 1, id=n, pesid="new", data_inversa=f"{2021 + n}-03-04")
            for n in range(3)
        ],
        folders,
    )
    assert unchanged_file_share(files_before, table_path) >= 0.9
    expected = [row | {"pesid": "new"} for row in existing_rows[:3]] + existing_rows[3:]
    assert_same_rows(
        spark.read.parquet(table_path).drop("ano"), [row.values() for row in expected]
    )


def test_full_load_resets_applied_report_tracking(spark, folders):
    for report in (feed_row(1, 9, pesid="new"), feed_row(2, 3, pesid="old")):
        load_trusted(
            make_df(spark, "raw_persons", [raw_row(), raw_row(id="2")]), folders
        )
        upsert_deliveries(spark, [report], folders)
    revised_df = revisions.read_revised_trusted(spark, folders.trusted)
    assert_same_rows(revised_df.select("pesid", "batch_id"), [("old", 3), ("11", None)])


def test_history_supports_point_in_time_reads_and_is_idempotent(spark, tmp_path):
    reports = [
        feed_row(1, 1),
        feed_row(2, 2, latitude=None),
        feed_row(3, 3, latitude="-44,3", longitude=None),
    ]
    gated_feed = feed.GatedFeed.of(make_df(spark, "report_feed", reports))
    for _ in range(2):
        versions_df = history.store_history(
            make_df(spark, "trusted_persons", [trusted_row()]),
            gated_feed,
            str(tmp_path),
        )
    assert_same_rows(
        versions_df.select("version_no", "batch_id"), [(1, None), (2, 2), (3, 3)]
    )
    for hour, latitude in ((1, -2.53), (2, None), (9, -44.3)):
        as_of_df = history.read_rows_as_of(
            spark, str(tmp_path), datetime(2023, 3, 5, hour)
        )
        assert_same_rows(as_of_df.select("latitude"), [(latitude,)])


def test_interrupted_upsert_leaves_table_unchanged(spark, folders, monkeypatch):
    write_trusted(make_df(spark, "trusted_persons", [trusted_row()]), folders.trusted)
    original_upsert = revisions.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise Stop

    monkeypatch.setattr(revisions, "upsert", upsert_then_fail)
    with pytest.raises(Stop):
        upsert_deliveries(spark, [feed_row(1, 1, pesid="new")], folders)
    assert_same_rows(read_trusted(spark, folders.trusted), [trusted_row().values()])
