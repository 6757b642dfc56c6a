"""Tests for building, refreshing and reading the stored mart. All records are synthetic."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from shutil import copyfile

import pytest

from roadmart.operators import joins
from roadmart.plans.dashboard import panels
from roadmart.plans.dashboard.refresh import PANELS, refresh_dashboard
from roadmart.plans.dashboard.scope import Scope
from roadmart.plans.folders import Folders
from roadmart.plans.inputs import read_persons
from roadmart.plans.mart import normalize, queries
from roadmart.plans.mart.end_to_end import run_all_stages
from roadmart.plans.mart.integrity import check_referential_integrity
from roadmart.plans.mart.refresh import refresh_mart
from roadmart.plans.mart.reload import reload_archives
from roadmart.plans.mart.star import (
    CALENDAR_TABLE,
    FACT_TABLE,
    LOCATION_TABLE,
    ROLE_TABLE,
    STATE_VIEW,
    Mart,
    build_mart,
)
from roadmart.plans.trusted.load import load_trusted
from roadmart.plans.trusted.storage import TRUSTED_TABLE
from roadmart.sources import files, staging
from roadmart.sources.layers import Layer, MissingTableError
from roadmart.sources.tables import table_path
from roadmart.sql_text import sql_for
from tests.made_up import (
    archive_row,
    csv_bytes,
    make_df,
    raw_row,
    trusted_row,
    write_tables,
    zip_bytes,
)
from tests.support import (
    Stop,
    assert_same_rows,
    counted_scans,
    connect_duckdb,
    read_file_contents,
    plan_of,
    unchanged_file_share,
    stop,
)


@pytest.fixture(scope="module")
def mart_dir(spark, awkward_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("mart"))
    build_mart(spark, table_path(awkward_dir, "trusted_persons"), folder)
    return folder


def make_archive_rows(*rows: dict) -> list[dict]:
    content = zip_bytes({"a.csv": csv_bytes(list(rows))})
    return [archive_row(1, content), archive_row(2, content), archive_row(3, None)]


def test_stored_tables_and_view_match_reference_sql(spark, awkward_dir, mart_dir):
    Mart.load(spark, mart_dir).register_views()
    query_names = {
        CALENDAR_TABLE: "dim_calendar",
        LOCATION_TABLE: "dim_location",
        ROLE_TABLE: "dim_role",
        FACT_TABLE: "fact_table",
    }
    with connect_duckdb(awkward_dir) as conn:
        for view, query_name in {**query_names, STATE_VIEW: "kpi_by_state"}.items():
            assert_same_rows(
                spark.table(view), conn.sql(sql_for(query_name)).fetchall(), view
            )


def test_dashboard_refresh_scans_fact_once_and_matches_trusted_layer(
    spark, awkward_dir, mart_dir, tmp_path
):
    scope = Scope(years=[2021, 2024, 2026], regions=["Nordeste", "Norte"])
    with counted_scans(spark, FACT_TABLE) as scans:
        dashboard = refresh_dashboard(spark, mart_dir, str(tmp_path), scope)
    assert len(scans) == 1
    persons = read_persons(spark, awkward_dir).filter(scope.predicate())
    for name, panel in PANELS.items():
        assert_same_rows(dashboard.read(name), panel.answer(persons), name)


def test_scope_prunes_fact_partitions_without_join(spark, mart_dir):
    persons = (
        Mart.load(spark, mart_dir)
        .person_rows()
        .filter(Scope(years=[2023], states=["ma"]).predicate())
    )
    plan = plan_of(panels.kpi_summary(persons))
    assert "Join" not in plan
    assert (
        "= 2023)]"
        in plan.partition("PartitionFilters: ")[2].partition(", PushedFilters")[0]
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="trusted_persons"):
        build_mart(spark, str(tmp_path / "trusted"), str(tmp_path / "mart"))
    with pytest.raises(MissingTableError, match=CALENDAR_TABLE):
        Mart.load(spark, str(tmp_path / "mart"))


def test_integrity_check_detects_orphan_rows_and_duplicate_keys(spark):
    mart = Mart.of(
        make_df(
            spark,
            "trusted_persons",
            [trusted_row(), trusted_row(), trusted_row(uf="pi")],
        )
    )
    invalid_mart = replace(
        mart,
        locations=mart.locations.filter("uf = 'pi'"),
        roles=mart.roles.union(mart.roles),
    )
    report = check_referential_integrity(invalid_mart).select(
        "dimension", "repeated_keys", "orphan_rows", "unused_keys", "sound"
    )
    assert_same_rows(
        report,
        [
            (CALENDAR_TABLE, 0, 0, 1825, True),
            (LOCATION_TABLE, 0, 2, 0, False),
            (ROLE_TABLE, 1, 0, 0, False),
        ],
    )


def test_incremental_refresh_matches_full_rebuild_after_interruption(
    spark, tmp_path, monkeypatch
):
    unique_dim_values = {
        "data_inversa": date(2019, 5, 1),
        "latitude": -9.0,
        "tipo_envolvido": "ciclista",
    }
    unchanged_rows = [
        trusted_row(id=2),
        trusted_row(id=3, data_inversa=date(2022, 1, 1), latitude=None),
    ]
    upsert_rows = [
        trusted_row(data_inversa=date(2026, 1, 1), uf="pi"),
        trusted_row(id=4, tipo_envolvido="pedestre", latitude=None),
    ]
    initial_rows = [
        trusted_row(**unique_dim_values),
        trusted_row(id_veiculo="22"),
        *unchanged_rows,
    ]
    Mart.of(make_df(spark, "trusted_persons", initial_rows)).store(str(tmp_path))

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Layer, "publish", stop)
        refresh_mart(make_df(spark, "trusted_persons", upsert_rows), str(tmp_path))
    assert_same_rows(
        Mart.load(spark, str(tmp_path)).roles.select("tipo_envolvido"),
        [("ciclista",), ("condutor",)],
    )

    rebuilt = {
        name: df.collect()
        for name, df in Mart.of(
            make_df(spark, "trusted_persons", unchanged_rows + upsert_rows)
        )
        .by_name()
        .items()
    }
    for _ in range(2):
        for name, df in (
            refresh_mart(make_df(spark, "trusted_persons", upsert_rows), str(tmp_path))
            .by_name()
            .items()
        ):
            assert_same_rows(df, rebuilt[name], name)


def test_refreshing_one_accident_per_year_leaves_most_fact_files_untouched(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(staging, "ROWS_PER_FILE", 10)
    initial_rows = [
        trusted_row(id=n, data_inversa=date(2021 + n % 3, 3, 4), latitude=-n / 99)
        for n in range(300)
    ]
    updated_rows = [row | {"uf": "pi"} for row in initial_rows[:3]]
    Mart.of(make_df(spark, "trusted_persons", initial_rows)).store(str(tmp_path))
    files_before = read_file_contents(tmp_path / FACT_TABLE)
    refreshed = refresh_mart(
        make_df(spark, "trusted_persons", updated_rows), str(tmp_path)
    ).by_name()
    assert unchanged_file_share(files_before, tmp_path / FACT_TABLE) >= 0.9
    for name, df in (
        Mart.of(make_df(spark, "trusted_persons", updated_rows + initial_rows[3:]))
        .by_name()
        .items()
    ):
        assert_same_rows(refreshed[name], df, name)


def test_build_is_idempotent_for_direct_parquet_reads(
    spark, awkward_dir, mart_dir, tmp_path
):
    for _ in range(2):
        build_mart(spark, table_path(awkward_dir, "trusted_persons"), str(tmp_path))
    for name in (CALENDAR_TABLE, LOCATION_TABLE, ROLE_TABLE, FACT_TABLE):
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)),
            spark.read.parquet(f"{mart_dir}/{name}"),
            name,
        )


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_LIMIT_BYTES])
@pytest.mark.parametrize(
    ("name", "expected"), [("fact_table", 2), ("build_star_mart", 3), ("star_join", 3)]
)
def test_mart_scan_count_is_independent_of_broadcast_limit(
    spark, awkward_dir, monkeypatch, name, expected, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    with counted_scans(spark, "trusted_persons") as scans:
        rows = getattr(queries, name)(spark, awkward_dir).collect()
    assert len(scans) == expected
    with connect_duckdb(awkward_dir) as conn:
        assert_same_rows(rows, conn.sql(sql_for(name)).fetchall())


def test_pipeline_can_be_rerun_after_interruption(spark, tmp_path, monkeypatch):
    archives = make_df(
        spark,
        "extract_archives",
        make_archive_rows(raw_row(), raw_row(id="2", uf="PI"), raw_row(id="")),
    )
    folders = Folders.under(str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Mart, "store", stop)
        run_all_stages(archives, folders, date(2026, 1, 2))
    snapshot_before = read_file_contents(folders.raw)
    mart = run_all_stages(archives, folders, date(2026, 1, 3))
    assert read_file_contents(folders.raw) == snapshot_before
    assert_same_rows(mart.person_rows().select("id", "uf"), [(1, "ma"), (2, "pi")] * 2)


@pytest.mark.parametrize(
    ("state", "expected"), [(" Ma", [("ma", 2, 6, 2, 33.33)]), ("XX", [])]
)
def test_lethality_from_archives_requires_passing_quality_gate(
    spark, tmp_path, state, expected
):
    rows = [
        raw_row(),
        raw_row(id="1.0", estado_fisico="Óbito"),
        raw_row(id="2", uf=state),
        raw_row(id="?"),
    ]
    data_dir = write_tables(tmp_path, extract_archives=make_archive_rows(*rows))
    assert_same_rows(queries.archives_to_mart(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("archives", "rows", "rejects", "places"),
    [
        (
            make_archive_rows(raw_row(), raw_row(id="3", uf="PI")),
            (2, 4, 3, 1),
            (1, 0, 0, 1),
            (1, 2, 1, 0),
        ),
        (
            make_archive_rows(raw_row(uf="XX"), raw_row(id="")),
            (2, 2, 0, 0),
            (1, 2, 1, 0),
            (1, 1, 0, 0),
        ),
        ([archive_row(1, None)], (2, 2, 0, 0), (1, 1, 0, 0), (1, 1, 0, 0)),
    ],
    ids=["sound", "failed gate", "no usable archive"],
)
def test_reload_reports_row_changes_per_table(
    spark, tmp_path, archives, rows, rejects, places
):
    raw_rows = [raw_row(), raw_row(id="2"), raw_row(id="x")]
    changes = queries.reload_layers(
        spark, write_tables(tmp_path, raw_persons=raw_rows, extract_archives=archives)
    )
    unchanged = {CALENDAR_TABLE: (1826, 1826, 0, 0), ROLE_TABLE: (1, 1, 0, 0)}
    expected = {
        "trusted": rows,
        "quarantine": rejects,
        FACT_TABLE: rows,
        LOCATION_TABLE: places,
        **unchanged,
    }
    assert {row.table_name: row[1:] for row in changes.collect()} == expected


def test_reload_treats_missing_tables_as_empty(spark, tmp_path):
    changes = queries.reload_layers(
        spark, write_tables(tmp_path, raw_persons=[raw_row(uf="XX")])
    )
    assert_same_rows(changes.drop("table_name"), [(0, 0, 0, 0)] * 6)


def publish_layers(spark, root, raw_rows: list[dict]) -> Folders:
    folders = Folders.under(str(root))
    load_trusted(make_df(spark, "raw_persons", raw_rows).coalesce(1), folders)
    build_mart(spark, folders.trusted, folders.mart)
    return folders


def reload_and_collect_changes(
    spark, folders: Folders, *raw_rows: dict
) -> dict[str, tuple]:
    changes = reload_archives(
        make_df(spark, "extract_archives", make_archive_rows(*raw_rows)),
        folders,
        date(2026, 1, 2),
    )
    return {row.table_name: row[1:] for row in changes.collect()}


def test_reload_scans_previous_rows_once_and_matches_duplicates_and_nulls(
    spark, tmp_path
):
    unlocated = raw_row(latitude=None, longitude=None)
    rejected = raw_row(id=None, uf=None)
    folders = publish_layers(spark, tmp_path, [unlocated] * 20_000 + [rejected] * 3)
    with counted_scans(spark, "file:") as scans:
        changes = reload_and_collect_changes(
            spark, folders, unlocated, rejected, raw_row(id="2")
        )
    assert changes["trusted"] == changes[FACT_TABLE] == (20_000, 4, 2, 19_998)
    assert changes["quarantine"] == (3, 2, 0, 1)
    assert [row_count for row_count in scans if row_count > 10_000] == [20_000, 20_000]


def test_reload_counts_externally_written_files_like_direct_parquet_read(
    spark, tmp_path
):
    folders = publish_layers(
        spark, tmp_path / "my layers", [raw_row(), raw_row(id="2")]
    )
    table_dir = Path(folders.trusted, TRUSTED_TABLE)
    part_file = next(table_dir.rglob("*.parquet"))
    copyfile(part_file, part_file.with_name("cópia [1] 5%.parquet"))
    (table_dir / "notes.txt").write_text(
        "Beside the partitions, where no reader looks."
    )
    assert reload_and_collect_changes(spark, folders, raw_row())["trusted"] == (
        4,
        4,
        1,
        1,
    )


def test_reload_after_interrupted_partition_swap_uses_visible_rows_as_baseline(
    spark, tmp_path, monkeypatch
):
    rows = [raw_row(data_inversa=f"{year}-03-04") for year in (2021, 2022, 2023)]
    folders = publish_layers(spark, tmp_path, rows)
    original_rename = files.rename_new

    def fail_on_second_partition(spark, source, target):
        (stop if f"old/{TRUSTED_TABLE}/ano=2022" in target else original_rename)(
            spark, source, target
        )

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(files, "rename_new", fail_on_second_partition)
        load_trusted(make_df(spark, "raw_persons", [raw_row(id="9")]), folders)
    assert reload_and_collect_changes(spark, folders, rows[0], rows[2])["trusted"] == (
        2,
        4,
        3,
        1,
    )


def test_mart_is_empty_without_archives(spark, empty_dir):
    assert queries.archives_to_mart(spark, empty_dir).isEmpty()


def test_normalized_table_row_counts_match_accident_totals(
    spark, awkward_dir, tmp_path
):
    normalized = normalize.normalize(read_persons(spark, awkward_dir), str(tmp_path))
    totals = (
        normalized.read(normalize.ACCIDENTS_TABLE)
        .selectExpr("sum(people)", "sum(vehicles)", "sum(causes)")
        .first()
    )
    child_tables = (
        normalize.PERSONS_TABLE,
        normalize.VEHICLES_TABLE,
        normalize.CAUSES_TABLE,
    )
    assert list(totals) == [normalized.read(name).count() for name in child_tables]
