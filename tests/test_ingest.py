"""Tests for archive, CSV and raw snapshot ingestion. Generated files are synthetic, and several are deliberately corrupt."""

import io
import os
import random
import re
import zipfile
import zlib
from collections import Counter
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadmart.layouts import RAW_ALIASES, RAW_COLUMNS
from roadmart.plans.audit.report import audit_snapshot
from roadmart.plans.folders import Folders
from roadmart.plans.ingest import extracts, queries
from roadmart.plans.trusted.load import load_latest_snapshot
from roadmart.plans.trusted.storage import read_trusted
from roadmart.session import run_concurrently
from roadmart.sources import csv_contents, csv_files, csv_text, files, snapshots
from roadmart.sources.archives import (
    extract_archive_records,
    inspect_archives,
    select_inventory,
    unpack_archives,
)
from tests.made_up import (
    archive_row,
    csv_bytes,
    make_df,
    raw_row,
    write_tables,
    zip_bytes,
)
from tests.support import (
    FORCE_SHUFFLE_CONF,
    Stop,
    assert_same_rows,
    counted_scans,
    read_file_contents,
    largest_task_share,
    plan_of,
    rows_of,
    settings,
    stop,
    task_memory,
)

DAY = date(2026, 1, 2)


def reference_parse_csv(content: bytes) -> list[tuple]:
    """Parse well-formed CSV into records in the raw schema, field by field and without the csv module."""
    rows, fields = [], []
    for quoted, unquoted, delimiter in re.findall(
        r'(?:("(?:[^"]|"")*")|([^;\n]*?))(;|\r?\n)', content.decode("latin-1") + "\n"
    ):
        fields.append(quoted[1:-1].replace('""', '"') or unquoted or None)
        if delimiter != ";":
            is_blank = fields == [None] and not quoted
            if not is_blank:
                rows.append(fields)
            fields = []
    header = rows[0] if rows else []
    source_columns = [
        name if name in header else RAW_ALIASES.get(name, name) for name in RAW_COLUMNS
    ]
    records = (
        dict(reversed(list(zip(header, fields, strict=False)))) for fields in rows[1:]
    )
    return [tuple(record.get(name) for name in source_columns) for record in records]


def reference_read_archive(
    content: bytes | None,
) -> tuple[str, str | None, list[tuple] | None]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        csv_names = [
            name for name in archive.namelist() if name.lower().endswith(".csv")
        ]
        return (
            ("ok", csv_names[0], reference_parse_csv(archive.read(csv_names[0])))
            if csv_names
            else ("no_csv", None, None)
        )
    except (zipfile.BadZipFile, zlib.error):
        return "unreadable", None, None


def make_edge_case_text_rows(count: int) -> list[dict]:
    rng = random.Random(3)
    tokens = [
        '"',
        '"',
        ";",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\\",
        "a",
        "é",
        "\0",
        "#",
        "\t",
        "NA",
        "\xa0",
        "\x85",
        "ÿ",
        "",
    ]
    return [
        {name: "".join(rng.choices(tokens, k=rng.randrange(5))) for name in RAW_COLUMNS}
        for _ in range(count)
    ]


def to_stored_rows(rows: list[dict]) -> list[tuple]:
    return [tuple(row.get(name) or None for name in RAW_COLUMNS) for row in rows]


def file_row(file_id: int, folder: str, hour: int, content: bytes) -> dict:
    return {
        "file_id": file_id,
        "folder": folder,
        "modified_at": datetime(2026, 1, 1, hour),
        "content": content,
    }


@pytest.fixture
def archives(spark):
    valid_csv = csv_bytes([raw_row(), raw_row(causa_acidente="duas\nlinhas")])
    uncompressed_zip = zip_bytes({"a.csv": valid_csv}, zipfile.ZIP_STORED)
    contents = [
        zip_bytes(
            {"leia.txt": b"id\n9\n", "dados/B.CSV": valid_csv, "a.csv": b"id\n9\n"}
        ),
        zip_bytes({"a.csv": b'\n"uf";posto;;id_envolvido;uf;posto\n'}),
        zip_bytes({"a.csv": b""}),
        zip_bytes({"a.txt": valid_csv, "b.csv/": b""}),
        uncompressed_zip.replace(b"linhas", b"LINHAS"),
        uncompressed_zip[:-30],
        b"<html>503</html>",
        None,
    ]
    archive_rows = [
        archive_row(n, content, year=2021 + n // 4)
        for n, content in enumerate(contents)
    ]
    return make_df(spark, "extract_archives", archive_rows)


def test_inventory_reports_first_csv_member_and_handles_invalid_archives(archives):
    usable = [(0, "ok", "dados/B.CSV", 2), (1, "ok", "a.csv", 0), (2, "ok", "a.csv", 0)]
    unusable = [
        (3, "no_csv", None, None),
        *((n, "unreadable", None, None) for n in range(4, 8)),
    ]
    assert_same_rows(
        inspect_archives(archives).select("archive_id", "status", "member", "records"),
        usable + unusable,
    )


def test_member_with_bad_checksum_yields_no_records(archives):
    records = extract_archive_records(archives).select("archive_id", "causa_acidente")
    assert_same_rows(records, [(0, "Sono"), (0, "duas\nlinhas")])


def test_yearly_report_always_includes_total_row(archives):
    inventory = inspect_archives(archives)
    assert_same_rows(
        extracts.count_records_by_year(inventory),
        [("2021", 4, 1, 2), ("2022", 4, 4, 0), ("total", 8, 5, 2)],
    )
    assert_same_rows(
        extracts.count_records_by_year(inspect_archives(archives.limit(0))),
        [("total", 0, 0, 0)],
    )


def test_header_drift_reports_archive_counts_and_column_positions(archives):
    drift = {
        row.column_name: tuple(row)
        for row in extracts.detect_header_drift(archives).collect()
    }
    assert set(drift) == {*RAW_COLUMNS, "posto", "id_envolvido"}
    assert drift["uf"] == (2021, "uf", True, 2, 1, 1, 5)
    assert drift["pesid"] == (2021, "pesid", True, 1, 2, 2, 2)
    assert drift["posto"] == (2021, "posto", False, 1, 2, 2, 2)


def test_sample_archives_match_reference_reader(spark, sample_dir):
    archive_rows = pq.read_table(f"{sample_dir}/extract_archives.parquet").to_pylist()
    parsed = [
        (
            row["archive_id"],
            row["extract_year"],
            *reference_read_archive(row["content"]),
        )
        for row in archive_rows
    ]
    expected_records = [
        (archive_id, year, *record)
        for archive_id, year, _, _, records in parsed
        for record in records or []
    ]
    assert_same_rows(queries.stack_yearly_extracts(spark, sample_dir), expected_records)
    expected_inventory = [
        (*metadata, None if records is None else len(records))
        for *metadata, records in parsed
    ]
    assert_same_rows(queries.archive_inventory(spark, sample_dir), expected_inventory)
    records_per_period = Counter(
        period for _, year, *_ in expected_records for period in (str(year), "total")
    )
    assert_same_rows(
        queries.ingest_raw_snapshot(spark, sample_dir).select("period", "records"),
        records_per_period.items(),
    )
    usable_per_year = Counter(year for _, year, status, *_ in parsed if status == "ok")
    totals = queries.layout_drift(spark, sample_dir).selectExpr(
        "extract_year", "archives_with + archives_without"
    )
    assert_same_rows(totals.distinct(), usable_per_year.items())


def test_ragged_files_are_read_by_header_name(spark):
    content = b'\r\nuf;id;x;uf;condicao_meteorologica;id_envolvido\r\n MA ;1;;RS;Sol;7;extra\r\n\r\n"";2\n""\na\rb;3"x'
    records = csv_contents.decode_csv(
        make_df(spark, "snapshot_files", [file_row(1, "", 0, content)]), ["file_id"]
    )
    expected = [
        ("1", " MA ", "Sol", "7"),
        ("2", None, None, None),
        (None,) * 4,
        ('3"x', "a\rb", None, None),
    ]
    assert_same_rows(
        records.select("id", "uf", "condicao_metereologica", "pesid"), expected
    )
    assert records.filter("sexo IS NOT NULL").isEmpty()


def test_decoding_preserves_edge_case_text_across_blocks_and_batches(spark):
    rows = make_edge_case_text_rows(9000)
    content = zip_bytes({"a.csv": csv_bytes(rows, sorted(RAW_COLUMNS), "\r\n")})
    records = extract_archive_records(
        make_df(spark, "extract_archives", [archive_row(1, content)])
    )
    assert_same_rows(records.select(*RAW_COLUMNS), to_stored_rows(rows))


@pytest.mark.parametrize("piece_bytes", [1, 7, 40])
def test_chunk_size_does_not_affect_decoded_records(spark, monkeypatch, piece_bytes):
    rng = random.Random(4)
    tokens = [b'"', b'"', b";", b"\n", b"\n", b"\r", b"a", b"b"]
    fuzzed_csvs = [
        b'\n\r\nid;"x\n";uf\n' + b"".join(rng.choices(tokens, k=rng.randrange(120)))
        for _ in range(400)
    ]
    snapshot_files = make_df(
        spark,
        "snapshot_files",
        [file_row(n, "", 0, content) for n, content in enumerate(fuzzed_csvs)],
    )
    expected = csv_contents.decode_csv(snapshot_files, ["file_id"]).collect()
    monkeypatch.setattr(csv_contents, "PIECE_BYTES", piece_bytes)
    assert_same_rows(csv_contents.decode_csv(snapshot_files, ["file_id"]), expected)


def test_vectorized_parser_matches_csv_module_on_fuzzed_input():
    rng = random.Random(6)
    tokens = [b'"', b'""', b'"a;\n"', b";", b";", b"\n", b"\r\n", b"\r", b"a", b"\xe9"]
    for _ in range(5_000):
        text = b"".join(rng.choices(tokens, k=rng.randrange(12)))
        records = csv_text._parse_leniently(text)
        expected = [
            tuple(field or None for field in [*fields, "", ""][:3])
            for fields in records
        ]
        columns = csv_text.Records(text).columns(range(3))
        assert (
            list(zip(*(column.to_pylist() for column in columns), strict=True))
            == expected
        ), text


def test_well_formed_csv_does_not_fall_back_to_lenient_parser(monkeypatch):
    monkeypatch.setattr(csv_text, "_parse_leniently", stop)
    assert (
        len(
            csv_text.Records(
                csv_bytes(make_edge_case_text_rows(500))
                + b"short\r\n\nlone\rreturn;" * 2
            )
        )
        == 504
    )


def test_ingestion_scans_archives_once_for_inventory_and_records(spark, sample_dir):
    with counted_scans(spark, "extract_archives") as scans:
        queries.ingest_raw_snapshot(spark, sample_dir).collect()
    assert len(scans) == 1


def test_member_over_memory_limit_is_validated_and_read_identically(
    archives, monkeypatch
):
    expected = unpack_archives(archives).collect()
    monkeypatch.setattr("roadmart.sources.archives.IN_MEMORY_BYTES", 8)
    assert_same_rows(unpack_archives(archives), expected)
    assert_same_rows(
        select_inventory(unpack_archives(archives)), inspect_archives(archives)
    )


def test_large_archive_is_parsed_by_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(csv_contents, "PIECE_BYTES", 4096)
    content = zip_bytes({"a.csv": csv_bytes(make_edge_case_text_rows(3000))})
    archives = make_df(spark, "extract_archives", [archive_row(1, content)])
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert largest_task_share(extract_archive_records(archives)) < 0.3
    assert_same_rows(
        inspect_archives(archives).drop("header"), [(1, 2023, "ok", "a.csv", 3000)]
    )


def test_no_records_when_all_archives_are_invalid(spark):
    archives = make_df(
        spark, "extract_archives", [archive_row(1, None), archive_row(2, b"")]
    )
    assert extract_archive_records(archives).collect() == []
    assert extracts.detect_header_drift(archives).collect() == []


def test_snapshot_round_trips_edge_case_text(spark, tmp_path):
    rows = [*make_edge_case_text_rows(2000), {}]
    assert snapshots.write_snapshot(
        make_df(spark, "raw_persons", rows), str(tmp_path), DAY
    )
    assert_same_rows(
        snapshots.read_snapshot(spark, f"{tmp_path}/snapshot_2026-01-02"),
        to_stored_rows(rows),
    )
    written = [
        record
        for part_file in tmp_path.glob("*/*.csv")
        for record in reference_parse_csv(part_file.read_bytes())
    ]
    assert_same_rows(written, to_stored_rows(rows))


def test_snapshot_read_avoids_shuffle_and_preserves_duplicates_and_nulls(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1_000)
    rows = [*make_edge_case_text_rows(20), {}] * 2
    with counted_scans(spark, "raw_persons") as scans:
        snapshot = queries.write_snapshot_once(
            spark, write_tables(tmp_path, raw_persons=rows)
        )
        assert_same_rows(snapshot.drop("snapshot_date"), to_stored_rows(rows))
    assert scans == [len(rows)]
    assert "Exchange" not in plan_of(snapshot)


def test_snapshot_read_is_lazy_for_ordinary_files(spark, tmp_path):
    for name, content in {
        "a 5%.csv": b"id;uf\n1;MA\n1;MA\n;\n",
        "header.csv": b"id;uf\n",
        "empty.csv": b"",
    }.items():
        (tmp_path / name).write_bytes(content)
    with task_memory(spark) as tasks:
        records = snapshots.read_snapshot(spark, str(tmp_path))
    assert tasks == []
    assert_same_rows(records, [("1", "MA"), ("1", "MA"), (None, None)])


def test_write_is_skipped_when_snapshot_exists(spark, tmp_path):
    snapshots.write_snapshot(
        make_df(spark, "raw_persons", [raw_row()]), str(tmp_path), DAY
    )
    files_before = read_file_contents(tmp_path)
    assert not snapshots.write_snapshot(
        make_df(spark, "raw_persons", [raw_row(id="2")]),
        str(tmp_path),
        date(2026, 1, 9),
    )
    assert read_file_contents(tmp_path) == files_before


def test_interrupted_write_leaves_no_snapshot(spark, tmp_path, monkeypatch):
    raw_persons = make_df(spark, "raw_persons", [raw_row()])
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(files, "rename_new", stop)
        snapshots.write_snapshot(raw_persons, str(tmp_path), DAY)
    with pytest.raises(snapshots.NoSnapshotError):
        snapshots.find_latest_snapshot(spark, str(tmp_path))
    assert snapshots.write_snapshot(raw_persons, str(tmp_path), DAY)
    assert (
        snapshots.read_snapshot(
            spark, snapshots.find_latest_snapshot(spark, str(tmp_path))
        ).count()
        == 1
    )


def test_last_modified_snapshot_is_read_using_per_file_headers(spark, tmp_path):
    part_files = {
        "snapshot_1/a.csv": b"id;uf\n1;MA\n",
        "snapshot_2/a.csv": b"id\n8\n",
        "snapshot_1/b.csv": b"uf;id\nRS;2\n",
    }
    for mtime_offset, (name, content) in enumerate(
        {**part_files, "temp_snapshot_3/a.csv": b"id\n9\n"}.items()
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (0, 1000 + mtime_offset))
    records = snapshots.read_snapshot(
        spark, snapshots.find_latest_snapshot(spark, str(tmp_path))
    )
    assert_same_rows(records.select("id", "uf"), [("1", "MA"), ("2", "RS")])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_snapshot_results_are_independent_of_file_layout_and_success_marker(
    spark, tmp_path, line_end
):
    header = ["id", "data_inversa", "uf", "municipio", "idade", "uf"]
    lines = [";".join(header), "1;2023-03-04;MA;Codó;NA;XX", '2;5/3/2023;PI;"a;\r\nb"']
    reordered = ["uf;municipio;id;data_inversa", 'PI;"a;\r\nb";2;5/3/2023']
    layouts = {
        "one": {"a.csv": lines},
        "several": {"a.csv": lines[:2], "b.csv": lines[::2], "empty.csv": []},
        "marked": {"a.csv": lines[:2], "b.csv": reordered, "_SUCCESS": []},
    }

    def read_audit_and_load(layout_name: str) -> list:
        folders = Folders.under(str(tmp_path / layout_name))
        snapshot_dir = Path(folders.raw, "snapshot_2026-01-02")
        snapshot_dir.mkdir(parents=True)
        for file_name, file_lines in layouts[layout_name].items():
            (snapshot_dir / file_name).write_bytes(
                "".join(line + line_end for line in file_lines).encode("latin-1")
            )
        records = snapshots.read_snapshot(spark, str(snapshot_dir))
        assert records.columns == header[:-1]
        audit_report = audit_snapshot(spark, str(snapshot_dir), folders.reports, DAY)
        load_latest_snapshot(spark, folders)
        audit_tables = [
            audit_report.read(table)
            for table in ("headline", "consistency_rules", "column_types")
        ]
        return list(
            map(rows_of, [records, read_trusted(spark, folders.trusted), *audit_tables])
        )

    single_file, multi_file, with_marker = run_concurrently(
        spark, *(partial(read_audit_and_load, name) for name in layouts)
    )
    assert single_file == multi_file == with_marker
    assert single_file[0] == [
        ("1", "2023-03-04", "MA", "Codó", "NA"),
        ("2", "5/3/2023", "PI", "a;\r\nb", None),
    ]


def test_columns_merge_across_files_by_alias_and_are_case_sensitive(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"id;pesid\n1;11\n")
    (tmp_path / "b.csv").write_bytes(b"id_envolvido;id;ID\n22;2;x\n")
    records = snapshots.read_snapshot(spark, str(tmp_path)).select("id", "pesid", "ID2")
    assert_same_rows(records, [("1", "11", None), ("2", "22", "x")])


def test_latest_listed_snapshot_breaks_ties_by_name_and_reads_all_its_files(
    spark, tmp_path
):
    listing = [
        ("snapshot_a", 5),
        ("snapshot_b", 5),
        ("snapshot_b", 1),
        ("snapshot_c", 4),
        ("Snapshot_d", 9),
        ("snapshotXe", 9),
    ]
    rows = [
        file_row(n, folder, hour, b"id\n%d\n" % n)
        for n, (folder, hour) in enumerate(listing)
    ]
    records = queries.read_latest_snapshot(
        spark, write_tables(tmp_path, snapshot_files=rows)
    )
    assert_same_rows(records.select("file_id", "id"), [(1, "1"), (2, "2")])


def test_sample_snapshot_matches_reference_parser(spark, sample_dir):
    all_files = pq.read_table(f"{sample_dir}/snapshot_files.parquet").to_pylist()
    snapshot_files = [row for row in all_files if row["folder"].startswith("snapshot_")]
    latest_folder = max(snapshot_files, key=lambda row: row["modified_at"])["folder"]
    expected = [
        (row["file_id"], *record)
        for row in snapshot_files
        if row["folder"] == latest_folder
        for record in reference_parse_csv(row["content"])
    ]
    assert_same_rows(queries.read_latest_snapshot(spark, sample_dir), expected)


def test_missing_snapshot_logs_error_and_returns_no_rows(spark, empty_dir, caplog):
    assert queries.read_latest_snapshot(spark, empty_dir).isEmpty()
    assert "ERROR" in caplog.text


def test_csv_extracts_are_unioned_by_name_and_support_type_inference(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "id;condicao_meteorologica\r\n1;Névoa\r\n".encode("latin-1")
    )
    (tmp_path / "b.csv").write_bytes(b'condicao_metereologica;id\n"a;""b""";2\n')
    path_a = str(tmp_path / "a.csv")
    path_b = str(tmp_path / "b.csv")
    unioned = csv_files.union_csv_files(spark, [path_a, path_b]).select(
        "source", "id", "condicao_metereologica"
    )
    assert_same_rows(unioned, [(path_a, "1", "Névoa"), (path_b, "2", 'a;"b"')])
    assert csv_files.read_csv(spark, path_a, infer_types=True).dtypes[0] == (
        "id",
        "int",
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_files_are_split_across_tasks_only_when_records_are_preserved(
    spark, tmp_path, monkeypatch, line_end
):
    splittable_lines = [
        '1;"a;""b""";é',
        "",
        '2;5" pipe; "x',
        "3",
        "4;;;surplus",
        '"";#;\0',
        ";;",
        '#5;ã"ç;\x85',
    ]
    edge_cases = {
        "plain": [],
        "break": [f'6;"two{line_end}lines";x'],
        "blank": [" "],
        "return": ["7;a\rb;c"],
    }
    folder = tmp_path / "a snapshot"
    folder.mkdir()
    for name, lines in edge_cases.items():
        text = line_end.join(
            ["", "id;uf;br", *splittable_lines * 40, *lines, *splittable_lines * 40]
        )
        (folder / f"{name}.csv").write_bytes(text.encode("latin-1"))
    expected = csv_files.read_csv_by_header(spark, str(folder)).collect()

    monkeypatch.setattr(csv_files, "SPLIT_FROM_BYTES", 1_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        records = snapshots.read_snapshot(spark, str(folder))
        file_partitions = records.selectExpr(
            "input_file_name()", "spark_partition_id()"
        ).distinct()
        tasks_per_file = Counter(name for name, _ in file_partitions.collect())
        assert_same_rows(records, expected)
    assert {Path(name).stem for name, count in tasks_per_file.items() if count > 1} == {
        "plain"
    }
