"""End-to-end CLI tests, from ingesting synthetic downloads to generating reports."""

from roadmart.cli import main
from roadmart.sources.layers import Layer
from roadmart.sources.snapshots import find_latest_snapshot, read_snapshot
from tests.made_up import csv_bytes, feed_row, raw_row, write_tables, zip_bytes
from tests.support import assert_same_rows, read_file_contents


def test_each_stage_runs_standalone_on_upstream_output(spark, tmp_path, capsys):
    rows = [
        raw_row(),
        raw_row(id="2", uf="AP", estado_fisico="Óbito"),
        raw_row(id="NA"),
    ]
    (tmp_path / "acidentes2023.zip").write_bytes(zip_bytes({"a.csv": csv_bytes(rows)}))
    feed_dir = write_tables(
        tmp_path / "feed",
        report_feed=[feed_row(1, 1, id=3, uf="PA"), feed_row(2, 77, uf="XX")],
    )
    root = tmp_path / "data"

    def run_cli(*args) -> str:
        assert main([*map(str, args), "--root", str(root)]) == 0
        return capsys.readouterr().out.replace(" ", "")

    assert "|2023|1|0|3|" in run_cli("ingest", tmp_path, "--date", "2026-01-02")
    assert "|3|3|1|" in run_cli("audit", "--date", "2026-01-01")
    run_cli("transform")
    assert "|fato_acidentes_veiculos|2|" in run_cli("mart")
    assert "|77|1|1|0|1|false|" in run_cli("gate", feed_dir)
    assert "|fato_acidentes_veiculos|3|" in run_cli("revise", feed_dir)
    assert "|lethality|Amapá|1|1|100.0|" in run_cli("reports", "--state", "ap", "Amapá")
    assert "|dim_envolvido|1|3|0|0|0|3|true|" in run_cli("integrity")
    run_cli("dashboard", "--years", "2023", "--regions", "Norte")
    assert_same_rows(
        Layer(spark, f"{root}/reports/dashboard").read("kpi_summary"),
        [(2, 1, 2, 50.0, "2", "2")],
    )


def test_corrupt_archive_is_reported_and_valid_archives_are_processed(
    spark, tmp_path, caplog
):
    rows = [raw_row(), raw_row(id="2", data_inversa="2025-01-01")]
    (tmp_path / "acidentes2023.zip").write_bytes(zip_bytes({"a.csv": csv_bytes(rows)}))
    (tmp_path / "acidentes2024.ZIP").write_bytes(b"<html>made-up error page</html>")
    root = str(tmp_path / "data")
    model_path = str(tmp_path / "model")
    for command in (
        ["run", str(tmp_path)],
        ["train", model_path],
        ["score", model_path],
    ):
        assert main([*command, "--root", root]) == 0
    assert "unusable archives skipped: 1" in caplog.text
    [corrupt_archive] = (
        Layer(spark, f"{root}/reports/ingest")
        .read("archive_inventory")
        .filter("status != 'ok'")
        .collect()
    )
    assert corrupt_archive.path.endswith("acidentes2024.ZIP")
    assert Layer(spark, f"{root}/reports/risk").read("fatality_risk").count() == 2


def test_ingesting_empty_directory_writes_no_snapshot(spark, tmp_path):
    assert main(["ingest", str(tmp_path), "--root", str(tmp_path / "data")]) == 1
    assert not read_file_contents(tmp_path)


def test_failed_ingest_writes_no_snapshot_and_retry_succeeds(spark, tmp_path, capsys):
    zip_path = tmp_path / "acidentes2023.zip"
    command = ["ingest", str(tmp_path), "--root", str(tmp_path / "data")]
    zip_path.write_bytes(b"<html>made-up error page</html>")
    assert main(command) == 1 and not read_file_contents(tmp_path / "data" / "raw")
    zip_path.write_bytes(zip_bytes({"a.csv": csv_bytes([raw_row()])}))
    assert main(command) == 0 and "|2023|1|0|1|" in capsys.readouterr().out.replace(
        " ", ""
    )
    assert (
        read_snapshot(
            spark, find_latest_snapshot(spark, str(tmp_path / "data" / "raw"))
        ).count()
        == 1
    )


def test_streaming_output_can_be_compacted_and_read_in_place(spark, tmp_path, capsys):
    feed_dir = write_tables(
        tmp_path / "feed", report_feed=[feed_row(1, 1), feed_row(1, 1), feed_row(2, 1)]
    )
    layer_dir = str(tmp_path / "layer")
    assert main(["stream", "trusted-load", feed_dir, layer_dir]) == 0
    assert main(["compact", layer_dir, "feed_trusted_persons"]) == 0
    assert_same_rows(
        spark.read.parquet(f"{layer_dir}/feed_trusted_persons").select("record_id"),
        [(1,), (2,)],
    )
    assert main(["unused", layer_dir]) == 0
    assert capsys.readouterr().out == f"{layer_dir}/_retired\n"


def test_missing_input_returns_exit_code_1(spark, tmp_path, caplog):
    assert main(["transform", "--raw", str(tmp_path)]) == 1
    assert main(["dashboard", "--root", str(tmp_path)]) == 1
    assert "no snapshot_" in caplog.text and "no table dim_calendario" in caplog.text


def test_query_command_writes_parquet_output(spark, sample_dir, tmp_path):
    assert (
        main(["query", "top_highways", sample_dir, "--output", str(tmp_path / "out")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5
