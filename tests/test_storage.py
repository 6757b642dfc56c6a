"""Tests for storage layers and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadmart.cli import main
from roadmart.operators.merges import semi_join_on_key, upsert
from roadmart.sources import files
from roadmart.sources.layers import (
    Layer,
    MissingTableError,
    read_as_of_scan,
    publish_tables,
)
from roadmart.sources.scratch import materialize, make_scratch_folder, temporary_table
from roadmart.sources.staging import stage_split
from tests.support import (
    Stop,
    assert_same_rows,
    counted_scans,
    read_file_contents,
    stop,
)


def make_id_year_df(spark, values: str):
    return spark.sql(f"SELECT * FROM VALUES {values} AS made_up(id, year)")


def test_readers_see_old_version_before_publish_and_only_new_version_after(
    spark, tmp_path
):
    layer_dir = tmp_path / "relatórios 100%"
    publish_tables(spark, str(layer_dir), {"a": spark.range(1), "b": spark.range(2)})
    files_before = read_file_contents(layer_dir)
    layer = Layer(spark, str(layer_dir))
    layer.replace("a", spark.range(5))
    assert spark.read.parquet(str(layer_dir / "a")).count() == 1
    layer.publish()
    assert (
        spark.read.parquet(str(layer_dir / "a")).count(),
        len(pq.read_table(layer_dir / "b")),
    ) == (5, 2)
    assert set(files_before.values()) <= set(read_file_contents(layer_dir).values())
    assert layer.unused_folders() == [f"{layer_dir}/_retired"]


def test_old_snapshots_are_readable_until_retired_files_are_removed(spark, tmp_path):
    layer_dir = tmp_path / "relatórios 100%"
    scans = [
        publish_tables(spark, str(layer_dir), {"a": spark.range(row_count)}).read("a")
        for row_count in (1, 2, 0, 3)
    ]
    assert [read_as_of_scan(scan, f"{layer_dir}/a").count() for scan in scans] == [
        1,
        2,
        0,
        3,
    ]
    (layer_dir / "_retired").rename(tmp_path / "archived")
    with pytest.raises(FileNotFoundError, match="retired files"):
        read_as_of_scan(scans[0], f"{layer_dir}/a")


def test_publish_preserves_unmanaged_files(spark, tmp_path):
    unmanaged_files = {
        str(tmp_path / name): b"kept"
        for name in ("notes.txt", "a/_README", "a/part-00000-other.parquet")
    }
    publish_tables(spark, str(tmp_path), {"a": spark.range(1)})
    for path, content in unmanaged_files.items():
        Path(path).write_bytes(content)
    publish_tables(spark, str(tmp_path), {"a": spark.range(2)})
    assert unmanaged_files.items() <= read_file_contents(tmp_path).items()


@pytest.mark.parametrize("renames", range(6))
def test_publish_is_atomic_when_interrupted_after_any_rename(spark, tmp_path, renames):
    publish_tables(
        spark, str(tmp_path), dict.fromkeys("ab", spark.range(0, 1, numPartitions=1))
    )
    layer = Layer(spark, str(tmp_path))
    layer.replace_all(dict.fromkeys("ab", spark.range(5, 7, numPartitions=1)))
    side_effects = iter([files.rename_new] * renames + [stop])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        patch.setattr(files, "rename_new", lambda *paths: next(side_effects)(*paths))
        layer.publish(second=True)
    assert Layer(spark, str(tmp_path)).notes == ({"second": True} if renames else {})
    for table in "ab":
        assert pq.read_table(tmp_path / table)["id"].to_pylist() == (
            [5, 6] if renames else [0]
        )


def test_reading_unpublished_table_raises_with_table_name(spark, tmp_path):
    Layer(spark, str(tmp_path)).replace("draft", spark.range(1))
    with pytest.raises(MissingTableError, match="draft"):
        Layer(spark, str(tmp_path)).read("draft")


def test_concurrent_publish_rejects_second_writer(spark, tmp_path):
    first_writer = Layer(spark, str(tmp_path))
    second_writer = Layer(spark, str(tmp_path))
    first_writer.publish(winner="faster")
    with pytest.raises(FileExistsError):
        second_writer.publish(winner="slower")
    assert Layer(spark, str(tmp_path)).notes == {"winner": "faster"}


def test_upsert_moves_keys_and_rewrites_only_affected_partitions(spark, tmp_path):
    layer = Layer(spark, str(tmp_path / "relatórios 100%"))
    layer.replace(
        "t",
        make_id_year_df(spark, "(1, 1), (1, 2), (2, 2), (3, 11)").coalesce(1),
        partition_by="year",
    )
    layer.publish()
    (unaffected_file,) = [
        path for path in layer.read("t").inputFiles() if "year=11" in path
    ]
    upsert(
        layer,
        "t",
        make_id_year_df(spark, "(1, 4), (1, 4), (9, 4)"),
        ["id"],
        partition_by="year",
    )
    layer.publish()
    assert_same_rows(layer.read("t"), [(1, 4), (1, 4), (9, 4), (2, 2), (3, 11)])
    assert unaffected_file in layer.read("t").inputFiles()


def test_inserting_and_updating_new_keys_does_not_rewrite_original_files(
    spark, tmp_path
):
    layer = Layer(spark, str(tmp_path))
    layer.replace("t", make_id_year_df(spark, "(1, 5), (2, 5)"), partition_by="year")
    layer.publish()
    original_files = set(layer.read("t").inputFiles())
    for values in ("(3, 5)", "(3, 5), (3, 5)"):
        upsert(layer, "t", make_id_year_df(spark, values), ["id"], partition_by="year")
        layer.publish()
    assert_same_rows(layer.read("t"), [(1, 5), (2, 5), (3, 5), (3, 5)])
    assert original_files < set(layer.read("t").inputFiles())


def test_sparse_key_lookup_skips_files_without_matching_keys(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    layer.replace(
        "t",
        spark.range(0, 20_000, numPartitions=20).select(F.xxhash64("id").alias("id")),
        keys=["id"],
    )
    layer.publish()
    for key_count, max_rows_scanned in ((15, 5_000), (500, 20_000)):
        with counted_scans(spark, layer.path("t")) as scan_row_counts:
            matched_df = semi_join_on_key(
                layer.read("t"),
                spark.range(key_count).select(F.xxhash64("id").alias("id")),
                "id",
            )
            assert matched_df.count() == key_count
        assert 0 < sum(scan_row_counts) <= max_rows_scanned


def test_empty_partitioned_table_preserves_schema_and_supports_append(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    for row_count in (0, 0, 1):
        layer.append(
            "t", make_id_year_df(spark, "(1, 1)").limit(row_count), partition_by="year"
        )
        layer.publish()
        parquet_df = spark.read.parquet(layer.path("t"))
        assert (parquet_df.columns, parquet_df.count()) == (["id", "year"], row_count)


def test_valid_staged_rows_are_published_and_null_predicate_is_invalid(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    df = make_id_year_df(spark, "(1, 5), (2, 6), (-3, 5), (NULL, NULL)")
    for append in (False, False, True):
        with stage_split(df, F.col("id") > 0, layer.folder, "year") as (
            staged_valid,
            invalid_df,
        ):
            assert_same_rows(invalid_df, [(-3,), (None,)])
            layer.adopt("t", staged_valid, append)
        layer.publish()
    assert_same_rows(layer.read("t"), [(1, 5), (2, 6)] * 2)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["_retired", "t"]


def test_staging_cleans_up_only_its_own_directory_on_failure(spark, tmp_path):
    (tmp_path / "_staging-of-a-killed-run").mkdir()
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(Stop), stage_split(
        make_id_year_df(spark, "(1, 5)"), F.lit(True), str(tmp_path), "year"
    ):
        raise Stop
    assert list(read_file_contents(tmp_path).values()) == [b"kept"]
    assert Layer(spark, str(tmp_path)).unused_folders() == [
        f"{tmp_path}/_staging-of-a-killed-run"
    ]


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, tmp_path
):
    layer = Layer(spark, str(tmp_path))
    for _ in range(3):
        layer.append("t", make_id_year_df(spark, "(1, 5), (2, 6)"), partition_by="year")
        layer.publish()
    assert main(["compact", layer.folder, "t"]) == 0
    assert_same_rows(layer.read("t"), [(1, 5), (2, 6)] * 3)
    assert len(layer.read("t").inputFiles()) == 2


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary_table(spark.range(3)) as temp_df:
        assert temp_df.count() == 3
        paths = temp_df.inputFiles()
    assert not any(files.exists(spark, path) for path in paths)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )
