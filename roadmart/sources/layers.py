"""Storage layers: directories of plain Parquet tables whose changes are committed together.

    <layer>/<table>/[<partition>=<value>/]part-roadmart-*.parquet

Spark's overwrite mode deletes a table before writing, so an interrupted run would lose it. Instead, new files are
written to a staging directory. Publishing renames that directory to `_pending`, moves superseded files out of their
tables and new files in, and archives the superseded files under `_retired`. If a run fails mid-commit, the next run to
open the layer completes the remaining moves. Nothing is deleted, and files without the prefix are never moved.
"""

import json
from collections.abc import Callable, Collection, Mapping
from datetime import UTC, datetime
from functools import partial
from posixpath import basename
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadmart.operators.unions import union_all
from roadmart.session import run_concurrently
from roadmart.sources import files
from roadmart.sources.staging import (
    FILE_PREFIX,
    STAGING_PREFIX,
    StagedFiles,
    stage_split,
    write_table,
)

type Tables = Mapping[str, DataFrame | Callable[[], DataFrame]]

_PENDING_DIR = "_pending"
_RETIRED_DIR = "_retired"
_METADATA_FILE = "_notes.json"


class MissingTableError(FileNotFoundError):
    """Raised when a required table has not been published."""


class Layer:
    """A directory of tables whose staged changes are committed by `publish`. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._schemas: dict[str, StructType] = {}
        self._complete_pending()
        self._start_afresh()

    def __contains__(self, table: str) -> bool:
        return files.exists(self.spark, self.path(table))

    def path(self, table: str) -> str:
        """Return the table's directory, which any Parquet reader can load."""
        return f"{self.folder}/{table}"

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a published table, or raise `MissingTableError`. Pass `schema` to skip schema inference."""
        if table not in self:
            raise MissingTableError(
                f"no table {table} has been published in {self.folder}"
            )
        schema = schema or self._schemas.get(table)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            self.path(table)
        )

    def size_bytes(self, table: str) -> int:
        """Return the size of a published table in bytes."""
        return files.size_bytes(self.spark, self.path(table))

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        keys: Collection[str] = (),
    ) -> DataFrame:
        """Stage a full overwrite of the table and return a scan of the staged files, valid until `publish`.

        `partition_by` is a non-null, low-cardinality integer column. `keys` are the lookup columns.
        """
        return self.replace_files(
            table, self._own_files(self.path(table)), df, partition_by, keys
        )

    def replace_by_year(
        self,
        table: str,
        df: DataFrame,
        year_col: str,
        date_col: str,
        keys: Collection[str] = (),
    ) -> None:
        """Stage a full overwrite partitioned by `year_col`, the year of `date_col`. Handles any number of years."""
        with stage_split(df, F.lit(True), self.folder, year_col, keys, date_col) as (
            staged,
            _,
        ):
            self.adopt(table, staged)

    def replace_all(self, tables: Tables) -> dict[str, DataFrame]:
        """Stage overwrites of unpartitioned tables concurrently. Callables also build their plans concurrently."""

        def stage_table(table: str) -> DataFrame:
            source = tables[table]
            return self.replace(table, source() if callable(source) else source)

        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, *(partial(stage_table, table) for table in tables)
                ),
                strict=True,
            )
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        keys: Collection[str] = (),
    ) -> DataFrame:
        """Stage an append of `df` to the table."""
        return self.replace_files(table, [], df, partition_by, keys)

    def replace_files(
        self,
        table: str,
        old_files: list[str],
        df: DataFrame,
        partition_by: str | None,
        keys: Collection[str],
    ) -> DataFrame:
        """Stage `df` to replace `old_files`, whose paths are relative to the table directory."""
        write_table(
            df, self._staged_path(table), [partition_by] if partition_by else [], keys
        )
        return self._enter(table, old_files, df, partition_by)

    def adopt(self, table: str, staged: StagedFiles, append: bool = False) -> None:
        """Register already staged files as an overwrite or append, without rewriting the data."""
        files.rename_new(self.spark, staged.folder, self._staged_path(table))
        self._enter(
            table,
            [] if append else self._own_files(self.path(table)),
            staged.rows,
            staged.partition_by,
        )

    def publish(self, **notes) -> None:
        """Commit all staged changes. `notes` is JSON metadata that later runs can read from `Layer.notes`."""
        if self._stored_notes() != self.notes:
            raise FileExistsError(
                f"another run has published in {self.folder} since this one began"
            )
        moves = []
        for table, old_files in self._outgoing.items():
            moves += [
                (f"{table}/{name}", f"{_PENDING_DIR}/old/{table}/{name}")
                for name in old_files
            ]
            new_paths = [table]
            if table in self:
                new_paths = [
                    f"{table}/{name}"
                    for name in self._own_files(self._staged_path(table))
                ]
            moves += [(f"{_PENDING_DIR}/new/{path}", path) for path in new_paths]
        commit_plan = json.dumps({"moves": moves, "notes": self.notes | notes})
        files.write_text(self.spark, f"{self._staging}/plan.json", commit_plan)
        files.rename_new(self.spark, self._staging, self.path(_PENDING_DIR))
        self._complete_pending()
        self._start_afresh()

    def unused_folders(self) -> list[str]:
        """List retired and unpublished staging directories for cleanup under the owner's retention policy."""
        names = files.list_names(self.spark, self.folder, with_hidden=True)
        return [
            self.path(name)
            for name in names
            if name == _RETIRED_DIR or name.startswith(STAGING_PREFIX)
        ]

    def _start_afresh(self) -> None:
        self.notes = self._stored_notes()
        self._staging = self.path(f"{STAGING_PREFIX}-{uuid4().hex}")
        self._outgoing: dict[str, list[str]] = {}

    def _stored_notes(self) -> dict:
        return (
            json.loads(files.read_text(self.spark, self.path(_METADATA_FILE)))
            if _METADATA_FILE in self
            else {}
        )

    def _staged_path(self, table: str) -> str:
        return f"{self._staging}/new/{table}"

    def _own_files(self, folder: str) -> list[str]:
        return [
            path
            for path in files.list_data_files(self.spark, folder)
            if basename(path).startswith(FILE_PREFIX)
        ]

    def _enter(
        self, table: str, old_files: list[str], df: DataFrame, partition_by: str | None
    ) -> DataFrame:
        staged_path = self._staged_path(table)
        if not files.list_names(self.spark, staged_path) and (
            old_files or table not in self
        ):
            # Spark writes no partitions for an empty DataFrame, which would leave readers without a schema.
            empty_df = (
                self.spark.createDataFrame([], df.schema)
                .drop(partition_by or "")
                .limit(0)
            )
            write_table(
                empty_df,
                f"{staged_path}/{partition_by}=0" if partition_by else staged_path,
            )
        self._outgoing[table], self._schemas[table] = old_files, df.schema
        return self.spark.read.schema(df.schema).parquet(staged_path)

    def _complete_pending(self) -> None:
        if _PENDING_DIR not in self:
            return
        commit_plan = json.loads(
            files.read_text(self.spark, self.path(f"{_PENDING_DIR}/plan.json"))
        )
        for source, target in commit_plan["moves"]:
            if source in self:
                files.rename_new(self.spark, self.path(source), self.path(target))
        if commit_plan["notes"]:
            files.write_text(
                self.spark, self.path(_METADATA_FILE), json.dumps(commit_plan["notes"])
            )
        files.rename_new(
            self.spark,
            self.path(_PENDING_DIR),
            self.path(f"{_RETIRED_DIR}/{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}"),
        )


def publish_tables(spark: SparkSession, folder: str, tables: Tables) -> Layer:
    """Overwrite unpartitioned tables in a layer and publish them in one commit."""
    layer = Layer(spark, folder)
    layer.replace_all(tables)
    layer.publish()
    return layer


def read_as_of_scan(scan_df: DataFrame, path: str) -> DataFrame:
    """Read the table at `path` as of the time `scan_df`, an untransformed read of that path, listed its files.

    Publishing only moves files, so no copy is needed: files superseded since then are read from `_retired`. Raises
    `FileNotFoundError` if any has been deleted.
    """
    spark = scan_df.sparkSession
    layer_dir, _, table = path.rpartition("/")

    def get_input_files(df: DataFrame) -> set[str]:
        return {uri.rpartition(f"/{table}/")[2] for uri in df.inputFiles()}

    def filter_by_files(df: DataFrame, file_paths: set[str]) -> DataFrame:
        # Spark pushes this filter down to the file listing, so pruned files are never opened.
        relative_path = F.substring_index("_metadata.file_path", f"/{table}/", -1)
        return (
            df
            if get_input_files(df) == file_paths
            else df.filter(relative_path.isin(*file_paths))
        )

    scanned_files = get_input_files(scan_df)
    active_files = (
        scanned_files & get_input_files(files.list_file_metadata(spark, path))
        if scanned_files
        else set()
    )
    dfs = [filter_by_files(scan_df, active_files)] if active_files else []
    missing_files = scanned_files - active_files
    commits = files.list_names(spark, f"{layer_dir}/{_RETIRED_DIR}")
    while missing_files and commits:
        retired_dir = f"{layer_dir}/{_RETIRED_DIR}/{commits.pop()}/old/{table}"
        if files.exists(spark, retired_dir):
            retired_df = spark.read.schema(scan_df.schema).parquet(retired_dir)
            if found_files := missing_files & get_input_files(retired_df):
                dfs.append(filter_by_files(retired_df, found_files))
                missing_files -= found_files
    if missing_files:
        raise FileNotFoundError(
            f"{min(missing_files)} is neither in {path} nor among its retired files"
        )
    return union_all(*dfs) if dfs else scan_df
