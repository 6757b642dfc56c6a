"""Read CSV extracts from downloaded ZIP archives. Extraction runs on executors, and a bad archive never fails a job."""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.layouts import RAW_COLUMNS
from roadmart.sources import csv_contents, files
from roadmart.sources.csv_contents import CHUNK_SCHEMA, decode_chunks, map_contents
from roadmart.sources.csv_text import Records, split_csv, read_header

# Archive statuses: usable, valid but without a CSV member, or corrupt.
OK = "ok"
STATUS_NO_CSV = "no_csv"
STATUS_UNREADABLE = "unreadable"

# Members up to this size are decompressed once, in memory. Larger ones need an extra pass first to verify the checksum.
IN_MEMORY_BYTES = 64 * 2**20

_KEY_COLUMNS = ("archive_id", "extract_year")
_STATUS_SCHEMA = pa.schema({"status": pa.string(), "member": pa.string()})
_INSPECTION_SCHEMA = pa.schema(
    [*_STATUS_SCHEMA, CHUNK_SCHEMA.field("header"), ("records", pa.int64())]
)

# Exceptions that zipfile raises for truncated, corrupt or encrypted content, or unsupported compression methods.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class _Extract(NamedTuple):
    status: str
    member: str | None
    stream: BinaryIO


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ZIP file in a landing folder, with its `path` and the year parsed from its file name.

    Raises `FileNotFoundError` if there are none, since an empty snapshot would prevent later runs from writing one.
    """
    if not any(
        name.lower().endswith(".zip") for name in files.list_names(spark, folder)
    ):
        raise FileNotFoundError(f"no ZIP file in {folder}")
    zip_files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[zZ][iI][pP]")
        .load(folder)
    )
    year = F.regexp_extract(F.substring_index("path", "/", -1), "(?:19|20)[0-9]{2}", 0)
    return zip_files_df.select(
        F.xxhash64("path").alias("archive_id"),
        year.try_cast("int").alias("extract_year"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        "path",
        "content",
    )


def extract_archive_records(archives_df: DataFrame) -> DataFrame:
    """Return one row per CSV record in every usable archive, with `archive_id`, `extract_year` and the raw columns."""
    return decode_chunks(
        _extract_chunks(archives_df.select(*_KEY_COLUMNS, "content")), _KEY_COLUMNS
    )


def unpack_archives(archives_df: DataFrame) -> DataFrame:
    """Return the rows of both `extract_archive_records` and `inspect_archives` (without counts) in a single pass.

    Record rows have a null `status`. Materialize the result before splitting it with `select_records` and
    `select_inventory`.
    """
    chunks_df = _extract_chunks(archives_df.drop("fetched_at"))
    return decode_chunks(
        chunks_df,
        _KEY_COLUMNS,
        chunks_df.drop(*_KEY_COLUMNS, "piece_no", "text").columns,
    )


def select_records(unpacked_df: DataFrame) -> DataFrame:
    """Select the CSV records from `unpack_archives` output. The result matches `extract_archive_records`."""
    return unpacked_df.filter(F.col("status").isNull()).select(
        *_KEY_COLUMNS, *RAW_COLUMNS
    )


def select_inventory(unpacked_df: DataFrame) -> DataFrame:
    """Build the archive inventory from `unpack_archives` output. The result matches `inspect_archives`."""
    counts_df = (
        select_records(unpacked_df)
        .groupBy("archive_id")
        .agg(F.count("*").alias("records"))
    )
    inventory_df = (
        unpacked_df.filter(F.col("status").isNotNull())
        .drop(*RAW_COLUMNS)
        .join(counts_df, "archive_id", "left")
    )
    ok_only_cols = {"header": F.col("header"), "records": F.zeroifnull("records")}
    return inventory_df.withColumns(
        {
            name: F.when(F.col("status") == OK, value)
            for name, value in ok_only_cols.items()
        }
    )


def inspect_archives(archives_df: DataFrame, count_records: bool = True) -> DataFrame:
    """Return one row per archive with its `status` and, if 'ok', the CSV `member`, its `header` and `records` count.

    Counting costs about as much as decompressing, so it runs in the same task without a shuffle. `records` is null if
    `count_records` is False.
    """
    chunk_bytes = csv_contents.PIECE_BYTES

    def inspect_archive(content: bytes | None) -> Iterator[dict]:
        status, member, stream = _open_extract(content)
        summary = {"status": status, "member": member}
        if status == OK and count_records:
            for chunk in split_csv(stream, chunk_bytes):
                summary |= {
                    "header": chunk["header"],
                    "records": summary.get("records", 0) + len(Records(chunk["text"])),
                }
        elif status == OK:
            summary["header"], _ = read_header(stream)
        yield summary

    return map_contents(
        archives_df.drop("fetched_at"), inspect_archive, _INSPECTION_SCHEMA
    )


def _extract_chunks(archives_df: DataFrame) -> DataFrame:
    """Split each archive's CSV into chunks with `status` and `member`. An unusable archive yields one empty chunk."""
    chunk_bytes = csv_contents.PIECE_BYTES

    def split_archive(content: bytes | None) -> Iterator[dict]:
        status, member, stream = _open_extract(content)
        return (
            {"status": status, "member": member, **chunk}
            for chunk in split_csv(stream, chunk_bytes)
        )

    return map_contents(
        archives_df, split_archive, pa.schema([*_STATUS_SCHEMA, *CHUNK_SCHEMA])
    )


def _open_extract(content: bytes | None) -> _Extract:
    """Open the first CSV member, verifying its checksum up front so that a corrupt member yields no partial data."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        member = next(
            (
                info
                for info in archive.infolist()
                if info.filename.lower().endswith(".csv")
            ),
            None,
        )
        if member is None:
            return _Extract(STATUS_NO_CSV, None, io.BytesIO())
        if member.file_size <= IN_MEMORY_BYTES:
            return _Extract(OK, member.filename, io.BytesIO(archive.read(member)))
        with archive.open(member) as stream:
            while stream.read(IN_MEMORY_BYTES):
                pass
        return _Extract(OK, member.filename, archive.open(member))
    except _CORRUPT_ARCHIVE_ERRORS:
        return _Extract(STATUS_UNREADABLE, None, io.BytesIO())
