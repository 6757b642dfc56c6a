"""Read and write the extracts' CSV dialect: Latin-1, ';'-delimited, with a header and double quotes where needed.

Uses Spark's native reader and writer, for files of any size. See `csv_contents` for files stored in a binary column.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.layouts import RAW_ALIASES, RAW_COLUMNS
from roadmart.operators.unions import labelled_union, union_all
from roadmart.sources import files
from roadmart.sources.csv_text import ENCODING, NOT_LATIN_1, SEPARATOR, read_header
from roadmart.sources.drift import resolve_source_column, with_raw_columns

# Files with quoted line breaks are not splittable, so cap each file at a size that suits one task.
RECORDS_PER_FILE = 1_000_000

# From this size, it is worth an extra scan to check whether a file is splittable. This does not affect the results.
SPLIT_FROM_BYTES = 2**29

# Match a line that is empty or a complete record. Exclude whitespace-only lines: only the multi-line reader keeps them.
_FIELD_PATTERN = rf'(?:(?:"[^"\r\n]*+")++|(?!")[^{SEPARATOR}\r\n]*+)'
_COMPLETE_RECORD_PATTERN = (
    rf"\A(?![\x00-\x20]++\z){_FIELD_PATTERN}(?:{SEPARATOR}{_FIELD_PATTERN})*+\z"
)

_CSV_OPTIONS = {"sep": SEPARATOR, "encoding": ENCODING, "header": True, "escape": '"'}

# The reader drops NUL characters inside quotes unless this option is set to another character.
_CSV_READ_OPTIONS = _CSV_OPTIONS | {"charToEscapeQuoteEscaping": NOT_LATIN_1}

_MAX_CONCURRENT_FILES = 32


def read_csv(
    spark: SparkSession, path: str, infer_types: bool = False, multi_line: bool = True
) -> DataFrame:
    """Read one or more files with the same header, as string columns or with an inferred schema.

    Pass `multi_line=False` for a large file without quoted line breaks, so that it can be split across tasks.
    """
    return spark.read.csv(
        path,
        **_CSV_READ_OPTIONS,
        multiLine=multi_line,
        inferSchema=infer_types,
        enforceSchema=False,
    )


def read_csv_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a folder of files whose headers may differ, as the union of their columns, typed as strings.

    If a header has duplicate names, the first is used. An alias is mapped to its raw column if another file has that
    column. Files with the same header are scanned together. Every line in a file must use the header's line ending.
    Files of at least `SPLIT_FROM_BYTES` are split across tasks unless they contain multi-line records.
    """
    all_paths = sorted(
        _uris_to_paths(files.list_file_metadata(spark, path).inputFiles())
    )
    paths_by_layout = _group_files_by_layout(spark, all_paths)
    large_paths = _find_large_files(spark, all_paths)
    columns = (
        _merge_header_columns([header for header, _ in paths_by_layout]) or RAW_COLUMNS
    )
    # Names that differ only in case collide in Spark, so append the column index to all but the lowercase one.
    name_counts = Counter(map(str.lower, columns))
    colliding_names = {
        name for name in columns if name_counts[name.lower()] > 1 and not name.islower()
    }
    output_names = [
        f"{name}{i}" if name in colliding_names else name
        for i, name in enumerate(columns)
    ]

    def scan_files(
        header: Sequence[str], line_end: str, paths: set[str], multi_line: bool
    ) -> DataFrame:
        schema = ", ".join(f"_{i} string" for i in range(max(1, len(header))))
        source_cols = (resolve_source_column(name, header) for name in columns)
        select_exprs = (
            F.col(f"_{header.index(source)}") if source else F.lit(None).cast("string")
            for source in source_cols
        )
        records_df = spark.read.csv(
            sorted(paths),
            schema,
            **_CSV_READ_OPTIONS,
            multiLine=multi_line,
            lineSep=line_end,
        )
        return records_df.select(*select_exprs).toDF(*output_names)

    dfs = []
    for (header, line_end), paths in paths_by_layout.items():
        splittable_paths = _find_splittable_files(
            spark, large_paths.intersection(paths), line_end
        )
        paths_by_mode = {False: splittable_paths, True: set(paths) - splittable_paths}
        dfs += (
            scan_files(header, line_end, group, multi_line)
            for multi_line, group in paths_by_mode.items()
            if group
        )
    return union_all(*dfs) if dfs else scan_files((), "\n", set(), multi_line=True)


def _find_large_files(spark: SparkSession, paths: list[str]) -> set[str]:
    """Return the files of at least `SPLIT_FROM_BYTES`. Uses file system metadata, so no Spark job is triggered."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        sizes = pool.map(partial(files.size_bytes, spark), paths)
    return {
        path
        for path, size in zip(paths, sizes, strict=True)
        if size >= SPLIT_FROM_BYTES
    }


def _find_splittable_files(
    spark: SparkSession, paths: set[str], line_end: str
) -> set[str]:
    """Return the files in which every line is a complete record. The check itself is split across tasks."""
    if not paths:
        return set()
    lines_df = spark.read.text(sorted(paths), lineSep=line_end)
    flagged_df = lines_df.select(
        F.input_file_name().alias("file"),
        F.col("value").rlike(_COMPLETE_RECORD_PATTERN).alias("is_whole"),
    )
    splittable_df = (
        flagged_df.groupBy("file")
        .agg(F.bool_and("is_whole").alias("is_whole"))
        .filter("is_whole")
    )
    return _uris_to_paths(row.file for row in splittable_df.collect())


def _uris_to_paths(uris: Iterable[str]) -> set[str]:
    """Decode the percent-encoded file URIs returned by Spark into paths."""
    return set(map(unquote, uris))


def _merge_header_columns(headers: list[tuple[str, ...]]) -> list[str]:
    """Return the distinct column names, dropping an alias if its raw column appears but never in the same header."""
    names = dict.fromkeys(name for header in headers for name in header if name)
    for name, alias in RAW_ALIASES.items():
        if name in names and not any(
            name in header and alias in header for header in headers
        ):
            names.pop(alias, None)
    return list(names)


def _group_files_by_layout(
    spark: SparkSession, paths: list[str]
) -> dict[tuple[tuple[str, ...], str], list[str]]:
    """Group file paths by header and line ending."""

    def read_layout(path: str) -> tuple[tuple[str, ...], str]:
        with files.open_file(spark, path) as stream:
            header, line_end = read_header(stream)
        return tuple(header), line_end

    paths_by_layout = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        for path, layout in zip(paths, pool.map(read_layout, paths), strict=True):
            paths_by_layout[layout].append(path)
    return paths_by_layout


def write_csv(df: DataFrame, path: str) -> None:
    """Write string columns unchanged to a new folder. Characters outside Latin-1 become '?'."""
    df.write.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(
        path,
        **_CSV_OPTIONS,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def union_csv_files(
    spark: SparkSession, paths: Sequence[str], multi_line: bool = True
) -> DataFrame:
    """Union a few CSV extracts of any size by column name, adding each record's file path as `source`."""
    dfs_by_path = {
        path: with_raw_columns(read_csv(spark, path, multi_line=multi_line))
        for path in paths
    }
    return labelled_union(
        {path: df.select(*RAW_COLUMNS) for path, df in dfs_by_path.items()}, "source"
    )
