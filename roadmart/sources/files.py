"""Directory listing and small-file I/O for any file system that Spark supports.

PySpark has no file system API, so all calls to the Hadoop FileSystem API through the JVM gateway are isolated here.
"""

import io
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import BinaryIO
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Looking up the fully qualified class name takes one JVM call instead of one per package.
_HADOOP_PATH = "org.apache.hadoop.fs.Path"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str, with_hidden: bool = False) -> list[str]:
    """Return a directory's sorted entry names, or a file's own name. Hidden entries are excluded by default."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    names = (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return sorted(
        name for name in names if with_hidden or not name.startswith(("_", "."))
    )


def list_file_metadata(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list the `path`, `modificationTime` and `length` of the non-hidden files in `paths`."""
    return spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    ).drop("content")


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted relative paths of non-hidden files under `folder`, or an empty list if it does not exist."""
    return (
        relative_paths(spark, folder, list_file_metadata(spark, folder).inputFiles())
        if exists(spark, folder)
        else []
    )


def relative_paths(spark: SparkSession, folder: str, uris: Iterable[str]) -> list[str]:
    """Convert file URIs to sorted paths relative to `folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    root = fs.makeQualified(hadoop_path).toUri().getPath()
    return sorted(
        unquote(urlsplit(uri).path).removeprefix(root).lstrip("/") for uri in uris
    )


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, raising `FileExistsError` if the target exists or the rename fails."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(
            f"cannot rename {source}: {target} was written by another run"
        )


class _HadoopInputStream(io.RawIOBase):
    def __init__(self, source: JavaObject):
        self._source = source

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._source.readNBytes(len(buffer))
        buffer[: len(data)] = data
        return len(data)


@contextmanager
def open_file(spark: SparkSession, path: str) -> Iterator[BinaryIO]:
    """Open a binary stream for reading a small file or the start of a large one."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as source:
        yield io.BufferedReader(_HadoopInputStream(source))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    with open_file(spark, path) as stream:
        return stream.read().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    write_text(spark, temp_path, text)
    rename_new(spark, temp_path, path)


def make_session_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique subdirectory of `parent`. Only that subdirectory is deleted when the application exits."""
    path = _make_unique_folder(spark, parent, prefix)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique subdirectory of `parent`. Only that subdirectory is deleted when the context exits."""
    path = _make_unique_folder(spark, parent, prefix)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _make_unique_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    make_folder(spark, path)
    return path


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
