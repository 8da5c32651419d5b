"""List and move files on any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    """File metadata at listing time. ``load_id`` distinguishes versions with the same name."""

    path: str
    name: str
    size: int
    load_id: str


def resolve_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_files(spark: SparkSession, folder: str) -> list[FileInfo]:
    """List a folder's files (non-recursive), sorted by name."""
    files = []
    for status in _iter_file_statuses(spark, folder):
        uri = status.getPath().toUri().toString()
        encoded_name = uri.rpartition("/")[2]
        if status.isFile():
            size = status.getLen()
            load_id = f"{encoded_name}@{size}-{status.getModificationTime()}"
            files.append(FileInfo(unquote(uri), unquote(encoded_name), size, load_id))
    return sorted(files, key=lambda file: file.name)


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's immediate subfolders."""
    return sorted(
        s.getPath().getName()
        for s in _iter_file_statuses(spark, folder)
        if s.isDirectory()
    )


def read_first_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read up to ``max_bytes`` from the start of a file. For headers and configuration only."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(max_bytes))


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    copy_args = *resolve_path(spark, source), *resolve_path(spark, target)
    if not spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, _get_hadoop_handles(spark)[1]
    ):
        raise OSError(f"Could not copy {source} to {target}")


def move_to_folder(spark: SparkSession, file: FileInfo, folder: str) -> str:
    """Move a file into a folder without overwriting anything, and return its new path.

    On a name collision, the file is renamed to its ``load_id``.
    """
    path_class, _ = _get_hadoop_handles(spark)
    fs, target_dir = resolve_path(spark, folder)
    fs.mkdirs(target_dir)
    for name in (file.name, file.load_id):
        path = f"{folder.rstrip('/')}/{name}"
        target = path_class(path)
        if not fs.exists(target) and fs.rename(path_class(file.path), target):
            return path
    raise OSError(f"Could not move {file.path} into {folder}")


def literal_path(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@lru_cache(maxsize=1)
def _get_hadoop_handles(spark: SparkSession) -> tuple:
    return spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()


def _iter_file_statuses(spark: SparkSession, folder: str) -> Iterator:
    fs, hadoop_path = resolve_path(spark, folder)
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            yield statuses.next()
