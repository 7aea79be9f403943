"""Folder listing and small text file I/O for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from tillsight.errors import MissingInputError


class FileEntry(NamedTuple):
    """Metadata for a file or folder in a listing."""

    name: str
    path: str
    is_folder: bool
    size: int
    modified: int


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *parts: str) -> str:
    """Append path components to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(folder, "_SUCCESS"))


def list_entries(spark: SparkSession, folder: str) -> Iterator[FileEntry]:
    """Yield a folder's entries, excluding the hidden files that Spark skips. A file path yields the file itself."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    for status in (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    ):
        path = status.getPath().toString()
        name = path.rpartition("/")[2]
        if not name.startswith(("_", ".")):
            yield FileEntry(
                name,
                path,
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
            )


def walk(spark: SparkSession, folder: str) -> Iterator[FileEntry]:
    """Recursively yield the files under a folder."""
    for entry in list_entries(spark, folder):
        if entry.is_folder:
            yield from walk(spark, entry.path)
        else:
            yield entry


def fingerprint(spark: SparkSession, folder: str) -> str:
    """Hash the file metadata under a folder to detect added, removed or rewritten files without reading them."""
    if not exists(spark, folder):
        raise MissingInputError(f"No folder at {folder}")
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return str(
        listing.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Raises ``FileExistsError`` if the path exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete it recursively when the context exits."""
    path = join(parent, f"tillsight-work-{uuid.uuid4().hex}")
    make_temporary_folder(spark, path)
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)
