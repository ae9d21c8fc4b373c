"""Small-file I/O and directory listing on any file system available to the session (local, HDFS, object stores)."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from cohortweave.errors import ForeignOutputError


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, in the same format as a scan's ``_metadata.file_path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        _get_fs_and_path(spark, fs.makeQualified(hadoop_path).toString())[1]
        .toUri()
        .toString()
    )


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a local or mounted file system, which tasks can open without session config."""
    return qualified_uri(spark, path).startswith("file:")


def resolve_uri_in_task(uri: str) -> tuple[FileSystem, str]:
    """Resolve a :func:`qualified_uri` to a PyArrow file system and path, for Python tasks, which have no session."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", quote(uri, safe="%/:@")))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists as a file or directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def _is_visible(name: str) -> bool:
    return not name.startswith((".", "_"))


def _glob_status(spark: SparkSession, path: str) -> list:
    """Return the file status of ``path`` or, if it is a glob, of every match."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        [fs.getFileStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else fs.globStatus(hadoop_path) or []
    )


def glob_base_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` or, if it is a glob, the directory above its first wildcard."""
    wildcard = re.search(r"[*?\[{]", path)
    return (
        path
        if not wildcard or exists(spark, path)
        else path[: path.rfind("/", 0, wildcard.start()) + 1] or "."
    )


def has_files(spark: SparkSession, path: str, pattern: str = "*") -> bool:
    """Return whether a non-hidden file matching ``pattern`` exists at or under ``path``, which may be a glob."""
    fs, _ = _get_fs_and_path(spark, path)
    name_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)

    def has_matching_file(status) -> bool:
        if status.isFile():
            return name_filter.accept(status.getPath())
        entries = fs.listStatusIterator(status.getPath())
        while entries.hasNext():
            entry = entries.next()
            if _is_visible(entry.getPath().getName()) and has_matching_file(entry):
                return True
        return False

    statuses = _glob_status(spark, path)
    return any(
        has_matching_file(status)
        for status in statuses
        if status.isDirectory() or _is_visible(status.getPath().getName())
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        filter(
            _is_visible,
            (entry.getPath().getName() for entry in fs.listStatus(hadoop_path)),
        )
    )


def _create_unique_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    directory = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot make the new folder {directory}")
    return directory


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted when the application exits."""
    temp_dir = _create_unique_dir(spark, parent, prefix)
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory in ``parent`` and delete it when the context exits."""
    temp_dir = _create_unique_dir(spark, parent, prefix)
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


class OwnedPaths:
    """Tracks the files and directories created by this run, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._made = spark, set()

    @contextmanager
    def making(self, path: str) -> Iterator[str]:
        """Record ``path`` as owned by this run if it does not exist yet and the block succeeds."""
        is_new = not exists(self._spark, path)
        yield path
        if is_new:
            self._made.add(path)

    def discard(self, path: str) -> None:
        """Delete ``path`` if this run owns it; otherwise do nothing."""
        if path in self._made:
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._made.remove(path)


def ownership_marker_path(spark: SparkSession, directory: str) -> str:
    """Return the path of the hidden marker file that :func:`claim_output_dir` writes next to ``directory``."""
    _, hadoop_path = _get_fs_and_path(spark, directory)
    return f"{hadoop_path.getParent().toString() or '.'}/.{hadoop_path.getName()}.cohortweave"


def claim_output_dir(spark: SparkSession, directory: str) -> str:
    """Mark ``directory`` as a managed output that a rerun may overwrite, and return it.

    A non-empty directory without an ownership marker is treated as unmanaged and rejected, so that a mistyped path
    cannot cause data loss.
    """
    marker_path = ownership_marker_path(spark, directory)
    if not exists(spark, marker_path):
        if exists(spark, directory) and not _is_empty_dir(spark, directory):
            raise ForeignOutputError(
                f"{directory} exists and is not an earlier output, so it is not replaced"
            )
        write_text(spark, marker_path, "")
    return directory


def _is_empty_dir(spark: SparkSession, directory: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return not fs.listStatusIterator(hadoop_path).hasNext()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document."""
    write_text(spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    return json.loads(read_text(spark, path))
