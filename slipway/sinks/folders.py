"""Folder operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Folders created by this process. Nothing outside them is ever deleted.
_own_folders: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes, or 0 if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def count_files(spark: SparkSession, path: str) -> int:
    """Return the number of files under a folder, or 0 if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getFileCount()
        if file_system.exists(hadoop_path)
        else 0
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    return [status.getPath().getName() for status in _list_statuses(spark, path)]


def list_visible_children(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's entries, excluding hidden ones that Parquet and CSV readers ignore."""
    return list(filter(_is_visible, list_children(spark, path)))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's non-hidden subfolders."""
    names = (
        status.getPath().getName()
        for status in _list_statuses(spark, path)
        if status.isDirectory()
    )
    return list(filter(_is_visible, names))


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not already exist."""
    file_system, folder = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(folder)


def generate_unique_path(parent: str, prefix: str) -> str:
    """Generate a unique path for a new folder and register it as owned by this process."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    _own_folders.add(path)
    return path


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Rename a staged folder to its final path, which must not already exist."""
    file_system, source = _resolve_hadoop_path(spark, staged)
    _, target = _resolve_hadoop_path(spark, final)
    file_system.mkdirs(target.getParent())
    renamed = not file_system.exists(target) and file_system.rename(source, target)
    # If the target folder is created concurrently, the rename moves the source inside it.
    if not renamed or exists(spark, f"{final}/{source.getName()}"):
        raise FileExistsError(
            f"Could not publish {final}; is another job writing to this table?"
        )
    if _is_owned_path(staged) and not _is_owned_path(final):
        _own_folders.add(final)
    _own_folders.discard(staged)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted on application exit, and return its path."""
    path = generate_unique_path(parent, "slipway")
    file_system, folder = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(folder)
    file_system.deleteOnExit(folder)
    return path


def remove_own(spark: SparkSession, path: str) -> bool:
    """Delete a folder and return True if this process created it; otherwise return False."""
    if not _is_owned_path(path):
        return False
    file_system, folder = _resolve_hadoop_path(spark, path)
    file_system.delete(folder, True)
    file_system.cancelDeleteOnExit(folder)
    _own_folders.discard(path)
    return True


def retire(spark: SparkSession, path: str, table: str) -> None:
    """Remove a folder from a table: delete it if this process created it, otherwise move it to `<table>/_replaced`."""
    if not remove_own(spark, path) and exists(spark, path):
        publish(spark, path, f"{table}/_replaced/{uuid.uuid4().hex}")


def _is_owned_path(path: str) -> bool:
    while path and path not in _own_folders:
        path = path.rpartition("/")[0]
    return bool(path)


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))


def _list_statuses(spark: SparkSession, path: str) -> list[JavaObject]:
    file_system, folder = _resolve_hadoop_path(spark, path)
    return list(file_system.listStatus(folder)) if file_system.exists(folder) else []


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
