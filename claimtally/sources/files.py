"""File utilities for the jobs, supporting any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    """Identifies a file version: overwriting the file changes its size or modification time."""

    path: str
    size: int
    modified_ms: int


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def list_data_files(spark: SparkSession, location: str) -> list[DataFile]:
    """Recursively list non-hidden files, sorted by path. `location` can be a folder or a single file."""
    file_system, root = _resolve_hadoop_path(spark, location)
    data_files, pending_folders = [], [root]
    while pending_folders:
        for status in file_system.listStatus(pending_folders.pop()):
            path = status.getPath()
            if path.getName().startswith((".", "_")):
                continue
            if status.isDirectory():
                pending_folders.append(path)
            else:
                data_files.append(
                    DataFile(
                        path.toString(), status.getLen(), status.getModificationTime()
                    )
                )
    return sorted(data_files)


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", location)


def find_last_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last path in `folder` matching a glob pattern, or None if nothing matches."""
    file_system, path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = file_system.globStatus(path)
    return matches[-1].getPath().toString() if matches else None


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under `parent` and delete it when the context exits."""
    folder = f"{parent}/claimtally-scratch-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def create_app_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under `parent` that is deleted when the application exits."""
    folder = f"{parent}/claimtally-scratch-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Write a new file atomically by renaming a hidden temporary file. Never overwrites an existing file."""
    file_system, temp_path = _resolve_hadoop_path(
        spark, f"{folder}/_draft-{uuid.uuid4().hex}"
    )
    _, target_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{folder}/{name}")
