"""Hadoop file system helpers for listing and managing paths and for small JSON documents."""

import json
import re
import uuid
from collections.abc import Mapping
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Concurrency for multi-file operations, since remote storage calls are I/O-bound.
PARALLEL_CALLS = 32


def _get_hadoop_class(spark: SparkSession, name: str):
    """Look up a Hadoop class in one JVM call; chained attribute access costs one per package."""
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise a descriptive ``FileNotFoundError`` if an input is missing."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no {what} at {path}")


def require_replaceable(
    spark: SparkSession, path: str, entries: str = "part-*"
) -> None:
    """Raise if the path holds anything but previous output, so a typo cannot destroy other data."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    output_statuses = fs.globStatus(
        _get_fs_and_path(spark, f"{path}/{{{entries},_SUCCESS,_temporary}}")[1]
    )
    if len(output_statuses or []) < len(fs.listStatus(hadoop_path)):
        raise FileExistsError(f"{path} holds other files than an earlier output")


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_matching(
    spark: SparkSession, folder: str, pattern: str
) -> dict[str, tuple[int, int]]:
    """Map each entry name that matches a glob pattern to its size and modification time."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return {
        s.getPath().getName(): (s.getLen(), s.getModificationTime()) for s in statuses
    }


def find_nanosecond_columns(spark: SparkSession, uri: str) -> list[str]:
    """Return the names of the nanosecond timestamp columns in a Parquet file."""
    parquet_hadoop = spark._jvm.org.apache.parquet.hadoop
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    footer = parquet_hadoop.ParquetFileReader.readFooter(
        spark._jsc.hadoopConfiguration(), hadoop_path
    )
    schema_text = footer.getFileMetaData().getSchema().toString()
    return re.findall(r"(?m)^  \w+ int64 (.+) \(TIMESTAMP\(NANOS", schema_text)


def list_partition_folders(
    spark: SparkSession, folder: str, column: str
) -> dict[str, str]:
    """Map each value of a partition column to its partition folder."""
    prefix = f"{column}="
    names = [name for name in list_names(spark, folder) if name.startswith(prefix)]
    return {unquote(name.removeprefix(prefix)): f"{folder}/{name}" for name in names}


def list_partition_files(
    spark: SparkSession, folder: str, column: str
) -> dict[str, list[str]]:
    """Map each value of a partition column to its part files, using a single glob listing."""
    prefix, files_by_partition = f"{column}=", {}
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, pattern = _get_fs_and_path(spark, f"{escaped_folder}/{prefix}*/part-*")
    paths = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(fs.globStatus(pattern))
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    for name, part in sorted(re.findall(r"/([^/]+)/(part-[^/,}]+)[,}]", listing)):
        files_by_partition.setdefault(unquote(name.removeprefix(prefix)), []).append(
            f"{folder}/{name}/{part}"
        )
    return files_by_partition


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders the caller named and created in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def remove_owned_folder_at_exit(spark: SparkSession, folder: str) -> None:
    """Like ``remove_owned_folder``, but defer the deletion until the process exits."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)


def copy_atomically(spark: SparkSession, path: str, folder: str, name: str) -> None:
    """Copy a file or folder into ``folder`` atomically, so Spark never reads a partial copy."""
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_get_fs_and_path(spark, path),
        *_get_fs_and_path(spark, temp_path),
        False,
        spark._jsc.hadoopConfiguration(),
    )
    rename(spark, temp_path, f"{folder}/{name}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, raising if the destination already exists."""
    fs, dest_path = _get_fs_and_path(spark, new_path)
    if fs.exists(dest_path) or not fs.rename(
        _get_fs_and_path(spark, path)[1], dest_path
    ):
        raise FileExistsError(
            f"Cannot rename {path}: another writer has made {new_path}"
        )


def rename_into(spark: SparkSession, paths: Mapping[str, str], folder: str) -> None:
    """Bulk ``rename`` into a folder with fewer JVM calls; ``paths`` maps new names to sources."""
    fs = _get_fs_and_path(spark, folder)[0]
    path_class = _get_hadoop_class(spark, "fs.Path")
    for name, path in paths.items():
        dest_path = path_class(f"{folder}/{name}")
        if fs.exists(dest_path) or not fs.rename(path_class(path), dest_path):
            raise FileExistsError(
                f"Cannot rename {path}: another writer has made {folder}/{name}"
            )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()


def write_json_atomically(spark: SparkSession, path: str, document: Any) -> None:
    """Write a new JSON document atomically, so readers never see a partial file."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, document)
    rename(spark, temp_path, path)
