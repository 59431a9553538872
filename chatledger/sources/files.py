"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path components onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths matching a glob pattern, in sorted order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    paths = _get_jvm_class(spark, "hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    # Fetch all paths as a single "{uri,uri}" string to avoid a Py4J round trip per path.
    serialized_paths = _get_jvm_class(spark, "commons.lang3.ArrayUtils").toString(paths)
    return filter(None, re.split(r",(?=[\w+.-]+:/)", serialized_paths[1:-1]))


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the sorted values of a folder's ``column=value`` partitions."""
    return [
        path.rpartition("=")[2]
        for path in glob_paths(spark, join(folder, f"{column}=*"))
    ]


def describe(spark: SparkSession, path: str) -> str:
    """Return a hash of the path, size and modification time of every file at or under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listFiles(hadoop_path, True)
    entries = []
    while statuses.hasNext():
        status = statuses.next()
        entries.append(
            f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
        )
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()


def touch(spark: SparkSession, path: str) -> None:
    """Write an empty file."""
    write_bytes(spark, path, b"")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Return the text of a small file, or None if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def put_file(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Move a fully written file to the target path, or copy it over the target if one exists."""
    (fs, source), (_, target) = _get_fs_and_path(spark, source_path), _get_fs_and_path(
        spark, target_path
    )
    if not fs.exists(target):
        rename(spark, source_path, target_path)
    elif fs.getFileStatus(target).isDirectory():
        raise IsADirectoryError(target_path)
    else:
        _get_jvm_class(spark, "hadoop.fs.FileUtil").copy(
            fs, source, fs, target, False, fs.getConf()
        )


def rename(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Move a file or folder. The target path must not already exist."""
    fs, source = _get_fs_and_path(spark, source_path)
    _, target = _get_fs_and_path(spark, target_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Could not move {source_path} to {target_path}.")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not make the folder {folder}.")


def make_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = _make_unique_folder(spark, parent, prefix)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, prefix: str, keep_if: str | None = None
) -> Iterator[str]:
    """Create a uniquely named folder that is deleted when the context exits.

    The folder is retained if the block raises and the folder contains a marker file named ``keep_if``.
    """
    folder = _make_unique_folder(spark, parent, prefix)
    should_keep = False
    try:
        yield folder
    except BaseException:
        should_keep = keep_if is not None and exists(spark, join(folder, keep_if))
        raise
    finally:
        if not should_keep:
            fs, hadoop_path = _get_fs_and_path(spark, folder)
            fs.delete(hadoop_path, True)


def _make_unique_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    folder = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    make_folder(spark, folder)
    return folder


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_jvm_class(spark: SparkSession, apache_class: str):
    return getattr(spark._jvm, f"org.apache.{apache_class}")
