"""File utilities built on the Hadoop FileSystem API, supporting local, HDFS and cloud storage paths."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def parquet_layout(spark: SparkSession, file: str) -> tuple[int, int]:
    """Return the size in bytes and the row group count of a Parquet file."""
    fs, hadoop_path = _resolve(spark, file)
    footer = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
        fs.getConf(), hadoop_path
    )
    return fs.getFileStatus(hadoop_path).getLen(), footer.getBlocks().size()


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the directories directly under `path`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a committed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def write_text(spark: SparkSession, path: str, content: str = "") -> None:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, content: str) -> None:
    """Create a new file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} was published by another writer")
    write_text(spark, temp_path, content)
    if not fs.rename(_resolve(spark, temp_path)[1], hadoop_path):
        raise OSError(f"{path} could not be published")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small file, or an empty string if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def in_progress_marker(spark: SparkSession, flag: str) -> Iterator[None]:
    """Create an empty marker file and delete it only if the `with` block succeeds."""
    write_text(spark, flag)
    yield
    fs, hadoop_path = _resolve(spark, flag)
    fs.delete(hadoop_path, False)


class TemporaryFolder:
    """A new directory with a unique random name, so removing it cannot affect existing data."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
