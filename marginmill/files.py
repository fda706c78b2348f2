"""File metadata utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import json
import re
import uuid
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the files that Spark would read at a path; empty if the path does not exist."""
    if not exists(spark, path):
        return []
    files_df = spark.read.format("binaryFile").load(
        escape_glob(path), recursiveFileLookup=True
    )
    return sorted(unquote(uri) for uri in files_df.inputFiles())


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists and contains at least one byte of data."""
    return any(size(spark, file) for file in list_data_files(spark, path))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def read_parquet_columns(spark: SparkSession, path: str) -> list[str]:
    """Read the column names from a Parquet file's footer without starting a Spark job."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        fs.getConf(), hadoop_path
    )
    try:
        return [
            column.getName()
            for column in reader.getFileMetaData().getSchema().getFields()
        ]
    finally:
        reader.close()


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a new JSON file via a temporary file and rename, so ``path`` never holds a partial write."""
    fs, target_path = _get_fs_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise OSError(f"could not add {path}; is another job writing here?")


class TemporaryFolder:
    """A uniquely named folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/marginmill-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


@dataclass(frozen=True)
class Journal:
    """A durable, append-only log of small JSON records tracking job progress. Assumes a single writer."""

    spark: SparkSession
    folder: str

    def _files(self) -> list[str]:
        return glob(self.spark, f"{self.folder}/*.json")

    def records(self) -> list[dict[str, Any]]:
        return [read_json(self.spark, path) for path in self._files()]

    def latest(self) -> dict[str, Any] | None:
        paths = self._files()
        return read_json(self.spark, paths[-1]) if paths else None

    def append(self, **record: Any) -> None:
        write_json(self.spark, f"{self.folder}/{len(self._files()):010d}.json", record)
