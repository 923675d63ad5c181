"""Looking up files on whatever file system holds them (local, HDFS or an object store)."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Found(NamedTuple):
    """A file or folder: its full path, when it was last written (epoch ms), and its length in bytes."""

    path: str
    written_ms: int
    length: int
    is_folder: bool


def find_files(spark: SparkSession, pattern: str) -> list[Found]:
    """What the glob ``pattern`` matches, in path order; nothing if no such file exists."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(Found(s.getPath().toString(), s.getModificationTime(), s.getLen(), s.isDirectory()) for s in statuses)
