"""File-system questions asked through Hadoop, so they work on any path Spark can read.

Local paths, HDFS and object stores all go through the same Hadoop
``FileSystem`` the Spark session uses; Python's ``os`` module would only see
the driver's local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def completed_at(spark: SparkSession, path: str) -> int | None:
    """When the table at ``path`` was completely written (epoch ms); None when it never was."""
    fs, marker = _fs_and_path(spark, path.rstrip("/") + "/_SUCCESS")
    return int(fs.getFileStatus(marker).getModificationTime()) if fs.exists(marker) else None


def has_data(spark: SparkSession, path: str) -> bool:
    """True when a table folder holds at least one data file (not only markers)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = str(it.next().getPath().getName())
        if not name.startswith(("_", ".")):
            return True
    return False
