"""File-system checks on Hadoop-compatible paths (local, HDFS, object stores).

Spark's own Hadoop FileSystem client is used, so every path scheme Spark can
read is supported without another client library.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True if a Spark write into folder committed (its success marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")


def complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Sub-folders of folder whose writes committed, sorted by name."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        if status.isDirectory():
            sub = status.getPath().toString()
            if is_complete(spark, sub):
                out.append(sub)
    return sorted(out)


def committed(spark: SparkSession, folder: str) -> str:
    """Where the rows of a table folder lie: in its first complete sub-folder, if it isn't complete itself."""
    if is_complete(spark, folder):
        return folder
    return next(iter(complete_subfolders(spark, folder)), folder)


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Direct sub-folders of folder, sorted by name (empty if folder is missing)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())
