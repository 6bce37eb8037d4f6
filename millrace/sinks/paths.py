"""File-system helpers for paths on any Hadoop file system (local, HDFS, S3, ...)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder the calling job wrote itself earlier in the same run (never an input)."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)
