"""Cluster smoke test: a generated range filtered and counted on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def range_filter_count(spark: SparkSession, lo: int = 1, hi: int = 10_000, modulus: int = 2) -> DataFrame:
    """Count the multiples of ``modulus`` in ``lo..hi`` (5000 even numbers in 1..10000): a job
    that exercises scheduling, a filter and a global aggregate without reading any data."""
    return spark.range(lo, hi + 1).where(F.col("id") % modulus == 0).agg(F.count(F.lit(1)).alias("n"))
