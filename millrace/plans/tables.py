"""Reading the project's Parquet tables from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``tables_dir`` (filters and projections reach the scan)."""
    return spark.read.parquet(table_path(tables_dir, name))
