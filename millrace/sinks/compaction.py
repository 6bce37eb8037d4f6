"""Rewriting a table of many small Parquet files as few large ones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.session import work_path

FILE_BYTES = 128 << 20


def create_table_over(spark: SparkSession, table: str, path: str) -> None:
    """Name the Parquet files at ``path`` as the catalog table ``table``. Of a folder that a stream writes,
    only files that its batches committed belong to the table."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema.fields)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{path}'")


def _bytes(rows: DataFrame) -> int:
    files = rows.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).distinct()
    return files.agg(F.sum("size")).first()[0] or 0


def compact_table(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES, dst: str | None = None) -> str:
    """Rewrite the unpartitioned Parquet table ``table`` as files of about ``file_bytes`` and return their folder.

    The new files are written to a folder of their own (``dst``, by default below the shared work folder)
    and become the table by one change in the catalog. Until then, and if the run breaks off, the table
    consists of its old files, which stay where they are; a table that is compacted must not be written to
    meanwhile."""
    rows = spark.table(table)
    files = max(1, math.ceil(_bytes(rows) / file_bytes))
    dst = dst or work_path(spark, f"compacted-{table}")
    (rows.repartition(files) if files > 1 else rows.coalesce(1)).write.mode("errorifexists").parquet(dst)
    if spark.read.schema(rows.schema).parquet(dst).count() != rows.count():
        raise RuntimeError(f"{table} changed while it was compacted; it keeps its old files")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{dst}'")
    spark.catalog.refreshTable(table)
    return dst
