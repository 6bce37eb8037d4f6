"""The append-only audit log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from millrace.sinks.paths import path_exists

# Declared schema of the audit log: one row per audit, in this column order.
AUDIT_LOG_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("timestamp", StringType()),
    StructField("total_rows", LongType()),
    StructField("total_columns", LongType()),
    StructField("duplicate_pk_count", LongType()),
    StructField("null_pk_count", LongType()),
    StructField("null_percentage_total", DoubleType()),
    StructField("top_null_columns", StringType()),
    StructField("constant_columns", StringType()),
    StructField("outlier_columns", StringType()),
    StructField("duplicate_rows", LongType()),
    StructField("unexpected_values_columns", StringType()),
    StructField("null_priority_fields", StringType()),
    StructField("schema_mismatch", BooleanType()),
    StructField("size_mb_estimate", DoubleType()),
    StructField("status", StringType()),
])


def conform(report: DataFrame) -> DataFrame:
    """Cast and order report columns to the declared log schema."""
    return report.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in AUDIT_LOG_SCHEMA.fields])


def create_log(spark: SparkSession, path: str, fmt: str = "parquet") -> None:
    """Create an empty log at ``path`` with the declared schema when nothing is there yet."""
    if not path_exists(spark, path):
        spark.createDataFrame([], AUDIT_LOG_SCHEMA).write.format(fmt).mode("errorifexists").save(path)


def append_reports(report: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append report rows to the log at ``path``, creating the log with the declared schema first.

    Existing rows are never rewritten or removed. The file commit protocol makes each append all
    or nothing; a log written by several jobs at once needs a table format with transactions."""
    spark = report.sparkSession
    create_log(spark, path, fmt)
    conform(report).write.format(fmt).mode("append").save(path)


def append_reports_to_table(report: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Append report rows to the catalog table ``table``, matched by column name, creating the table
    with the declared schema, and the database it belongs to, first."""
    spark = report.sparkSession
    if not spark.catalog.tableExists(table):
        if "." in table:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.rpartition('.')[0]}")
        spark.createDataFrame([], AUDIT_LOG_SCHEMA).write.format(fmt).saveAsTable(table)
    conform(report).select(spark.table(table).columns).write.insertInto(table)


def read_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).schema(AUDIT_LOG_SCHEMA).load(path)
