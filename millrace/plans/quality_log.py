"""Analytics jobs over the audit log table (``quality_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import quality_log
from millrace.plans.tables import read_table


def quality_log_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest audit of every table."""
    return quality_log.latest_per_table(read_table(spark, tables_dir, "quality_log"))


QUALITY_LOG_LATEST_SQL = """
SELECT DISTINCT * FROM quality_log q
WHERE "timestamp" = (SELECT MAX("timestamp") FROM quality_log p WHERE p.table_name = q.table_name)
"""


def quality_log_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audits whose status differs from the table's previous audit."""
    return quality_log.status_changes(read_table(spark, tables_dir, "quality_log"))


QUALITY_LOG_STATUS_CHANGES_SQL = """
SELECT table_name, "timestamp", previous_status, status FROM (
  SELECT table_name, "timestamp", status,
         lag(status) OVER (PARTITION BY table_name ORDER BY "timestamp") AS previous_status,
         row_number() OVER (PARTITION BY table_name ORDER BY "timestamp") AS n
  FROM (SELECT DISTINCT table_name, "timestamp", status FROM quality_log))
WHERE n > 1 AND previous_status IS DISTINCT FROM status
"""


def quality_log_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audits, warnings, mean null percentage and most repeated rows per table and month."""
    return quality_log.monthly_summary(read_table(spark, tables_dir, "quality_log"))


QUALITY_LOG_MONTHLY_SQL = """
SELECT table_name, substr("timestamp", 1, 7) AS month, COUNT(*) AS n_audits,
       COUNT(*) FILTER (WHERE status = 'WARNING') AS n_warning,
       AVG(null_percentage_total) AS avg_null_percentage, MAX(duplicate_rows) AS max_duplicate_rows
FROM (SELECT DISTINCT * FROM quality_log) GROUP BY 1, 2
"""


def quality_log_row_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audits whose row count fell below half of the table's previous audit."""
    return quality_log.row_drops(read_table(spark, tables_dir, "quality_log"), 0.5)


QUALITY_LOG_ROW_DROPS_SQL = """
SELECT table_name, "timestamp", previous_rows, total_rows, ROUND(total_rows / previous_rows, 4) AS kept_ratio FROM (
  SELECT table_name, "timestamp", total_rows,
         lag(total_rows) OVER (PARTITION BY table_name ORDER BY "timestamp") AS previous_rows,
         row_number() OVER (PARTITION BY table_name ORDER BY "timestamp") AS n
  FROM (SELECT DISTINCT ON (table_name, "timestamp") table_name, "timestamp", total_rows FROM quality_log))
WHERE n > 1 AND total_rows < previous_rows * 0.5
"""


def quality_log_null_rises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audits whose null percentage rose by more than ten points over the previous audit."""
    return quality_log.null_rises(read_table(spark, tables_dir, "quality_log"), 10.0)


QUALITY_LOG_NULL_RISES_SQL = """
SELECT table_name, "timestamp", previous_null_percentage, null_percentage_total,
       ROUND(null_percentage_total - previous_null_percentage, 2) AS rise FROM (
  SELECT table_name, "timestamp", null_percentage_total,
         lag(null_percentage_total) OVER (PARTITION BY table_name ORDER BY "timestamp") AS previous_null_percentage,
         row_number() OVER (PARTITION BY table_name ORDER BY "timestamp") AS n
  FROM (SELECT DISTINCT ON (table_name, "timestamp") table_name, "timestamp", null_percentage_total FROM quality_log))
WHERE n > 1 AND null_percentage_total - previous_null_percentage > 10
"""
