"""Key-count jobs over the ``text_lines`` and ``count_lines`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.operators import counts
from millrace.plans.tables import read_table
from millrace.session import work_path
from millrace.sinks.files import write_quarantine


def first_field_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key of every line: its first comma-separated field after stripping white space."""
    lines = read_table(spark, tables_dir, "text_lines").select("line_id", "value")
    return counts.first_field_keys(lines).select("line_id", "key")


# Unicode white space at either end of a value, in DuckDB regular-expression syntax.
_STRIP_SQL = ("regexp_replace(value, '^[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
              "\\x{202F}\\x{205F}\\x{3000}]+|[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}"
              "\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g')")
_KEY_SQL = f"split_part({_STRIP_SQL}, ',', 1)"

FIRST_FIELD_KEY_SQL = f"SELECT line_id, {_KEY_SQL} AS key FROM text_lines"


def first_field_count_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per key compared regardless of case, Unicode form and width."""
    return counts.normalized_key_count(read_table(spark, tables_dir, "text_lines").select("value"))


def first_field_heavy_hitters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding at least one percent of all lines."""
    return counts.heavy_hitters(read_table(spark, tables_dir, "text_lines").select("value"), share=0.01)


def first_field_distinct_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct keys."""
    return counts.approx_distinct_keys(read_table(spark, tables_dir, "text_lines").select("value"))


def key_value_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key<TAB>count line split into key and integer value."""
    lines = read_table(spark, tables_dir, "count_lines").select("line_id", "value")
    return counts.parse_key_values(lines).select("line_id", "key", F.col("count_value").alias("value"))


# The key/value split in DuckDB: last tab, trailing CR and spaces removed, signed digits that fit.
_KV_SQL = """
WITH s AS (
  SELECT line_id, src_file, value, strpos(value, chr(9)) > 0 AS has_tab,
         regexp_extract(value, '^(.*)\\t', 1) AS k,
         trim(regexp_replace(regexp_extract(value, '\\t([^\\t]*)$', 1), '\\r$', ''), ' ') AS v
  FROM count_lines),
p AS (
  SELECT line_id, src_file, value, has_tab, CASE WHEN has_tab THEN k END AS key,
         CASE WHEN has_tab AND regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS n
  FROM s)
"""

KEY_VALUE_PARSE_SQL = _KV_SQL + "SELECT line_id, key, n AS value FROM p"


def partial_count_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial counts merged into one total per key."""
    return counts.key_value_sum(read_table(spark, tables_dir, "count_lines").select("value"))


PARTIAL_COUNT_MERGE_SQL = _KV_SQL + "SELECT key, CAST(SUM(n) AS BIGINT) AS count FROM p WHERE n IS NOT NULL GROUP BY key"


def count_lines_quarantine(spark: SparkSession, tables_dir: str, dst: str | None = None) -> DataFrame:
    """Partial-count lines that cannot be merged, with the reason, written to a quarantine table."""
    lines = read_table(spark, tables_dir, "count_lines").select("line_id", "src_file", "value")
    return write_quarantine(counts.key_value_rejects(lines), dst or work_path(spark, "count-lines-quarantine"))


COUNT_LINES_QUARANTINE_SQL = _KV_SQL + """
SELECT line_id, src_file, value, CASE WHEN NOT has_tab THEN 'no_tab' ELSE 'bad_value' END AS reason
FROM p WHERE n IS NULL
"""
