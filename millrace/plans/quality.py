"""Data-quality jobs: single checks on the project's tables and full audits appended to the log.

Each table's checks follow its rows in the ``audit_rules`` table (primary key columns,
maximum null ratio, expected types, allow-lists and priority fields, in rule order).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.operators import quality
from millrace.operators.events import file_date
from millrace.operators.releases import RELEASE_COLUMNS
from millrace.plans.tables import read_table
from millrace.session import work_path
from millrace.sinks import audit_log

AS_OF = "2026-01-01T00:00:00"


def _rules(spark: SparkSession, tables_dir: str, table: str) -> quality.AuditRules:
    return quality.rules_from_table(read_table(spark, tables_dir, "audit_rules"), table)


def dq_row_column_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of product_events."""
    return quality.shape(read_table(spark, tables_dir, "product_events"))


DQ_ROW_COLUMN_COUNTS_SQL = "SELECT COUNT(*) AS total_rows, CAST(5 AS BIGINT) AS total_columns FROM product_events"


def dq_duplicate_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated primary-key values of releases_flat under its rules."""
    rules = _rules(spark, tables_dir, "releases_flat")
    return quality.duplicate_key_count(read_table(spark, tables_dir, "releases_flat"), rules.primary_key)


DQ_DUPLICATE_KEY_COUNT_SQL = """
SELECT COUNT(*) AS duplicate_pk_count FROM (
  SELECT 1 FROM releases_flat GROUP BY releases_release_id, tracklist_track_position HAVING COUNT(*) > 1)
"""


def dq_null_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of releases_flat with a NULL key column."""
    rules = _rules(spark, tables_dir, "releases_flat")
    return quality.null_key_count(read_table(spark, tables_dir, "releases_flat"), rules.primary_key)


DQ_NULL_KEY_COUNT_SQL = """
SELECT COUNT(*) FILTER (WHERE releases_release_id IS NULL OR tracklist_track_position IS NULL) AS null_pk_count
FROM releases_flat
"""


def dq_column_null_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value ratio of every releases_flat column."""
    return quality.column_null_ratios(read_table(spark, tables_dir, "releases_flat"))


DQ_COLUMN_NULL_RATIOS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS ordinal, "
    f"CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(*) FILTER (WHERE {c} IS NULL) / COUNT(*) END AS null_ratio "
    f"FROM releases_flat" for i, c in enumerate(RELEASE_COLUMNS))


def dq_overall_null_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean missing-value ratio of releases_flat, as fraction and percentage."""
    return quality.overall_null_ratio(read_table(spark, tables_dir, "releases_flat"))


DQ_OVERALL_NULL_RATIO_SQL = f"""
SELECT ROUND(AVG(null_ratio), 4) AS overall_null_ratio, ROUND(ROUND(AVG(null_ratio), 4) * 100, 2) AS null_percentage_total
FROM ({DQ_COLUMN_NULL_RATIOS_SQL})
"""


def dq_top_null_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five releases_flat columns with the highest missing-value ratio."""
    return quality.top_null_columns(read_table(spark, tables_dir, "releases_flat"), 5)


DQ_TOP_NULL_COLUMNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY null_ratio DESC, ordinal) AS INTEGER) AS rank, column_name, null_ratio
FROM ({DQ_COLUMN_NULL_RATIOS_SQL}) QUALIFY rank <= 5
"""


def dq_constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constant columns of releases_flat (NULL counts as a value)."""
    return quality.constant_columns(read_table(spark, tables_dir, "releases_flat"))


DQ_CONSTANT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS ordinal FROM releases_flat "
    f"HAVING COUNT(*) > 0 AND COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) = 1"
    for i, c in enumerate(RELEASE_COLUMNS))

# NaN test for DuckDB SQL: through the text form, which DuckDB's Parquet scan statistics leave alone.
_NAN_SQL = "(CAST({c} AS VARCHAR) IN ('nan', '-nan'))"

_SALES_NUMERIC = [("row_id", 1, False), ("sales", 6, True), ("profit", 7, True), ("quantity", 8, False)]


def _outlier_sql(c: str, ordinal: int, is_float: bool) -> str:
    v = f"CASE WHEN NOT {_NAN_SQL.format(c=c)} THEN {c} END" if is_float else f"CAST({c} AS DOUBLE)"
    return f"""
SELECT '{c}' AS column_name, {ordinal} AS ordinal, s.n, s.mean, s.sd AS stddev,
       CASE WHEN s.sd > 0 THEN (SELECT COUNT(*) FROM sales_records
             WHERE {v} > s.mean + 3 * s.sd OR {v} < s.mean - 3 * s.sd) ELSE 0 END AS n_outliers
FROM (SELECT COUNT({v}) AS n, AVG({v}) AS mean, STDDEV_SAMP({v}) AS sd FROM sales_records) s"""


_OUTLIER_COUNTS_SQL = " UNION ALL ".join(_outlier_sql(*x) for x in _SALES_NUMERIC)


def dq_outlier_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric sales_records columns with a value beyond mean -/+ 3 sample deviations."""
    return quality.outlier_columns(read_table(spark, tables_dir, "sales_records"))


DQ_OUTLIER_COLUMNS_SQL = f"SELECT column_name, ordinal FROM ({_OUTLIER_COUNTS_SQL}) WHERE n_outliers > 0"


def dq_outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample deviation and outlier count of every numeric sales_records column."""
    return quality.outlier_counts(read_table(spark, tables_dir, "sales_records"))


DQ_OUTLIER_COUNTS_SQL = f"""
SELECT column_name, n, mean, stddev, CAST(n_outliers AS BIGINT) AS n_outliers, n_outliers > 0 AS flagged
FROM ({_OUTLIER_COUNTS_SQL})
"""


def dq_schema_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sales_records column types against its expected_type rules."""
    rules = _rules(spark, tables_dir, "sales_records")
    return quality.schema_mismatch(read_table(spark, tables_dir, "sales_records"), rules.expected_types)


DQ_SCHEMA_MISMATCH_SQL = """
WITH actual AS (
  SELECT column_name, CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
         WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
         WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS actual_type
  FROM information_schema.columns WHERE table_name = 'sales_records'),
r AS (
  SELECT r.column_name, r.rule_value AS expected_type, a.actual_type,
         (a.actual_type IS NULL OR a.actual_type <> r.rule_value) AS mismatch
  FROM audit_rules r LEFT JOIN actual a ON a.column_name = r.column_name
  WHERE r.table_name = 'sales_records' AND r.rule_type = 'expected_type')
SELECT *, bool_or(mismatch) OVER () AS schema_mismatch FROM r
"""


def dq_unexpected_value_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """product_events columns holding values outside their allow-lists."""
    rules = _rules(spark, tables_dir, "product_events")
    return quality.unexpected_value_columns(read_table(spark, tables_dir, "product_events"), rules.allowed_values)


DQ_UNEXPECTED_VALUE_COLUMNS_SQL = """
WITH lists AS (
  SELECT column_name, MIN(rule_id) AS first_rule, list(rule_value) FILTER (WHERE rule_value IS NOT NULL) AS vals
  FROM audit_rules WHERE table_name = 'product_events' AND rule_type = 'allowed_value' GROUP BY column_name),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY first_rule) AS INTEGER) AS position FROM lists)
SELECT 'event_type' AS column_name, position,
       (SELECT COUNT(*) FROM product_events
        WHERE event_type IS NOT NULL AND NOT list_contains(vals, event_type)) AS n_unexpected
FROM ranked WHERE column_name = 'event_type' AND n_unexpected > 0
"""


def dq_duplicate_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct whole rows of sales_records present more than once."""
    return quality.duplicate_row_count(read_table(spark, tables_dir, "sales_records"))


DQ_DUPLICATE_ROW_COUNT_SQL = """
SELECT COUNT(*) AS duplicate_rows FROM (
  SELECT 1 FROM sales_records
  GROUP BY row_id, order_date, ship_date, region, category, sales, profit, quantity HAVING COUNT(*) > 1)
"""


def dq_size_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text size of all releases_flat values in MiB."""
    return quality.size_estimate(read_table(spark, tables_dir, "releases_flat"))


DQ_SIZE_ESTIMATE_SQL = ("SELECT ROUND((" + " + ".join(f"COALESCE(SUM(strlen({c})), 0)" for c in RELEASE_COLUMNS)
                        + ") / 1048576.0, 2) AS size_mb_estimate FROM releases_flat")


def dq_priority_null_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sales_records priority fields with a missing value."""
    rules = _rules(spark, tables_dir, "sales_records")
    return quality.priority_null_fields(read_table(spark, tables_dir, "sales_records"), rules.priority_fields)


_SALES_MISSING_SQL = """
SELECT * FROM (VALUES
  ('row_id', (SELECT COUNT(*) FILTER (WHERE row_id IS NULL) FROM sales_records)),
  ('order_date', (SELECT COUNT(*) FILTER (WHERE order_date IS NULL) FROM sales_records)),
  ('ship_date', (SELECT COUNT(*) FILTER (WHERE ship_date IS NULL) FROM sales_records)),
  ('region', (SELECT COUNT(*) FILTER (WHERE region IS NULL) FROM sales_records)),
  ('category', (SELECT COUNT(*) FILTER (WHERE category IS NULL) FROM sales_records)),
  ('sales', (SELECT COUNT(*) FILTER (WHERE sales IS NULL OR CAST(sales AS VARCHAR) IN ('nan', '-nan')) FROM sales_records)),
  ('profit', (SELECT COUNT(*) FILTER (WHERE profit IS NULL OR CAST(profit AS VARCHAR) IN ('nan', '-nan')) FROM sales_records)),
  ('quantity', (SELECT COUNT(*) FILTER (WHERE quantity IS NULL) FROM sales_records))) m(field, missing)
"""

DQ_PRIORITY_NULL_FIELDS_SQL = f"""
WITH p AS (
  SELECT column_name AS field, CAST(row_number() OVER (ORDER BY rule_id) AS INTEGER) AS position
  FROM audit_rules WHERE table_name = 'sales_records' AND rule_type = 'priority_field')
SELECT p.field, p.position FROM p JOIN ({_SALES_MISSING_SQL}) m ON m.field = p.field WHERE m.missing > 0
"""


def dq_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OK or WARNING for sales_records under its rules."""
    rules = _rules(spark, tables_dir, "sales_records")
    return quality.status(read_table(spark, tables_dir, "sales_records"), rules)


DQ_STATUS_SQL = f"""
WITH d AS (SELECT COUNT(*) AS duplicate_pk_count FROM (SELECT 1 FROM sales_records GROUP BY row_id HAVING COUNT(*) > 1)),
n AS (SELECT COUNT(*) FILTER (WHERE row_id IS NULL) AS null_pk_count FROM sales_records),
o AS (SELECT ROUND(AVG(CASE WHEN (SELECT COUNT(*) FROM sales_records) = 0 THEN 0.0
                            ELSE missing / (SELECT COUNT(*) FROM sales_records) END), 4) AS overall_null_ratio
      FROM ({_SALES_MISSING_SQL})),
p AS (SELECT COALESCE(string_agg(field, ', ' ORDER BY position), '') AS null_priority_fields
      FROM ({DQ_PRIORITY_NULL_FIELDS_SQL}))
SELECT duplicate_pk_count, null_pk_count, overall_null_ratio, null_priority_fields,
       CASE WHEN duplicate_pk_count > 0 OR null_pk_count > 0 OR overall_null_ratio > 0.05
                 OR null_priority_fields <> '' THEN 'WARNING' ELSE 'OK' END AS status
FROM d, n, o, p
"""


def audit_table(spark: SparkSession, tables_dir: str, table: str, as_of: str | None = AS_OF,
                rules: quality.AuditRules | None = None) -> DataFrame:
    """The 16-field audit report of one table under its rules."""
    rules = rules if rules is not None else _rules(spark, tables_dir, table)
    return quality.audit_report(read_table(spark, tables_dir, table), table, rules, as_of)


def _append(report: DataFrame, log_path: str | None, log_table: str | None) -> None:
    """Log to the named table if there is one, else to the path."""
    if log_table:
        audit_log.append_reports_to_table(report, log_table)
    else:
        audit_log.append_reports(report, log_path or work_path(report.sparkSession, "audit-log"))


def table_quality_audit(spark: SparkSession, tables_dir: str, log_path: str | None = None,
                        as_of: str | None = AS_OF, log_table: str | None = None) -> DataFrame:
    """Audit product_events and append its report to the audit log (created when missing).

    The report is checkpointed before the append, so the returned row is the row written and
    the audit is not recomputed."""
    report = audit_table(spark, tables_dir, "product_events", as_of).checkpoint(eager=True)
    _append(report, log_path, log_table)
    return report


_PE_COLS = ["event_id", "event_type", "product_id", "timestamp", "src_file"]
_PE_RATIOS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS c, {i + 1} AS o, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(*) FILTER (WHERE \"{c}\" IS NULL) "
    f"/ COUNT(*) END AS r FROM product_events" for i, c in enumerate(_PE_COLS))
_PE_CONSTANT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS c, {i + 1} AS o FROM product_events HAVING COUNT(*) > 0 AND "
    f"COUNT(DISTINCT \"{c}\") + MAX(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END) = 1" for i, c in enumerate(_PE_COLS))

TABLE_QUALITY_AUDIT_SQL = f"""
WITH ratios AS ({_PE_RATIOS_SQL}),
overall AS (SELECT ROUND(AVG(r), 4) AS ratio FROM ratios),
top AS (SELECT string_agg(c, ', ' ORDER BY rn) AS names FROM (
          SELECT c, row_number() OVER (ORDER BY r DESC, o) AS rn FROM ratios) WHERE rn <= 5),
consts AS (SELECT COALESCE(string_agg(c, ', ' ORDER BY o), '') AS names FROM ({_PE_CONSTANT_SQL})),
dk AS (SELECT COUNT(*) AS n FROM (SELECT 1 FROM product_events GROUP BY event_id HAVING COUNT(*) > 1)),
dr AS (SELECT COUNT(*) AS n FROM (SELECT 1 FROM product_events
                                  GROUP BY event_id, event_type, product_id, "timestamp", src_file HAVING COUNT(*) > 1)),
base AS (
  SELECT COUNT(*) AS total_rows,
         COUNT(*) FILTER (WHERE event_id IS NULL) AS null_pk,
         COUNT(*) FILTER (WHERE event_type IS NOT NULL
                          AND event_type NOT IN ('view', 'click', 'add_to_cart', 'purchase', 'refund')) AS bad_type,
         COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS null_ts,
         COUNT(*) FILTER (WHERE product_id IS NULL) AS null_product,
         COALESCE(SUM(strlen(event_id)), 0) + COALESCE(SUM(strlen(event_type)), 0) + COALESCE(SUM(strlen(product_id)), 0)
           + 26 * COUNT("timestamp") + COALESCE(SUM(strlen(src_file)), 0) AS bytes
  FROM product_events),
pri AS (SELECT concat_ws(', ', CASE WHEN null_ts > 0 THEN 'timestamp' END,
                         CASE WHEN null_product > 0 THEN 'product_id' END) AS names FROM base)
SELECT 'product_events' AS table_name, '2026-01-01T00:00:00' AS "timestamp", base.total_rows,
       CAST(5 AS BIGINT) AS total_columns, dk.n AS duplicate_pk_count, base.null_pk AS null_pk_count,
       ROUND(overall.ratio * 100, 2) AS null_percentage_total, top.names AS top_null_columns,
       consts.names AS constant_columns, '' AS outlier_columns, dr.n AS duplicate_rows,
       CASE WHEN base.bad_type > 0 THEN 'event_type' ELSE '' END AS unexpected_values_columns,
       pri.names AS null_priority_fields, false AS schema_mismatch,
       ROUND(base.bytes / 1048576.0, 2) AS size_mb_estimate,
       CASE WHEN dk.n > 0 OR base.null_pk > 0 OR overall.ratio > 0.1 OR pri.names <> '' THEN 'WARNING' ELSE 'OK' END
         AS status
FROM base, overall, top, consts, dk, dr, pri
"""


def audit_all_tables(spark: SparkSession, tables_dir: str, log_path: str | None = None,
                     as_of: str | None = AS_OF, parallelism: int = 4, log_table: str | None = None) -> DataFrame:
    """Audit every table named in the rules and append one report row per table to the log.

    The tables are audited as concurrent Spark jobs (``parallelism`` at a time), each report
    checkpointed; nothing is appended until every report exists, then all rows go in one append."""
    all_rules = quality.rules_by_table(read_table(spark, tables_dir, "audit_rules"))
    if not all_rules:
        return spark.createDataFrame([], audit_log.AUDIT_LOG_SCHEMA)

    def audit(name: str) -> DataFrame:
        report = audit_table(spark, tables_dir, name, as_of, all_rules[name])
        return audit_log.conform(report).checkpoint(eager=True)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(all_rules)))) as pool:
        reports = list(pool.map(audit, sorted(all_rules)))
    combined = reduce(DataFrame.unionByName, reports)
    _append(combined, log_path, log_table)
    return combined


def audit_log_append(report: DataFrame, log_path: str) -> DataFrame:
    """Append report rows to an existing (or new) audit log; returns the whole log."""
    audit_log.append_reports(report, log_path)
    return audit_log.read_log(report.sparkSession, log_path)




def product_events_daily_audit(spark: SparkSession, tables_dir: str, log_table: str) -> DataFrame:
    """Audit every landing day of product_events by itself, append the reports to the catalog table
    ``log_table`` (created with its database when missing) and return the log."""
    events = read_table(spark, tables_dir, "product_events")
    day = F.date_format("part", "yyyy-MM-dd'T'00:00:00")
    reports = quality.audit_parts(events, file_date(), "product_events", _rules(spark, tables_dir, "product_events"), day)
    audit_log.append_reports_to_table(reports, log_table)
    return spark.table(log_table)


def sales_audit_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales records that fail a check of the audit, with the check and the column."""
    return quality.row_findings(read_table(spark, tables_dir, "sales_records"), "row_id", _rules(spark, tables_dir, "sales_records"))


_SALES_OUTLIERS_SQL = " UNION ALL ".join(
    f"SELECT row_id, 'outlier', '{c}' FROM sales_records, (SELECT AVG({c}) AS mean, STDDEV_SAMP({c}) AS sd FROM sales_records "
    f"WHERE NOT {_NAN_SQL.format(c=c)}) WHERE sd > 0 AND NOT {_NAN_SQL.format(c=c)} AND ({c} > mean + 3 * sd OR {c} < mean - 3 * sd)"
    for c, _, _ in _SALES_NUMERIC)

SALES_AUDIT_FINDINGS_SQL = f"""
WITH long AS (
  SELECT row_id, unnest([{", ".join(f"{{'c': '{c}', 'v': CAST({c} AS VARCHAR)}}" for c in
                                    ("row_id", "order_date", "ship_date", "region", "category", "sales", "profit", "quantity"))}], recursive := true)
  FROM sales_records),
listed AS (SELECT column_name AS c, list(rule_value) FILTER (WHERE rule_value IS NOT NULL) AS allowed FROM audit_rules
           WHERE table_name = 'sales_records' AND rule_type = 'allowed_value' GROUP BY 1)
SELECT row_id, 'duplicate_key' AS check_name, 'row_id' AS column_name FROM sales_records GROUP BY row_id HAVING COUNT(*) > 1
UNION SELECT row_id, 'priority_null', c FROM long WHERE (v IS NULL OR (v IN ('nan', '-nan') AND c IN ('sales', 'profit'))) AND c IN (
  SELECT column_name FROM audit_rules WHERE table_name = 'sales_records' AND rule_type = 'priority_field')
UNION SELECT row_id, 'unexpected_value', c FROM long JOIN listed USING (c) WHERE v IS NOT NULL AND NOT list_contains(allowed, v)
UNION ({_SALES_OUTLIERS_SQL})
"""
