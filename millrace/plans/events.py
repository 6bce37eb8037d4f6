"""Batch jobs over the ``product_events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import events
from millrace.plans.tables import read_table


def product_events_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id: its first arrival."""
    return events.first_arrivals(read_table(spark, tables_dir, "product_events"))


PRODUCT_EVENTS_DEDUPE_SQL = """
SELECT event_id, event_type, product_id, "timestamp", src_file FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY src_file, "timestamp" NULLS LAST,
                               event_type NULLS LAST, product_id NULLS LAST) AS rn
  FROM product_events) WHERE rn = 1
"""


def product_event_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, clicks, cart adds, purchases and refunds per product over de-duplicated events."""
    return events.funnel(product_events_dedupe(spark, tables_dir))


PRODUCT_EVENT_FUNNEL_SQL = f"""
SELECT product_id,
       {', '.join(f"COUNT(*) FILTER (WHERE lower(trim(event_type)) = '{t}') AS n_{t}" for t in events.FUNNEL_TYPES)}
FROM ({PRODUCT_EVENTS_DEDUPE_SQL}) GROUP BY product_id
"""


def product_events_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: rows, late rows and the greatest lateness in days."""
    return events.lateness_by_file(read_table(spark, tables_dir, "product_events"))


PRODUCT_EVENTS_LATENESS_SQL = """
WITH e AS (
  SELECT src_file, CAST(strptime(regexp_extract(src_file, '([0-9]{8})', 1), '%Y%m%d') AS DATE) AS file_date,
         CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
  FROM product_events)
SELECT src_file, MIN(file_date) AS file_date, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE file_date - event_date >= 1) AS n_late,
       CAST(MAX(file_date - event_date) AS INTEGER) AS max_lateness_days
FROM e GROUP BY src_file
"""


def product_events_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: rows, repeated event ids, exact resends and ids reused for other events."""
    return events.resends_by_file(read_table(spark, tables_dir, "product_events"))


PRODUCT_EVENTS_RESENDS_SQL = f"""
WITH f AS ({PRODUCT_EVENTS_DEDUPE_SQL})
SELECT e.src_file, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE e.src_file > f.src_file) AS n_repeated_ids,
       COUNT(*) FILTER (WHERE e.src_file > f.src_file AND e.event_type IS NOT DISTINCT FROM f.event_type
                        AND e.product_id IS NOT DISTINCT FROM f.product_id
                        AND e."timestamp" IS NOT DISTINCT FROM f."timestamp") AS n_resends,
       COUNT(*) FILTER (WHERE e.src_file > f.src_file AND NOT (e.event_type IS NOT DISTINCT FROM f.event_type
                        AND e.product_id IS NOT DISTINCT FROM f.product_id
                        AND e."timestamp" IS NOT DISTINCT FROM f."timestamp")) AS n_reused_ids
FROM product_events e JOIN f USING (event_id) GROUP BY e.src_file
"""
