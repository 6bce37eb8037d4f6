"""A stored daily summary of product events that follows newly landed files.

Two tables are kept. ``arrivals`` holds the first arrival of every event id and only ever grows; its
files hold one month of events each, in the order of their days. ``summary`` holds the counts per day
and product and is partitioned by day, so a batch rewrites only the days that it adds events to. The
summary of such a day is counted anew from its arrivals and replaced if it differs: a batch that is
applied again, or again after a run that broke off between the two tables, leads to the same summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from millrace.operators.events import EVENT_SCHEMA_WITH_FILE, first_arrivals, normalized_type, utc_date
from millrace.sinks.paths import path_exists

DAY, MONTH = "event_date", "event_month"
_ARRIVALS = StructType([*EVENT_SCHEMA_WITH_FILE.fields, StructField(DAY, DateType()), StructField(MONTH, StringType())])
_SUMMARY = StructType([StructField(DAY, DateType()), StructField("product_id", StringType()),
                       *[StructField(n, LongType()) for n in ("n_events", "n_purchase", "n_refund")]])


def _table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table, or an empty one before anything was stored."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def summarise_days(arrivals: DataFrame) -> DataFrame:
    """Events, purchases and refunds per day and product (as written, NULL a product)."""
    kind = normalized_type()
    return (arrivals.where(F.col(DAY).isNotNull()).groupBy(DAY, "product_id")
            .agg(F.count("*").alias("n_events"), F.count_if(kind == "purchase").alias("n_purchase"),
                 F.count_if(kind == "refund").alias("n_refund")))


def refresh_daily_summary(batch: DataFrame, arrivals_path: str, summary_path: str) -> list:
    """Apply newly landed events ``(event_id, event_type, product_id, timestamp, src_file)`` and return the
    days whose summary changed. Ids that had arrived in earlier batches add nothing, whatever they say now;
    events without a time count as arrived but belong to no day. One refresh may run at a time."""
    spark = batch.sparkSession
    landed = first_arrivals(batch.select(*EVENT_SCHEMA_WITH_FILE.fieldNames())).withColumn(DAY, utc_date("timestamp"))
    landed = landed.withColumn(MONTH, F.date_format(DAY, "yyyy-MM")).checkpoint(eager=True)
    known = _table(spark, arrivals_path, _ARRIVALS)
    new = landed.join(known.select("event_id"), "event_id", "left_anti")
    (new.select(_ARRIVALS.fieldNames()).repartition(MONTH).sortWithinPartitions(MONTH, DAY).write.mode("append")
     .partitionBy(MONTH).parquet(arrivals_path))

    # Days, and months, are few however large the batch is: their lists become filters on the files.
    days = {r[DAY]: r[MONTH] for r in landed.where(F.col(DAY).isNotNull()).select(DAY, MONTH).distinct().collect()}
    arrivals = _table(spark, arrivals_path, _ARRIVALS).where(F.col(MONTH).isin(sorted(set(days.values()))) & F.col(DAY).isin(sorted(days)))
    added = arrivals.join(landed.select("event_id", "src_file"), ["event_id", "src_file"], "left_semi")
    touched = [r[0] for r in added.select(DAY).distinct().collect()]
    counted = summarise_days(arrivals.where(F.col(DAY).isin(touched))).checkpoint(eager=True)
    stored = _table(spark, summary_path, _SUMMARY).where(F.col(DAY).isin(touched))
    changed = sorted(r[0] for r in counted.select(_SUMMARY.fieldNames()).subtract(stored.select(_SUMMARY.fieldNames()))
                     .select(DAY).distinct().collect())
    if changed or not path_exists(spark, summary_path):
        (counted.where(F.col(DAY).isin(changed)).repartition(DAY).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(summary_path))
    return changed


def read_daily_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    return _table(spark, summary_path, _SUMMARY).select(_SUMMARY.fieldNames())
