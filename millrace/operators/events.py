"""Product-event jobs: first arrival per event, funnels, lateness and typed event schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

# Declared schema of a landed product event.
EVENT_SCHEMA = StructType([
    StructField("event_id", StringType()),
    StructField("event_type", StringType()),
    StructField("product_id", StringType()),
    StructField("timestamp", TimestampType()),
])
EVENT_SCHEMA_WITH_FILE = StructType([*EVENT_SCHEMA.fields, StructField("src_file", StringType())])

# Event types of the funnel, in funnel order.
FUNNEL_TYPES = ["view", "click", "add_to_cart", "purchase", "refund"]


def normalized_type(col: str = "event_type") -> Column:
    """Event type with surrounding spaces removed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(F.col(col)))


def _nulls_last(col: str) -> list[Column]:
    return [F.col(col).isNull(), F.col(col)]


def first_arrivals(df: DataFrame) -> DataFrame:
    """One row per event id: its row from the earliest landing file, then smallest timestamp,
    event type and product (NULL last). The choice is a ``min`` over a struct, an aggregate that
    combines map-side, so an id resent many times never forms a large group."""
    payload = [c for c in df.columns if c != "event_id"]
    order = F.struct(F.col("src_file"), *_nulls_last("timestamp"), *_nulls_last("event_type"),
                     *_nulls_last("product_id"))
    best = F.min_by(F.struct(*[F.col(c) for c in payload]), order)
    return df.groupBy("event_id").agg(best.alias("r")).select("event_id", *[F.col(f"r.{c}") for c in payload])


def funnel(events: DataFrame) -> DataFrame:
    """Per product (as written, NULL a group): rows of each funnel type."""
    t = normalized_type()
    return events.groupBy("product_id").agg(*[F.count_if(t == name).alias(f"n_{name}") for name in FUNNEL_TYPES])


def file_date(col: str = "src_file") -> Column:
    """The yyyyMMdd date embedded in a landing file name."""
    return F.to_date(F.regexp_extract(F.col(col), "([0-9]{8})", 1), "yyyyMMdd")


def utc_date(col: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / F.lit(86_400_000_000)).cast("int"))


def lateness_by_file(events: DataFrame) -> DataFrame:
    """Per landing file: its date, rows, rows landing a day or more after they happened, and the
    greatest lateness in days (file date minus the UTC event date)."""
    late = F.datediff(file_date(), utc_date("timestamp"))
    return (events.groupBy("src_file")
            .agg(F.min(file_date()).alias("file_date"), F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(late >= 1).alias("n_late"), F.max(late).cast("int").alias("max_lateness_days")))


def resends_by_file(events: DataFrame) -> DataFrame:
    """Per landing file: rows, rows whose event id first arrived in an earlier file, and how many
    of those repeat the first arrival exactly (a resend) rather than reuse the id for another event."""
    first = first_arrivals(events).select(
        "event_id", F.col("src_file").alias("first_file"),
        F.struct("event_type", "product_id", "timestamp").alias("first_values"))
    joined = events.join(first, "event_id")
    repeat = F.col("src_file") > F.col("first_file")
    same = F.struct("event_type", "product_id", "timestamp").eqNullSafe(F.col("first_values"))
    return (joined.groupBy("src_file")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(repeat).alias("n_repeated_ids"),
                 F.count_if(repeat & same).alias("n_resends"), F.count_if(repeat & ~same).alias("n_reused_ids")))
