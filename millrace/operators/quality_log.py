"""Analytics over the audit log: latest audit, status changes, monthly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def latest_per_table(log: DataFrame) -> DataFrame:
    """Each table's audit with the greatest timestamp (ISO text order is time order). A ``max``
    over a struct led by the timestamp: map-side combined, so a much-audited table is no hot spot."""
    others = [c for c in log.columns if c not in ("table_name", "timestamp")]
    best = F.max(F.struct("timestamp", *others))
    return log.groupBy("table_name").agg(best.alias("r")).select("table_name", *[F.col(f"r.{c}") for c in ["timestamp", *others]])


def with_previous(log: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct audits ``(table_name, timestamp, *columns)`` with ``prev_<column>`` taken from the
    table's previous audit (NULL for its first audit) and ``is_first``.

    Two levels keep a much-audited table from landing in one task: the previous audit is looked
    up within each (table, day) window, and the first audit of a day takes the values of the last
    audit of the table's latest earlier day, from a per-day summary (one row per table and day)."""
    audits = (log.select("table_name", "timestamp", *columns).dropDuplicates(["table_name", "timestamp"])
              .withColumn("day", F.substring("timestamp", 1, 10)))
    within = Window.partitionBy("table_name", "day").orderBy("timestamp")
    local = audits.withColumn("n", F.row_number().over(within))
    for c in columns:
        local = local.withColumn(f"local_{c}", F.lag(c).over(within))
    last = F.max_by(F.struct(*columns), F.col("timestamp"))
    days = audits.groupBy("table_name", "day").agg(last.alias("last"))
    across = Window.partitionBy("table_name").orderBy("day")
    carried = days.select("table_name", "day", F.lag("last").over(across).alias("prev_day"),
                          F.row_number().over(across).alias("day_no"))
    joined = local.join(carried, ["table_name", "day"])
    prev = {f"prev_{c}": F.when(F.col("n") == 1, F.col(f"prev_day.{c}")).otherwise(F.col(f"local_{c}"))
            for c in columns}
    return joined.select("table_name", "timestamp", *columns, *[v.alias(k) for k, v in prev.items()],
                         ((F.col("n") == 1) & (F.col("day_no") == 1)).alias("is_first"))


def status_changes(log: DataFrame) -> DataFrame:
    """Audits whose status differs from the previous audit of the same table (copies count once)."""
    audits = with_previous(log, ["status"])
    return (audits.where(~F.col("is_first") & ~F.col("prev_status").eqNullSafe(F.col("status")))
            .select("table_name", "timestamp", F.col("prev_status").alias("previous_status"), "status"))


def row_drops(log: DataFrame, max_kept: float = 0.5) -> DataFrame:
    """Audits whose row count fell below ``max_kept`` times the previous audit's count, the usual
    sign of a partial load."""
    audits = with_previous(log, ["total_rows"])
    dropped = ~F.col("is_first") & (F.col("total_rows") < F.col("prev_total_rows") * F.lit(max_kept))
    return (audits.where(dropped)
            .select("table_name", "timestamp", F.col("prev_total_rows").alias("previous_rows"), "total_rows",
                    F.round(F.col("total_rows") / F.col("prev_total_rows"), 4).alias("kept_ratio")))


def null_rises(log: DataFrame, points: float = 10.0) -> DataFrame:
    """Audits whose null percentage rose by more than ``points`` over the table's previous audit."""
    audits = with_previous(log, ["null_percentage_total"])
    rise = F.col("null_percentage_total") - F.col("prev_null_percentage_total")
    return (audits.where(~F.col("is_first") & (rise > F.lit(points)))
            .select("table_name", "timestamp", F.col("prev_null_percentage_total").alias("previous_null_percentage"),
                    "null_percentage_total", F.round(rise, 2).alias("rise")))


def monthly_summary(log: DataFrame) -> DataFrame:
    """Per table and month (yyyy-MM): audits, warnings, mean null percentage, most repeated rows."""
    audits = log.dropDuplicates()
    return (audits.groupBy("table_name", F.substring("timestamp", 1, 7).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_audits"), F.count_if(F.col("status") == "WARNING").alias("n_warning"),
                 F.avg("null_percentage_total").alias("avg_null_percentage"),
                 F.max("duplicate_rows").alias("max_duplicate_rows")))
