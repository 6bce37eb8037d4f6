"""Stateful streaming operators: running counts kept in a keyed table, windowed event counts,
and first-arrival de-duplication.

Running counts and first arrivals use an update-mode aggregation: each micro-batch emits the absolute counts of the
keys it touched and ``foreachBatch`` merges them into a keyed table. Writing absolute values makes
a replayed batch harmless, and the aggregation state lives in the checkpoint, so the counts
survive a restart. State is never expired: every key ever seen keeps its count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.sinks import keyed
from millrace.sinks.paths import remove_own_folder
from millrace.streaming.files import _trigger


def upsert_each_batch(counts: DataFrame, table: str, keys: list[str], checkpoint: str,
                      processing_time: str | None = None, buckets: int = 16) -> StreamingQuery:
    """Start an update-mode query whose batches are merged into the keyed table at ``table``.

    Each batch is first written to ``<checkpoint>_batches/batch_id=<id>`` (replaced when the
    batch is replayed), so the stateful plan runs once per batch and the merge reads files; the
    folder is removed once its merge has been written."""
    staging = checkpoint.rstrip("/") + "_batches"

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{staging}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        rows = batch.sparkSession.read.parquet(path)
        if not rows.isEmpty():
            keyed.merge(rows, table, keys, buckets=buckets)
        remove_own_folder(batch.sparkSession, path)

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(merge_batch))
    return _trigger(writer, processing_time).start()


def running_count(stream: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Streaming count of rows per key (NULL is a key)."""
    return stream.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("count"))


def windowed_count(stream: DataFrame, time_col: str, key: Column, key_name: str, window: str = "1 hour",
                   watermark: str | None = None) -> DataFrame:
    """Rows per tumbling event-time window and key. Without ``watermark`` late rows are always
    counted and window state is kept forever; with it, windows close once the watermark passes
    and rows arriving later are dropped."""
    src = stream.where(F.col(time_col).isNotNull())
    if watermark is not None:
        src = src.withWatermark(time_col, watermark)
    return (src.groupBy(F.window(time_col, window).alias("w"), key.alias(key_name))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), key_name, "n"))


def on_time(event_time: Column, landed_day: Column, lateness: str) -> Column:
    """Whether an event is dated at most ``lateness`` before the day its file landed and not after it.

    Filtering by this ahead of a watermark keeps events dated in the future from moving it, and makes
    what is dropped independent of how files are dealt to batches, as long as the watermark's delay is
    ``lateness`` and a day at least and files land in order of their days."""
    return ((event_time >= landed_day - F.expr(f"INTERVAL {lateness}"))
            & (event_time < landed_day + F.expr("INTERVAL 1 DAY")))


def first_arrival(stream: DataFrame, key: str, order: list[str]) -> DataFrame:
    """First row of every key over the whole stream, as an update-mode aggregate.

    The state holds, per key, the row smallest by ``order`` (NULL last) among all rows seen so
    far; when files land in ``order`` (arrival order) that is the key's first arrival. Each batch
    emits the current row of the keys it touched, so merging its output into a keyed table
    (``upsert_each_batch``) keeps one row per key, and a replayed batch writes the same rows.
    The state of every key is kept, never expired."""
    payload = [c for c in stream.columns if c != key]
    rank = F.struct(*[x for c in order for x in (F.col(c).isNull(), F.col(c))])
    best = F.min_by(F.struct(*[F.col(c) for c in payload]), rank)
    return stream.groupBy(key).agg(best.alias("__first")).select(key, *[F.col(f"__first.{c}") for c in payload])
