"""Running counts kept as a history, to read them as they stood after any landed file.

Each micro-batch appends what its files add to the keys they hold, in a folder of its own, so the cost of a
batch follows the batch and not the table, and the stream keeps no state. Counts are added up on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.sinks.paths import path_exists
from millrace.streaming.files import _trigger

_SCHEMA = "file_path string, key string, added bigint, batch_id bigint"


def append_counts(stream: DataFrame, key: Column, history: str, checkpoint: str,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start a query that counts the rows of ``stream`` per file and key and appends them to ``history``.

    The stream must carry ``file_path`` (``with_file=True`` on the readers). A batch that is repeated after a
    restart is left as it was written. A history belongs to its checkpoint: with a new one every file would count
    again, so that is refused."""
    spark = stream.sparkSession
    if path_exists(spark, history) and not path_exists(spark, checkpoint):
        raise ValueError(f"{history} was written with another checkpoint than {checkpoint}")

    def append(batch: DataFrame, batch_id: int) -> None:
        path = f"{history}/batch_id={batch_id}"
        if not path_exists(batch.sparkSession, f"{path}/_SUCCESS"):
            # Only what a broken-off attempt at this batch left is replaced.
            batch.groupBy("file_path", "key").agg(F.count(F.lit(1)).alias("added")).write.mode("overwrite").parquet(path)

    writer = stream.select("file_path", key.alias("key")).writeStream.option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(append), processing_time).start()


def _entries(spark: SparkSession, history: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(history)


def count_history(spark: SparkSession, history: str) -> DataFrame:
    """``(file_path, key, count)`` for every file and key it holds: the rows with that key in this file and all
    that landed before. Files of one batch count as landed in order of their paths."""
    landed = Window.partitionBy("key").orderBy("batch_id", "file_path")
    return _entries(spark, history).select("file_path", "key", F.sum("added").over(landed).alias("count"))


def counts_after(spark: SparkSession, history: str, file_path: str) -> DataFrame:
    """``(key, count)`` of all keys as they stood after ``file_path`` had landed."""
    entries = _entries(spark, history)
    batch = entries.where(F.col("file_path") == file_path).agg(F.max("batch_id")).first()[0]
    if batch is None:
        raise ValueError(f"no row of {file_path} was counted")
    until = (F.col("batch_id") < batch) | ((F.col("batch_id") == batch) & (F.col("file_path") <= file_path))
    return entries.where(until).groupBy("key").agg(F.sum("added").alias("count"))
