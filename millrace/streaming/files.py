"""Structured Streaming over folders of landing files.

File sources remember every file they admitted in the checkpoint, so a restarted query reads only
files it has not committed yet; the Parquet file sink records each batch's files in
``_spark_metadata``, so readers of its folder ignore files no batch committed. Together they make
a file-to-Parquet stream exactly-once across stops, restarts and lost executors.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions.text import drop_trailing_cr
from millrace.sources.files import CSV_DIALECT, ISO_LOCAL_TIMESTAMP, positional_schema, rows_under_header

_UNITS = {"": 1, "B": 1, "KB": 1 << 10, "MB": 1 << 20, "GB": 1 << 30, "TB": 1 << 40}


def size_in_bytes(size: int | str) -> int:
    """``500MB`` (binary units), ``1.5GB`` or a plain integer, as a byte count."""
    if isinstance(size, int):
        return size
    m = re.fullmatch(r"\s*([0-9]+(?:\.[0-9]+)?)\s*([KMGT]?B?)\s*", size.upper())
    if not m:
        raise ValueError(f"not a size: {size!r}")
    return int(float(m.group(1)) * _UNITS[m.group(2)])


def rate_limit(reader, max_files: int | None = None, max_bytes: int | str | None = None):
    """Bound each micro-batch by file count or by bytes (exactly one of them).

    Caps admit whole files: a single file larger than ``max_bytes`` still forms one batch. Memory
    per task is bounded by the split size, not by the cap."""
    if max_files is not None and max_bytes is not None:
        raise ValueError("set either max_files or max_bytes, not both")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", size_in_bytes(max_bytes))
    return reader


def with_file_info(df: DataFrame) -> DataFrame:
    """Add the source file's path and size (``file_path``, ``file_size``) to a file-source frame."""
    return df.select("*", F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_size").alias("file_size"))


def csv_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None,
               max_bytes: int | str | None = None, multi_line: bool = True, check_header: bool = True,
               with_file: bool = False) -> DataFrame:
    """Watch ``path`` for headered CSV files bound to a declared schema.

    With ``check_header`` a file whose header does not name the declared columns in order is
    skipped as a whole rather than bound by position (without ``multi_line`` it stops the stream, as
    a damaged file always does). ``with_file`` adds ``file_path`` and
    ``file_size``."""
    reader = spark.readStream.format("csv").options(**CSV_DIALECT).option("multiLine", multi_line)
    if check_header and multi_line:
        raw = rate_limit(reader.schema(positional_schema(schema)).option("header", False), max_files, max_bytes).load(path)
        named = raw.withColumn("_file", F.col("_metadata.file_path"))
        return rows_under_header(with_file_info(named) if with_file else named, schema)
    reader = reader.schema(schema).option("header", True).option("enforceSchema", not check_header)
    df = rate_limit(reader, max_files, max_bytes).load(path)
    return with_file_info(df) if with_file else df


def json_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None,
                max_bytes: int | str | None = None, timestamp_format: str = ISO_LOCAL_TIMESTAMP) -> DataFrame:
    """Watch ``path`` for JSON-lines files with a declared schema (timestamps read in UTC)."""
    reader = (spark.readStream.format("json").schema(schema).option("timestampFormat", timestamp_format)
              .option("timeZone", "UTC"))
    return rate_limit(reader, max_files, max_bytes).load(path)


def text_stream(spark: SparkSession, path: str, max_files: int | None = None,
                max_bytes: int | str | None = None, with_file: bool = False) -> DataFrame:
    """Watch ``path`` for text files; one row per line (line feeds end lines, a carriage return
    before the line feed is dropped). ``with_file`` adds ``file_path`` and ``file_size``."""
    reader = rate_limit(spark.readStream.format("text").option("lineSep", "\n"), max_files, max_bytes)
    df = reader.load(path)
    if with_file:
        df = with_file_info(df)
    return df.withColumn("value", drop_trailing_cr("value"))


def _trigger(writer, processing_time: str | None):
    if processing_time is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time)


def stream_to_parquet(df: DataFrame, dst: str, checkpoint: str, partitions: int | None = 20,
                      processing_time: str | None = "60 seconds", compression: str = "snappy",
                      output_mode: str = "append") -> StreamingQuery:
    """Append each micro-batch to a Parquet folder, spread over ``partitions`` files, on a
    processing-time trigger (``None`` drains what is available and stops)."""
    out = df.repartition(partitions) if partitions else df
    writer = (out.writeStream.format("parquet").outputMode(output_mode).option("path", dst)
              .option("checkpointLocation", checkpoint).option("compression", compression))
    return _trigger(writer, processing_time).start()


def drain(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query (raises if the query failed)."""
    query.processAllAvailable()
    query.stop()
    if query.exception() is not None:
        raise query.exception()
