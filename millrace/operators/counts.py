"""Counting lines by key: extraction, exact and normalised counts, partial-count merging.

Counting is a ``groupBy().count()``: each task counts its own lines first, so only one row per
key and task is shuffled and a key holding a large share of the lines costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from millrace.functions.text import line_key, nfkc_lower, parse_count, split_last_tab


def first_field_keys(lines: DataFrame, strip: bool = True, value: str = "value", sep: str = ",") -> DataFrame:
    """Add ``key``: the text before the first ``sep`` (the whole line if none), after stripping
    Unicode white space when ``strip`` is set. Never NULL for a non-NULL line."""
    return lines.withColumn("key", line_key(value, strip=strip, sep=sep))


def key_count(lines: DataFrame, strip: bool = True, value: str = "value", sep: str = ",") -> DataFrame:
    """Lines per key: ``key``, ``count``. Every line counts, header and blank lines included."""
    return (lines.select(line_key(value, strip=strip, sep=sep).alias("key"))
            .groupBy("key").agg(F.count(F.lit(1)).alias("count")))


def normalized_key_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines per key compared under NFKC and Unicode lower-casing.

    Lines are first counted per raw key in the JVM; only the distinct raw keys go through the
    Python normaliser, then the counts are summed per normalised key."""
    raw = key_count(lines, strip=True, value=value)
    return (raw.withColumn("key", nfkc_lower("key"))
            .groupBy("key").agg(F.sum("count").cast("bigint").alias("count")))


def heavy_hitters(lines: DataFrame, share: float = 0.01, value: str = "value") -> DataFrame:
    """Keys that make up at least ``share`` of all lines, with their counts.

    The counts are exact (map-side combined), which satisfies any approximate bound; the line
    total is an aggregate of the per-key counts, so the input is scanned once."""
    counts = key_count(lines, strip=True, value=value)
    total = counts.agg(F.sum("count").alias("n"))
    return (counts.crossJoin(F.broadcast(total)).where(F.col("count") >= F.col("n") * F.lit(share))
            .select("key", F.col("count").alias("approx_count")))


def approx_distinct_keys(lines: DataFrame, rsd: float = 0.01, value: str = "value") -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct keys (relative standard deviation ``rsd``)."""
    return lines.select(F.approx_count_distinct(line_key(value, strip=True), rsd).alias("approx_distinct"))


def parse_key_values(lines: DataFrame, value: str = "value") -> DataFrame:
    """Split ``key<TAB>count`` lines at the last tab: adds ``key`` (NULL without a tab) and
    ``count_value`` (bigint, NULL when missing or invalid) and ``has_tab``."""
    has_tab, key, raw = split_last_tab(value)
    return lines.withColumns({"has_tab": has_tab, "key": key, "count_value": parse_count(raw)})


def key_value_sum(pairs: DataFrame) -> DataFrame:
    """Merge partial counts: the sum of valid values per key, negative values included."""
    parsed = parse_key_values(pairs).where(F.col("count_value").isNotNull())
    return parsed.groupBy("key").agg(F.sum("count_value").alias("count"))


def key_value_rejects(pairs: DataFrame) -> DataFrame:
    """Lines that cannot be merged, with ``reason`` ``no_tab`` or ``bad_value``."""
    parsed = parse_key_values(pairs)
    reason = F.when(~F.col("has_tab"), "no_tab").when(F.col("count_value").isNull(), "bad_value")
    return parsed.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("has_tab", "key", "count_value")
