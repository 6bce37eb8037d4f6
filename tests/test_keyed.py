"""Keyed tables: create, merge by key, tie rules and idempotent re-runs."""

import os

from pyspark.sql import functions as F

from millrace.sinks import keyed
from tests.helpers import rows_of


def test_merge_replaces_inserts_and_is_idempotent(spark, tmp):
    path = os.path.join(tmp, "t")
    keyed.create(spark.createDataFrame([("a", 1, "old"), ("a", 1, "old"), ("b", 2, "keep")],
                                       "k string, v int, note string"), path, ["k"], buckets=4)
    batch = spark.createDataFrame([("a", 9, "new"), ("c", 3, "ins"), (None, 4, "null key")], "k string, v int, note string")
    for _ in range(2):
        keyed.merge(batch, path, ["k"], buckets=4)
    assert rows_of(keyed.read(spark, path)) == rows_of(spark.createDataFrame(
        [("a", 9, "new"), ("b", 2, "keep"), ("c", 3, "ins"), (None, 4, "null key")], "k string, v int, note string"))


def test_merge_by_order_keeps_existing_on_ties(spark, tmp):
    path = os.path.join(tmp, "p")
    schema = "id bigint, name string, at timestamp"
    t = F.to_timestamp
    existing = spark.createDataFrame([(1, "x", None), (2, "y", None)], schema).withColumn(
        "at", F.when(F.col("id") == 1, t(F.lit("2024-01-01 00:00:00"))).otherwise(t(F.lit("2024-06-01 00:00:00"))))
    keyed.create(existing, path, ["id"], order=[F.col("at")], buckets=2)
    batch = spark.createDataFrame([(1, "x2", None), (2, "y2", None)], schema).withColumn(
        "at", F.when(F.col("id") == 1, t(F.lit("2024-02-01 00:00:00"))).otherwise(t(F.lit("2024-06-01 00:00:00"))))
    keyed.merge(batch, path, ["id"], order=[F.col("at")], buckets=2, batch_wins_ties=False)
    got = {r.id: r.name for r in keyed.read(spark, path).collect()}
    assert got == {1: "x2", 2: "y"}


def test_merge_into_missing_table_creates_it(spark, tmp):
    path = os.path.join(tmp, "new")
    keyed.merge(spark.createDataFrame([("a", 1)], "k string, v int"), path, ["k"])
    assert [tuple(r) for r in keyed.read(spark, path).collect()] == [("a", 1)]


def test_merge_reads_only_touched_buckets(spark, tmp):
    path = os.path.join(tmp, "big")
    keyed.create(spark.range(2000).select(F.col("id").cast("string").alias("k"), F.col("id").alias("v")),
                 path, ["k"], buckets=32)
    before = {p: os.path.getmtime(os.path.join(path, p)) for p in os.listdir(path) if p.startswith(keyed.BUCKET)}
    keyed.merge(spark.createDataFrame([("7", -1)], "k string, v bigint"), path, ["k"], buckets=32)
    after = {p: os.path.getmtime(os.path.join(path, p)) for p in os.listdir(path) if p.startswith(keyed.BUCKET)}
    assert sum(before[p] != after[p] for p in before) == 1
    got = {r.k: r.v for r in keyed.read(spark, path).collect()}
    assert len(got) == 2000 and got["7"] == -1
