import datetime
import os

import pytest
from pyspark.sql import functions as F

from millrace.operators.rejects import is_json
from millrace.plans.daily_summary import read_daily_summary, refresh_daily_summary

EVENT = '{"event_id":"a","event_type":"view","product_id":null,"timestamp":"2025-01-02T03:04:05.678901"}'


def test_only_single_json_values_are_json(spark):
    good = ["1", "null", ' {"a": [1, {"b": null}]} ', '"x"', "[]", "{}", "-1.5e3", '{"a":1}\r', "true"]
    bad = ["", " ", "{", '{"a":1} x', "{'a':1}", "1 2", "1,2", "1],[2", '1,"w":2', '1,"end":5', "1}", "]", "nul", '{"a":1}{"a":1}', None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", is_json(F.col("t")).alias("ok")).collect()
    assert [r["t"] for r in rows if r["ok"]] == good


def events(spark, rows):
    at = lambda day: day and datetime.datetime(2025, 1, day, 12)
    return spark.createDataFrame([(i, kind, product, at(day), f"evt-202501{file:02d}-p01.json") for i, kind, product, day, file in rows],
                                 "event_id string, event_type string, product_id string, timestamp timestamp, src_file string")


def test_summary_follows_late_and_resent_events(spark, tmp):
    arrivals, summary = f"{tmp}/arrivals", f"{tmp}/summary"
    first = [("a", " Purchase ", "x", 1, 1), ("b", "view", None, 2, 2), ("c", "refund", "x", None, 2)]
    second = [("a", "view", "x", 1, 3), ("c", "view", "x", 1, 3), ("d", "refund", "x", 1, 3), ("d", "view", "y", 5, 4), ("e", None, "x", 3, 3)]
    day = lambda d: datetime.date(2025, 1, d)
    assert refresh_daily_summary(events(spark, first), arrivals, summary) == [day(1), day(2)]
    kept = {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(f"{summary}/event_date=2025-01-02") for f in names}
    assert refresh_daily_summary(events(spark, second), arrivals, summary) == [day(1), day(3)]
    expected = {(day(1), "x", 2, 1, 1), (day(2), None, 1, 0, 0), (day(3), "x", 1, 0, 0)}
    assert {tuple(r) for r in read_daily_summary(spark, summary).collect()} == expected
    assert kept == {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(f"{summary}/event_date=2025-01-02") for f in names}
    assert refresh_daily_summary(events(spark, second), arrivals, summary) == []
    assert {tuple(r) for r in read_daily_summary(spark, summary).collect()} == expected


def test_summary_recovers_from_a_run_that_stored_only_arrivals(spark, tmp):
    batch = events(spark, [("a", "view", "x", 1, 1)])
    refresh_daily_summary(batch, f"{tmp}/arrivals", f"{tmp}/lost")
    assert refresh_daily_summary(batch, f"{tmp}/arrivals", f"{tmp}/summary") == [datetime.date(2025, 1, 1)]


@pytest.mark.parametrize("rows", [[], [("a", "view", "x", None, 1)]])
def test_batches_without_dated_events(spark, tmp, rows):
    assert refresh_daily_summary(events(spark, rows), f"{tmp}/a", f"{tmp}/s") == []
    assert read_daily_summary(spark, f"{tmp}/s").collect() == []
