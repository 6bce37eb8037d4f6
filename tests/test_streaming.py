"""File streams: stream equals batch, restarts read only new files, caps, state and watermarks."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F
from millrace.operators.events import EVENT_SCHEMA, EVENT_SCHEMA_WITH_FILE, normalized_type
from millrace.sinks import keyed
from millrace.streaming import files as sf
from millrace.streaming.stateful import first_arrival, upsert_each_batch, windowed_count

_T = [0]


def land(folder, name, text):
    """Write a file into a watched folder with a strictly later modification time."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    _T[0] += 1
    stamp = time.time() - 10_000 + _T[0]
    os.utime(path, (stamp, stamp))
    return path


def events_json(rows):
    return "".join(json.dumps(dict(zip(["event_id", "event_type", "product_id", "timestamp", "src_file"], r))) + "\n"
                   for r in rows)


def test_size_parsing_and_single_cap():
    assert sf.size_in_bytes("500MB") == 500 * 1024 * 1024 and sf.size_in_bytes(10) == 10
    with pytest.raises(ValueError):
        sf.rate_limit(object(), max_files=1, max_bytes="1MB")


def test_stream_restart_loads_each_file_once(spark, tmp):
    landing, out, chk = (os.path.join(tmp, x) for x in ("in", "out", "chk"))
    land(landing, "a.json", events_json([("e1", "view", "p", "2024-01-01T00:00:00.000001")]))
    sf.drain(sf.stream_to_parquet(sf.json_stream(spark, landing, EVENT_SCHEMA), out, chk, processing_time=None))
    land(landing, "b.json", events_json([("e2", "click", None, None), ("e1", "view", "p", "2024-01-01T00:00:00.000001")]))
    sf.drain(sf.stream_to_parquet(sf.json_stream(spark, landing, EVENT_SCHEMA), out, chk, processing_time=None))
    got = sorted((r.event_id, r.event_type) for r in spark.read.parquet(out).collect())
    assert got == [("e1", "view"), ("e1", "view"), ("e2", "click")]


def test_csv_stream_skips_files_with_wrong_header(spark, tmp):
    landing, out = os.path.join(tmp, "in"), os.path.join(tmp, "out")
    land(landing, "good.csv", 'id,a\n"1","x\ny"\n')
    land(landing, "bad.csv", 'a,id\n"z","2"\n')
    schema = sf.StructType.fromJson({"type": "struct", "fields": [
        {"name": "id", "type": "string", "nullable": True, "metadata": {}},
        {"name": "a", "type": "string", "nullable": True, "metadata": {}}]})
    sf.drain(sf.stream_to_parquet(sf.csv_stream(spark, landing, schema), out, os.path.join(tmp, "chk"),
                                  processing_time=None))
    assert [(r.id, r.a) for r in spark.read.parquet(out).collect()] == [("1", "x\ny")]


def test_first_arrival_keeps_earliest_file(spark, tmp):
    landing, out = os.path.join(tmp, "in"), os.path.join(tmp, "out")
    land(landing, "f1.json", events_json([("e1", "view", "p", "2024-01-01T00:00:00", "f1"),
                                          ("e2", "click", "p", None, "f1")]))
    land(landing, "f2.json", events_json([("e1", "VIEW", "q", "2024-01-02T00:00:00", "f2"),
                                          ("e3", "refund", None, None, "f2")]))
    stream = sf.json_stream(spark, landing, EVENT_SCHEMA_WITH_FILE, max_files=1)
    sf.drain(upsert_each_batch(first_arrival(stream, "event_id", ["src_file"]), out, ["event_id"],
                               os.path.join(tmp, "chk")))
    got = sorted((r.event_id, r.event_type, r.src_file) for r in keyed.read(spark, out).collect())
    assert got == [("e1", "view", "f1"), ("e2", "click", "f1"), ("e3", "refund", "f2")]


def test_watermark_drops_rows_behind_it(spark, tmp):
    landing, out = os.path.join(tmp, "in"), os.path.join(tmp, "out")
    land(landing, "a.json", events_json([("e1", "view", "p", "2024-01-01T10:10:00"),
                                         ("e2", "view", "p", "2024-01-01T20:00:00")]))
    land(landing, "b.json", events_json([("e3", " View ", "p", "2024-01-01T10:20:00"),
                                         ("e4", "view", "p", "2024-01-02T09:00:00")]))
    land(landing, "c.json", events_json([("e5", "view", "p", "2024-01-01T10:30:00")]))
    # Late rows are filtered with the watermark of the batch before: e3 (second batch) still
    # counts, e5 (third batch) is behind the watermark and dropped; the open window of e4 is not
    # emitted yet.
    counts = windowed_count(sf.json_stream(spark, landing, EVENT_SCHEMA, max_files=1), "timestamp",
                            normalized_type(), "event_type", "1 hour", watermark="2 hours")
    sf.drain(sf.stream_to_parquet(counts, out, os.path.join(tmp, "chk"), partitions=None, processing_time=None))
    got = sorted((r.window_start.hour, r.n) for r in spark.read.parquet(out).collect())
    assert got == [(10, 2), (20, 1)]


def test_hourly_counts_without_watermark_keep_late_rows(spark, tmp):
    landing, table = os.path.join(tmp, "in"), os.path.join(tmp, "counts")
    land(landing, "a.json", events_json([("e1", "view", "p", "2024-01-01T10:10:00"),
                                         ("e2", None, "p", "2024-01-03T20:00:00"),
                                         ("e0", "view", "p", None)]))
    land(landing, "b.json", events_json([("e3", " View ", "p", "2024-01-01T10:50:00")]))
    counts = windowed_count(sf.json_stream(spark, landing, EVENT_SCHEMA, max_files=1), "timestamp",
                            normalized_type(), "event_type", "1 hour")
    sf.drain(upsert_each_batch(counts, table, ["window_start", "event_type"], os.path.join(tmp, "chk")))
    got = sorted((r.window_start.day, r.window_start.hour, r.event_type, r.n) for r in keyed.read(spark, table).collect())
    assert got == [(1, 10, "view", 2), (3, 20, None, 1)]
