"""Readers and writers: exact CSV round trips, header checks, JSON documents and text lines."""

import os

import pytest
from millrace.sources import files

# Values made up for the test: quotes, commas, both line endings, spaces and accents.
TRICKY = [("1", 'say "hi", twice', "line one\nline two"), ("2", " padded ", "crlf\r\nend"),
          ("3", "", None), ("4", "naïve, café", 'only "quotes"')]


def write(path, text):
    with open(path, "w", newline="") as f:
        f.write(text)


def test_header_check_rejects_reordered_files(spark, tmp):
    src = os.path.join(tmp, "csv")
    os.makedirs(src)
    write(os.path.join(src, "f1.csv"), 'id,a\n"1","x"\n"2","multi\nline"\n')
    write(os.path.join(src, "f2.csv"), 'a,id\n"y","3"\n')
    write(os.path.join(src, "f3.csv"), 'id,a\n')
    report = {os.path.basename(r.file_path): (r.header_ok, r.n_records)
              for r in files.check_csv_headers(spark, src, ["id", "a"]).collect()}
    assert report == {"f1.csv": (True, 2), "f2.csv": (False, 1), "f3.csv": (True, 0)}
    loaded = files.csv_scan_declared(spark, src, files.string_schema(["id", "a"]))
    assert sorted(r.id for r in loaded.collect()) == ["1", "2"]


def test_header_check_on_split_files(spark, tmp):
    src = os.path.join(tmp, "big")
    os.makedirs(src)
    write(os.path.join(src, "a.csv"), "id,a\n" + "".join(f"{i},{'x' * 50}\n" for i in range(4000)))
    write(os.path.join(src, "b.csv"), "a,id\n" + "".join(f"{'y' * 50},{i}\n" for i in range(100)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        report = {os.path.basename(r.file_path): (r.header_ok, r.n_records)
                  for r in files.check_csv_headers(spark, src, ["id", "a"], multi_line=False).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert report == {"a.csv": (True, 4000), "b.csv": (False, 100)}


def test_inferred_csv_widens_integers(spark, tmp):
    src = os.path.join(tmp, "s.csv")
    write(src, 'n,x,s\n1,1.5,"a"\n2,NaN,"b"\n')
    df = files.csv_scan_inferred(spark, src)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "double", "string"]


def test_json_documents_one_row_per_element(spark, tmp):
    src = os.path.join(tmp, "docs")
    os.makedirs(src)
    write(os.path.join(src, "a.json"), '[\n  {"name": "A", "born": ""},\n  {"name": "B", "extra": 1}\n]\n')
    write(os.path.join(src, "b.json"), '[]\n')
    df = files.json_document_scan(spark, src, files.string_schema(["name", "born"]))
    assert sorted((r.name, r.born) for r in df.collect()) == [("A", ""), ("B", None)]


def test_json_lines_keep_microseconds(spark, tmp):
    src = os.path.join(tmp, "ev")
    os.makedirs(src)
    write(os.path.join(src, "e.json"), '{"event_id":"e1","event_type":null,"product_id":"p","timestamp":"2024-01-01T05:06:05.444405"}\n')
    from millrace.operators.events import EVENT_SCHEMA
    write(os.path.join(src, "f.json"), '{"event_id":"e2","timestamp":"2024-01-01T05:06:05.44"}\n'
                                       '{"event_id":"e3","timestamp":"2024-01-01T05:06:05"}\n')
    got = {r.event_id: r for r in files.json_lines_scan(spark, src, EVENT_SCHEMA).collect()}
    assert got["e1"].timestamp.microsecond == 444405 and got["e1"].event_type is None
    assert got["e2"].timestamp.microsecond == 440000 and got["e3"].timestamp.second == 5


def test_text_lines_split_on_line_feed_only(spark, tmp):
    src = os.path.join(tmp, "t")
    os.makedirs(src)
    write(os.path.join(src, "x.txt"), "a\rb\nc\r\n\n  d\t\n")
    assert [r.value for r in files.text_line_scan(spark, src).collect()] == ["a\rb", "c", "", "  d\t"]


def test_inferred_csv_tells_empty_text_from_null(spark, tmp):
    with open(f"{tmp}/a.csv", "w") as f:
        f.write('region,sales\n"",1.5\n,2\n"West",\n')
    rows = [tuple(r) for r in files.csv_scan_inferred(spark, f"{tmp}/a.csv").collect()]
    assert rows == [("", 1.5), (None, 2.0), ("West", None)]
