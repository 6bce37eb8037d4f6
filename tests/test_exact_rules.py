import gzip
import os

import pytest
from millrace.operators.components import connected_components
from millrace.operators.quality import constant_names
from millrace.sinks import keyed
from millrace.sources import files
from millrace.streaming import files as streams


def column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def write(path, text):
    with open(path, "w") as f:
        f.write(text)


def test_report_and_loader_agree_on_headers_and_damage_is_an_error(spark, tmp):
    src = os.path.join(tmp, "in")
    os.makedirs(src)
    for name, header in {"good": "id,v", "surplus": "id,v,w", "swapped": "v,id", "case": "ID,V", "short": "id"}.items():
        write(os.path.join(src, f"{name}.csv"), f"{header}\n{name},1\n")
    schema = files.string_schema(["id", "v"])
    report = {os.path.basename(r.file_path): r.header_ok for r in files.check_csv_headers(spark, src, ["id", "v"]).collect()}
    assert [k for k, ok in report.items() if ok] == ["good.csv"] and len(report) == 5
    for multi_line in (True, False):
        assert [r.id for r in files.csv_scan_declared(spark, src, schema, multi_line).collect()] == ["good"]

    whole = gzip.compress(("id,v\n" + "".join(f"{i},{i * 7919 % 10007}\n" for i in range(50_000))).encode())
    damaged = os.path.join(tmp, "damaged")  # a file cut off for the test
    os.makedirs(damaged)
    with open(os.path.join(damaged, "cut.csv.gz"), "wb") as f:
        f.write(whole[:len(whole) // 2])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.csv_scan_declared(spark, damaged, schema).count()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        streams.drain(streams.stream_to_parquet(streams.csv_stream(spark, damaged, schema), os.path.join(tmp, "out"),
                                                os.path.join(tmp, "chk"), processing_time=None))


def test_all_nan_column_is_constant(spark):
    df = spark.createDataFrame([(float("nan"), 1), (float("nan"), 2)], "x double, y int")
    row = df.selectExpr("2L AS n", "2L AS nn0", "max(x) OVER () AS lo0", "max(x) OVER () AS hi0", "2L AS nn1", "1 AS lo1", "2 AS hi1").first()
    assert constant_names(df, row) == ["x"]


def test_keyed_table_may_start_empty(spark, tmp):
    path, schema = os.path.join(tmp, "t"), "k long, v string"
    keyed.create(spark.createDataFrame([], schema), path, ["k"])
    df = spark.createDataFrame([(1, "a")], schema)
    assert keyed.read(spark, path, df.schema).count() == 0
    keyed.merge(df, path, ["k"])
    assert [tuple(r) for r in keyed.read(spark, path).collect()] == [(1, "a")]


def test_unfinished_components_raise(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)], "src long, dst long")
    nodes = edges.selectExpr("explode(array(src, dst)) AS node")
    assert {r["component"] for r in connected_components(nodes, edges).collect()} == {0}
    with pytest.raises(RuntimeError):
        connected_components(nodes, edges, max_rounds=1)
