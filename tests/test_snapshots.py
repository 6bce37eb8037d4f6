import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from millrace.operators.snapshots import export_changes
from millrace.sinks import compaction
from millrace.sinks.compaction import compact_table, create_table_over
from millrace.streaming.files import drain, stream_to_parquet

SCHEMA = "releases_release_id string, title string, genre string"


def test_repeated_and_reordered_rows_are_no_change(spark):
    old = [("1", "a", "Rock"), ("1", "a", "Pop"), ("2", "b", None), ("3", "c", "x"), ("4", "d", None), (None, "n", None)]
    new = [("1", "a", "Pop"), ("1", "a", "Rock"), ("1", "a", "Pop"), ("2", "b", ""), ("3", "C", None), ("5", "e", None), (None, "m", None)]
    got = {r["release_id"]: (r["change"], r["changed_columns"]) for r in
           export_changes(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)).collect()}
    assert got == {"3": ("changed", ["title", "genre"]), "4": ("removed", []), "5": ("added", []), None: ("changed", ["title"])}


def test_columns_of_one_export_only(spark):
    old = spark.createDataFrame([("1", "a", "x"), ("2", "b", None)], SCHEMA)
    assert [tuple(r) for r in export_changes(old, old.drop("genre")).collect()] == [("1", "changed", ["genre"])]
    assert export_changes(old.limit(0), old.limit(0)).collect() == []


@pytest.fixture()
def streamed(spark, tmp):
    """A table over what a stream wrote in small files, with one more file that no batch committed."""
    for i in range(2):
        spark.range(i * 50, i * 50 + 50).write.mode("append").parquet(f"{tmp}/in")
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{tmp}/in")
    drain(stream_to_parquet(stream, f"{tmp}/out", f"{tmp}/chk", partitions=4, processing_time=None))
    shutil.copy(glob.glob(f"{tmp}/in/part-*.parquet")[0], f"{tmp}/out/part-99999-stray.parquet")
    table = "small_files_" + os.path.basename(tmp).replace("-", "_")
    create_table_over(spark, table, f"{tmp}/out")
    yield table
    spark.sql(f"DROP TABLE {table}")


def test_compaction_keeps_the_committed_rows(spark, tmp, streamed):
    for i in range(2):
        folder = compact_table(spark, streamed, dst=f"{tmp}/compacted{i}")
        assert len(glob.glob(f"{folder}/part-*.parquet")) == 1
        assert sorted(r["id"] for r in spark.table(streamed).collect()) == list(range(100))
    compact_table(spark, streamed, file_bytes=200, dst=f"{tmp}/more")
    assert len(glob.glob(f"{tmp}/more/part-*.parquet")) > 1
    assert spark.table(streamed).agg(F.sum("id")).first()[0] == 4950


def test_a_compaction_that_breaks_off_leaves_the_table(spark, tmp, streamed, monkeypatch):
    def cut(rows):
        raise RuntimeError("cut")

    monkeypatch.setattr(compaction, "_bytes", cut)
    with pytest.raises(RuntimeError):
        compact_table(spark, streamed, dst=f"{tmp}/compacted")
    os.makedirs(f"{tmp}/compacted")  # as left by a run that was stopped while it wrote
    monkeypatch.undo()
    with pytest.raises(Exception, match="exist"):
        compact_table(spark, streamed, dst=f"{tmp}/compacted")
    assert sorted(r["id"] for r in spark.table(streamed).collect()) == list(range(100))
