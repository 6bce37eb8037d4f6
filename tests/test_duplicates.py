"""Repeated rows: counted and dropped exactly, whatever NULLs, NaNs and signed zeros they hold."""

from millrace.operators import quality, releases
from tests.helpers import rows_of

ROWS = [(1, "a", None, 0.0), (1, "a", None, -0.0), (1, None, "a", 0.0), (1, "a", None, float("nan")),
        (1, "a", None, float("nan")), (2, "b", "c", 1.5), (2, "b", "c", 1.5), (2, "b", "c", 1.5), (3, "", "", None)]
SCHEMA = "k int, s string, t string, x double"


def test_repeats_are_counted_and_dropped(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    once = spark.createDataFrame([ROWS[i] for i in (0, 2, 3, 5, 8)], SCHEMA)
    assert rows_of(releases.dedupe(df)) == rows_of(once)
    assert quality.duplicate_row_count(df).collect()[0].duplicate_rows == 3


def test_tables_without_repeats(spark):
    for n in (50, 0):
        df = spark.createDataFrame([(i, str(i), None, None) for i in range(n)], SCHEMA)
        assert releases.dedupe(df).count() == n
        assert quality.duplicate_row_count(df).collect()[0].duplicate_rows == 0
