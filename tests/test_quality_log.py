"""Audit-log analytics on rows built here."""

from millrace.operators import quality_log


def log_rows(spark, rows):
    return spark.createDataFrame(rows, "table_name string, timestamp string, status string, "
                                       "null_percentage_total double, duplicate_rows bigint")


def test_status_changes_across_days_and_copies(spark):
    rows = [("a", "2024-01-01T10:00:00.000000", "OK", 1.0, 0), ("a", "2024-01-01T11:00:00.000000", "OK", 1.0, 0),
            ("a", "2024-01-01T11:00:00.000000", "OK", 1.0, 0), ("a", "2024-01-01T12:00:00.000000", "WARNING", 1.0, 0),
            ("a", "2024-01-03T09:00:00.000000", "OK", 1.0, 0), ("a", "2024-01-03T10:00:00.000000", "ERROR", 1.0, 0),
            ("b", "2024-01-02T00:00:00.000000", "WARNING", 1.0, 0), ("b", "2024-01-05T00:00:00.000000", "WARNING", 1.0, 0)]
    got = sorted(tuple(r) for r in quality_log.status_changes(log_rows(spark, rows)).collect())
    assert got == [("a", "2024-01-01T12:00:00.000000", "OK", "WARNING"),
                   ("a", "2024-01-03T09:00:00.000000", "WARNING", "OK"),
                   ("a", "2024-01-03T10:00:00.000000", "OK", "ERROR")]


def test_latest_and_monthly(spark):
    rows = [("a", "2024-01-01T10:00:00.000000", "OK", 1.0, 3), ("a", "2024-02-01T10:00:00.000000", "WARNING", 3.0, 1),
            ("a", "2024-02-01T10:00:00.000000", "WARNING", 3.0, 1), ("a", "2024-02-09T10:00:00.000000", "OK", 5.0, 2)]
    df = log_rows(spark, rows)
    latest = quality_log.latest_per_table(df).collect()
    assert [(r.table_name, r.timestamp, r.status) for r in latest] == [("a", "2024-02-09T10:00:00.000000", "OK")]
    monthly = {r.month: (r.n_audits, r.n_warning, r.avg_null_percentage, r.max_duplicate_rows)
               for r in quality_log.monthly_summary(df).collect()}
    assert monthly == {"2024-01": (1, 0, 1.0, 3), "2024-02": (2, 1, 4.0, 2)}
