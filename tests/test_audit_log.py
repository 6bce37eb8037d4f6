from millrace.operators import quality
from millrace.sinks import audit_log


def test_reports_are_appended_to_a_named_table(spark, tmp_path):
    report = quality.audit_report(spark.range(3), "ids", quality.AuditRules(primary_key=["id"]), as_of="2026-01-01T00:00:00")
    spark.sql(f"CREATE DATABASE audits LOCATION '{tmp_path}/audits'")
    try:
        for _ in range(2):
            audit_log.append_reports_to_table(report, "audits.log")
        log = spark.table("audits.log")
        assert log.schema == audit_log.AUDIT_LOG_SCHEMA
        assert [(r.table_name, r.total_rows) for r in log.collect()] == [("ids", 3)] * 2
    finally:
        spark.sql("DROP DATABASE audits CASCADE")
