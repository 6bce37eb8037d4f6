from pyspark.sql import functions as F

from millrace.operators.quality import AuditRules, audit_parts, audit_report
from millrace.sinks.audit_log import append_reports_to_table

SCHEMA = "day int, id long, x double, t string"
RULES = AuditRules(primary_key=["id"], max_null_ratio=0.2, expected_types=[("x", "double")], allowed_values=[("t", ["a"])],
                   priority_fields=["t"])


def test_each_part_is_audited_as_if_alone(spark):
    rows = [(1, i, float(i % 3), "a") for i in range(30)] + [(1, 99, 5000.0, "a"), (2, 1, None, "b"), (2, 1, None, "b"), (2, None, float("nan"), None),
                                                            (3, 1, 2.0, "a"), (None, 7, 1.0, None), (None, 8, 1.0, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["timestamp"]: r.asDict() for r in audit_parts(df, F.col("day"), "t", RULES, F.col("part").cast("string")).collect()}
    assert set(got) == {"1", "2", "3", None}
    for day, report in got.items():
        alone = audit_report(df.where(F.col("day").eqNullSafe(F.lit(day).cast("int"))), "t", RULES, as_of="x").first().asDict()
        assert report | {"timestamp": "x"} == alone


def test_log_is_created_with_its_database(spark, tmp):
    df = spark.createDataFrame([(1, 1, 1.0, "a")], SCHEMA)
    report = audit_parts(df, F.col("day"), "t", RULES, F.lit("now"))
    database = "audits_of_test"
    try:
        for n in (1, 2):
            append_reports_to_table(report, f"{database}.log")
            assert spark.table(f"{database}.log").count() == n
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
