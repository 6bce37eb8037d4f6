"""Audit checks on small frames built here, one case per rule."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from millrace.operators import quality as q

SCHEMA = "id bigint, part int, amount double, category string, flag boolean, seen timestamp, fixed string, empty string"
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_duplicate_keys_count_values_not_rows(spark):
    df = frame(spark, [(1, 1, 1.0, "a", True, T0, "x", None)] * 3 + [(2, 1, 1.0, "a", True, T0, "x", None)])
    assert one(q.duplicate_key_count(df, ["id"])).duplicate_pk_count == 1


def test_null_keys_group_together_and_are_counted(spark):
    df = frame(spark, [(None, 1, 1.0, "a", True, T0, "x", None), (None, 2, 1.0, "a", True, T0, "x", None),
                       (3, 1, float("nan"), "", True, T0, "x", None)])
    assert one(q.duplicate_key_count(df, ["id"])).duplicate_pk_count == 1
    assert one(q.null_key_count(df, ["id"])).null_pk_count == 2
    assert one(q.null_key_count(df, ["id", "part"])).null_pk_count == 2


def test_composite_key_null_positions_matter(spark):
    df = frame(spark, [(None, 1, 1.0, "a", True, T0, "x", None), (1, None, 1.0, "a", True, T0, "x", None)])
    assert one(q.duplicate_key_count(df, ["id", "part"])).duplicate_pk_count == 0


def test_null_ratio_counts_nan_only_in_float_columns(spark):
    rows = [(i, 1, a, "NaN", True, T0, "x", None) for i, a in enumerate([1.0, None, float("nan"), 2.0])]
    ratios = {r.column_name: r.null_ratio for r in q.column_null_ratios(frame(spark, rows)).collect()}
    assert ratios["amount"] == 0.5
    assert ratios["category"] == 0.0
    assert ratios["empty"] == 1.0


def test_constant_columns_null_is_a_value(spark):
    rows = [(1, 1, 1.0, "a", True, T0, "x", None), (2, 2, 2.0, "b", False, T0, None, None)]
    names = [r.column_name for r in q.constant_columns(frame(spark, rows)).collect()]
    assert "empty" in names and "fixed" not in names and "seen" in names


def test_empty_string_and_null_differ_for_constants(spark):
    rows = [(1, 1, 1.0, "", True, T0, "x", None), (2, 1, 1.0, None, True, T0, "x", None)]
    names = [r.column_name for r in q.constant_columns(frame(spark, rows)).collect()]
    assert "category" not in names and "part" in names


def _outliers(spark, values):
    rows = [(i, 0, v, "a", True, T0, "x", None) for i, v in enumerate(values)]
    return {r.column_name for r in q.outlier_columns(frame(spark, rows)).collect()}


def test_outlier_ten_zeros_and_one_hundred(spark):
    assert "amount" in _outliers(spark, [0.0] * 10 + [100.0])


def test_no_outlier_nine_zeros_and_one_hundred(spark):
    assert "amount" not in _outliers(spark, [0.0] * 9 + [100.0])


def test_outliers_ignore_nan_and_constant_columns(spark):
    assert "amount" in _outliers(spark, [0.0] * 10 + [100.0, float("nan"), None])
    assert "part" not in _outliers(spark, [0.0] * 10 + [100.0])


def test_outlier_counts_agree_with_flags(spark):
    rows = [(i, 0, v, "a", True, T0, "x", None) for i, v in enumerate([0.0] * 10 + [100.0])]
    df = frame(spark, rows)
    counts = {r.column_name: r for r in q.outlier_counts(df).collect()}
    assert counts["amount"].n_outliers == 1 and counts["amount"].flagged
    assert counts["part"].stddev == 0.0 and counts["part"].n_outliers == 0
    flags = {r.column_name for r in q.outlier_columns(df).collect()}
    assert flags == {c for c, r in counts.items() if r.flagged}


def test_allow_list_null_entry_is_dropped_and_null_values_pass(spark):
    rows = [(1, 1, 1.0, "a", True, T0, "x", None), (2, 1, 1.0, "b", True, T0, "x", None),
            (3, 1, 1.0, None, True, T0, "x", None)]
    out = q.unexpected_value_columns(frame(spark, rows), [("category", ["a"]), ("missing_col", ["z"])]).collect()
    assert [(r.column_name, r.position, r.n_unexpected) for r in out] == [("category", 1, 1)]


def test_allow_list_from_rules_drops_none(spark):
    rules_df = spark.createDataFrame(
        [(1, "t", "allowed_value", "category", "a"), (2, "t", "allowed_value", "category", None),
         (3, "t", "primary_key", "id", None), (4, "t", "primary_key", "id", None),
         (5, "t", "max_null_ratio", None, "0.25"), (6, "t", "priority_field", "amount", None)],
        "rule_id bigint, table_name string, rule_type string, column_name string, rule_value string")
    rules = q.rules_from_table(rules_df, "t")
    assert rules.allowed_values == [("category", ["a"])]
    assert rules.primary_key == ["id"]
    assert rules.max_null_ratio == 0.25
    assert rules.priority_fields == ["amount"]


def test_schema_mismatch_compares_types_not_field_strings(spark):
    df = frame(spark, [(1, 1, 1.0, "a", True, T0, "x", None)])
    rows = {r.column_name: r for r in q.schema_mismatch(df, [("id", "bigint"), ("part", "int")]).collect()}
    assert not rows["id"].mismatch and not rows["part"].mismatch and not rows["id"].schema_mismatch
    rows = {r.column_name: r for r in q.schema_mismatch(df, [("part", "bigint"), ("nope", "int")]).collect()}
    assert rows["part"].mismatch and rows["nope"].actual_type is None and rows["nope"].schema_mismatch


def test_duplicate_rows_nan_equals_nan(spark):
    rows = [(1, 1, float("nan"), "a", True, T0, "x", None)] * 3 + [(1, 1, None, "a", True, T0, "x", None)]
    assert one(q.duplicate_row_count(frame(spark, rows))).duplicate_rows == 1


def test_size_estimate_bytes_of_text(spark):
    df = spark.createDataFrame([("é" * 524288, None), ("", "a" * 524288)], "a string, b string")
    assert one(q.size_estimate(df)).size_mb_estimate == 1.5


def test_priority_fields_in_rule_order_skip_unknown(spark):
    rows = [(1, None, float("nan"), "a", True, T0, "x", None)]
    out = q.priority_null_fields(frame(spark, rows), ["nope", "amount", "id", "part"]).collect()
    assert [(r.field, r.position) for r in out] == [("amount", 2), ("part", 4)]


def report(spark, rows, rules, schema=SCHEMA):
    return one(q.audit_report(frame(spark, rows, schema), "t", rules, as_of="2026-01-01T00:00:00"))


def test_empty_table_reports_zeros_and_ok(spark):
    r = report(spark, [], q.AuditRules(primary_key=["id"], priority_fields=["amount"]))
    assert (r.total_rows, r.duplicate_pk_count, r.null_pk_count, r.null_percentage_total) == (0, 0, 0, 0.0)
    assert r.constant_columns == "" and r.status == "OK" and r.total_columns == 8


def test_null_ratio_exactly_at_threshold_is_ok(spark):
    schema = "id bigint, a string, b string, c string, d string, e string, f string, g string, h string, i string"
    rows = [(1, None, "x", "y", "z", "w", "v", "u", "t", "s"), (2, "q", "x", "y", "z", "w", "v", "u", "t", "s")]
    r = one(q.audit_report(spark.createDataFrame(rows, schema), "t", q.AuditRules(primary_key=["id"], max_null_ratio=0.05)))
    assert r.null_percentage_total == 5.0 and r.status == "OK"


def test_schema_mismatch_or_outliers_alone_stay_ok(spark):
    rows = [(i, 0, v, "a", True, T0, "x", "e") for i, v in enumerate([0.0] * 10 + [100.0])]
    r = report(spark, rows, q.AuditRules(primary_key=["id"], expected_types=[("id", "int")]))
    assert r.schema_mismatch and r.outlier_columns == "amount" and r.status == "OK"


def test_report_fields_follow_single_checks(spark):
    rows = [(1, 1, 1.0, "a", True, T0, "x", None), (1, 1, 1.0, "a", True, T0, "x", None),
            (None, 2, float("nan"), "b", False, None, "x", None)]
    rules = q.AuditRules(primary_key=["id"], allowed_values=[("category", ["a"])], priority_fields=["seen", "id"])
    r = report(spark, rows, rules)
    assert r.duplicate_pk_count == 1 and r.null_pk_count == 1 and r.duplicate_rows == 1
    assert r.constant_columns == "fixed, empty"
    assert r.unexpected_values_columns == "category"
    assert r.null_priority_fields == "seen, id"
    assert r.top_null_columns == "empty, id, amount, seen, part"
    assert r.status == "WARNING" and r.timestamp == "2026-01-01T00:00:00"
    assert not r.schema_mismatch


def test_odd_column_names_and_maps(spark):
    df = spark.createDataFrame([(1, 2, {"k": 1}), (1, 2, {"k": 1})], "`count` int, `a.b` int, m map<string,int>")
    r = one(q.audit_report(df, "t", q.AuditRules(primary_key=["count", "a.b"])))
    assert r.duplicate_pk_count == 1 and r.duplicate_rows == 1
    assert r.constant_columns == "count, a.b, m"


def test_report_scans_a_fixed_number_of_times(spark):
    wide = spark.range(10).select(*[F.col("id").cast("string").alias(f"c{i}") for i in range(40)])
    plan = q.audit_report(wide, "w", q.AuditRules(primary_key=["c0"]))._jdf.queryExecution().executedPlan().toString()
    assert 1 <= plan.count("Range (") <= 3
