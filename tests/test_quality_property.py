"""Property: the fused audit report agrees with every single check, on random small frames."""

import math

from hypothesis import HealthCheck, given, settings, strategies as st

from millrace.operators import quality as q

VALUES = st.tuples(
    st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
    st.one_of(st.none(), st.sampled_from([0.0, 1.0, -0.0, 100.0, float("nan")])),
    st.one_of(st.none(), st.sampled_from(["a", "b", "", "A"])),
)
SCHEMA = "k int, x double, s string"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(VALUES, max_size=14))
def test_report_equals_single_checks(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    rules = q.AuditRules(primary_key=["k"], allowed_values=[("s", ["a", "b"])], priority_fields=["x", "s"],
                         max_null_ratio=0.2)
    r = q.audit_report(df, "t", rules, as_of="x").collect()[0]
    one = lambda d: d.collect()[0][0]
    assert r.total_rows == len(rows)
    assert r.duplicate_pk_count == one(q.duplicate_key_count(df, ["k"]))
    assert r.null_pk_count == one(q.null_key_count(df, ["k"]))
    assert r.duplicate_rows == one(q.duplicate_row_count(df))
    overall = q.overall_null_ratio(df).collect()[0]
    assert math.isclose(r.null_percentage_total, overall.null_percentage_total)
    assert r.constant_columns == ", ".join(c.column_name for c in sorted(q.constant_columns(df).collect(),
                                                                        key=lambda c: c.ordinal))
    assert r.outlier_columns == ", ".join(c.column_name for c in sorted(q.outlier_columns(df).collect(),
                                                                       key=lambda c: c.ordinal))
    assert r.unexpected_values_columns == ", ".join(c.column_name for c in q.unexpected_value_columns(df, rules.allowed_values).collect())
    assert r.null_priority_fields == ", ".join(f.field for f in sorted(q.priority_null_fields(df, ["x", "s"]).collect(),
                                                                      key=lambda f: f.position))
    top = [t.column_name for t in sorted(q.top_null_columns(df).collect(), key=lambda t: t["rank"])]
    assert r.top_null_columns == ", ".join(top)
    status = q.status(df, rules).collect()[0]
    assert r.status == status.status
    # Brute force over the rows themselves.
    distinct_rows = {}
    for row in rows:
        norm = tuple("nan" if isinstance(v, float) and math.isnan(v) else (0.0 if v == 0 else v) for v in row)
        distinct_rows[norm] = distinct_rows.get(norm, 0) + 1
    assert r.duplicate_rows == sum(1 for n in distinct_rows.values() if n > 1)
    keys = {}
    for row in rows:
        keys[row[0]] = keys.get(row[0], 0) + 1
    assert r.duplicate_pk_count == sum(1 for n in keys.values() if n > 1)
