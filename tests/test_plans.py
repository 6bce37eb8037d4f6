"""Physical-plan properties: work stays in the JVM, scans read only what they need, and grouped
counts combine map-side before shuffling."""

import pytest

from millrace.plans import counts, events, quality, quality_log, releases, sales


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [quality.dq_column_null_ratios, quality.dq_duplicate_key_count, quality.dq_duplicate_row_count,
            quality.dq_outlier_columns, quality.dq_size_estimate, sales.sales_group_sums, sales.sales_monthly_by_region,
            releases.releases_by_country_year, releases.releases_one_row_per_release, releases.releases_track_durations,
            events.product_events_dedupe, events.product_event_funnel, counts.first_field_key,
            counts.partial_count_merge, quality_log.quality_log_status_changes]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_evaluation(spark, tables, job):
    plan = plan_of(job(spark, tables[0]))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_only_distinct_keys_reach_python(spark, tables):
    plan = plan_of(counts.first_field_count_normalized(spark, tables[0]))
    before_python = plan.split("ArrowEvalPython")[1]
    assert "HashAggregate(keys=[key" in before_python


def test_scans_read_only_needed_columns(spark, tables):
    plan = plan_of(releases.releases_per_label(spark, tables[0]))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<release_labels_label_id:string,release_labels_label_name:string,releases_release_id:string>" in scan


def test_filters_reach_the_scan(spark, tables):
    from pyspark.sql import functions as F
    from millrace.plans.tables import read_table
    df = read_table(spark, tables[0], "sales_records").where(F.col("region") == "West").select("row_id")
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,West)]" in plan_of(df)


def test_grouped_counts_combine_before_the_shuffle(spark, tables):
    for job in (sales.sales_group_sums, releases.releases_per_label, counts.partial_count_merge):
        plan = plan_of(job(spark, tables[0]))
        exchange_at = plan.index("Exchange hashpartitioning")
        assert "partial_" in plan[exchange_at:]


def test_range_smoke_count(spark):
    from millrace.operators.smoke import range_filter_count
    assert range_filter_count(spark).collect()[0].n == 5000
