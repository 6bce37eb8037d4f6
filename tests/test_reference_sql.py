"""Every batch job with reference SQL returns the same multiset of rows as that SQL in DuckDB."""

import pytest

from millrace.plans import characters, counts, events, quality, quality_log, releases, sales
from tests.helpers import bag, rows_of

CASES = [
    (quality.dq_row_column_counts, quality.DQ_ROW_COLUMN_COUNTS_SQL),
    (quality.dq_duplicate_key_count, quality.DQ_DUPLICATE_KEY_COUNT_SQL),
    (quality.dq_null_key_count, quality.DQ_NULL_KEY_COUNT_SQL),
    (quality.dq_column_null_ratios, quality.DQ_COLUMN_NULL_RATIOS_SQL),
    (quality.dq_overall_null_ratio, quality.DQ_OVERALL_NULL_RATIO_SQL),
    (quality.dq_top_null_columns, quality.DQ_TOP_NULL_COLUMNS_SQL),
    (quality.dq_constant_columns, quality.DQ_CONSTANT_COLUMNS_SQL),
    (quality.dq_outlier_columns, quality.DQ_OUTLIER_COLUMNS_SQL),
    (quality.dq_outlier_counts, quality.DQ_OUTLIER_COUNTS_SQL),
    (quality.dq_schema_mismatch, quality.DQ_SCHEMA_MISMATCH_SQL),
    (quality.dq_unexpected_value_columns, quality.DQ_UNEXPECTED_VALUE_COLUMNS_SQL),
    (quality.dq_duplicate_row_count, quality.DQ_DUPLICATE_ROW_COUNT_SQL),
    (quality.dq_size_estimate, quality.DQ_SIZE_ESTIMATE_SQL),
    (quality.dq_priority_null_fields, quality.DQ_PRIORITY_NULL_FIELDS_SQL),
    (quality.dq_status, quality.DQ_STATUS_SQL),
    (quality.table_quality_audit, quality.TABLE_QUALITY_AUDIT_SQL),
    (quality_log.quality_log_latest, quality_log.QUALITY_LOG_LATEST_SQL),
    (quality_log.quality_log_status_changes, quality_log.QUALITY_LOG_STATUS_CHANGES_SQL),
    (quality_log.quality_log_monthly, quality_log.QUALITY_LOG_MONTHLY_SQL),
    (quality_log.quality_log_row_drops, quality_log.QUALITY_LOG_ROW_DROPS_SQL),
    (quality_log.quality_log_null_rises, quality_log.QUALITY_LOG_NULL_RISES_SQL),
    (characters.character_fetch_failures, characters.CHARACTER_FETCH_FAILURES_SQL),
    (characters.character_latest_profile, characters.CHARACTER_LATEST_PROFILE_SQL),
    (events.product_events_dedupe, events.PRODUCT_EVENTS_DEDUPE_SQL),
    (events.product_event_funnel, events.PRODUCT_EVENT_FUNNEL_SQL),
    (events.product_events_lateness, events.PRODUCT_EVENTS_LATENESS_SQL),
    (events.product_events_resends, events.PRODUCT_EVENTS_RESENDS_SQL),
    (releases.releases_by_country_year, releases.RELEASES_BY_COUNTRY_YEAR_SQL),
    (releases.releases_per_label, releases.RELEASES_PER_LABEL_SQL),
    (releases.releases_genre_style_counts, releases.RELEASES_GENRE_STYLE_COUNTS_SQL),
    (releases.releases_one_row_per_release, releases.RELEASES_ONE_ROW_PER_RELEASE_SQL),
    (releases.releases_track_durations, releases.RELEASES_TRACK_DURATIONS_SQL),
    (releases.releases_master_main_check, releases.RELEASES_MASTER_MAIN_CHECK_SQL),
    (releases.releases_dedupe, releases.RELEASES_DEDUPE_SQL),
    (releases.releases_quarantine_bad_rows, releases.RELEASES_QUARANTINE_BAD_ROWS_SQL),
    (releases.column_examples, releases.COLUMN_EXAMPLES_SQL),
    (quality.sales_audit_findings, quality.SALES_AUDIT_FINDINGS_SQL),
    (releases.artist_collaborations, releases.ARTIST_COLLABORATIONS_SQL),
    (sales.sales_group_sums, sales.SALES_GROUP_SUMS_SQL),
    (sales.sales_top_profit_groups, sales.SALES_TOP_PROFIT_GROUPS_SQL),
    (sales.sales_date_parse, sales.SALES_DATE_PARSE_SQL),
    (sales.sales_invalid_dates, sales.SALES_INVALID_DATES_SQL),
    (sales.sales_monthly_by_region, sales.SALES_MONTHLY_BY_REGION_SQL),
    (sales.preview_rows, sales.PREVIEW_ROWS_SQL),
    (sales.repartition_write, sales.REPARTITION_WRITE_SQL),
    (counts.first_field_key, counts.FIRST_FIELD_KEY_SQL),
    (counts.key_value_parse, counts.KEY_VALUE_PARSE_SQL),
    (counts.partial_count_merge, counts.PARTIAL_COUNT_MERGE_SQL),
    (counts.count_lines_quarantine, counts.COUNT_LINES_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    path, con = tables
    assert rows_of(job(spark, path)) == bag(con.execute(sql).fetchall())
