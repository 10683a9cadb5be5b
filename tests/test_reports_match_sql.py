"""Every report with reference SQL gives the same rows as that SQL, on the
regular tables and on the small tables with nulls, repeats and odd values."""

from __future__ import annotations

import pytest

from tessera.plans import clicks, clicks_sql, members, numeric, numeric_sql, orders_sql, periods, stream, tags, timeline

from .helpers import assert_same_rows

CASES = [
    (clicks.parse_click_log, clicks_sql.PARSED_CLICKS_SQL),
    (clicks.click_log_rejects, clicks_sql.CLICK_LOG_REJECTS_SQL),
    (clicks.blacklist_filter, clicks_sql.STORED_BAN_FILTER_SQL),
    (clicks.sliding_click_counts, clicks_sql.USER_SLIDING_COUNTS_SQL),
    (clicks.detect_blacklist, clicks_sql.DETECTED_BANS_SQL),
    (clicks.detect_blacklist_by_arrival, clicks_sql.DETECTED_BANS_BY_ARRIVAL_SQL),
    (clicks.blacklist_feedback, clicks_sql.ACCEPTED_CLICKS_SQL),
    (clicks.daily_city_ad_clicks, clicks_sql.DAILY_CITY_AD_CLICKS_SQL),
    (clicks.daily_province_ad_clicks, clicks_sql.DAILY_PROVINCE_AD_CLICKS_SQL),
    (clicks.top_ads_per_province, clicks_sql.TOP_ADS_PER_PROVINCE_SQL),
    (clicks.top_ads_without_feedback, clicks_sql.TOP_ADS_STORED_BANS_ONLY_SQL),
    (clicks.heavy_users_window, clicks_sql.HEAVY_USERS_SQL),
    (clicks.heavy_users_by_arrival, clicks_sql.HEAVY_USERS_BY_ARRIVAL_SQL),
    (clicks.sliding_ad_clicks, clicks_sql.SLIDING_AD_CLICKS_SQL),
    (clicks.daily_province_clicks, clicks_sql.DAILY_PROVINCE_ACTIVITY_SQL),
    (clicks.click_filter_outcomes, clicks_sql.CLICK_FILTER_OUTCOMES_SQL),
    (clicks.arrival_delay_profile, clicks_sql.ARRIVAL_DELAY_PROFILE_SQL),
    (clicks.ban_impact, clicks_sql.BAN_IMPACT_SQL),
    (stream.blacklist_sink, clicks_sql.BAN_TABLE_AFTER_APPEND_SQL),
    (stream.click_stream_source, clicks_sql.STORED_MESSAGES_SQL),
    (stream.ad_click_stream_job, clicks_sql.DAILY_CITY_AD_CLICKS_SQL),
    (stream.running_click_totals, clicks_sql.DAILY_CITY_AD_CLICKS_SQL),
    (stream.streaming_top_ads, clicks_sql.TOP_ADS_PER_PROVINCE_SQL),
    (stream.streaming_blacklist_gate, clicks_sql.ACCEPTED_CLICKS_SQL),
    (stream.streaming_heavy_users, clicks_sql.HEAVY_USERS_SQL),
    (timeline.time_key_rollup, clicks_sql.SECOND_ROLLUP_SQL),
    (timeline.hourly_rollup, clicks_sql.HOURLY_PROVINCE_ROLLUP_SQL),
    (timeline.minute_rollup, clicks_sql.MINUTE_ROLLUP_SQL),
    (timeline.time_part_profile, clicks_sql.TIME_PART_HISTOGRAM_SQL),
    (timeline.today_vs_yesterday, clicks_sql.TODAY_VS_YESTERDAY_SQL),
    (timeline.normalize_event_times, orders_sql.VALID_ORDER_TIMES_SQL),
    (timeline.event_order_audit, orders_sql.PAYMENT_ORDER_AUDIT_SQL),
    (timeline.elapsed_time_stats, orders_sql.PAYMENT_DELAY_STATS_SQL),
    (members.ad_order_attribution, clicks_sql.AD_ORDER_ATTRIBUTION_SQL),
    (members.similar_ads, clicks_sql.SIMILAR_ADS_SQL),
    (members.member_rfm_scores, orders_sql.MEMBER_RFM_SCORES_SQL),
    (members.order_cohort_retention, orders_sql.ORDER_COHORT_RETENTION_SQL),
    (members.tag_change_report, orders_sql.TAG_CHANGE_REPORT_SQL),
    (periods.same_day_prior_months, orders_sql.SAME_DAY_PRIOR_MONTHS_SQL),
    (periods.same_day_prior_quarters, orders_sql.SAME_DAY_PRIOR_QUARTERS_SQL),
    (periods.same_day_prior_years, orders_sql.SAME_DAY_PRIOR_YEARS_SQL),
    (periods.three_year_comparison, orders_sql.THREE_YEAR_COMPARISON_SQL),
    (periods.mom_yoy_comparison, orders_sql.MOM_YOY_COMPARISON_SQL),
    (periods.month_aligned_comparison, orders_sql.MONTH_ALIGNED_COMPARISON_SQL),
    (periods.month_shift_dates, orders_sql.MONTH_SHIFT_DATES_SQL),
    (tags.validity_tags, orders_sql.PROFILE_VALIDITY_SQL),
    (tags.column_validity_counts, orders_sql.PROFILE_VALIDITY_COUNTS_SQL),
    (tags.month_window_tags, orders_sql.LAST_ORDER_RECENCY_TAGS_SQL),
    (tags.expiry_window_tags, orders_sql.EXPIRY_AND_LOGIN_TAGS_SQL),
    (tags.month_window_counts, orders_sql.ORDERS_IN_MONTH_WINDOWS_SQL),
    (tags.stamp_run_date, orders_sql.PROFILE_WITH_RUN_DATE_SQL),
    (tags.tag_sql_query, orders_sql.CONTACT_TAGS_SQL),
    (tags.sql_tag_job, orders_sql.PUBLISHED_MEMBER_TAGS_SQL),
    (tags.partition_overwrite, orders_sql.REPUBLISHED_DAY_SQL),
    (tags.catalog_table_scan, orders_sql.TAG_DAY_SQL),
    (numeric.coordinate_matrix, numeric_sql.SUMMED_CELLS_SQL),
    (numeric.matrix_transpose, numeric_sql.TRANSPOSED_CELLS_SQL),
    (numeric.coo_to_rows, numeric_sql.SPARSE_ROWS_SQL),
    (numeric.coo_to_blocks, numeric_sql.MATRIX_BLOCKS_SQL),
    (numeric.validate_blocks, numeric_sql.BLOCK_VIOLATIONS_SQL),
    (numeric.matrix_multiply, numeric_sql.GRAM_MATRIX_SQL),
    (numeric.block_gram_job, numeric_sql.GRAM_MATRIX_BLOCKS_SQL),
    (numeric.scale_filter, numeric_sql.SCALED_ABOVE_LIMIT_SQL),
    (numeric.scaled_sum, numeric_sql.SCALED_TOTAL_SQL),
    (numeric.feature_rows, numeric_sql.ROW_MATRIX_SHAPE_SQL),
    (numeric.indexed_rows, numeric_sql.NONZERO_INDEXED_CELLS_SQL),
    (numeric.column_stats, numeric_sql.DENSE_COLUMN_STATS_SQL),
    (numeric.csv_feature_scan, numeric_sql.MEASURE_VECTORS_SQL),
    (numeric.csv_column_stats, numeric_sql.MEASURE_COLUMN_STATS_SQL),
    (numeric.libsvm_scan, numeric_sql.LIBSVM_VECTORS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)
