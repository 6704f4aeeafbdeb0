"""Every query with reference SQL gives the same rows as DuckDB on the same tables."""

import pytest

from frames import diff_rows, duckdb_rows, spark_rows
from hamper.jobs import runs
from hamper.plans import attribution, checks, commerce, cube, graphs, marts, sketches, staging, summary, web
from hamper.streaming import runs as streams

CASES = [
    (summary.run_monthly_sales_summary, summary.MONTHLY_SALES_SUMMARY_SQL),
    (summary.run_summary_lookup, summary.SUMMARY_LOOKUP_SQL),
    (summary.run_summary_first_rows, summary.SUMMARY_FIRST_ROWS_SQL),
    (summary.run_summary_null_rows, summary.SUMMARY_NULL_ROWS_SQL),
    (summary.run_summary_constraint_audit, summary.SUMMARY_CONSTRAINT_AUDIT_SQL),
    (summary.run_top_products_by_month, summary.TOP_PRODUCTS_BY_MONTH_SQL),
    (summary.run_net_monthly_revenue, summary.NET_MONTHLY_REVENUE_SQL),
    (staging.run_stg_orders, staging.STG_ORDERS_SQL),
    (staging.run_stg_order_items, staging.STG_ORDER_ITEMS_SQL),
    (staging.run_stg_products, staging.STG_PRODUCTS_SQL),
    (staging.run_stg_customers, staging.STG_CUSTOMERS_SQL),
    (marts.run_dim_customers, marts.DIM_CUSTOMERS_SQL),
    (marts.run_dim_products, marts.DIM_PRODUCTS_SQL),
    (marts.run_fct_order_items, marts.FCT_ORDER_ITEMS_SQL),
    (marts.run_fct_order_items_orphans, marts.FCT_ORDER_ITEMS_ORPHANS_SQL),
    (checks.run_conform_orders, checks.CONFORM_ORDERS_SQL),
    (checks.run_conform_order_items, checks.CONFORM_ORDER_ITEMS_SQL),
    (checks.run_conform_products, checks.CONFORM_PRODUCTS_SQL),
    (checks.run_schema_drift_report, checks.SCHEMA_DRIFT_REPORT_SQL),
    (checks.run_uppercase_identifiers, runs.UPPERCASE_IDENTIFIERS_SQL),
    (checks.run_source_row_counts, checks.SOURCE_ROW_COUNTS_SQL),
    (checks.run_duplicate_row_report, checks.DUPLICATE_ROW_REPORT_SQL),
    (checks.run_orphan_reference_report, checks.ORPHAN_REFERENCE_REPORT_SQL),
    (checks.run_unique_key_test, checks.UNIQUE_KEY_TEST_SQL),
    (checks.run_not_null_test, checks.NOT_NULL_TEST_SQL),
    (checks.run_duplicate_customer_emails, checks.DUPLICATE_CUSTOMER_EMAILS_SQL),
    (commerce.run_order_header_line_reconciliation, commerce.ORDER_HEADER_LINE_RECONCILIATION_SQL),
    (commerce.run_monthly_margin_by_product, commerce.MONTHLY_MARGIN_BY_PRODUCT_SQL),
    (commerce.run_refund_rate_by_product, commerce.REFUND_RATE_BY_PRODUCT_SQL),
    (commerce.run_daily_sales_calendar, commerce.DAILY_SALES_CALENDAR_SQL),
    (commerce.run_monthly_revenue_growth, commerce.MONTHLY_REVENUE_GROWTH_SQL),
    (commerce.run_refund_lag_percentiles, commerce.REFUND_LAG_PERCENTILES_SQL),
    (commerce.run_basket_size_distribution, commerce.BASKET_SIZE_DISTRIBUTION_SQL),
    (commerce.run_cross_sell_pairs, commerce.CROSS_SELL_PAIRS_SQL),
    (commerce.run_customer_lifetime_value, commerce.CUSTOMER_LIFETIME_VALUE_SQL),
    (commerce.run_first_order_cohort_retention, commerce.FIRST_ORDER_COHORT_RETENTION_SQL),
    (commerce.run_new_vs_repeat_customers_monthly, commerce.NEW_VS_REPEAT_CUSTOMERS_MONTHLY_SQL),
    (commerce.run_customer_rfm_scores, commerce.CUSTOMER_RFM_SCORES_SQL),
    (commerce.run_product_launch_performance, commerce.PRODUCT_LAUNCH_PERFORMANCE_SQL),
    (commerce.run_customer_net_value, commerce.CUSTOMER_NET_VALUE_SQL),
    (cube.run_sales_cube, cube.SALES_CUBE_SQL),
    (attribution.run_channel_attribution, attribution.CHANNEL_ATTRIBUTION_SQL),
    (attribution.run_abandoned_carts, attribution.ABANDONED_CARTS_SQL),
    (sketches.run_approx_top_pages, sketches.APPROX_TOP_PAGES_SQL),
    (graphs.run_customer_identity_resolution, graphs.CUSTOMER_IDENTITY_RESOLUTION_SQL),
    (graphs.run_employee_reporting_chain, graphs.EMPLOYEE_REPORTING_CHAIN_SQL),
    (web.run_traffic_source_conversion, web.TRAFFIC_SOURCE_CONVERSION_SQL),
    (web.run_device_conversion_monthly, web.DEVICE_CONVERSION_MONTHLY_SQL),
    (web.run_hourly_traffic_profile, web.HOURLY_TRAFFIC_PROFILE_SQL),
    (web.run_landing_page_bounce_rate, web.LANDING_PAGE_BOUNCE_RATE_SQL),
    (web.run_checkout_funnel, web.CHECKOUT_FUNNEL_SQL),
    (web.run_page_transition_counts, web.PAGE_TRANSITION_COUNTS_SQL),
    (web.run_session_depth_and_duration, web.SESSION_DEPTH_AND_DURATION_SQL),
    (runs.run_conformed_ingest, runs.CONFORMED_INGEST_SQL),
    (runs.run_source_table_discovery, runs.SOURCE_TABLE_DISCOVERY_SQL),
    (runs.run_schema_mirror, runs.SCHEMA_MIRROR_SQL),
    (runs.run_row_count_reconciliation, runs.ROW_COUNT_RECONCILIATION_SQL),
    (runs.run_verified_warehouse_copy, runs.VERIFIED_WAREHOUSE_COPY_SQL),
    (runs.run_star_schema_build, runs.STAR_SCHEMA_BUILD_SQL),
    (runs.run_sql_file_transform, summary.MONTHLY_SALES_SUMMARY_SQL),
    (runs.run_quarantined_summary, runs.QUARANTINED_SUMMARY_SQL),
    (runs.run_warehouse_flow, runs.WAREHOUSE_FLOW_SQL),
    (runs.run_truncate_tables, runs.TRUNCATE_TABLES_SQL),
    (streams.run_pageview_stream_hourly_counts, streams.PAGEVIEW_STREAM_HOURLY_COUNTS_SQL),
    (streams.run_pageview_stream_dedup, streams.PAGEVIEW_STREAM_DEDUP_SQL),
    (streams.run_pageview_stream_session_activity, streams.PAGEVIEW_STREAM_SESSION_ACTIVITY_SQL),
    (streams.run_order_stream_monthly_summary, summary.MONTHLY_SALES_SUMMARY_SQL),
    (streams.run_refund_stream_net_revenue, summary.NET_MONTHLY_REVENUE_SQL),
    (streams.run_order_session_stream_join, streams.ORDER_SESSION_STREAM_JOIN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, run, sql):
    source = f"{data_dir}/{folder}"
    msg = diff_rows(spark_rows(run(spark, source)), duckdb_rows(sql, source))
    assert msg is None, msg
