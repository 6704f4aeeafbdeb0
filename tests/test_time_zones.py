"""Results over zone-less timestamps do not depend on the session time zone."""

import pytest

from frames import diff_rows, duckdb_rows, spark_rows
from hamper.plans import commerce, summary, web
from hamper.streaming import pageviews as pv
from hamper.sources.tables import read_table
from hamper.streaming.runs import PAGEVIEW_STREAM_HOURLY_COUNTS_SQL

CASES = [
    (summary.run_monthly_sales_summary, summary.MONTHLY_SALES_SUMMARY_SQL),
    (commerce.run_refund_lag_percentiles, commerce.REFUND_LAG_PERCENTILES_SQL),
    (commerce.run_customer_rfm_scores, commerce.CUSTOMER_RFM_SCORES_SQL),
    (commerce.run_daily_sales_calendar, commerce.DAILY_SALES_CALENDAR_SQL),
    (web.run_session_depth_and_duration, web.SESSION_DEPTH_AND_DURATION_SQL),
    (web.run_hourly_traffic_profile, web.HOURLY_TRAFFIC_PROFILE_SQL),
    (web.run_page_transition_counts, web.PAGE_TRANSITION_COUNTS_SQL),
    (lambda spark, d: pv.hourly_counts(read_table(spark, d, "website_pageviews")), PAGEVIEW_STREAM_HOURLY_COUNTS_SQL),
]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_results_ignore_session_zone(spark, data_dir, zone):
    source = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for run, sql in CASES:
            msg = diff_rows(spark_rows(run(spark, source)), duckdb_rows(sql, source))
            assert msg is None, (zone, msg)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
