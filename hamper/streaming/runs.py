"""The streaming jobs run over a folder of raw tables, each under a fresh run folder.

Each table is read as a stream in its row (arrival) order; the job runs until
everything available is processed, and the result table is read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hamper.operators.conform import ORDER_ITEMS_CONTRACT, ORDERS_CONTRACT, PRODUCTS_CONTRACT, conform
from hamper.sources.tables import read_table
from hamper.sources.workspace import new_run_dir
from hamper.streaming import orders as order_streams
from hamper.streaming import pageviews as pv_streams
from hamper.streaming.feeds import stream_raw


def run_pageview_stream_hourly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "pageview_hourly")
    pv_streams.run_hourly_counts(stream_raw(spark, source_dir, "website_pageviews"), f"{root}/sink",
                                 f"{root}/checkpoint")
    return pv_streams.read_hourly_counts(spark, f"{root}/sink")


def run_pageview_stream_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "pageview_dedup")
    pv_streams.run_dedup(stream_raw(spark, source_dir, "website_pageviews"), f"{root}/sink", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/sink")


def run_pageview_stream_session_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "session_activity")
    pv_streams.run_session_activity(stream_raw(spark, source_dir, "website_pageviews"), f"{root}/sink",
                                    f"{root}/checkpoint")
    return pv_streams.read_session_activity(spark, f"{root}/sink")


def run_pageview_stream_late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return pv_streams.late_rows(read_table(spark, source_dir, "website_pageviews"))


def run_order_stream_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "order_stream_summary")
    products = conform(read_table(spark, source_dir, "products"), PRODUCTS_CONTRACT)
    order_streams.run_order_summary(stream_raw(spark, source_dir, "shop_orders"),
                                    stream_raw(spark, source_dir, "order_items"), products, root,
                                    f"{root}/checkpoint")
    return order_streams.read_order_summary(spark, root)


def run_refund_stream_net_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "refund_stream")
    orders = conform(read_table(spark, source_dir, "shop_orders"), ORDERS_CONTRACT)
    items = conform(read_table(spark, source_dir, "order_items"), ORDER_ITEMS_CONTRACT)
    products = conform(read_table(spark, source_dir, "products"), PRODUCTS_CONTRACT)
    order_streams.run_refund_net_revenue(stream_raw(spark, source_dir, "order_item_refunds"), orders, items,
                                         products, root, f"{root}/checkpoint")
    return order_streams.read_refund_net_revenue(spark, root)


def run_order_session_stream_join(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "order_attribution")
    order_streams.run_order_attribution(stream_raw(spark, source_dir, "website_sessions"),
                                        stream_raw(spark, source_dir, "shop_orders"), root,
                                        f"{root}/checkpoint")
    return order_streams.read_order_attribution(spark, root)


# Reference SQL (DuckDB dialect) over the raw tables, for tests.
PAGEVIEW_STREAM_HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', created_at) AS window_start, pageview_url, COUNT(*) AS pageviews
FROM website_pageviews GROUP BY 1, 2
"""
PAGEVIEW_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM website_pageviews"
PAGEVIEW_STREAM_SESSION_ACTIVITY_SQL = """
SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS pageviews, MIN(created_at) AS first_view_at,
       MAX(created_at) AS last_view_at FROM website_pageviews GROUP BY 1
"""
ORDER_SESSION_STREAM_JOIN_SQL = """
WITH a AS (
  SELECT o.order_id, o.price_usd,
         MAX(CASE WHEN o.created_at >= s.created_at AND o.created_at < s.created_at + INTERVAL 24 HOURS
                  THEN COALESCE(lower(regexp_replace(s.utm_source, '^\\s+|\\s+$', '', 'g')), 'direct') END) AS src
  FROM shop_orders o LEFT JOIN website_sessions s ON o.website_session_id = s.website_session_id
  GROUP BY 1, 2)
SELECT COALESCE(src, 'unattributed') AS traffic_source, COUNT(DISTINCT order_id) AS orders,
       CAST(COALESCE(SUM(price_usd), 0) AS DECIMAL(38,2)) AS revenue_usd
FROM a GROUP BY 1
"""
