"""Approximate reports with bounded memory per group, and their exact counterparts' costs avoided.

Distinct visitors use HyperLogLog++ registers, order-value quantiles a
Greenwald-Khanna summary; both merge across partitions without shuffling raw
values. Top pages use a frequent-items sketch, so memory does not grow with the
number of URLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.functions.calendar import month_start
from hamper.sources.tables import read_table


def approx_distinct_visitors_monthly(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    return sessions.groupBy(month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_visitors"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    priced = orders.where(F.col("price_usd").isNotNull())
    q = F.percentile_approx(F.col("price_usd").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = priced.groupBy(month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return agg.select("month", "orders", F.col("_q")[0].alias("p50_usd"), F.col("_q")[1].alias("p90_usd"),
                      F.col("_q")[2].alias("p99_usd"))


def approx_top_pages(pageviews: DataFrame, min_share: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """URLs holding at least `min_share` of all views, in one pass over them.

    With 10,000 tracked URLs a count is off by some 0.02% of all views at most, and exact while no more occur.
    """
    most = int(1 / min_share) + 1  # no more URLs than this can hold such a share
    top = pageviews.agg(F.count(F.lit(1)).alias("_total"),
                        F.expr(f"approx_top_k(pageview_url, {most}, {tracked})").alias("_top"))
    return (top.select("_total", F.inline("_top")).where(F.col("count") >= F.col("_total") * min_share)
            .select(F.col("item").alias("pageview_url"), F.col("count").cast("double").alias("approx_pageviews")))


def run_approx_distinct_visitors_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_visitors_monthly(read_table(spark, source_dir, "website_sessions"))


def run_approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_order_value_quantiles(read_table(spark, source_dir, "shop_orders"))


def run_approx_top_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_pages(read_table(spark, source_dir, "website_pageviews"))


# Reference SQL (DuckDB dialect): the exact form of the top-pages report, for tests.
APPROX_TOP_PAGES_SQL = """
SELECT pageview_url, CAST(COUNT(*) AS DOUBLE) AS approx_pageviews FROM website_pageviews GROUP BY 1
HAVING COUNT(*) >= 0.0075 * (SELECT COUNT(*) FROM website_pageviews)
"""
