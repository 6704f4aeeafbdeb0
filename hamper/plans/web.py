"""Website analytics: traffic sources, devices, landing pages, funnels and navigation.

Page views are the largest table and one session (a crawler) holds about a
tenth of them, so nothing here partitions page views by session alone:
per-session figures are aggregations (partially aggregated map-side, so the
crawler's rows are combined before any shuffle), and ordered pairs of views use
hour buckets inside each session (see ``page_transitions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamper.functions.calendar import day_of_week_sun0, hour_start, month_start, seconds_between
from hamper.functions.money import MONEY_SUM, ratio
from hamper.functions.text import norm_tag
from hamper.sources.tables import read_table


def unique_pageviews(pageviews: DataFrame) -> DataFrame:
    """One row per page view id.

    Rows sharing an id are exact copies, so a distinct over the whole row is the
    same as keeping one row per id, and it aggregates by hashing.
    """
    return pageviews.distinct()


def orders_per_session(orders: DataFrame) -> DataFrame:
    """Per session: distinct orders and their revenue (orders without a session left out)."""
    return (orders.where(F.col("website_session_id").isNotNull())
            .groupBy("website_session_id")
            .agg(F.count_distinct("order_id").alias("_orders"), F.sum("price_usd").alias("_revenue")))


def _session_conversion(sessions: DataFrame, orders: DataFrame, keys: list[str]) -> DataFrame:
    """Sessions, orders and order revenue per group of sessions (each session's orders joined once)."""
    per_session = sessions.select("website_session_id", *keys).join(
        orders_per_session(orders), "website_session_id", "left")
    return per_session.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue_usd"))


def traffic_source_conversion(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    keys = [norm_tag("utm_source", "direct").alias("traffic_source"),
            norm_tag("utm_campaign", "(none)").alias("campaign")]
    s = sessions.select("website_session_id", *keys)
    agg = _session_conversion(s, orders, ["traffic_source", "campaign"])
    return agg.select("traffic_source", "campaign", "sessions", "orders",
                      ratio("orders", "sessions").alias("conversion_rate"), "revenue_usd")


def device_conversion_monthly(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    s = sessions.select("website_session_id", month_start("created_at").alias("month"),
                        norm_tag("device_type", "unknown").alias("device_type"))
    agg = _session_conversion(s, orders, ["month", "device_type"])
    return agg.select("month", "device_type", "sessions", "orders",
                      ratio("orders", "sessions").alias("conversion_rate"))


def hourly_traffic_profile(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    s = sessions.select("website_session_id", day_of_week_sun0("created_at").alias("day_of_week_num"),
                        F.hour("created_at").cast("int").alias("hour"))
    agg = _session_conversion(s, orders, ["day_of_week_num", "hour"])
    return agg.select("day_of_week_num", "hour", "sessions", "orders")


def session_pageview_stats(pageviews: DataFrame) -> DataFrame:
    """Per session: distinct views, first and last view time, and the landing page.

    The landing page is the URL of the earliest view (ties by smaller view id),
    taken with a min over a struct, which aggregates map-side like any min.
    """
    first = F.min(F.struct("created_at", "website_pageview_id", "pageview_url"))
    return unique_pageviews(pageviews).groupBy("website_session_id").agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.min("created_at").alias("first_view_at"),
        F.max("created_at").alias("last_view_at"),
        first["pageview_url"].alias("landing_page"))


def landing_page_bounce_rate(pageviews: DataFrame) -> DataFrame:
    stats = session_pageview_stats(pageviews)
    agg = stats.groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("pageviews") == 1).alias("bounced_sessions"))
    return agg.select("landing_page", "sessions", "bounced_sessions",
                      ratio("bounced_sessions", "sessions").alias("bounce_rate"))


# Checkout path: report column -> (match kind, URL). 'prefix' matches any URL starting with it.
FUNNEL_STEPS = {
    "to_products": ("exact", "/products"),
    "to_product_page": ("prefix", "/product/"),
    "to_cart": ("exact", "/cart"),
    "to_shipping": ("exact", "/shipping"),
    "to_billing": ("exact", "/billing"),
    "to_thank_you": ("exact", "/thank-you-for-your-order"),
}


def _reaches(kind: str, url: str):
    c = F.col("pageview_url")
    return c.startswith(url) if kind == "prefix" else c == F.lit(url)


def checkout_funnel(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    reached = pageviews.groupBy("website_session_id").agg(
        *[F.max(_reaches(*how).cast("int")).alias(step) for step, how in FUNNEL_STEPS.items()])
    s = sessions.select("website_session_id", month_start("created_at").alias("month"))
    joined = s.join(reached, "website_session_id", "left")
    return joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.coalesce(F.sum(step), F.lit(0)).cast("bigint").alias(step) for step in FUNNEL_STEPS])


def page_transitions(pageviews: DataFrame) -> DataFrame:
    """Consecutive view pairs (from_url, to_url) within each session, one row per pair.

    Views are ordered by (created_at, website_pageview_id) inside a session. To
    keep a huge session from landing in one task, the ordering window runs per
    (session, hour of view): one shuffle of the page views, in which repeated
    copies of a view (adjacent in that order) are dropped and consecutive pairs
    formed. The pair that crosses from one occupied hour to the next is formed
    from each hour's first and last view, a table of two rows per occupied
    (session, hour).
    """
    pv = pageviews.select("website_session_id", "created_at", "website_pageview_id", "pageview_url",
                          hour_start("created_at").alias("_hour"))
    w = Window.partitionBy("website_session_id", "_hour").orderBy("created_at", "website_pageview_id")
    once = (pv.withColumn("_prev_id", F.lag("website_pageview_id").over(w))
            .where(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("website_pageview_id"))))
    ordered = once.select("website_session_id", "_hour", "pageview_url",
                          F.lag("pageview_url").over(w).alias("_from"),
                          F.lead("pageview_url").over(w).alias("_to"))
    inner = ordered.where(F.col("_from").isNotNull()).select(F.col("_from").alias("from_url"),
                                                             F.col("pageview_url").alias("to_url"))
    firsts = ordered.where(F.col("_from").isNull()).select("website_session_id", "_hour", "pageview_url",
                                                           F.lit(0).alias("_kind"))
    lasts = ordered.where(F.col("_to").isNull()).select("website_session_id", "_hour", "pageview_url",
                                                        F.lit(1).alias("_kind"))
    wb = Window.partitionBy("website_session_id").orderBy("_hour", "_kind")
    across = (firsts.unionByName(lasts)
              .select("_kind", F.col("pageview_url").alias("to_url"),
                      F.lag("pageview_url").over(wb).alias("from_url"))
              .where((F.col("_kind") == 0) & F.col("from_url").isNotNull())
              .select("from_url", "to_url"))
    return inner.unionByName(across)


def page_transition_counts(pageviews: DataFrame) -> DataFrame:
    return page_transitions(pageviews).groupBy("from_url", "to_url").agg(
        F.count(F.lit(1)).alias("transitions"))


def session_depth_and_duration(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    stats = session_pageview_stats(pageviews).drop("landing_page")
    converted = (orders.where(F.col("website_session_id").isNotNull())
                 .select("website_session_id").distinct().withColumn("_conv", F.lit(True)))
    joined = (sessions.select("website_session_id").join(stats, "website_session_id", "left")
              .join(converted, "website_session_id", "left"))
    return joined.select(
        "website_session_id",
        F.coalesce("pageviews", F.lit(0)).cast("bigint").alias("pageviews"),
        "first_view_at", "last_view_at",
        seconds_between("last_view_at", "first_view_at").alias("duration_seconds"),
        F.coalesce("_conv", F.lit(False)).alias("converted"))


# -- runners over a folder of raw tables ------------------------------------

def _t(spark, d, name):
    return read_table(spark, d, name)


def run_traffic_source_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic_source_conversion(_t(spark, source_dir, "website_sessions"), _t(spark, source_dir, "shop_orders"))


def run_device_conversion_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return device_conversion_monthly(_t(spark, source_dir, "website_sessions"), _t(spark, source_dir, "shop_orders"))


def run_hourly_traffic_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly_traffic_profile(_t(spark, source_dir, "website_sessions"), _t(spark, source_dir, "shop_orders"))


def run_landing_page_bounce_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing_page_bounce_rate(_t(spark, source_dir, "website_pageviews"))


def run_checkout_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return checkout_funnel(_t(spark, source_dir, "website_sessions"), _t(spark, source_dir, "website_pageviews"))


def run_page_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return page_transition_counts(_t(spark, source_dir, "website_pageviews"))


def run_session_depth_and_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_depth_and_duration(_t(spark, source_dir, "website_sessions"),
                                      _t(spark, source_dir, "website_pageviews"),
                                      _t(spark, source_dir, "shop_orders"))


# Reference SQL (DuckDB dialect) over the raw tables, for tests.
_TAG = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
_OPS = "(SELECT website_session_id, COUNT(DISTINCT order_id) AS n, SUM(price_usd) AS rev FROM shop_orders " \
       "WHERE website_session_id IS NOT NULL GROUP BY 1)"
TRAFFIC_SOURCE_CONVERSION_SQL = f"""
WITH s AS (SELECT website_session_id, COALESCE({_TAG.format(c='utm_source')}, 'direct') AS traffic_source,
                  COALESCE({_TAG.format(c='utm_campaign')}, '(none)') AS campaign FROM website_sessions)
SELECT traffic_source, campaign, COUNT(*) AS sessions, CAST(COALESCE(SUM(o.n), 0) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(o.n), 0) AS DOUBLE) / COUNT(*) AS conversion_rate,
       CAST(COALESCE(SUM(o.rev), 0) AS DECIMAL(38,2)) AS revenue_usd
FROM s LEFT JOIN {_OPS} o ON s.website_session_id = o.website_session_id GROUP BY 1, 2
"""
DEVICE_CONVERSION_MONTHLY_SQL = f"""
WITH s AS (SELECT website_session_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
                  COALESCE({_TAG.format(c='device_type')}, 'unknown') AS device_type FROM website_sessions)
SELECT month, device_type, COUNT(*) AS sessions, CAST(COALESCE(SUM(o.n), 0) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(o.n), 0) AS DOUBLE) / COUNT(*) AS conversion_rate
FROM s LEFT JOIN {_OPS} o ON s.website_session_id = o.website_session_id GROUP BY 1, 2
"""
HOURLY_TRAFFIC_PROFILE_SQL = f"""
WITH s AS (SELECT website_session_id, CAST(dayofweek(created_at) AS INTEGER) AS day_of_week_num,
                  CAST(hour(created_at) AS INTEGER) AS hour FROM website_sessions)
SELECT day_of_week_num, hour, COUNT(*) AS sessions, CAST(COALESCE(SUM(o.n), 0) AS BIGINT) AS orders
FROM s LEFT JOIN {_OPS} o ON s.website_session_id = o.website_session_id GROUP BY 1, 2
"""
_PV = "(SELECT DISTINCT * FROM website_pageviews)"
LANDING_PAGE_BOUNCE_RATE_SQL = f"""
WITH pv AS {_PV},
s AS (SELECT website_session_id, COUNT(*) AS n,
             arg_min(pageview_url, (created_at, website_pageview_id)) AS landing_page
      FROM pv GROUP BY 1)
SELECT landing_page, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE n = 1) AS bounced_sessions,
       CAST(COUNT(*) FILTER (WHERE n = 1) AS DOUBLE) / COUNT(*) AS bounce_rate
FROM s GROUP BY 1
"""
CHECKOUT_FUNNEL_SQL = """
WITH r AS (SELECT website_session_id,
                  MAX(CAST(pageview_url = '/products' AS INTEGER)) AS a,
                  MAX(CAST(starts_with(pageview_url, '/product/') AS INTEGER)) AS b,
                  MAX(CAST(pageview_url = '/cart' AS INTEGER)) AS c,
                  MAX(CAST(pageview_url = '/shipping' AS INTEGER)) AS d,
                  MAX(CAST(pageview_url = '/billing' AS INTEGER)) AS e,
                  MAX(CAST(pageview_url = '/thank-you-for-your-order' AS INTEGER)) AS f
           FROM website_pageviews GROUP BY 1)
SELECT CAST(date_trunc('month', s.created_at) AS DATE) AS month, COUNT(*) AS sessions,
       CAST(COALESCE(SUM(a), 0) AS BIGINT) AS to_products, CAST(COALESCE(SUM(b), 0) AS BIGINT) AS to_product_page,
       CAST(COALESCE(SUM(c), 0) AS BIGINT) AS to_cart, CAST(COALESCE(SUM(d), 0) AS BIGINT) AS to_shipping,
       CAST(COALESCE(SUM(e), 0) AS BIGINT) AS to_billing, CAST(COALESCE(SUM(f), 0) AS BIGINT) AS to_thank_you
FROM website_sessions s LEFT JOIN r ON s.website_session_id = r.website_session_id GROUP BY 1
"""
PAGE_TRANSITION_COUNTS_SQL = f"""
WITH pv AS {_PV},
p AS (SELECT lag(pageview_url) OVER (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id)
             AS from_url, pageview_url AS to_url FROM pv)
SELECT from_url, to_url, COUNT(*) AS transitions FROM p WHERE from_url IS NOT NULL GROUP BY 1, 2
"""
SESSION_DEPTH_AND_DURATION_SQL = f"""
WITH pv AS {_PV},
st AS (SELECT website_session_id, COUNT(*) AS n, MIN(created_at) AS f, MAX(created_at) AS l FROM pv GROUP BY 1),
conv AS (SELECT DISTINCT website_session_id FROM shop_orders WHERE website_session_id IS NOT NULL)
SELECT s.website_session_id, CAST(COALESCE(st.n, 0) AS BIGINT) AS pageviews, st.f AS first_view_at,
       st.l AS last_view_at, (epoch_us(st.l) - epoch_us(st.f)) / 1000000.0 AS duration_seconds,
       conv.website_session_id IS NOT NULL AS converted
FROM website_sessions s LEFT JOIN st ON s.website_session_id = st.website_session_id
LEFT JOIN conv ON s.website_session_id = conv.website_session_id
"""
