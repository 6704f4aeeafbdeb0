"""Marketing reports on visits before an order: credit for traffic sources, and carts left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamper.functions.text import norm_tag
from hamper.sources.tables import read_table

CART_PAGE = "/cart"
PRODUCT_PAGES = "/product/"


def channel_attribution(orders: DataFrame, sessions: DataFrame, days: int = 30) -> DataFrame:
    """Share each order equally among its buyer's visits of the `days` before it, added up per traffic source.

    Orders without a buyer are left out; those without a visit are credited in full to a null source. Visits
    are joined by customer and day, so a customer with very many visits is spread over many tasks. The days
    that lie wholly inside an order's period are counted per source beforehand; only on its first and last
    day are single visits compared with the order's time.
    """
    placed = orders.where(F.col("user_id").isNotNull()).select(
        "order_id", "user_id", F.col("created_at").alias("until"),
        F.expr(f"created_at - INTERVAL '{days}' DAY").alias("since"), F.col("price_usd").cast("double").alias("price"))
    visits = sessions.where(F.col("user_id").isNotNull()).select(
        "user_id", F.to_date("created_at").alias("day"), "created_at", norm_tag("utm_source", "direct").alias("traffic_source"))
    first, last = F.to_date("since"), F.to_date("until")
    inner = placed.select("order_id", "user_id", F.explode(F.sequence(F.date_add(first, 1), F.date_sub(last, 1))).alias("day"))
    daily = visits.groupBy("user_id", "day", "traffic_source").agg(F.count(F.lit(1)).alias("visits"))
    edges = placed.select("order_id", "user_id", "since", "until", F.explode(F.array(first, last)).alias("day"))
    seen = (inner.join(daily, ["user_id", "day"]).select("order_id", "traffic_source", "visits").unionByName(
        edges.join(visits, ["user_id", "day"]).where(F.col("created_at").between(F.col("since"), F.col("until")))
        .select("order_id", "traffic_source", F.lit(1).cast("long").alias("visits"))))
    shares = seen.groupBy("order_id", "traffic_source").agg(F.sum("visits").alias("visits")).withColumn(
        "share", F.col("visits") / F.sum("visits").over(Window.partitionBy("order_id")))
    credited = placed.select("order_id", "price").join(shares, "order_id", "left").withColumn(
        "share", F.coalesce("share", F.lit(1.0)))
    return credited.groupBy("traffic_source").agg(
        F.count(F.lit(1)).alias("orders_touched"), F.sum("share").alias("attributed_orders"),
        F.coalesce(F.sum(F.col("share") * F.col("price")), F.lit(0.0)).alias("attributed_revenue_usd"))


def abandoned_carts(sessions: DataFrame, pageviews: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers whose latest visit with a filled cart was not followed by an order, with the products they viewed.

    An order counts if it was placed by the customer or in that visit, at its start or later. Page views are
    read for cart pages first; product pages are collected only for the visits that remain.
    """
    carts = pageviews.where(F.col("pageview_url") == CART_PAGE).select("website_session_id").distinct()
    latest = (sessions.where(F.col("user_id").isNotNull()).join(carts, "website_session_id", "left_semi")
              .groupBy("user_id").agg(F.max(F.struct("created_at", "website_session_id")).alias("visit"))
              .select("user_id", F.col("visit.created_at").alias("cart_session_at"), "visit.website_session_id"))
    last_by = lambda key, name: orders.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("created_at").alias(name))
    ordered = F.greatest("bought_at", "bought_there_at") >= F.col("cart_session_at")
    open_carts = (latest.join(last_by("user_id", "bought_at"), "user_id", "left")
                  .join(last_by("website_session_id", "bought_there_at"), "website_session_id", "left")
                  .where(~F.coalesce(ordered, F.lit(False)))
                  .join(customers.select("user_id", "email"), "user_id"))
    viewed = (pageviews.where(F.col("pageview_url").startswith(PRODUCT_PAGES))
              .join(open_carts.select("website_session_id"), "website_session_id", "left_semi")
              .groupBy("website_session_id").agg(F.array_sort(F.collect_set("pageview_url")).alias("product_urls")))
    return open_carts.join(viewed, "website_session_id", "left").select(
        "user_id", "email", "website_session_id", "cart_session_at",
        F.coalesce("product_urls", F.array().cast("array<string>")).alias("product_urls"))


def run_channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return channel_attribution(read_table(spark, source_dir, "shop_orders"), read_table(spark, source_dir, "website_sessions"))


def run_abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    return abandoned_carts(*[read_table(spark, source_dir, name) for name in (
        "website_sessions", "website_pageviews", "shop_users", "shop_orders")])


# Reference SQL (DuckDB dialect) over the raw tables, for tests.
CHANNEL_ATTRIBUTION_SQL = r"""
WITH pairs AS (
  SELECT o.order_id, o.price_usd, s.website_session_id, CASE WHEN s.website_session_id IS NULL THEN NULL ELSE
         COALESCE(lower(regexp_replace(s.utm_source, '^\s+|\s+$', '', 'g')), 'direct') END AS traffic_source,
         COUNT(*) OVER (PARTITION BY o.order_id) AS visits
  FROM shop_orders o LEFT JOIN website_sessions s
    ON o.user_id = s.user_id AND s.created_at BETWEEN o.created_at - INTERVAL 30 DAY AND o.created_at
  WHERE o.user_id IS NOT NULL)
SELECT traffic_source, COUNT(DISTINCT order_id) AS orders_touched, SUM(1.0::DOUBLE / visits) AS attributed_orders,
       COALESCE(SUM(price_usd::DOUBLE / visits), 0) AS attributed_revenue_usd
FROM pairs GROUP BY 1
"""
ABANDONED_CARTS_SQL = """
WITH carts AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.user_id ORDER BY s.created_at DESC, s.website_session_id DESC) AS nr
  FROM website_sessions s WHERE s.user_id IN (SELECT user_id FROM shop_users)
    AND s.website_session_id IN (SELECT website_session_id FROM website_pageviews WHERE pageview_url = '/cart'))
SELECT u.user_id, u.email, c.website_session_id, c.created_at AS cart_session_at,
       COALESCE((SELECT list_sort(list(DISTINCT p.pageview_url)) FROM website_pageviews p
                 WHERE p.website_session_id = c.website_session_id AND starts_with(p.pageview_url, '/product/')), []) AS product_urls
FROM carts c JOIN shop_users u ON u.user_id = c.user_id
WHERE nr = 1 AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.created_at >= c.created_at
                             AND (o.user_id = c.user_id OR o.website_session_id = c.website_session_id))
"""
