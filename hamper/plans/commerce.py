"""Order, product and refund analytics over the raw shop tables.

Conventions shared by every report: rows of ``order_items`` and
``order_item_refunds`` that share an id are copies, so reports that count
lines or refunds count distinct ids; reports that sum over joined lines count
repeated rows each time, as the monthly summary does. Money sums are exact
decimals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamper.functions.calendar import as_date, month_start, ntz_literal, seconds_between
from hamper.functions.money import MONEY_SUM, money_sum, money_sum_or_zero, ratio
from hamper.operators.ranking import exact_quantiles, global_row_number, ntile_by_rank
from hamper.plans.marts import dim_date, fact_from_raw
from hamper.sources.tables import read_table

SALES_START = dt.date(2022, 1, 1)
SALES_END = dt.date(2024, 12, 31)


def order_header_line_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose line count or total disagrees with their distinct lines."""
    per_line = items.groupBy("order_id", "order_item_id").agg(F.max("price_usd").alias("price_usd"))
    per_order = per_line.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        money_sum("price_usd").alias("line_total_usd"))
    joined = orders.select("order_id", "items_purchased", "price_usd").join(per_order, "order_id", "left")
    line_count = F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint")
    line_total = F.coalesce(F.col("line_total_usd"), F.lit(0)).cast(MONEY_SUM)
    out = joined.select("order_id", "items_purchased", line_count.alias("line_count"), "price_usd",
                        line_total.alias("line_total_usd"))
    return out.where((F.col("items_purchased") != F.col("line_count")) | F.col("price_usd").isNull()
                     | (F.col("price_usd") != F.col("line_total_usd")))


def monthly_margin_by_product(orders: DataFrame, items: DataFrame) -> DataFrame:
    lines = items.select("order_id", "product_id", "price_usd", "cogs_usd").join(
        orders.select("order_id", month_start("created_at").alias("month")), "order_id")
    both = F.col("price_usd").isNotNull() & F.col("cogs_usd").isNotNull()
    agg = lines.groupBy("month", "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum(F.when(both, F.col("price_usd"))).alias("revenue_usd"),
        money_sum(F.when(both, F.col("cogs_usd"))).alias("cogs_usd"))
    margin = (F.col("revenue_usd") - F.col("cogs_usd")).cast(MONEY_SUM)
    return agg.select("month", "product_id", "lines", "revenue_usd", "cogs_usd", margin.alias("margin_usd"),
                      ratio(margin, "revenue_usd").alias("margin_pct"))


def refund_rate_by_product(items: DataFrame, refunds: DataFrame) -> DataFrame:
    lines = items.select("order_item_id", "product_id").distinct()
    per_line = (refunds.select("order_item_refund_id", "order_item_id", "refund_amount_usd")
                .dropDuplicates(["order_item_refund_id"])
                .groupBy("order_item_id").agg(F.sum("refund_amount_usd").alias("_amt"),
                                              F.count(F.lit(1)).alias("_refunds")))
    agg = lines.join(per_line, "order_item_id", "left").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines_sold"),
        F.count("_refunds").alias("refunded_lines"),
        money_sum_or_zero("_amt").alias("refunded_usd"))
    return agg.select("product_id", "lines_sold", "refunded_lines",
                      ratio("refunded_lines", "lines_sold").alias("refund_rate"), "refunded_usd")


def daily_sales_calendar(spark: SparkSession, fact: DataFrame, start: dt.date = SALES_START,
                         end: dt.date = SALES_END) -> DataFrame:
    """Every day of [start, end] with orders, lines and revenue (zeros on days without sales)."""
    days = (end - start).days + 1
    cal = dim_date(spark, start, days).select("date_day", "day_of_week_name", "is_weekend")
    daily = (fact.where(F.col("order_date").isNotNull())
             .where(F.col("order_date").between(F.lit(start), F.lit(end)))
             .groupBy(F.col("order_date").alias("date_day"))
             .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
                  F.sum("line_total_usd").alias("revenue_usd")))
    return cal.join(daily, "date_day", "left").select(
        "date_day", "day_of_week_name", "is_weekend",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("revenue_usd", F.lit(0)).cast(MONEY_SUM).alias("revenue_usd"))


def monthly_revenue_growth(orders: DataFrame, items: DataFrame) -> DataFrame:
    lines = items.select("order_id", "price_usd").join(
        orders.select("order_id", month_start("created_at").alias("month")), "order_id")
    monthly = lines.groupBy("month").agg(F.count_distinct("order_id").alias("orders"),
                                         money_sum("price_usd").alias("revenue_usd"))
    # One row per month: a small table, so an unpartitioned window is cheap here.
    w = Window.orderBy("month")
    running = F.sum("revenue_usd").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY_SUM)
    prev_month = F.lag("month").over(w)
    prev_rev = F.lag("revenue_usd").over(w)
    growth = F.when(prev_month == F.add_months(F.col("month"), -1),
                    ratio("revenue_usd", prev_rev) - 1)
    return monthly.select("month", "orders", "revenue_usd", running.alias("running_revenue_usd"),
                          growth.alias("mom_growth"))


def refund_lag_percentiles(orders: DataFrame, items: DataFrame, refunds: DataFrame) -> DataFrame:
    refunds_once = refunds.select("order_item_refund_id", "order_item_id",
                                  F.col("created_at").alias("refund_at")).dropDuplicates(["order_item_refund_id"])
    lines = items.select("order_item_id", "order_id", "product_id").dropDuplicates(["order_item_id"])
    lags = (refunds_once.join(lines, "order_item_id")
            .join(orders.select("order_id", F.col("created_at").alias("order_at")), "order_id")
            .select("product_id", (seconds_between("refund_at", "order_at") / 3600.0).alias("lag_hours")))
    q = exact_quantiles(lags, ["product_id"], "lag_hours", {"median_lag_hours": 0.5, "p90_lag_hours": 0.9})
    return q.select("product_id", F.col("n").cast("bigint").alias("refunds"), "median_lag_hours", "p90_lag_hours")


def basket_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    per_order = items.groupBy("order_id").agg(F.count_distinct("order_item_id").alias("_items"))
    sizes = orders.select("order_id").join(per_order, "order_id", "left").select(
        F.coalesce("_items", F.lit(0)).cast("bigint").alias("items"))
    return sizes.groupBy("items").agg(F.count(F.lit(1)).alias("orders"))


def cross_sell_pairs(orders: DataFrame, items: DataFrame) -> DataFrame:
    heads = orders.select("order_id", "primary_product_id")
    cross = (items.where(F.col("is_primary_item") == 0).select("order_id", F.col("product_id").alias("cross_product_id"))
             .join(heads, "order_id")
             .where(F.col("cross_product_id") != F.col("primary_product_id")))
    pairs = cross.groupBy("primary_product_id", "cross_product_id").agg(
        F.count_distinct("order_id").alias("orders"))
    primary = heads.groupBy("primary_product_id").agg(F.count_distinct("order_id").alias("primary_orders"))
    return pairs.join(primary, "primary_product_id").select(
        "primary_product_id", "cross_product_id", "orders", "primary_orders",
        ratio("orders", "primary_orders").alias("attach_rate"))


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    agg = orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("created_at").alias("first_order_at"), F.max("created_at").alias("last_order_at"),
        F.count_distinct("order_id").alias("orders"), money_sum("price_usd").alias("revenue_usd"))
    return agg.select("user_id", "first_order_at", "last_order_at", "orders", "revenue_usd",
                      ratio("revenue_usd", "orders").alias("avg_order_usd"))


def _buyer_months(orders: DataFrame) -> DataFrame:
    """One row per (user_id, month) with that month's distinct orders and the buyer's first month."""
    um = (orders.where(F.col("user_id").isNotNull())
          .groupBy("user_id", month_start("created_at").alias("month"))
          .agg(F.count_distinct("order_id").alias("month_orders")))
    # Partitioned by buyer over at most one row per month: bounded, even for a hot buyer.
    return um.withColumn("first_month", F.min("month").over(Window.partitionBy("user_id")))


def first_order_cohort_retention(orders: DataFrame) -> DataFrame:
    um = _buyer_months(orders)
    offset = (F.months_between("month", "first_month")).cast("int")
    active = um.groupBy(F.col("first_month").alias("cohort_month"), offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "month_offset", size.alias("cohort_size"), "active_customers") \
        .withColumn("retention", ratio("active_customers", "cohort_size"))


def new_vs_repeat_customers_monthly(orders: DataFrame) -> DataFrame:
    um = _buyer_months(orders)
    is_new = F.col("month") == F.col("first_month")
    return um.groupBy("month").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("month_orders"))), F.lit(0)).cast("bigint").alias("orders_new"),
        F.coalesce(F.sum(F.when(~is_new, F.col("month_orders"))), F.lit(0)).cast("bigint").alias("orders_returning"))


RFM_AS_OF = dt.datetime(2025, 1, 1)


def customer_rfm_scores(orders: DataFrame, as_of: dt.datetime = RFM_AS_OF) -> DataFrame:
    """Recency, frequency, monetary and their 1-5 scores (equal-count groups by global rank)."""
    base = orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("created_at").alias("_last"), F.count_distinct("order_id").alias("frequency"),
        money_sum_or_zero("price_usd").alias("monetary_usd"))
    recency = F.floor(seconds_between(ntz_literal(as_of), "_last") / 86400.0).cast("int")
    base = base.select("user_id", recency.alias("recency_days"), "frequency", "monetary_usd")
    scored = global_row_number(base, [F.col("recency_days").desc(), F.col("user_id").asc()],
                               "_r_score_rank", total_name="_n")
    scored = global_row_number(scored, [F.col("frequency").asc(), F.col("user_id").asc()], "_f_score_rank")
    scored = global_row_number(scored, [F.col("monetary_usd").asc(), F.col("user_id").asc()], "_m_score_rank")
    return scored.select(
        "user_id", "recency_days", "frequency", "monetary_usd",
        *[ntile_by_rank(F.col(f"_{s}_rank"), F.col("_n"), 5).alias(s) for s in ("r_score", "f_score", "m_score")])


def customer_net_value(orders: DataFrame, items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per buying customer: orders, gross order value, refunds and net value.

    Each refund id counts once and is credited through its line to the line's
    order and that order's buyer; refunds of unknown lines or of orders without
    a buyer are ignored.
    """
    buyers = orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id", "price_usd")
    gross = buyers.groupBy("user_id").agg(F.count_distinct("order_id").alias("orders"),
                                          money_sum_or_zero("price_usd").alias("gross_usd"))
    line_orders = items.select("order_item_id", "order_id").distinct()
    refunded = (refunds.select("order_item_refund_id", "order_item_id", "refund_amount_usd")
                .dropDuplicates(["order_item_refund_id"])
                .join(line_orders, "order_item_id")
                .join(buyers.select("order_id", "user_id"), "order_id")
                .groupBy("user_id").agg(F.sum("refund_amount_usd").alias("_refunded")))
    refunded_usd = F.coalesce("_refunded", F.lit(0)).cast(MONEY_SUM)
    return gross.join(refunded, "user_id", "left").select(
        "user_id", "orders", "gross_usd", refunded_usd.alias("refunded_usd"),
        (F.col("gross_usd") - refunded_usd).cast(MONEY_SUM).alias("net_usd"))


LAUNCH_WINDOWS_DAYS = (30, 90)


def product_launch_performance(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per product: days from launch to first sale and sales in the first 30 and 90 days after launch.

    Sales are distinct order lines (by order_item_id) of orders that exist, timed
    by the order's created_at; products without sales keep a row with zeros.
    """
    lines = (items.select("order_item_id", "order_id", "product_id", "price_usd").dropDuplicates(["order_item_id"])
             .join(orders.select("order_id", F.col("created_at").alias("sold_at")), "order_id"))
    p = products.select("product_id", "product_name", F.col("created_at").alias("launched_at"))
    joined = p.join(lines, "product_id", "left")
    since = seconds_between("sold_at", "launched_at")
    window_aggs = []
    for days in LAUNCH_WINDOWS_DAYS:
        inside = (since >= 0) & (since < days * 86400)
        window_aggs += [F.count_if(inside).alias(f"lines_{days}d"),
                        money_sum_or_zero(F.when(inside, F.col("price_usd"))).alias(f"revenue_{days}d")]
    agg = joined.groupBy("product_id", "product_name", "launched_at").agg(
        F.min("sold_at").alias("first_sale_at"), *window_aggs,
        F.count("order_item_id").alias("lines_total"), money_sum_or_zero("price_usd").alias("revenue_total"))
    return agg.select(
        "product_id", "product_name", as_date("launched_at").alias("launch_date"), "first_sale_at",
        F.floor(seconds_between("first_sale_at", "launched_at") / 86400.0).cast("int").alias("days_to_first_sale"),
        *[c for d in LAUNCH_WINDOWS_DAYS for c in (f"lines_{d}d", f"revenue_{d}d")],
        "lines_total", "revenue_total")


# -- runners over a folder of raw tables ------------------------------------

def _t(spark, d, name):
    return read_table(spark, d, name)


def run_order_header_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_header_line_reconciliation(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "order_items"))


def run_monthly_margin_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_margin_by_product(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "order_items"))


def run_refund_rate_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return refund_rate_by_product(_t(spark, source_dir, "order_items"), _t(spark, source_dir, "order_item_refunds"))


def run_daily_sales_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_sales_calendar(spark, fact_from_raw(spark, source_dir))


def run_monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_revenue_growth(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "order_items"))


def run_refund_lag_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return refund_lag_percentiles(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "order_items"),
                                  _t(spark, source_dir, "order_item_refunds"))


def run_basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return basket_size_distribution(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "order_items"))


def run_cross_sell_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return cross_sell_pairs(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "order_items"))


def run_customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_lifetime_value(_t(spark, source_dir, "shop_orders"))


def run_first_order_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_order_cohort_retention(_t(spark, source_dir, "shop_orders"))


def run_new_vs_repeat_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_vs_repeat_customers_monthly(_t(spark, source_dir, "shop_orders"))


def run_customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_rfm_scores(_t(spark, source_dir, "shop_orders"))


def run_customer_net_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_net_value(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "order_items"),
                              _t(spark, source_dir, "order_item_refunds"))


def run_product_launch_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_launch_performance(_t(spark, source_dir, "products"), _t(spark, source_dir, "shop_orders"),
                                      _t(spark, source_dir, "order_items"))


# Reference SQL (DuckDB dialect) over the raw tables, for tests.
ORDER_HEADER_LINE_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT order_id, order_item_id, price_usd FROM order_items),
p AS (SELECT order_id, COUNT(*) AS line_count, SUM(price_usd) AS line_total_usd FROM l GROUP BY 1),
j AS (SELECT o.order_id, o.items_purchased, CAST(COALESCE(p.line_count, 0) AS BIGINT) AS line_count,
             o.price_usd, CAST(COALESCE(p.line_total_usd, 0) AS DECIMAL(38,2)) AS line_total_usd
      FROM shop_orders o LEFT JOIN p ON o.order_id = p.order_id)
SELECT * FROM j WHERE items_purchased <> line_count OR price_usd IS NULL OR price_usd <> line_total_usd
"""
MONTHLY_MARGIN_BY_PRODUCT_SQL = """
WITH l AS (SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, i.product_id,
                  CASE WHEN i.price_usd IS NOT NULL AND i.cogs_usd IS NOT NULL THEN i.price_usd END AS p,
                  CASE WHEN i.price_usd IS NOT NULL AND i.cogs_usd IS NOT NULL THEN i.cogs_usd END AS c
           FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id),
a AS (SELECT month, product_id, COUNT(*) AS lines, CAST(SUM(p) AS DECIMAL(38,2)) AS revenue_usd,
             CAST(SUM(c) AS DECIMAL(38,2)) AS cogs_usd FROM l GROUP BY 1, 2)
SELECT month, product_id, lines, revenue_usd, cogs_usd, CAST(revenue_usd - cogs_usd AS DECIMAL(38,2)) AS margin_usd,
       CASE WHEN revenue_usd IS NULL OR revenue_usd = 0 THEN NULL
            ELSE CAST(revenue_usd - cogs_usd AS DOUBLE) / CAST(revenue_usd AS DOUBLE) END AS margin_pct
FROM a
"""
REFUND_RATE_BY_PRODUCT_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, product_id FROM order_items),
r AS (SELECT DISTINCT order_item_refund_id, order_item_id, refund_amount_usd FROM order_item_refunds),
pr AS (SELECT order_item_id, SUM(refund_amount_usd) AS amt, COUNT(*) AS n FROM r GROUP BY 1)
SELECT l.product_id, COUNT(*) AS lines_sold, COUNT(pr.n) AS refunded_lines,
       CAST(COUNT(pr.n) AS DOUBLE) / COUNT(*) AS refund_rate,
       CAST(COALESCE(SUM(pr.amt), 0) AS DECIMAL(38,2)) AS refunded_usd
FROM l LEFT JOIN pr ON l.order_item_id = pr.order_item_id GROUP BY 1
"""
DAILY_SALES_CALENDAR_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS date_day FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
f AS (SELECT CAST(o.created_at AS DATE) AS order_date, i.order_id, i.price_usd
      FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id),
d AS (SELECT order_date, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines, SUM(price_usd) AS rev
      FROM f GROUP BY 1)
SELECT cal.date_day, strftime(cal.date_day, '%a') AS day_of_week_name,
       dayofweek(cal.date_day) IN (0, 6) AS is_weekend,
       CAST(COALESCE(d.orders, 0) AS BIGINT) AS orders, CAST(COALESCE(d.lines, 0) AS BIGINT) AS lines,
       CAST(COALESCE(d.rev, 0) AS DECIMAL(38,2)) AS revenue_usd
FROM cal LEFT JOIN d ON cal.date_day = d.order_date
"""
MONTHLY_REVENUE_GROWTH_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, COUNT(DISTINCT i.order_id) AS orders,
                  CAST(SUM(i.price_usd) AS DECIMAL(38,2)) AS revenue_usd
           FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id GROUP BY 1)
SELECT m.month, m.orders, m.revenue_usd,
       CAST(SUM(m.revenue_usd) OVER (ORDER BY m.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
         AS running_revenue_usd,
       CASE WHEN p.revenue_usd IS NULL OR p.revenue_usd = 0 THEN NULL
            ELSE CAST(m.revenue_usd AS DOUBLE) / CAST(p.revenue_usd AS DOUBLE) - 1 END AS mom_growth
FROM m LEFT JOIN m p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""
REFUND_LAG_PERCENTILES_SQL = """
WITH r AS (SELECT DISTINCT order_item_refund_id, order_item_id, created_at FROM order_item_refunds),
l AS (SELECT DISTINCT order_item_id, order_id, product_id FROM order_items),
x AS (SELECT l.product_id, (epoch_us(r.created_at) - epoch_us(o.created_at)) / 3600000000.0 AS lag
      FROM r JOIN l ON r.order_item_id = l.order_item_id JOIN shop_orders o ON l.order_id = o.order_id)
SELECT product_id, COUNT(*) AS refunds, quantile_disc(lag, 0.5) AS median_lag_hours,
       quantile_disc(lag, 0.9) AS p90_lag_hours
FROM x GROUP BY 1
"""
BASKET_SIZE_DISTRIBUTION_SQL = """
WITH p AS (SELECT order_id, COUNT(DISTINCT order_item_id) AS n FROM order_items GROUP BY 1),
s AS (SELECT CAST(COALESCE(p.n, 0) AS BIGINT) AS items FROM shop_orders o LEFT JOIN p ON o.order_id = p.order_id)
SELECT items, COUNT(*) AS orders FROM s GROUP BY 1
"""
CROSS_SELL_PAIRS_SQL = """
WITH c AS (SELECT o.primary_product_id, i.product_id AS cross_product_id, i.order_id
           FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
           WHERE i.is_primary_item = 0 AND i.product_id <> o.primary_product_id),
pairs AS (SELECT primary_product_id, cross_product_id, COUNT(DISTINCT order_id) AS orders FROM c GROUP BY 1, 2),
prim AS (SELECT primary_product_id, COUNT(DISTINCT order_id) AS primary_orders FROM shop_orders GROUP BY 1)
SELECT pairs.primary_product_id, cross_product_id, orders, primary_orders,
       CAST(orders AS DOUBLE) / primary_orders AS attach_rate
FROM pairs JOIN prim ON pairs.primary_product_id = prim.primary_product_id
"""
CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT user_id, MIN(created_at) AS first_order_at, MAX(created_at) AS last_order_at,
       COUNT(DISTINCT order_id) AS orders, CAST(SUM(price_usd) AS DECIMAL(38,2)) AS revenue_usd,
       CAST(SUM(price_usd) AS DOUBLE) / COUNT(DISTINCT order_id) AS avg_order_usd
FROM shop_orders WHERE user_id IS NOT NULL GROUP BY 1
"""
_BUYER_MONTHS_SQL = """
WITH um AS (SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
                   COUNT(DISTINCT order_id) AS n
            FROM shop_orders WHERE user_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, MIN(month) OVER (PARTITION BY user_id) AS first_month FROM um)
"""
FIRST_ORDER_COHORT_RETENTION_SQL = _BUYER_MONTHS_SQL + """
, a AS (SELECT first_month AS cohort_month,
               CAST(datediff('month', first_month, month) AS INTEGER) AS month_offset,
               COUNT(*) AS active_customers FROM f GROUP BY 1, 2),
s AS (SELECT first_month AS cohort_month, COUNT(DISTINCT user_id) AS cohort_size FROM f GROUP BY 1)
SELECT a.cohort_month, a.month_offset, s.cohort_size, a.active_customers,
       CAST(a.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN s ON a.cohort_month = s.cohort_month
"""
NEW_VS_REPEAT_CUSTOMERS_MONTHLY_SQL = _BUYER_MONTHS_SQL + """
SELECT month, COUNT(*) FILTER (WHERE month = first_month) AS new_customers,
       COUNT(*) FILTER (WHERE month > first_month) AS returning_customers,
       CAST(COALESCE(SUM(n) FILTER (WHERE month = first_month), 0) AS BIGINT) AS orders_new,
       CAST(COALESCE(SUM(n) FILTER (WHERE month > first_month), 0) AS BIGINT) AS orders_returning
FROM f GROUP BY 1
"""
CUSTOMER_RFM_SCORES_SQL = """
WITH b AS (SELECT user_id,
                  CAST(floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(MAX(created_at))) / 86400000000.0)
                       AS INTEGER) AS recency_days,
                  COUNT(DISTINCT order_id) AS frequency,
                  CAST(COALESCE(SUM(price_usd), 0) AS DECIMAL(38,2)) AS monetary_usd
           FROM shop_orders WHERE user_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, COUNT(*) OVER () AS n,
             row_number() OVER (ORDER BY recency_days DESC, user_id) AS rr,
             row_number() OVER (ORDER BY frequency, user_id) AS fr,
             row_number() OVER (ORDER BY monetary_usd, user_id) AS mr FROM b)
SELECT user_id, recency_days, frequency, monetary_usd,
       CAST(floor(5 * (rr - 1) / n) + 1 AS INTEGER) AS r_score,
       CAST(floor(5 * (fr - 1) / n) + 1 AS INTEGER) AS f_score,
       CAST(floor(5 * (mr - 1) / n) + 1 AS INTEGER) AS m_score
FROM r
"""
PRODUCT_LAUNCH_PERFORMANCE_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, order_id, product_id, price_usd FROM order_items),
s AS (SELECT l.*, o.created_at AS sold_at FROM l JOIN shop_orders o ON l.order_id = o.order_id),
j AS (SELECT p.product_id, p.product_name, p.created_at AS launched_at, s.order_item_id, s.price_usd, s.sold_at,
             (epoch_us(s.sold_at) - epoch_us(p.created_at)) / 1000000.0 AS since
      FROM products p LEFT JOIN s ON p.product_id = s.product_id)
SELECT product_id, product_name, CAST(launched_at AS DATE) AS launch_date, MIN(sold_at) AS first_sale_at,
       CAST(floor((epoch_us(MIN(sold_at)) - epoch_us(launched_at)) / 86400000000.0) AS INTEGER) AS days_to_first_sale,
       COUNT(*) FILTER (WHERE since >= 0 AND since < 30 * 86400) AS lines_30d,
       CAST(COALESCE(SUM(price_usd) FILTER (WHERE since >= 0 AND since < 30 * 86400), 0) AS DECIMAL(38,2)) AS revenue_30d,
       COUNT(*) FILTER (WHERE since >= 0 AND since < 90 * 86400) AS lines_90d,
       CAST(COALESCE(SUM(price_usd) FILTER (WHERE since >= 0 AND since < 90 * 86400), 0) AS DECIMAL(38,2)) AS revenue_90d,
       COUNT(order_item_id) AS lines_total, CAST(COALESCE(SUM(price_usd), 0) AS DECIMAL(38,2)) AS revenue_total
FROM j GROUP BY product_id, product_name, launched_at
"""
CUSTOMER_NET_VALUE_SQL = """
WITH b AS (SELECT order_id, user_id, price_usd FROM shop_orders WHERE user_id IS NOT NULL),
g AS (SELECT user_id, COUNT(DISTINCT order_id) AS orders, CAST(COALESCE(SUM(price_usd), 0) AS DECIMAL(38,2)) AS gross_usd
      FROM b GROUP BY 1),
r AS (SELECT DISTINCT order_item_refund_id, order_item_id, refund_amount_usd FROM order_item_refunds),
l AS (SELECT DISTINCT order_item_id, order_id FROM order_items),
ru AS (SELECT b.user_id, SUM(r.refund_amount_usd) AS refunded
       FROM r JOIN l ON r.order_item_id = l.order_item_id JOIN b ON l.order_id = b.order_id GROUP BY 1)
SELECT g.user_id, g.orders, g.gross_usd, CAST(COALESCE(ru.refunded, 0) AS DECIMAL(38,2)) AS refunded_usd,
       CAST(g.gross_usd - COALESCE(ru.refunded, 0) AS DECIMAL(38,2)) AS net_usd
FROM g LEFT JOIN ru ON g.user_id = ru.user_id
"""
