"""The monthly sales summary and the reports read from it.

Revenue per calendar month of the order and product *name*: products sharing a
name merge, months without sales have no row, and ``order_count`` counts each
order once per group it touches (an exact distinct count, planned by Spark as
a two-level aggregation keyed first on (group, order_id), so one big group
never lands whole in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamper.functions.calendar import month_start, ntz_literal
from hamper.functions.money import MONEY_SUM
from hamper.operators.conform import (ORDER_ITEMS_CONTRACT, ORDERS_CONTRACT, PRODUCTS_CONTRACT,
                                      conform)
from hamper.operators.quality import any_null_rows, constraint_audit
from hamper.sources.tables import read_table

SUMMARY_KEY = ["month", "product_name"]
SUMMARY_DATA_COLUMNS = ["month", "product_name", "total_revenue", "order_count",
                        "avg_order_value", "total_items_sold"]
SUMMARY_COLUMNS = SUMMARY_DATA_COLUMNS + ["loaded_at"]


def conformed_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Raw orders, order lines and products conformed to their ingest contracts (lazy)."""
    return (conform(read_table(spark, source_dir, "shop_orders"), ORDERS_CONTRACT),
            conform(read_table(spark, source_dir, "order_items"), ORDER_ITEMS_CONTRACT),
            conform(read_table(spark, source_dir, "products"), PRODUCTS_CONTRACT))


def summary_lines(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with their order's month and product name (inner joins).

    Each input is projected before joining: orders and items both carry
    ``price_usd`` and the summary uses the line's.
    """
    o = orders.select("order_id", month_start("order_date").alias("month"))
    i = items.select("order_item_id", "order_id", "product_id", "quantity", "price_usd")
    p = products.select("product_id", "product_name")
    return i.join(o, "order_id").join(p, "product_id")


def aggregate_summary(lines: DataFrame) -> DataFrame:
    revenue = F.sum(F.col("quantity") * F.col("price_usd")).cast(MONEY_SUM)
    return (lines.groupBy("month", "product_name")
            .agg(revenue.alias("total_revenue"),
                 F.count_distinct("order_id").alias("order_count"),
                 F.sum("quantity").cast("bigint").alias("total_items_sold"))
            .select("month", "product_name", "total_revenue", "order_count",
                    (F.col("total_revenue").cast("double") / F.col("order_count")).alias("avg_order_value"),
                    "total_items_sold"))


def monthly_sales_summary(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Summary rows without ``loaded_at``, from conformed inputs."""
    return aggregate_summary(summary_lines(orders, items, products))


def with_loaded_at(summary: DataFrame, loaded_at) -> DataFrame:
    """Stamp every row with one refresh time (a Python datetime, no zone)."""
    return summary.withColumn("loaded_at", ntz_literal(loaded_at))


def summary_lookup(summary: DataFrame, product_name: str, month_text: str) -> DataFrame:
    """One product's row for one month; the month is ISO text compared as a date."""
    return summary.where((F.col("product_name") == F.lit(product_name))
                         & (F.col("month") == F.to_date(F.lit(month_text))))


def summary_first_rows(summary: DataFrame, n: int = 10) -> DataFrame:
    """First `n` rows by month then product name, nulls last (a top-n, not a full sort)."""
    return summary.orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("product_name")).limit(n)


def summary_null_rows(summary: DataFrame) -> DataFrame:
    return any_null_rows(summary.select(*SUMMARY_DATA_COLUMNS), SUMMARY_DATA_COLUMNS)


def summary_audit(summary: DataFrame) -> DataFrame:
    """Row count, nulls per column and repeated keys: the checks run before publishing."""
    return constraint_audit(summary, SUMMARY_COLUMNS, SUMMARY_KEY)


def top_products_by_month(summary: DataFrame, n: int = 3) -> DataFrame:
    """Best `n` product names per month by revenue (nulls last, ties by name)."""
    w = Window.partitionBy("month").orderBy(F.desc_nulls_last("total_revenue"), F.asc("product_name"))
    return (summary.select("month", "product_name", "total_revenue", "order_count")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("month", "rank", "product_name", "total_revenue", "order_count"))


def refunds_by_group(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Refunded amount per (month, product_name), each refund id once, credited to its line's group."""
    line_groups = lines.select("order_item_id", "month", "product_name").distinct()
    refunds_once = refunds.select("order_item_refund_id", "order_item_id", "refund_amount_usd") \
        .dropDuplicates(["order_item_refund_id"])
    return (refunds_once.join(line_groups, "order_item_id")
            .groupBy("month", "product_name")
            .agg(F.sum("refund_amount_usd").alias("refunded_usd")))


def net_revenue(summary: DataFrame, refunded: DataFrame) -> DataFrame:
    refunded_usd = F.coalesce(F.col("refunded_usd"), F.lit(0)).cast(MONEY_SUM)
    return (summary.select("month", "product_name", F.col("total_revenue").alias("gross_revenue"))
            .join(refunded, SUMMARY_KEY, "left")
            .select("month", "product_name", "gross_revenue", refunded_usd.alias("refunded_usd"),
                    (F.col("gross_revenue") - refunded_usd).cast(MONEY_SUM).alias("net_revenue")))


def net_monthly_revenue(orders: DataFrame, items: DataFrame, products: DataFrame,
                        refunds: DataFrame) -> DataFrame:
    lines = summary_lines(orders, items, products)
    return net_revenue(aggregate_summary(lines), refunds_by_group(lines, refunds))


# -- runners over a folder of raw tables ------------------------------------

def run_monthly_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_sales_summary(*conformed_inputs(spark, source_dir))


def run_summary_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary_lookup(run_monthly_sales_summary(spark, source_dir), "Harvest Picnic Basket", "2023-01-01")


def run_summary_first_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary_first_rows(run_monthly_sales_summary(spark, source_dir))


def run_summary_null_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary_null_rows(run_monthly_sales_summary(spark, source_dir))


def run_summary_constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    summary = with_loaded_at(run_monthly_sales_summary(spark, source_dir), _now())
    return summary_audit(summary)


def run_top_products_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_by_month(run_monthly_sales_summary(spark, source_dir))


def run_net_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, items, products = conformed_inputs(spark, source_dir)
    return net_monthly_revenue(orders, items, products, read_table(spark, source_dir, "order_item_refunds"))


def _now():
    import datetime as dt
    return dt.datetime.now().replace(microsecond=0)


# Reference SQL (DuckDB dialect) over the raw tables, for tests.
MONTHLY_SALES_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, p.product_name,
       CAST(SUM(1 * i.price_usd) AS DECIMAL(38,2)) AS total_revenue,
       COUNT(DISTINCT i.order_id) AS order_count,
       CAST(SUM(1 * i.price_usd) AS DOUBLE) / COUNT(DISTINCT i.order_id) AS avg_order_value,
       CAST(COUNT(*) AS BIGINT) AS total_items_sold
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
GROUP BY 1, 2
"""
SUMMARY_LOOKUP_SQL = f"""
SELECT * FROM ({MONTHLY_SALES_SUMMARY_SQL}) s
WHERE product_name = 'Harvest Picnic Basket' AND month = CAST('2023-01-01' AS DATE)
"""
SUMMARY_FIRST_ROWS_SQL = f"""
SELECT * FROM ({MONTHLY_SALES_SUMMARY_SQL}) s
ORDER BY month ASC NULLS LAST, product_name COLLATE "binary" ASC NULLS LAST LIMIT 10
"""
SUMMARY_NULL_ROWS_SQL = f"""
SELECT * FROM ({MONTHLY_SALES_SUMMARY_SQL}) s
WHERE month IS NULL OR product_name IS NULL OR total_revenue IS NULL OR order_count IS NULL
   OR avg_order_value IS NULL OR total_items_sold IS NULL
"""
SUMMARY_CONSTRAINT_AUDIT_SQL = f"""
WITH s AS ({MONTHLY_SALES_SUMMARY_SQL})
SELECT CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(month) AS BIGINT) AS null_month,
       CAST(COUNT(*) - COUNT(product_name) AS BIGINT) AS null_product_name,
       CAST(COUNT(*) - COUNT(total_revenue) AS BIGINT) AS null_total_revenue,
       CAST(COUNT(*) - COUNT(order_count) AS BIGINT) AS null_order_count,
       CAST(COUNT(*) - COUNT(avg_order_value) AS BIGINT) AS null_avg_order_value,
       CAST(COUNT(*) - COUNT(total_items_sold) AS BIGINT) AS null_total_items_sold,
       CAST(0 AS BIGINT) AS null_loaded_at,
       CAST((SELECT COUNT(*) FROM (SELECT month, product_name FROM s GROUP BY ALL HAVING COUNT(*) > 1))
            AS BIGINT) AS duplicate_keys
FROM s
"""
TOP_PRODUCTS_BY_MONTH_SQL = f"""
SELECT month, CAST(rnk AS INTEGER) AS rank, product_name, total_revenue, order_count FROM (
  SELECT *, row_number() OVER (PARTITION BY month
         ORDER BY total_revenue DESC NULLS LAST, product_name COLLATE "binary" ASC) AS rnk
  FROM ({MONTHLY_SALES_SUMMARY_SQL}) s) WHERE rnk <= 3
"""
NET_MONTHLY_REVENUE_SQL = f"""
WITH lines AS (
  SELECT i.order_item_id, CAST(date_trunc('month', o.created_at) AS DATE) AS month, p.product_name
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  JOIN products p ON i.product_id = p.product_id),
groups AS (SELECT DISTINCT order_item_id, month, product_name FROM lines),
refunds AS (SELECT DISTINCT order_item_refund_id, order_item_id, refund_amount_usd FROM order_item_refunds),
refunded AS (SELECT g.month, g.product_name, SUM(r.refund_amount_usd) AS refunded_usd
             FROM refunds r JOIN groups g ON r.order_item_id = g.order_item_id GROUP BY 1, 2),
s AS ({MONTHLY_SALES_SUMMARY_SQL})
SELECT s.month, s.product_name, s.total_revenue AS gross_revenue,
       CAST(COALESCE(r.refunded_usd, 0) AS DECIMAL(38,2)) AS refunded_usd,
       CAST(s.total_revenue - COALESCE(r.refunded_usd, 0) AS DECIMAL(38,2)) AS net_revenue
FROM s LEFT JOIN refunded r ON s.month = r.month AND s.product_name = r.product_name
"""
