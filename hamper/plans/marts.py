"""Marts: customer, product and calendar dimensions and the order-line fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.functions.calendar import (as_date, day_of_week_sun0, is_weekend, month_abbrev,
                                       weekday_abbrev)
from hamper.plans.staging import (source, stg_customers, stg_order_items, stg_orders,
                                  stg_products)

# Default calendar: ten years of days from 2020-01-01 (3,653 rows).
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_DAYS = 3653


def dim_customers(stg_cust: DataFrame) -> DataFrame:
    first14 = stg_cust.columns[:14]
    return stg_cust.select(*first14, as_date("created_at").alias("customer_since"))


def dim_products(stg_prod: DataFrame) -> DataFrame:
    return stg_prod.select(
        "product_id", "product_name", "product_description",
        as_date("created_at").alias("product_launch_date"),
    )


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day from `start`, `days` rows, with calendar attributes."""
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(day.alias("date_day")).select(
        "date_day",
        F.year("date_day").alias("year"),
        F.quarter("date_day").alias("quarter"),
        F.month("date_day").alias("month_num"),
        month_abbrev("date_day").alias("month_name"),
        F.dayofmonth("date_day").alias("day_of_month"),
        day_of_week_sun0("date_day").alias("day_of_week_num"),
        weekday_abbrev("date_day").alias("day_of_week_name"),
        is_weekend("date_day").alias("is_weekend"),
    )


FACT_COLUMNS = ("order_item_id", "order_id", "customer_id", "product_id", "order_date",
                "is_primary_item", "quantity", "unit_price_usd", "line_total_usd", "line_cogs_usd")


def _fact_select(lines: DataFrame) -> DataFrame:
    qty = F.lit(1).cast("int")
    return lines.select(
        "order_item_id", "order_id", "customer_id", "product_id", "order_date", "is_primary_item",
        qty.alias("quantity"),
        F.col("price_usd").alias("unit_price_usd"),
        (qty * F.col("price_usd")).cast("decimal(18,2)").alias("line_total_usd"),
        F.col("cogs_usd").alias("line_cogs_usd"),
    )


def fct_order_items(stg_items: DataFrame, stg_ord: DataFrame) -> DataFrame:
    """Every line with its order's customer and date; lines of missing orders keep nulls."""
    orders = stg_ord.select("order_id", "customer_id", as_date("created_at").alias("order_date"))
    return _fact_select(stg_items.join(orders, "order_id", "left"))


def fct_order_items_orphans(stg_items: DataFrame, stg_ord: DataFrame) -> DataFrame:
    """Fact rows whose order is missing: an anti-join, so only orphan lines are shuffled out."""
    orphans = stg_items.join(stg_ord.select("order_id"), "order_id", "left_anti")
    return _fact_select(orphans.select(
        "*", F.lit(None).cast("bigint").alias("customer_id"), F.lit(None).cast("date").alias("order_date")))


def fact_from_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return fct_order_items(stg_order_items(source(spark, source_dir, "order_items")),
                           stg_orders(source(spark, source_dir, "orders")))


def run_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_customers(stg_customers(source(spark, source_dir, "customers")))


def run_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_products(stg_products(source(spark, source_dir, "products")))


def run_fct_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_from_raw(spark, source_dir)


def run_fct_order_items_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return fct_order_items_orphans(stg_order_items(source(spark, source_dir, "order_items")),
                                   stg_orders(source(spark, source_dir, "orders")))


# Reference SQL (DuckDB dialect) over the raw tables, for tests.
DIM_CUSTOMERS_SQL = """
SELECT user_id AS customer_id, first_name, last_name, email,
       billing_street_address, billing_city, billing_state, billing_postal_code, billing_country,
       shipping_street_ddress AS shipping_street_address, shipping_city, shipping_state,
       shipping_postal_code, shipping_country, CAST(created_at AS DATE) AS customer_since
FROM shop_users
"""
DIM_PRODUCTS_SQL = """
SELECT product_id, product_name, description AS product_description,
       CAST(created_at AS DATE) AS product_launch_date
FROM products
"""
FCT_ORDER_ITEMS_SQL = """
SELECT i.order_item_id, i.order_id, o.user_id AS customer_id, i.product_id,
       CAST(o.created_at AS DATE) AS order_date, CAST(i.is_primary_item AS BOOLEAN) AS is_primary_item,
       CAST(1 AS INTEGER) AS quantity, i.price_usd AS unit_price_usd,
       i.price_usd AS line_total_usd, i.cogs_usd AS line_cogs_usd
FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id
"""
FCT_ORDER_ITEMS_ORPHANS_SQL = """
SELECT i.order_item_id, i.order_id, CAST(NULL AS BIGINT) AS customer_id, i.product_id,
       CAST(NULL AS DATE) AS order_date, CAST(i.is_primary_item AS BOOLEAN) AS is_primary_item,
       CAST(1 AS INTEGER) AS quantity, i.price_usd AS unit_price_usd,
       i.price_usd AS line_total_usd, i.cogs_usd AS line_cogs_usd
FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
"""
