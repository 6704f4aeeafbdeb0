"""Staging views: the raw tables under the marts' column names and types.

Each model is a single projection; Catalyst inlines it into whatever reads it,
so staging costs nothing beyond the columns the consumer actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hamper.sources.tables import read_table, table_path

# Logical source name -> physical raw table. 'customers' is the users table.
SOURCES = {
    "orders": "shop_orders",
    "order_items": "order_items",
    "products": "products",
    "customers": "shop_users",
}


def source(spark: SparkSession, source_dir: str, logical: str) -> DataFrame:
    """Read a raw table by its logical source name."""
    return read_table(spark, source_dir, SOURCES[logical])


_CREATED_AT = "CAST(created_at AS TIMESTAMP_NTZ) AS created_at"
_ADDRESS = ("street_address", "city", "state", "postal_code", "country")

# The projection of each view, as SQL, so that it also defines views that last in a catalog.
STAGING = {
    "stg_orders": ("orders", [
        "order_id", _CREATED_AT, "website_session_id", "user_id AS customer_id", "primary_product_id",
        "items_purchased", "price_usd AS order_total_usd", "cogs_usd AS order_cogs_usd"]),
    "stg_order_items": ("order_items", [
        "order_item_id", _CREATED_AT, "order_id", "product_id",
        "CAST(is_primary_item AS BOOLEAN) AS is_primary_item", "price_usd", "cogs_usd"]),
    "stg_products": ("products", [
        "product_id", _CREATED_AT, "product_name", "description AS product_description"]),
    # The source misspells the column of the shipping street.
    "stg_customers": ("customers", [
        "user_id AS customer_id", "first_name", "last_name", "email", *[f"billing_{part}" for part in _ADDRESS],
        "shipping_street_ddress AS shipping_street_address", *[f"shipping_{part}" for part in _ADDRESS[1:]],
        _CREATED_AT]),
}


def stg_orders(orders: DataFrame) -> DataFrame:
    return orders.selectExpr(*STAGING["stg_orders"][1])


def stg_order_items(items: DataFrame) -> DataFrame:
    return items.selectExpr(*STAGING["stg_order_items"][1])


def stg_products(products: DataFrame) -> DataFrame:
    return products.selectExpr(*STAGING["stg_products"][1])


def stg_customers(users: DataFrame) -> DataFrame:
    return users.selectExpr(*STAGING["stg_customers"][1])


def create_staging_views(spark: SparkSession, source_dir: str, schema: str) -> None:
    """Create or replace the four views in `schema`, over the raw tables of `source_dir`; they outlast the session."""
    for view, (logical, columns) in STAGING.items():
        path = table_path(source_dir, SOURCES[logical])
        spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.{view} AS SELECT {', '.join(columns)} FROM parquet.`{path}`")


def run_stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_orders(source(spark, source_dir, "orders"))


def run_stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_order_items(source(spark, source_dir, "order_items"))


def run_stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_products(source(spark, source_dir, "products"))


def run_stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_customers(source(spark, source_dir, "customers"))


# Reference SQL (DuckDB dialect) over the raw tables, for tests.
STG_ORDERS_SQL = """
SELECT order_id, CAST(created_at AS TIMESTAMP) AS created_at, website_session_id,
       user_id AS customer_id, primary_product_id, items_purchased,
       price_usd AS order_total_usd, cogs_usd AS order_cogs_usd
FROM shop_orders
"""
STG_ORDER_ITEMS_SQL = """
SELECT order_item_id, CAST(created_at AS TIMESTAMP) AS created_at, order_id, product_id,
       CAST(is_primary_item AS BOOLEAN) AS is_primary_item, price_usd, cogs_usd
FROM order_items
"""
STG_PRODUCTS_SQL = """
SELECT product_id, CAST(created_at AS TIMESTAMP) AS created_at, product_name,
       description AS product_description
FROM products
"""
STG_CUSTOMERS_SQL = """
SELECT user_id AS customer_id, first_name, last_name, email,
       billing_street_address, billing_city, billing_state, billing_postal_code, billing_country,
       shipping_street_ddress AS shipping_street_address, shipping_city, shipping_state,
       shipping_postal_code, shipping_country, CAST(created_at AS TIMESTAMP) AS created_at
FROM shop_users
"""
