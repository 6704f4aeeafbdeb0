"""Checks on the raw tables and the fact: contracts, counts, repeats, orphans and keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.functions.text import norm_key
from hamper.operators.conform import (CONTRACT_SOURCES, INGEST_CONTRACTS, ORDER_ITEMS_CONTRACT,
                                      ORDERS_CONTRACT, PRODUCTS_CONTRACT, conform,
                                      schema_drift_report, uppercase_identifiers)
from hamper.operators.quality import (duplicate_row_counts, not_null_failures, orphan_counts,
                                      unique_failures)
from hamper.plans.marts import fact_from_raw
from hamper.sources.tables import RAW_TABLES, read_table

# References between raw tables: (child table, child column, parent table, parent column).
REFERENCES = (
    ("website_pageviews", "website_session_id", "website_sessions", "website_session_id"),
    ("shop_orders", "website_session_id", "website_sessions", "website_session_id"),
    ("website_sessions", "user_id", "shop_users", "user_id"),
    ("shop_orders", "user_id", "shop_users", "user_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_item_refunds", "order_id", "shop_orders", "order_id"),
    ("order_item_refunds", "order_item_id", "order_items", "order_item_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("shop_orders", "primary_product_id", "products", "product_id"),
    ("employees", "manager_id", "employees", "employee_id"),
)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every table and whether it is empty."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for name, df in tables.items()]
    counts = reduce(DataFrame.unionByName, parts)
    return counts.withColumn("is_empty", F.col("row_count") == 0)


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [duplicate_row_counts(df, name) for name, df in tables.items()])


def orphan_reference_report(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    parts = [orphan_counts(tables[ct], cc, tables[pt], pc, f"{ct}.{cc}", f"{pt}.{pc}")
             for ct, cc, pt, pc in references]
    return reduce(DataFrame.unionByName, parts)


def duplicate_customer_emails(users: DataFrame) -> DataFrame:
    """E-mails (trimmed, lower-cased) registered under two or more user ids."""
    keyed = users.select(norm_key("email").alias("email_key"), "user_id").where(F.col("email_key").isNotNull())
    return (keyed.groupBy("email_key").agg(F.count_distinct("user_id").alias("accounts"),
                                           F.min("user_id").alias("first_user_id"),
                                           F.max("user_id").alias("last_user_id"))
            .where(F.col("accounts") >= 2))


# -- runners over a folder of raw tables ------------------------------------

def raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in RAW_TABLES}


def run_conform_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform(read_table(spark, source_dir, "shop_orders"), ORDERS_CONTRACT)


def run_conform_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform(read_table(spark, source_dir, "order_items"), ORDER_ITEMS_CONTRACT)


def run_conform_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform(read_table(spark, source_dir, "products"), PRODUCTS_CONTRACT)


def run_schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = {c.table: read_table(spark, source_dir, CONTRACT_SOURCES[c.table]) for c in INGEST_CONTRACTS}
    return schema_drift_report(spark, sources)


def run_uppercase_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    return uppercase_identifiers(spark, raw_tables(spark, source_dir))


def run_source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return row_counts(raw_tables(spark, source_dir))


def run_duplicate_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_row_report(raw_tables(spark, source_dir))


def run_orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_reference_report(raw_tables(spark, source_dir))


def run_unique_key_test(spark: SparkSession, source_dir: str) -> DataFrame:
    return unique_failures(fact_from_raw(spark, source_dir), "order_item_id")


def run_not_null_test(spark: SparkSession, source_dir: str) -> DataFrame:
    return not_null_failures(fact_from_raw(spark, source_dir), "customer_id")


def run_duplicate_customer_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_customer_emails(read_table(spark, source_dir, "shop_users"))


# Reference SQL (DuckDB dialect) over the raw tables, for tests.
CONFORM_ORDERS_SQL = """
SELECT order_id, created_at AS order_date, website_session_id, user_id AS customer_id, primary_product_id,
       items_purchased, price_usd, cogs_usd, 'completed' AS status FROM shop_orders
"""
CONFORM_ORDER_ITEMS_SQL = "SELECT *, CAST(1 AS INTEGER) AS quantity FROM order_items"
CONFORM_PRODUCTS_SQL = "SELECT *, CAST(NULL AS INTEGER) AS category_id FROM products"
SOURCE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, COUNT(*) = 0 AS is_empty FROM {t}" for t in RAW_TABLES)
DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS row_count, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in RAW_TABLES)
ORPHAN_REFERENCE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{ct}.{cc}' AS child_column, '{pt}.{pc}' AS parent_column, COUNT(*) AS child_rows, "
    f"COUNT(*) FILTER (WHERE p.v IS NULL) AS orphan_rows, "
    f"COUNT(DISTINCT c.{cc}) FILTER (WHERE p.v IS NULL) AS orphan_values "
    f"FROM {ct} c LEFT JOIN (SELECT DISTINCT {pc} AS v FROM {pt}) p ON c.{cc} = p.v WHERE c.{cc} IS NOT NULL"
    for ct, cc, pt, pc in REFERENCES)
UNIQUE_KEY_TEST_SQL = """
SELECT order_item_id, COUNT(*) AS n_records
FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id
WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
"""
NOT_NULL_TEST_SQL = """
SELECT * FROM (
SELECT i.order_item_id, i.order_id, o.user_id AS customer_id, i.product_id,
       CAST(o.created_at AS DATE) AS order_date, CAST(i.is_primary_item AS BOOLEAN) AS is_primary_item,
       CAST(1 AS INTEGER) AS quantity, i.price_usd AS unit_price_usd,
       i.price_usd AS line_total_usd, i.cogs_usd AS line_cogs_usd
FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id) WHERE customer_id IS NULL
"""
DUPLICATE_CUSTOMER_EMAILS_SQL = """
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key, COUNT(DISTINCT user_id) AS accounts,
       MIN(user_id) AS first_user_id, MAX(user_id) AS last_user_id
FROM shop_users WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT user_id) >= 2
"""
SCHEMA_DRIFT_REPORT_SQL = """
SELECT * FROM (VALUES
 ('orders', 'order_id', 'order_id', 'present'), ('orders', 'customer_id', 'user_id', 'renamed'),
 ('orders', 'order_date', 'created_at', 'renamed'), ('orders', 'status', NULL, 'defaulted'),
 ('order_items', 'order_item_id', 'order_item_id', 'present'), ('order_items', 'order_id', 'order_id', 'present'),
 ('order_items', 'product_id', 'product_id', 'present'), ('order_items', 'quantity', NULL, 'defaulted'),
 ('order_items', 'price_usd', 'price_usd', 'present'), ('products', 'product_id', 'product_id', 'present'),
 ('products', 'product_name', 'product_name', 'present'), ('products', 'category_id', NULL, 'defaulted'))
 t(table_name, required_column, source_column, status)
"""
