"""The jobs run end to end over a folder of raw tables, each writing under a fresh run folder.

Each run function takes (spark, source_dir), writes only under a new folder of
the shared work root (see ``hamper.sources.workspace``) and catalog names no
other run uses, and returns the job's report or its published result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hamper.jobs.flow import warehouse_flow_run
from hamper.jobs.ingest import conformed_ingest
from hamper.jobs.mirror import row_count_reconciliation, schema_mirror, truncate_tables
from hamper.jobs.quarantine import quarantined_summary_run
from hamper.jobs.refresh import full_elt_run, refresh_summary
from hamper.jobs.sql_transform import sql_file_transform
from hamper.jobs.star import build_star_schema
from hamper.jobs.warehouse import verified_warehouse_copy
from hamper.plans.summary import conformed_inputs
from hamper.sources.catalog import create_schema, register_raw_tables, table_listing
from hamper.sources.sinks import VersionedTable
from hamper.sources.tables import read_table
from hamper.sources.workspace import new_run_dir, unique_name

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "sql")
SUMMARY_SQL_FILE = os.path.join(SQL_DIR, "monthly_sales_summary.sql")


def _ingest_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {"orders": read_table(spark, source_dir, "shop_orders"),
            "order_items": read_table(spark, source_dir, "order_items"),
            "products": read_table(spark, source_dir, "products")}


def _source_schema(spark: SparkSession, source_dir: str) -> str:
    schema = unique_name("shop_source")
    register_raw_tables(spark, source_dir, schema, location=new_run_dir(spark, "source_schema"))
    return schema


def run_conformed_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return conformed_ingest(spark, _ingest_sources(spark, source_dir), new_run_dir(spark, "conformed"))


def run_source_table_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_listing(spark, _source_schema(spark, source_dir))


def run_schema_mirror(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _source_schema(spark, source_dir)
    return schema_mirror(spark, src, unique_name("raw"), new_run_dir(spark, "raw"))


def run_row_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _source_schema(spark, source_dir)
    target = unique_name("raw")
    schema_mirror(spark, src, target, new_run_dir(spark, "raw"))
    return row_count_reconciliation(spark, src, target)


def run_verified_warehouse_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _source_schema(spark, source_dir)
    return verified_warehouse_copy(spark, src, new_run_dir(spark, "warehouse"))


def run_summary_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    table = VersionedTable(spark, new_run_dir(spark, "summary"))
    return refresh_summary(spark, *conformed_inputs(spark, source_dir), table)


def run_full_elt_run(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "elt")
    return full_elt_run(spark, _ingest_sources(spark, source_dir), f"{root}/conformed",
                        VersionedTable(spark, f"{root}/summary"))


def run_quarantined_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "quarantine")
    tables = [VersionedTable(spark, f"{root}/{name}") for name in ("clean", "quarantine", "summary")]
    return quarantined_summary_run(spark, _ingest_sources(spark, source_dir), f"{root}/conformed", *tables)


def run_star_schema_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_star_schema(spark, source_dir, unique_name("marts"), new_run_dir(spark, "marts"))


def run_warehouse_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_flow_run(spark, _source_schema(spark, source_dir), unique_name("shop"), new_run_dir(spark, "warehouse"))


def run_sql_file_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, items, products = conformed_inputs(spark, source_dir)
    output = VersionedTable(spark, new_run_dir(spark, "sql_output"))
    return sql_file_transform(spark, SUMMARY_SQL_FILE,
                              {"orders": orders, "order_items": items, "products": products}, output)


def run_truncate_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    schema = unique_name("scratch")
    create_schema(spark, schema, new_run_dir(spark, "scratch"))
    names = []
    for table in ("order_item_refunds", "employees"):
        read_table(spark, source_dir, table).write.format("parquet").saveAsTable(f"{schema}.{table}")
        names.append(f"{schema}.{table}")
    return truncate_tables(spark, names)


# Reference SQL (DuckDB dialect) over the raw tables, for tests of the job reports.
_RAW = ("website_sessions", "website_pageviews", "shop_users", "shop_orders", "order_items",
        "order_item_refunds", "products", "employees")
_IN_RAW = ", ".join(f"'{t}'" for t in _RAW)
CONFORMED_INGEST_SQL = """
SELECT 'orders' AS table_name, COUNT(*) AS rows_written FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items
UNION ALL SELECT 'products', COUNT(*) FROM products
"""
SOURCE_TABLE_DISCOVERY_SQL = f"""
SELECT table_name, CAST(COUNT(*) AS INTEGER) AS column_count FROM information_schema.columns
WHERE table_name IN ({_IN_RAW}) GROUP BY 1
"""
UPPERCASE_IDENTIFIERS_SQL = f"""
SELECT upper(table_name) AS table_name, CAST(ordinal_position AS INTEGER) AS column_position,
       upper(column_name) AS column_name, column_name AS source_column_name
FROM information_schema.columns WHERE table_name IN ({_IN_RAW})
"""
SCHEMA_MIRROR_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, COUNT(*) AS rows_copied FROM {t}" for t in _RAW)
ROW_COUNT_RECONCILIATION_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, TRUE AS matches FROM {t}"
    for t in _RAW)
QUARANTINED_SUMMARY_SQL = """
WITH lines AS (SELECT DISTINCT order_item_id, order_id, product_id, price_usd FROM order_items)
SELECT order_item_id, 'unknown_order' AS reason, order_id, product_id, price_usd FROM lines
WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL SELECT order_item_id, 'unknown_product', order_id, product_id, price_usd FROM lines
WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT order_item_id, 'missing_price', order_id, product_id, price_usd FROM lines WHERE price_usd IS NULL
"""
VERIFIED_WAREHOUSE_COPY_SQL = " UNION ALL ".join(
    f"SELECT '{t.upper()}' AS table_name, COUNT(*) AS rows_sent, COUNT(*) AS rows_landed FROM {t}" for t in _RAW)
STAR_SCHEMA_BUILD_SQL = """
SELECT 'unique_fct_order_items_order_item_id' AS test_name, COUNT(*) AS failures,
       CASE WHEN COUNT(*) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT order_item_id FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id
      WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL
SELECT 'not_null_fct_order_items_order_item_id', COUNT(*), CASE WHEN COUNT(*) = 0 THEN 'pass' ELSE 'fail' END
FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id WHERE order_item_id IS NULL
"""
_FACT_FAILURES = """(SELECT COUNT(*) FROM (SELECT order_item_id FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id
   WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) + (SELECT COUNT(*) FROM order_items WHERE order_item_id IS NULL)"""
WAREHOUSE_FLOW_SQL = " UNION ALL ".join([
    *[f"SELECT 'raw' AS layer, '{t.upper()}' AS object_name, 'table' AS object_type, COUNT(*) AS row_count, 0 AS failures FROM {t}" for t in _RAW],
    *[f"SELECT 'staging', '{view}', 'view', COUNT(*), 0 FROM {t}" for view, t in (
        ("stg_orders", "shop_orders"), ("stg_order_items", "order_items"), ("stg_products", "products"), ("stg_customers", "shop_users"))],
    "SELECT 'marts', 'dim_customers', 'table', COUNT(*), 0 FROM shop_users", "SELECT 'marts', 'dim_products', 'table', COUNT(*), 0 FROM products",
    "SELECT 'marts', 'dim_date', 'table', 3653, 0",
    f"SELECT 'marts', 'fct_order_items', 'table', COUNT(*), {_FACT_FAILURES} FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id"])
TRUNCATE_TABLES_SQL = """
SELECT 'order_item_refunds' AS table_name, COUNT(*) AS rows_before, CAST(0 AS BIGINT) AS rows_after
FROM order_item_refunds
UNION ALL SELECT 'employees', COUNT(*), 0 FROM employees
"""
