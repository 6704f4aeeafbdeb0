"""Reading the shop's raw tables.

A raw table lives at ``<source_dir>/<name>.parquet`` (one file, or a folder of
part files on a cluster). Reads are lazy: column pruning and filter pushdown
reach the Parquet scan because every model selects only what it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eight tables the shop's source database hands over.
RAW_TABLES = (
    "website_sessions",
    "website_pageviews",
    "shop_users",
    "shop_orders",
    "order_items",
    "order_item_refunds",
    "products",
    "employees",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))
