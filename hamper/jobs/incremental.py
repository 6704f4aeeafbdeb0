"""Incremental maintenance: keyed merges of order lines and month-scoped summary refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.functions.calendar import month_start
from hamper.functions.keys import order_bucket
from hamper.operators.conform import ORDER_ITEMS_CONTRACT, conform
from hamper.plans.summary import monthly_sales_summary
from hamper.sources.sinks import PartitionedTable

# Order lines are stored in buckets of consecutive ids, so a key always lives in
# one bucket and a merge rewrites only the buckets its batch touches.
LINE_BUCKET_WIDTH = 100_000


def _with_bucket(df: DataFrame, key: str, width: int) -> DataFrame:
    return df.withColumn("key_bucket", F.floor(F.col(key) / F.lit(width)).cast("bigint"))


LINE_SCHEMA = ("order_item_id bigint, created_at timestamp_ntz, order_id bigint, product_id bigint, is_primary_item bigint, "
               "price_usd decimal(18,2), cogs_usd decimal(18,2), quantity int, key_bucket bigint")
MONTH_SCHEMA = ("month date, product_name string, total_revenue decimal(38,2), order_count bigint, avg_order_value double, "
                "total_items_sold bigint")


def _lines_table(spark: SparkSession, target_root: str) -> PartitionedTable:
    return PartitionedTable(spark, target_root, LINE_SCHEMA, "key_bucket")


def load_order_lines(spark: SparkSession, df: DataFrame, target_root: str, width: int = LINE_BUCKET_WIDTH) -> None:
    """Initial load of conformed order lines (one row per id) into the bucketed target."""
    lines = conform(df, ORDER_ITEMS_CONTRACT).dropDuplicates(["order_item_id"])
    _lines_table(spark, target_root).replace(_with_bucket(lines, "order_item_id", width))


def upsert_order_lines(spark: SparkSession, batch: DataFrame, target_root: str,
                       width: int = LINE_BUCKET_WIDTH) -> None:
    """Merge a batch of raw lines by order_item_id: insert new ids, replace changed rows.

    Only the buckets the batch touches are read and rewritten. A merge that fails before its files are
    complete leaves the target as it was, and a repeated batch changes nothing.
    """
    lines = _with_bucket(conform(batch, ORDER_ITEMS_CONTRACT), "order_item_id", width)
    _lines_table(spark, target_root).upsert(lines, ["order_item_id"])


def read_order_lines(spark: SparkSession, target_root: str) -> DataFrame:
    return _lines_table(spark, target_root).read().drop("key_bucket")


def write_summary_by_month(spark: SparkSession, summary: DataFrame, root: str) -> None:
    """Publish summary rows month by month; the months present replace their earlier rows in one write."""
    PartitionedTable(spark, root, MONTH_SCHEMA, "month").replace(summary)


def read_summary_by_month(spark: SparkSession, root: str) -> DataFrame:
    return PartitionedTable(spark, root, MONTH_SCHEMA, "month").read()


def _order_month(orders: DataFrame):
    """The order's month: the stored partition column when the table is laid out by month."""
    return F.col("order_month") if "order_month" in orders.columns else month_start("order_date")


def touched_months(orders: DataFrame, batch_orders: DataFrame, batch_items: DataFrame) -> DataFrame:
    """Months of the batch's orders and of the orders its lines belong to."""
    direct = batch_orders.select(month_start("order_date").alias("month"))
    via_lines = (batch_items.select("order_id").distinct()
                 .join(orders.select("order_id", _order_month(orders).alias("month")), "order_id")
                 .select("month"))
    return direct.unionByName(via_lines).distinct()


def refresh_summary_months(spark: SparkSession, summary_path: str, orders: DataFrame, items: DataFrame,
                           products: DataFrame, batch_orders: DataFrame, batch_items: DataFrame) -> DataFrame:
    """Recompute only the months the batch touches and replace those months in one publish.

    `orders`, `items` and `products` are the full conformed tables (batch
    included); other months' files are not rewritten.
    """
    months = touched_months(orders, batch_orders, batch_items)
    scoped_orders = orders.withColumn("_m", _order_month(orders)) \
        .join(months.withColumnRenamed("month", "_m"), "_m", "left_semi").drop("_m")
    if "order_bucket" in items.columns:
        # Tables laid out by month and order-id range: these semi-joins prune whole folders.
        ranges = scoped_orders.select(order_bucket("order_id").alias("order_bucket")).distinct()
        items = items.join(ranges, "order_bucket", "left_semi")
    write_summary_by_month(spark, monthly_sales_summary(scoped_orders, items, products), summary_path)
    return read_summary_by_month(spark, summary_path)
