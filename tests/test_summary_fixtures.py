"""The monthly summary on small hand-built tables, including joins and grouping edge cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from frames import diff_rows, spark_rows
from hamper.plans.summary import (monthly_sales_summary, net_monthly_revenue, summary_first_rows,
                                  summary_lookup, top_products_by_month)

ORDERS = "order_id bigint, customer_id bigint, order_date string, status string"
ITEMS = "order_item_id bigint, order_id bigint, product_id bigint, quantity int, price_usd decimal(18,2)"
PRODUCTS = "product_id bigint, product_name string, category_id int"


def test_basic_fixture(spark):
    orders = spark.createDataFrame([(1, 101, "2024-01-15", "complete"), (2, 102, "2024-01-20", "complete"),
                                    (3, 103, "2024-02-10", "complete")], ORDERS)
    items = spark.createDataFrame([(1, 1, 1, 2, Decimal("25.00")), (2, 2, 2, 1, Decimal("40.00")),
                                   (3, 3, 1, 3, Decimal("25.00"))], ITEMS)
    products = spark.createDataFrame([(1, "Classic Basket", 1), (2, "Gift Basket", 2)], PRODUCTS)
    got = monthly_sales_summary(orders, items, products)
    assert got.columns == ["month", "product_name", "total_revenue", "order_count", "avg_order_value",
                           "total_items_sold"]
    want = [(dt.date(2024, 1, 1), "Classic Basket", 50.0, 1, 50.0, 2),
            (dt.date(2024, 1, 1), "Gift Basket", 40.0, 1, 40.0, 1),
            (dt.date(2024, 2, 1), "Classic Basket", 75.0, 1, 75.0, 3)]
    assert diff_rows(spark_rows(got), want) is None
    jan = summary_lookup(got, "Classic Basket", "2024-01-01").collect()
    assert len(jan) == 1 and jan[0]["total_revenue"] == Decimal("50.00") and jan[0]["order_count"] == 1
    feb = summary_lookup(got, "Classic Basket", "2024-02-01").collect()
    assert feb[0]["total_items_sold"] == 3


@pytest.fixture
def edge_tables(spark):
    orders = spark.createDataFrame([
        (1, 1, "2024-01-31 23:59:59", "completed"), (2, 2, "2024-01-05 00:00:00", "cancelled"),
        (3, 3, "2024-02-01 00:00:00", "completed"), (4, 4, "2024-02-02 00:00:00", "completed")], ORDERS) \
        .withColumn("order_date", F.col("order_date").cast("timestamp_ntz"))
    items = spark.createDataFrame([
        (1, 1, 1, 1, Decimal("10.00")), (2, 1, 2, 2, Decimal("5.00")), (3, 1, 3, 1, Decimal("7.50")),
        (4, 2, 1, 1, Decimal("10.01")), (5, 3, 3, 2, None), (6, 3, 3, 1, Decimal("7.50")),
        (7, 99, 1, 1, Decimal("10.00")), (8, 3, 99, 1, Decimal("3.00"))], ITEMS)
    products = spark.createDataFrame([(1, "A", None), (2, "A", None), (3, "B", None)], PRODUCTS)
    return orders, items, products


def test_edge_fixture(spark, edge_tables):
    got = monthly_sales_summary(*edge_tables)
    want = [(dt.date(2024, 1, 1), "A", 30.01, 2, 15.005, 4),
            (dt.date(2024, 1, 1), "B", 7.50, 1, 7.5, 1),
            (dt.date(2024, 2, 1), "B", 7.50, 1, 7.5, 3)]
    assert diff_rows(spark_rows(got), want) is None


def test_partitioning_does_not_change_the_summary(spark, edge_tables):
    orders, items, products = edge_tables
    a = spark_rows(monthly_sales_summary(orders, items, products))
    b = spark_rows(monthly_sales_summary(orders.repartition(3), items.repartition(5, "product_id"), products))
    assert diff_rows(a, b) is None


def test_first_rows_sort_by_code_point_nulls_last(spark):
    rows = [(dt.date(2024, 1, 1), "b", None, 1, None, 1), (dt.date(2024, 1, 1), "B", None, 1, None, 1),
            (None, "A", None, 1, None, 1), (dt.date(2024, 1, 1), None, None, 1, None, 1)]
    df = spark.createDataFrame(rows, "month date, product_name string, total_revenue decimal(38,2), "
                                     "order_count bigint, avg_order_value double, total_items_sold bigint")
    got = [(r["month"], r["product_name"]) for r in summary_first_rows(df, 3).collect()]
    assert got == [(dt.date(2024, 1, 1), "B"), (dt.date(2024, 1, 1), "b"), (dt.date(2024, 1, 1), None)]


def test_top_products_ties_and_nulls(spark):
    rows = [(dt.date(2024, 1, 1), n, r, 1) for n, r in
            [("b", Decimal("5")), ("a", Decimal("5")), ("c", None), ("d", Decimal("9")), ("e", Decimal("1"))]]
    df = spark.createDataFrame(rows, "month date, product_name string, total_revenue decimal(38,2), order_count bigint")
    got = [(r["rank"], r["product_name"]) for r in top_products_by_month(df).orderBy("rank").collect()]
    assert got == [(1, "d"), (2, "a"), (3, "b")]


def test_net_revenue_counts_each_refund_once(spark, edge_tables):
    orders, items, products = edge_tables
    refunds = spark.createDataFrame([
        (1, 1, Decimal("4.00")), (1, 1, Decimal("4.00")),   # the same refund delivered twice
        (2, 7, Decimal("10.00")),                          # a line with no order: ignored
        (3, 3, None)],                                     # no amount: adds nothing
        "order_item_refund_id bigint, order_item_id bigint, refund_amount_usd decimal(18,2)")
    got = net_monthly_revenue(orders, items, products, refunds)
    want = [(dt.date(2024, 1, 1), "A", 30.01, 4.00, 26.01),
            (dt.date(2024, 1, 1), "B", 7.50, 0.0, 7.50),
            (dt.date(2024, 2, 1), "B", 7.50, 0.0, 7.50)]
    assert diff_rows(spark_rows(got), want) is None
