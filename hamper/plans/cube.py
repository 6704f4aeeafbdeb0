"""Sales cube: orders, customers and revenue by quarter, product and billing state, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.functions.money import money_sum, money_sum_or_zero
from hamper.plans.marts import dim_customers, fact_from_raw
from hamper.plans.staging import source, stg_customers

ATTRIBUTES = {"by_quarter": "quarter_start", "by_product": "product_id", "by_state": "billing_state"}


def sales_cube(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per combination of values for each of the eight subsets of the three attributes.

    `facts` are order lines and `customers` the customer dimension; lines sharing an order_item_id are
    copies and count once. The by_ flags tell an attribute that a row is not split by from one that is null
    in the data. Distinct orders and customers are counted by narrowing the groups step by step, from order
    to customer to cube row: an order has one customer, so its counts can be added up. Each line is copied
    once per subset, and no group is collected for its distinct values. Without lines there are no rows.
    """
    lines = facts.dropDuplicates(["order_item_id"]).select(
        F.trunc("order_date", "quarter").alias("quarter_start"), "product_id", "customer_id", "order_id", "line_total_usd")
    states = customers.select("customer_id", "billing_state")
    # Lines of one order and product are added up first: fewer rows to copy for the eight subsets.
    lines = lines.groupBy("order_id", "customer_id", "quarter_start", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), money_sum("line_total_usd").alias("revenue_usd"))
    known = lines.where(F.col("customer_id").isNotNull()).join(states, "customer_id", "left")
    unknown = lines.where(F.col("customer_id").isNull()).withColumn("billing_state", F.lit(None).cast("string"))
    names = list(ATTRIBUTES.values())
    subsets = [[c for i, c in enumerate(names) if subset >> i & 1] for subset in range(8)]
    flags = [(F.grouping(c) == 0).alias(flag) for flag, c in ATTRIBUTES.items()]
    keys = [*ATTRIBUTES, *names]
    sums = [F.sum("lines").alias("lines"), money_sum("revenue_usd").alias("revenue_usd")]
    orders = known.unionByName(unknown).groupingSets(
        [[*subset, "customer_id", "order_id"] for subset in subsets], *names, "customer_id", "order_id").agg(*flags, *sums)
    buyers = orders.groupBy(*keys, "customer_id").agg(F.count("order_id").alias("orders"), *sums)
    return buyers.groupBy(*keys).agg(
        F.sum("lines").alias("lines"), F.sum("orders").alias("orders"), F.count("customer_id").alias("customers"),
        money_sum_or_zero("revenue_usd").alias("revenue_usd"))


def run_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_cube(fact_from_raw(spark, source_dir), dim_customers(stg_customers(source(spark, source_dir, "customers"))))


# Reference SQL (DuckDB dialect) over the raw tables, for tests.
SALES_CUBE_SQL = """
WITH facts AS (
  SELECT DISTINCT i.order_item_id, CAST(date_trunc('quarter', o.created_at) AS DATE) AS quarter_start, i.product_id,
         u.billing_state, i.order_id, o.user_id, i.price_usd
  FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id LEFT JOIN shop_users u ON o.user_id = u.user_id)
SELECT GROUPING(quarter_start) = 0 AS by_quarter, GROUPING(product_id) = 0 AS by_product, GROUPING(billing_state) = 0 AS by_state,
       quarter_start, product_id, billing_state, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT user_id) AS customers, CAST(COALESCE(SUM(price_usd), 0) AS DECIMAL(38,2)) AS revenue_usd
FROM facts GROUP BY CUBE (quarter_start, product_id, billing_state)
"""
