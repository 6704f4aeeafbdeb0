"""Properties of the fact and the summary on generated order data."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hamper.plans.marts import fct_order_items
from hamper.plans.staging import stg_order_items, stg_orders
from hamper.plans.summary import monthly_sales_summary

ORDER_SCHEMA = ("order_id bigint, created_at timestamp_ntz, website_session_id bigint, user_id bigint, "
                "primary_product_id bigint, items_purchased int, price_usd decimal(18,2), cogs_usd decimal(18,2)")
ITEM_SCHEMA = ("order_item_id bigint, created_at timestamp_ntz, order_id bigint, product_id bigint, "
               "is_primary_item bigint, price_usd decimal(18,2), cogs_usd decimal(18,2)")

prices = st.one_of(st.none(), st.decimals(min_value=0, max_value=500, places=2, allow_nan=False))
lines = st.lists(st.tuples(st.integers(1, 12), st.integers(1, 4), prices), min_size=1, max_size=25)
months = st.lists(st.integers(1, 12), min_size=12, max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=lines, months=months)
def test_fact_and_summary_properties(spark, lines, months):
    import datetime as dt
    orders = spark.createDataFrame(
        [(o, dt.datetime(2024, months[o - 1], 1 + o), None, o * 10, 1, 1, None, None) for o in range(1, 11)],
        ORDER_SCHEMA)
    items = spark.createDataFrame(
        [(i + 1, dt.datetime(2024, 1, 1), o, p, 1, price, None) for i, (o, p, price) in enumerate(lines)], ITEM_SCHEMA)
    fact = fct_order_items(stg_order_items(items), stg_orders(orders))
    # Order keys are unique, so the fact has exactly one row per line.
    assert fact.count() == len(lines)
    # Lines of orders 11 and 12 have no order: they keep null customer and date.
    orphans = sum(1 for o, _, _ in lines if o > 10)
    assert fact.where(F.col("order_date").isNull()).count() == orphans
    conformed_orders = orders.withColumnRenamed("created_at", "order_date")
    conformed_items = items.withColumn("quantity", F.lit(1))
    products = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A")], "product_id bigint, product_name string")
    summary = monthly_sales_summary(conformed_orders, conformed_items, products)
    # Summary revenue equals the revenue of the lines that join an order and a product.
    expected = sum((p for o, pid, p in lines if o <= 10 and pid in (1, 2, 3) and p is not None), Decimal(0))
    got = summary.agg(F.sum("total_revenue")).first()[0] or Decimal(0)
    assert got == expected
    units = sum(1 for o, pid, _ in lines if o <= 10 and pid in (1, 2, 3))
    assert (summary.agg(F.sum("total_items_sold")).first()[0] or 0) == units
