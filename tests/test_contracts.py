"""Table contracts: renames, defaults, drift and duplicate names; the ingest job's refusals."""

import os

import pytest

from hamper.jobs.ingest import conformed_ingest
from hamper.operators.conform import (ORDER_ITEMS_CONTRACT, ORDERS_CONTRACT, DuplicateColumnError,
                                      EmptySourceError, SchemaDriftError, conform, drift_rows,
                                      uppercase_columns)


def test_rename_default_and_extras(spark):
    df = spark.createDataFrame([(1, 7, "2024-01-01", 3.5)], "order_id bigint, user_id bigint, created_at string, extra double")
    out = conform(df, ORDERS_CONTRACT)
    assert out.columns == ["order_id", "customer_id", "order_date", "extra", "status"]
    row = out.first()
    assert row["status"] == "completed" and row["customer_id"] == 7 and row["extra"] == 3.5


def test_existing_nulls_are_not_filled(spark):
    df = spark.createDataFrame([(1, 1, 1, None, None)],
                               "order_item_id bigint, order_id bigint, product_id bigint, quantity int, price_usd double")
    row = conform(df, ORDER_ITEMS_CONTRACT).first()
    assert row["quantity"] is None


def test_drift_names_table_and_columns(spark):
    df = spark.createDataFrame([(1, 1, 1)], "order_item_id bigint, order_id bigint, product_id bigint")
    with pytest.raises(SchemaDriftError) as err:
        conform(df, ORDER_ITEMS_CONTRACT)
    assert err.value.table == "order_items" and err.value.missing == ["price_usd"]
    assert "order_items" in str(err.value) and "price_usd" in str(err.value)


def test_names_are_case_sensitive():
    rows = drift_rows(["order_item_id", "order_id", "product_id", "Price_USD"], ORDER_ITEMS_CONTRACT)
    status = {r[1]: r[3] for r in rows}
    assert status["price_usd"] == "missing" and status["quantity"] == "defaulted"


def test_rename_onto_existing_name_raises(spark):
    df = spark.createDataFrame([(1, 2, 3)], "order_id bigint, user_id bigint, customer_id bigint")
    with pytest.raises(DuplicateColumnError):
        conform(df, ORDERS_CONTRACT)


def test_uppercase_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], "`id` bigint, `ID` bigint")
    with pytest.raises(DuplicateColumnError):
        uppercase_columns(df, "t")


def _sources(spark, orders=None, items=None):
    o = orders if orders is not None else spark.createDataFrame(
        [(1, 5, "2024-01-01")], "order_id bigint, user_id bigint, created_at string")
    i = items if items is not None else spark.createDataFrame(
        [(1, 1, 1, 9.99)], "order_item_id bigint, order_id bigint, product_id bigint, price_usd double")
    p = spark.createDataFrame([(1, "A")], "product_id bigint, product_name string")
    return {"orders": o, "order_items": i, "products": p}


def test_ingest_writes_all_three(spark, scratch):
    report = {r["table_name"]: r["rows_written"] for r in
              conformed_ingest(spark, _sources(spark), f"{scratch}/ingest-ok").collect()}
    assert report == {"orders": 1, "order_items": 1, "products": 1}
    assert spark.read.parquet(f"{scratch}/ingest-ok/products").columns == ["product_id", "product_name", "category_id"]


def test_ingest_refuses_empty_and_drift_before_writing(spark, scratch):
    empty = spark.createDataFrame([], "order_item_id bigint, order_id bigint, product_id bigint, price_usd double")
    with pytest.raises(EmptySourceError):
        conformed_ingest(spark, _sources(spark, items=empty), f"{scratch}/ingest-empty")
    assert not os.path.exists(f"{scratch}/ingest-empty")
    drifted = spark.createDataFrame([(1, 1, 1)], "order_item_id bigint, order_id bigint, product_id bigint")
    with pytest.raises(SchemaDriftError):
        conformed_ingest(spark, _sources(spark, items=drifted), f"{scratch}/ingest-drift")
    assert not os.path.exists(f"{scratch}/ingest-drift")
