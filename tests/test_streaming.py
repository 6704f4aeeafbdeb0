"""Streaming jobs give the whole-table answer across many micro-batches and a restart."""

import datetime as dt
import os
import uuid

import pandas as pd
import pyarrow.parquet as pq
import pytest

from frames import diff_rows, duckdb_rows, spark_rows
from hamper.operators.conform import ORDER_ITEMS_CONTRACT, ORDERS_CONTRACT, PRODUCTS_CONTRACT, conform
from hamper.plans.summary import MONTHLY_SALES_SUMMARY_SQL, NET_MONTHLY_REVENUE_SQL
from hamper.sources.sinks import PartitionedTable
from hamper.sources.tables import read_table, table_path
from hamper.streaming import orders as order_streams
from hamper.streaming import pageviews as pv
from hamper.streaming.feeds import stream_table
from hamper.streaming.runs import (ORDER_SESSION_STREAM_JOIN_SQL, PAGEVIEW_STREAM_DEDUP_SQL,
                                   PAGEVIEW_STREAM_HOURLY_COUNTS_SQL, PAGEVIEW_STREAM_SESSION_ACTIVITY_SQL)

CHUNKS = 5


def _split(source_dir: str, name: str, folder: str, chunks: int = CHUNKS) -> list[str]:
    """Cut a table into `chunks` files in row (arrival) order; returns the file paths."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(table_path(source_dir, name))
    step = -(-table.num_rows // chunks)
    paths = []
    for i in range(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage(paths: list[str], folder: str, upto: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        dest = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(dest):
            os.link(p, dest)


@pytest.fixture(scope="module")
def source(data_dir):
    return f"{data_dir}/odd"


def _run_in_two_starts(spark, scratch, source, table, job):
    """Split `table`, stream the first two chunks, stop, then restart from the checkpoint for the rest."""
    root = f"{scratch}/stream-{uuid.uuid4().hex[:8]}"
    parts = _split(source, table, f"{root}/parts")
    live = f"{root}/live"
    _stage(parts, live, 2)
    job(stream_table(spark, live, max_files_per_trigger=1), root)
    _stage(parts, live, len(parts))
    job(stream_table(spark, live, max_files_per_trigger=1), root)
    return root


def test_hourly_counts(spark, scratch, source):
    root = _run_in_two_starts(spark, scratch, source, "website_pageviews",
                              lambda s, r: pv.run_hourly_counts(s, f"{r}/sink", f"{r}/cp"))
    got = spark_rows(pv.read_hourly_counts(spark, f"{root}/sink"))
    assert diff_rows(got, duckdb_rows(PAGEVIEW_STREAM_HOURLY_COUNTS_SQL, source)) is None


def test_dedup(spark, scratch, source):
    root = _run_in_two_starts(spark, scratch, source, "website_pageviews",
                              lambda s, r: pv.run_dedup(s, f"{r}/sink", f"{r}/cp"))
    got = spark_rows(spark.read.parquet(f"{root}/sink"))
    assert diff_rows(got, duckdb_rows(PAGEVIEW_STREAM_DEDUP_SQL, source)) is None


def test_session_activity(spark, scratch, source):
    root = _run_in_two_starts(spark, scratch, source, "website_pageviews",
                              lambda s, r: pv.run_session_activity(s, f"{r}/sink", f"{r}/cp"))
    got = spark_rows(pv.read_session_activity(spark, f"{root}/sink"))
    assert diff_rows(got, duckdb_rows(PAGEVIEW_STREAM_SESSION_ACTIVITY_SQL, source)) is None


def test_session_activity_without_state_store_when_a_batch_runs_again(spark, monkeypatch, scratch):
    root = f"{scratch}/activity-{uuid.uuid4().hex[:8]}"
    at = [dt.datetime(2024, 1, 1, hour) for hour in range(6)]

    def arrive(*views):
        spark.createDataFrame(views, "website_pageview_id bigint, website_session_id bigint, created_at timestamp_ntz") \
            .coalesce(1).write.mode("append").parquet(f"{root}/live")

    def run():
        pv.run_session_activity(stream_table(spark, f"{root}/live", 1), f"{root}/sink", f"{root}/cp")

    arrive((1, 10, at[1]), (2, 10, at[2]), (2, 10, at[2]), (3, 11, at[3]), (None, 12, at[3]), (4, None, at[4]))
    run()
    # The second batch brings copies, an earlier view, and a session in another id range.
    arrive((2, 10, at[2]), (5, 10, at[0]), (None, 12, at[3]), (6, None, at[5]), (7_000_000, 2_000_000, at[5]))
    upsert = PartitionedTable.upsert

    def stopped(*args):
        upsert(*args)
        raise RuntimeError("stopped after writing")

    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "upsert", stopped)
        with pytest.raises(Exception, match="stopped after writing"):
            run()
    run()
    want = [(10, 3, at[0], at[2]), (11, 1, at[3], at[3]), (12, 1, at[3], at[3]), (None, 2, at[4], at[5]), (2_000_000, 1, at[5], at[5])]
    assert diff_rows(spark_rows(pv.read_session_activity(spark, f"{root}/sink")), want) is None
    assert not os.path.exists(f"{root}/cp/state")  # one entry per page view ever seen would outgrow the executors' memory


def test_single_file_is_streamed_by_its_address(spark, data_dir, scratch):
    path = table_path(f"{data_dir}/sf0.001", "website_pageviews")
    for i, address in enumerate((path, f"file://{path}")):
        root = f"{scratch}/by-address-{i}"
        pv.run_dedup(stream_table(spark, address), f"{root}/sink", f"{root}/cp")
        assert spark.read.parquet(f"{root}/sink").count() == len(set(pq.read_table(path)["website_pageview_id"].to_pylist()))


def test_order_summary_lines_before_orders(spark, scratch, source):
    root = f"{scratch}/orders-{uuid.uuid4().hex[:8]}"
    order_parts = _split(source, "shop_orders", f"{root}/orders_parts")
    item_parts = _split(source, "order_items", f"{root}/items_parts")
    products = conform(read_table(spark, source, "products"), PRODUCTS_CONTRACT)
    # Lines arrive in full first, orders afterwards in two starts.
    _stage(item_parts, f"{root}/items", len(item_parts))
    _stage(order_parts, f"{root}/orders", 1)
    for upto in (1, len(order_parts)):
        _stage(order_parts, f"{root}/orders", upto)
        order_streams.run_order_summary(stream_table(spark, f"{root}/orders", 2),
                                        stream_table(spark, f"{root}/items", 2), products, root, f"{root}/cp")
    got = spark_rows(order_streams.read_order_summary(spark, root))
    assert diff_rows(got, duckdb_rows(MONTHLY_SALES_SUMMARY_SQL, source)) is None


def test_refund_net_revenue(spark, scratch, source):
    orders = conform(read_table(spark, source, "shop_orders"), ORDERS_CONTRACT)
    items = conform(read_table(spark, source, "order_items"), ORDER_ITEMS_CONTRACT)
    products = conform(read_table(spark, source, "products"), PRODUCTS_CONTRACT)
    root = _run_in_two_starts(
        spark, scratch, source, "order_item_refunds",
        lambda s, r: order_streams.run_refund_net_revenue(s, orders, items, products, r, f"{r}/cp"))
    got = spark_rows(order_streams.read_refund_net_revenue(spark, root))
    assert diff_rows(got, duckdb_rows(NET_MONTHLY_REVENUE_SQL, source)) is None


def test_order_attribution(spark, scratch, source):
    root = f"{scratch}/attr-{uuid.uuid4().hex[:8]}"
    s_parts = _split(source, "website_sessions", f"{root}/s_parts")
    o_parts = _split(source, "shop_orders", f"{root}/o_parts")
    # Orders run ahead of their sessions: all orders first, sessions in two starts.
    _stage(o_parts, f"{root}/orders", len(o_parts))
    for upto in (2, len(s_parts)):
        _stage(s_parts, f"{root}/sessions", upto)
        order_streams.run_order_attribution(stream_table(spark, f"{root}/sessions", 2),
                                            stream_table(spark, f"{root}/orders", 2), root, f"{root}/cp")
    got = spark_rows(order_streams.read_order_attribution(spark, root))
    assert diff_rows(got, duckdb_rows(ORDER_SESSION_STREAM_JOIN_SQL, source)) is None


def test_late_rows_match_arrival_order_rule(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    got = spark_rows(pv.late_rows(read_table(spark, source, "website_pageviews"), "1 hour")
                     .select("window_start", "pageview_url", "late_pageviews"))
    table = pq.read_table(table_path(source, "website_pageviews")).to_pandas()
    seen = table["created_at"].cummax().shift(1)
    late = table[table["created_at"] < seen - pd.Timedelta(hours=1)]
    want = late.groupby([late["created_at"].dt.floor("h"), "pageview_url"]).size()
    want = [(k[0].to_pydatetime(), k[1], int(v)) for k, v in want.items()]
    assert diff_rows(got, want) is None


def test_late_rows_do_not_depend_on_files_or_chunks(spark, data_dir, scratch):
    source = table_path(f"{data_dir}/sf0.001", "website_pageviews")
    rows, folder = pq.read_table(source), f"{scratch}/views-in-files"
    os.makedirs(folder)
    for i, (begin, end) in enumerate([(0, 100), (100, 3000), (3000, 3001), (3001, len(rows))]):
        pq.write_table(rows.slice(begin, end - begin), f"{folder}/part-{i}.parquet")
        os.utime(f"{folder}/part-{i}.parquet", (1_700_000_000 + i,) * 2)
    whole = spark_rows(pv.late_rows(spark.read.parquet(source)))
    assert whole and diff_rows(spark_rows(pv.late_rows(spark.read.parquet(folder), chunk_rows=500)), whole) is None


def test_order_summary_when_lines_arrive_before_any_order(spark, data_dir, scratch):
    source, root = f"{data_dir}/sf0.001", f"{scratch}/lines-first"
    orders, items = read_table(spark, source, "shop_orders"), read_table(spark, source, "order_items")
    os.makedirs(f"{root}/orders")
    stream = lambda name, schema: spark.readStream.schema(schema).parquet(f"{root}/{name}")
    items.write.parquet(f"{root}/items")
    for _ in range(2):
        order_streams.run_order_summary(stream("orders", orders.schema), stream("items", items.schema),
                                        read_table(spark, source, "products"), root, f"{root}/checkpoint")
        orders.coalesce(1).write.mode("append").parquet(f"{root}/orders")
    got = spark_rows(order_streams.read_order_summary(spark, root))
    assert diff_rows(got, duckdb_rows(MONTHLY_SALES_SUMMARY_SQL, source)) is None
