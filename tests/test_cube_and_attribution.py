"""The sales cube against eight plain groupings, and attribution for a customer with very many visits."""

import datetime as dt
import random
from collections import Counter, defaultdict

from frames import diff_rows, spark_rows
from hamper.jobs import flow
from hamper.jobs.flow import flow_report, warehouse_flow_run
from hamper.jobs.warehouse import CopyMismatchError
from hamper.plans.attribution import channel_attribution
from hamper.plans.cube import sales_cube
from hamper.sources.catalog import create_schema, register_raw_tables
from hamper.sources.tables import read_table
from hamper.sources.workspace import new_run_dir, unique_name

import pytest


def test_cube_equals_eight_groupings(spark):
    rng = random.Random(5)
    state = {c: rng.choice(["CA", "NY", None]) for c in range(6)}
    order = {o: (rng.choice([*range(8), None]), dt.date(2024, rng.randint(1, 12), 3)) for o in range(40)} | {99: (None, None)}
    facts = []
    for i in range(150):
        o = rng.choice(list(order))
        facts.append((i, o, order[o][0], rng.choice([1, 2, 3]), order[o][1], rng.choice([None, 5, 7])))
    rows = spark.createDataFrame(facts + facts[:30], "order_item_id long, order_id long, customer_id long, product_id long, "
                                                     "order_date date, price int")
    rows = rows.withColumn("line_total_usd", rows.price.cast("decimal(18,2)"))
    groups = defaultdict(list)
    for _, o, c, product, day, price in facts:
        values = (day and dt.date(2024, (day.month - 1) // 3 * 3 + 1, 1), product, state.get(c))
        for subset in range(8):
            flags = tuple(bool(subset >> i & 1) for i in range(3))
            groups[flags + tuple(v if f else None for v, f in zip(values, flags))].append((o, c, price or 0))
    want = [(*key, len(own), len({o for o, *_ in own}), len({c for _, c, _ in own} - {None}), float(sum(p for *_, p in own)))
            for key, own in groups.items()]
    found = sales_cube(rows, spark.createDataFrame(list(state.items()), "customer_id long, billing_state string"))
    assert diff_rows(spark_rows(found), want) is None
    assert sum(not (r.by_quarter or r.by_product or r.by_state) for r in found.collect()) == 1


def test_attribution_of_a_customer_with_very_many_visits(spark):
    rng = random.Random(9)
    at = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rng.randrange(90 * 86400))
    visits = [(rng.choice([1, 1, 1, 1, 2, None]), at(), rng.choice([" Ads", "ads", "mail", None])) for _ in range(3000)]
    orders = [(i, rng.choice([1, 1, 2, 3, None]), at(), rng.choice([10, None])) for i in range(200)]
    day, edge = dt.timedelta(days=30), dt.datetime(2024, 5, 1)
    orders.append((900, 4, edge, 10))
    visits += [(4, edge - day, "first"), (4, edge, "last"), (4, edge - day - dt.timedelta(microseconds=1), "early")]
    touched, shares, money = Counter(), Counter(), Counter()
    for _, user, placed, price in (o for o in orders if o[1] is not None):
        seen = Counter((s or "direct").strip().lower() for u, t, s in visits if u == user and placed - day <= t <= placed) or Counter([None])
        for source, n in seen.items():
            touched[source] += 1
            shares[source] += n / seen.total()
            money[source] += n / seen.total() * (price or 0)
    found = channel_attribution(
        spark.createDataFrame(orders, "order_id long, user_id long, created_at timestamp_ntz, price_usd int"),
        spark.createDataFrame(visits, "user_id long, created_at timestamp_ntz, utm_source string"))
    assert diff_rows(spark_rows(found), [(s, touched[s], shares[s], float(money[s])) for s in touched]) is None
    joins = [line for line in found._jdf.queryExecution().toString().split("\n") if "Join" in line and "day" in line]
    assert joins and all("user_id" in line for line in joins)  # a customer's days go to different tasks


def test_a_failed_flow_leaves_the_last_good_tables(spark, data_dir, monkeypatch):
    source, shop, root = unique_name("source"), unique_name("shop"), new_run_dir(spark, "flow")
    register_raw_tables(spark, f"{data_dir}/sf0.001", source, location=new_run_dir(spark, "source"))
    first = spark_rows(warehouse_flow_run(spark, source, shop, root))
    assert len(first) == 16
    spark.sql(f"ALTER TABLE {source}.products SET LOCATION '{data_dir}/odd/products.parquet'")
    monkeypatch.setattr(flow, "verified_warehouse_copy", lambda *a, **k: (_ for _ in ()).throw(CopyMismatchError("X", 1, 0)))
    with pytest.raises(CopyMismatchError):
        warehouse_flow_run(spark, source, shop, root)
    assert diff_rows(spark_rows(flow_report(spark.newSession(), shop)), first) is None
    monkeypatch.undo()
    again = {r.object_name: r.row_count for r in warehouse_flow_run(spark, source, shop, root).collect()}
    odd = read_table(spark, f"{data_dir}/odd", "products").count()
    assert again["dim_products"] == again["PRODUCTS"] == again["stg_products"] == odd
    empty = unique_name("empty")
    create_schema(spark, empty, new_run_dir(spark, "empty"))
    with pytest.raises(RuntimeError):
        warehouse_flow_run(spark, empty, shop, root)
    assert len(spark_rows(flow_report(spark.newSession(), shop))) == 16
