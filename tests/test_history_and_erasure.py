"""Customer history over successive extracts, erasure on request, and lines set aside."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from hamper.jobs.erasure import NamedIn, erase_customers
from hamper.jobs.history import DimensionHistory, ExtractError
from hamper.jobs.quarantine import quarantined_summary_run
from hamper.jobs.refresh import RefreshCheckError
from hamper.sources.sinks import VersionedTable
from hamper.sources.workspace import new_run_dir

SCHEMA = "customer_id long, email string, city string"
DAYS = [dt.date(2024, month, 1) for month in range(1, 7)]


def versions(history):
    return sorted(map(tuple, history.read().select("customer_id", "email", "city", "valid_from", "valid_to").collect()), key=str)


def replayed(extracts):
    """The same history, kept in a dictionary."""
    closed, current = [], {}
    for day, rows in extracts:
        new = {r[0]: r for r in rows}
        for key in [k for k, (row, _) in current.items() if new.get(k) != row]:
            row, start = current.pop(key)
            closed.append((*row, start, day))
        current |= {k: (row, day) for k, row in new.items() if k not in current}
    return sorted([*closed, *[(*row, start, None) for row, start in current.values()]], key=str)


def test_history_equals_a_replay(spark):
    rng = random.Random(3)
    extracts = [(day, [(i, rng.choice(["a", None]), rng.choice(["x", "X", None])) for i in range(40) if rng.random() < 0.8]) for day in DAYS]
    history = DimensionHistory(spark, new_run_dir(spark, "history"), "customer_id")
    for i, (day, rows) in enumerate(extracts):
        for _ in range(2):  # the second time changes nothing
            history.apply(spark.createDataFrame(rows + rows[:3], SCHEMA), day)
        assert versions(history) == replayed(extracts[: i + 1])


def test_history_after_a_stop_and_with_bad_extracts(spark, monkeypatch):
    history = DimensionHistory(spark, new_run_dir(spark, "history"), "customer_id")
    first, second = [(1, "a", "x"), (2, "b", None)], [(1, "a", "y"), (3, None, None)]
    history.apply(spark.createDataFrame(first, SCHEMA), DAYS[0])
    replace, calls = history._replace, []

    def stop_at_second(rows):
        calls.append(1)
        if len(calls) == 2:
            raise KeyboardInterrupt
        replace(rows)

    monkeypatch.setattr(history, "_replace", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        history.apply(spark.createDataFrame(second, SCHEMA), DAYS[1])
    monkeypatch.setattr(history, "_replace", replace)
    history.apply(spark.createDataFrame(second, SCHEMA), DAYS[1])
    want = replayed([(DAYS[0], first), (DAYS[1], second)])
    assert versions(history) == want
    for rows, day in (([], DAYS[2]), ([(1, "a", "y"), (1, "b", "y")], DAYS[2]), ([(None, "a", "y")], DAYS[2]), (first, DAYS[0])):
        with pytest.raises(ExtractError):
            history.apply(spark.createDataFrame(rows, SCHEMA), day)
    assert versions(history) == want
    # A corrected extract of the same day replaces what started that day.
    history.apply(spark.createDataFrame([(1, "a", "z"), (3, None, None)], SCHEMA), DAYS[1])
    assert versions(history) == replayed([(DAYS[0], first), (DAYS[1], [(1, "a", "z"), (3, None, None)])])


def shop(spark):
    root = new_run_dir(spark, "shop")
    rows = {"users": [(i, f"c{i}") for i in range(6)], "sessions": [(i % 8 if i % 3 else None, f"s{i // 2}") for i in range(40)],
            "orders": [(i % 5, "o") for i in range(10)] + [(None, "phone")] * 2}
    places = {}
    for name, own in rows.items():
        table = VersionedTable(spark, f"{root}/{name}")
        table.publish(table.stage(spark.createDataFrame(own, "user_id long, note string")))
        places[name] = NamedIn(table, remove_rows=name == "users")
    return rows, places


@pytest.mark.parametrize("stop_after", [1, 2, 5, 6])
def test_erasure_ends_the_same_wherever_it_stopped(spark, monkeypatch, stop_after):
    rows, places = shop(spark)
    requests, run_dir = spark.createDataFrame([(1,), (4,), (4,), (77,), (None,)], "user_id long"), new_run_dir(spark, "erasure")
    steps = []

    def counted(method):
        def run(self, *args):
            if len(steps) == stop_after:
                raise KeyboardInterrupt
            steps.append(1)
            return method(self, *args)
        return run

    with monkeypatch.context() as patch:
        for name in ("stage", "publish"):
            patch.setattr(VersionedTable, name, counted(getattr(VersionedTable, name)))
        if stop_after < 6:
            with pytest.raises(KeyboardInterrupt):
                erase_customers(spark, requests, places, run_dir)
    for _ in range(2):
        # After a stop the customers' own table may be rewritten; the ids noted by the first run count.
        report = erase_customers(spark, requests if stop_after == 6 else requests.limit(0), places, run_dir)
        gone = {1, 4}
        want = {"users": sorted([r for r in rows["users"] if r[0] not in gone], key=str)} | {
            name: sorted([(None if r[0] in gone else r[0], r[1]) for r in rows[name]], key=str) for name in ("sessions", "orders")}
        assert {n: sorted(map(tuple, p.table.read().collect()), key=str) for n, p in places.items()} == want
        changed = lambda name: sum(r[0] in gone for r in rows[name])
        assert sorted(map(tuple, report.collect())) == [("orders", 12, 12, changed("orders")), ("sessions", 40, 40, changed("sessions")), ("users", 6, 4, 0)]


def test_every_line_is_clean_or_set_aside(spark):
    orders = spark.createDataFrame([(1, 9, "2024-01-05"), (2, 9, "2024-02-05")], "order_id long, user_id long, created_at string")
    products = spark.createDataFrame([(1, "Basket"), (2, "Crate")], "product_id long, product_name string")
    price = Decimal("5.00")
    lines = [(1, 1, 1, price), (1, 1, 1, price), (2, 7, 1, price), (3, 2, 8, None), (4, 2, 2, None), (5, 2, 2, price)]
    items = spark.createDataFrame(lines, "order_item_id long, order_id long, product_id long, price_usd decimal(18,2)")
    root = new_run_dir(spark, "quarantine")
    clean, aside, summary = tables = [VersionedTable(spark, f"{root}/{name}") for name in ("clean", "aside", "summary")]
    run = lambda items: quarantined_summary_run(spark, {"orders": orders, "order_items": items, "products": products}, f"{root}/c", *tables)
    assert sorted((r.order_item_id, r.reason) for r in run(items).collect()) == [
        (2, "unknown_order"), (3, "missing_price"), (3, "unknown_product"), (4, "missing_price")]
    assert sorted(r.order_item_id for r in clean.read().collect()) == [1, 5]
    assert sorted((r.product_name, r.total_revenue) for r in summary.read().collect()) == [("Basket", price), ("Crate", price)]
    with pytest.raises(RefreshCheckError):
        run(items.where("price_usd is null"))
    assert (clean.read().count(), aside.read().count(), summary.read().count()) == (2, 4, 2)
