"""Jobs that write: atomic refresh, SQL file publish, warehouse copy, mirror, truncate, merges."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from frames import diff_rows, spark_rows
from hamper.jobs.incremental import (load_order_lines, read_order_lines, read_summary_by_month,
                                     refresh_summary_months, upsert_order_lines, write_summary_by_month)
from hamper.jobs.mirror import row_count_reconciliation, schema_mirror, truncate_tables, TruncateError
from hamper.jobs import sql_transform
from hamper.jobs.refresh import EltRunError, RefreshCheckError, full_elt_run, refresh_summary
from hamper.jobs.star import build_star_schema
from hamper.jobs.sql_transform import SqlTransformError, sql_file_transform
from hamper.jobs.warehouse import resume_warehouse_copy, verified_warehouse_copy
from hamper.plans.summary import monthly_sales_summary
from hamper.sources.catalog import NoTablesError, create_schema, discover_tables
from hamper.sources.sinks import PartitionedTable, VersionedTable, read_if_written
from hamper.sources.tables import read_table
from hamper.sources.workspace import new_run_dir, unique_name

ORDERS = "order_id bigint, customer_id bigint, order_date string, status string"
ITEMS = "order_item_id bigint, order_id bigint, product_id bigint, quantity int, price_usd decimal(18,2)"
PRODUCTS = "product_id bigint, product_name string, category_id int"


def _tables(spark, name_of_1="Classic Basket", price=Decimal("25.00")):
    orders = spark.createDataFrame([(1, 101, "2024-01-15", "c"), (2, 102, "2024-02-20", "c")], ORDERS)
    items = spark.createDataFrame([(1, 1, 1, 2, price), (2, 2, 2, 1, Decimal("40.00"))], ITEMS)
    products = spark.createDataFrame([(1, name_of_1, 1), (2, "Gift Basket", 2)], PRODUCTS)
    return orders, items, products


def _fresh(scratch, label):
    return f"{scratch}/{label}-{uuid.uuid4().hex[:8]}"


def test_refresh_publishes_then_keeps_old_on_failure(spark, scratch):
    table = VersionedTable(spark, _fresh(scratch, "summary"))
    first = spark_rows(refresh_summary(spark, *_tables(spark), table, dt.datetime(2024, 3, 1)))
    assert len(first) == 2 and all(r[-1] == dt.datetime(2024, 3, 1) for r in first)
    for bad in (_tables(spark, name_of_1=None), _tables(spark, price=None)):
        with pytest.raises(RefreshCheckError):
            refresh_summary(spark, *bad, table, dt.datetime(2024, 4, 1))
        assert diff_rows(spark_rows(table.read()), first) is None
    orders, items, products = _tables(spark)
    with pytest.raises(RefreshCheckError):
        refresh_summary(spark, orders.where("order_id > 100"), items, products, table)
    assert diff_rows(spark_rows(table.read()), first) is None


def test_refresh_rerun_changes_only_loaded_at(spark, scratch):
    table = VersionedTable(spark, _fresh(scratch, "summary"))
    a = spark_rows(refresh_summary(spark, *_tables(spark), table, dt.datetime(2024, 3, 1)))
    b = spark_rows(refresh_summary(spark, *_tables(spark), table, dt.datetime(2024, 3, 2)))
    assert diff_rows([r[:-1] for r in a], [r[:-1] for r in b]) is None
    assert {r[-1] for r in b} == {dt.datetime(2024, 3, 2)}


def test_sql_file_transform_replaces_only_on_success(spark, scratch, tmp_path):
    orders, items, products = _tables(spark)
    tables = {"orders": orders, "order_items": items, "products": products}
    out = VersionedTable(spark, _fresh(scratch, "sql"))
    sql = tmp_path / "t.sql"
    sql.write_text("SELECT product_id, SUM(price_usd) AS revenue FROM order_items GROUP BY product_id")
    first = spark_rows(sql_file_transform(spark, str(sql), tables, out))
    assert len(first) == 2
    sql.write_text("SELECT * FROM order_items WHERE order_id < 0")
    with pytest.raises(SqlTransformError):
        sql_file_transform(spark, str(sql), tables, out)
    sql.write_text("SELECT no_such_column FROM order_items")
    with pytest.raises(SqlTransformError):
        sql_file_transform(spark, str(sql), tables, out)
    assert diff_rows(spark_rows(out.read()), first) is None


@pytest.fixture
def source_schema(spark, scratch):
    schema = f"src_{uuid.uuid4().hex[:8]}"
    create_schema(spark, schema, _fresh(scratch, "src"))
    spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id bigint, name string") \
        .write.format("parquet").saveAsTable(f"{schema}.people")
    spark.createDataFrame([], "id bigint").write.format("parquet").saveAsTable(f"{schema}.empty_one")
    spark.sql(f"CREATE VIEW {schema}.people_view AS SELECT * FROM {schema}.people")
    return schema


def test_discovery_skips_views_and_refuses_empty(spark, scratch, source_schema):
    assert discover_tables(spark, source_schema) == ["empty_one", "people"]
    empty = f"none_{uuid.uuid4().hex[:8]}"
    create_schema(spark, empty, _fresh(scratch, "none"))
    with pytest.raises(NoTablesError):
        discover_tables(spark, empty)


def test_mirror_and_reconcile(spark, scratch, source_schema):
    target = f"raw_{uuid.uuid4().hex[:8]}"
    report = dict(spark_rows(schema_mirror(spark, source_schema, target, _fresh(scratch, "raw"))))
    assert report == {"empty_one": 0, "people": 3}
    rec = {r[0]: r[1:] for r in spark_rows(row_count_reconciliation(spark, source_schema, target))}
    assert rec == {"empty_one": (0, 0, True), "people": (3, 3, True)}
    spark.sql(f"DROP TABLE {target}.people")
    rec = {r[0]: r[1:] for r in spark_rows(row_count_reconciliation(spark, source_schema, target))}
    assert rec["people"] == (3, None, False)


def test_warehouse_copy_and_resume(spark, scratch, source_schema):
    root = _fresh(scratch, "wh")
    report = spark_rows(verified_warehouse_copy(spark, source_schema, root))
    assert sorted(report) == [("EMPTY_ONE", 0, 0), ("PEOPLE", 3, 3)]
    assert spark.read.parquet(f"{root}/PEOPLE").columns == ["ID", "NAME"]
    again = sorted(spark_rows(resume_warehouse_copy(spark, source_schema, root)))
    assert again == [("EMPTY_ONE", "skipped", 0), ("PEOPLE", "skipped", 3)]
    spark.range(1).write.mode("overwrite").parquet(f"{root}/PEOPLE")   # a broken target
    again = sorted(spark_rows(resume_warehouse_copy(spark, source_schema, root)))
    assert again == [("EMPTY_ONE", "skipped", 0), ("PEOPLE", "copied", 3)]


def test_truncate_keeps_schema_and_refuses_views(spark, source_schema):
    with pytest.raises(TruncateError):
        truncate_tables(spark, [f"{source_schema}.people", f"{source_schema}.people_view"])
    assert spark.table(f"{source_schema}.people").count() == 3
    rows = spark_rows(truncate_tables(spark, [f"{source_schema}.people"]))
    assert rows == [("people", 3, 0)]
    assert spark.table(f"{source_schema}.people").columns == ["id", "name"]
    spark.createDataFrame([(5, "z")], "id bigint, name string").write.insertInto(f"{source_schema}.people")
    assert spark.table(f"{source_schema}.people").count() == 1


def test_upsert_inserts_replaces_and_is_idempotent(spark, scratch):
    schema = ("order_item_id bigint, created_at timestamp_ntz, order_id bigint, product_id bigint, "
              "is_primary_item bigint, price_usd decimal(18,2), cogs_usd decimal(18,2)")
    t = dt.datetime(2024, 1, 1)
    first = spark.createDataFrame([(1, t, 1, 1, 1, Decimal("1.00"), None), (2, t, 1, 2, 0, Decimal("2.00"), None)], schema)
    batch = spark.createDataFrame([(2, t, 1, 2, 0, Decimal("2.50"), None), (2, t, 1, 2, 0, Decimal("2.50"), None),
                                   (300001, t, 9, 3, 1, Decimal("3.00"), None)], schema)
    root = _fresh(scratch, "lines")
    load_order_lines(spark, first, f"{root}/target")
    upsert_order_lines(spark, batch, f"{root}/target")
    upsert_order_lines(spark, batch, f"{root}/target")
    got = sorted((r["order_item_id"], float(r["price_usd"]), r["quantity"])
                 for r in read_order_lines(spark, f"{root}/target").collect())
    assert got == [(1, 1.0, 1), (2, 2.5, 1), (300001, 3.0, 1)]


def test_month_scoped_refresh_leaves_other_months(spark, scratch):
    orders, items, products = _tables(spark)
    path = f"{_fresh(scratch, 'bymonth')}/summary"
    write_summary_by_month(spark, monthly_sales_summary(orders.where("order_id = 1"), items.where("order_id = 1"),
                                                        products), path)
    january = lambda: [f for f in sorted(read_summary_by_month(spark, path).inputFiles()) if "month=2024-01-01" in f]
    jan_files = january()
    new_orders = spark.createDataFrame([(3, 103, "2024-02-21", "c")], ORDERS)
    new_items = spark.createDataFrame([(3, 3, 2, 1, Decimal("10.00"))], ITEMS)
    all_orders, all_items = orders.unionByName(new_orders), items.unionByName(new_items)
    out = refresh_summary_months(spark, path, all_orders, all_items, products,
                                 orders.where("order_id = 2").unionByName(new_orders),
                                 items.where("order_id = 2").unionByName(new_items))
    assert diff_rows(spark_rows(out), spark_rows(monthly_sales_summary(all_orders, all_items, products))) is None
    assert january() == jan_files
    assert diff_rows(spark_rows(read_summary_by_month(spark, path)), spark_rows(out)) is None


def test_copy_raises_on_lossy_sink_and_failed_write(spark, scratch, source_schema):
    from hamper.jobs.warehouse import CopyMismatchError
    from hamper.sources.sinks import WriteFailedError

    def lossy(df, path):
        df.where("ID = 1").write.mode("overwrite").parquet(path)

    def broken(df, path):
        raise OSError("sink unavailable")

    with pytest.raises(CopyMismatchError) as err:
        verified_warehouse_copy(spark, source_schema, _fresh(scratch, "wh"), tables=["people"], write=lossy)
    assert (err.value.table, err.value.sent, err.value.landed) == ("PEOPLE", 3, 2)
    assert "PEOPLE" in str(err.value)
    with pytest.raises(WriteFailedError) as err:
        verified_warehouse_copy(spark, source_schema, _fresh(scratch, "wh"), tables=["people"], write=broken)
    assert "PEOPLE" in str(err.value) and "sink unavailable" in str(err.value)


def test_refresh_repoints_a_catalog_view(spark, scratch):
    schema = f"analytics_{uuid.uuid4().hex[:8]}"
    create_schema(spark, schema, _fresh(scratch, "analytics"))
    table = VersionedTable(spark, _fresh(scratch, "summary"))
    view = f"{schema}.monthly_sales_summary"
    refresh_summary(spark, *_tables(spark), table, dt.datetime(2024, 3, 1), view=view)
    assert spark.table(view).count() == 2
    with pytest.raises(RefreshCheckError):
        refresh_summary(spark, *_tables(spark, name_of_1=None), table, view=view)
    assert {r["loaded_at"] for r in spark.table(view).collect()} == {dt.datetime(2024, 3, 1)}


def test_partitioned_table_replaces_only_what_changed(spark, scratch):
    table = PartitionedTable(spark, f"{scratch}/a b%20é", "k string, v bigint, part string", "part")
    rows = lambda *own: spark.createDataFrame(list(own), "k string, v bigint, part string")
    assert table.read().count() == 0
    table.replace(rows(("a", 1, "x y"), ("b", 1, "x y"), ("c", 1, None)))
    without_part = lambda: [f for f in sorted(table.read().inputFiles()) if "part=__HIVE" in f]
    other = without_part()
    for _ in range(2):  # a repeated write changes nothing
        table.upsert(rows(("a", 2, "x y"), ("a", 2, "x y"), ("d", 2, "z")), ["k"])
        assert sorted(spark_rows(table.read()), key=str) == [("a", 2, "x y"), ("b", 1, "x y"), ("c", 1, None), ("d", 2, "z")]
    table.upsert(rows(), ["k"])
    assert table.read().count() == 4 and without_part() == other


def test_command_line_exit_codes(spark, data_dir, scratch, capsys):
    from hamper.jobs.cli import run
    # sf0.001 has a summary group whose lines all lack a price: the run must fail.
    assert run(["elt", "--source-dir", f"{data_dir}/sf0.001", "--work-dir", _fresh(scratch, "cli")]) == 1
    assert "summary_refresh" in capsys.readouterr().err
    assert run(["mirror", "--source-dir", f"{data_dir}/sf0.001", "--work-dir", _fresh(scratch, "cli")]) == 0


def test_warehouse_copy_into_a_relational_database(spark, source_schema):
    from hamper.jobs.warehouse import JdbcWarehouse
    # An embedded in-memory Derby database stands in for the warehouse (no server involved).
    wh = JdbcWarehouse(spark, f"jdbc:derby:memory:wh_{uuid.uuid4().hex[:8]};create=true",
                       {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    report = sorted(spark_rows(verified_warehouse_copy(spark, source_schema, wh)))
    assert report == [("EMPTY_ONE", 0, 0), ("PEOPLE", 3, 3)]
    assert wh.read("PEOPLE").columns == ["ID", "NAME"]
    again = sorted(spark_rows(resume_warehouse_copy(spark, source_schema, wh)))
    assert again == [("EMPTY_ONE", "skipped", 0), ("PEOPLE", "skipped", 3)]


def test_create_table_if_absent_keeps_existing_rows(spark, scratch):
    from hamper.sources.catalog import create_table_if_absent
    schema = f"ddl_{uuid.uuid4().hex[:8]}"
    create_schema(spark, schema, _fresh(scratch, "ddl"))
    create_table_if_absent(spark, f"{schema}.t", "a BIGINT, b STRING")
    spark.createDataFrame([(1, "x")], "a bigint, b string").write.insertInto(f"{schema}.t")
    create_table_if_absent(spark, f"{schema}.t", "a BIGINT, b STRING")
    assert spark.table(f"{schema}.t").count() == 1


def test_partitioned_ingest_append_and_month_refresh(spark, data_dir, scratch):
    from hamper.jobs.ingest import append_conformed, conformed_ingest, read_conformed
    from hamper.operators.conform import ORDER_ITEMS_CONTRACT, ORDERS_CONTRACT, conform
    from hamper.plans.summary import SUMMARY_DATA_COLUMNS
    from hamper.sources.tables import read_table

    source = f"{data_dir}/sf0.001"
    raw = {"orders": read_table(spark, source, "shop_orders"), "order_items": read_table(spark, source, "order_items"),
           "products": read_table(spark, source, "products")}
    cut = F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    early = {"orders": raw["orders"].where(F.col("created_at") < cut),
             "order_items": raw["order_items"].where(F.col("created_at") < cut), "products": raw["products"]}
    late = {"orders": raw["orders"].where(F.col("created_at") >= cut),
            "order_items": raw["order_items"].where(F.col("created_at") >= cut)}
    root = _fresh(scratch, "conformed")
    conformed_ingest(spark, early, root, partitioned=True)
    summary_root = _fresh(scratch, "summary")
    write_summary_by_month(spark, monthly_sales_summary(*read_conformed(spark, root)), summary_root)
    appended = dict(spark_rows(append_conformed(spark, late, root)))
    assert appended == {"orders": late["orders"].count(), "order_items": late["order_items"].count()}
    orders, items, products = read_conformed(spark, root)
    assert "order_month" in orders.columns and "order_bucket" in items.columns
    out = refresh_summary_months(spark, summary_root, orders, items, products,
                                 conform(late["orders"], ORDERS_CONTRACT), conform(late["order_items"], ORDER_ITEMS_CONTRACT))
    full = monthly_sales_summary(*(conform(raw[t], c) for t, c in
                                   (("orders", ORDERS_CONTRACT), ("order_items", ORDER_ITEMS_CONTRACT))),
                                 raw["products"])
    assert diff_rows(spark_rows(out.select(*SUMMARY_DATA_COLUMNS)), spark_rows(full)) is None


def test_only_missing_tables_count_as_unwritten(spark, scratch):
    assert read_if_written(spark, f"{scratch}/nowhere") is None
    os.makedirs(f"{scratch}/damaged")
    with open(f"{scratch}/damaged/part-0.parquet", "wb") as file:
        file.write(b"deliberately not a Parquet file, made up for this test")
    with pytest.raises(Exception):
        read_if_written(spark, f"{scratch}/damaged")


def test_monthly_run_with_an_edited_statement(spark, data_dir, scratch, tmp_path):
    source, table = f"{data_dir}/sf0.001", VersionedTable(spark, f"{scratch}/edited-summary")
    raw = {"orders": read_table(spark, source, "shop_orders"), "order_items": read_table(spark, source, "order_items"),
           "products": read_table(spark, source, "products")}
    statement = tmp_path / "summary.sql"
    with open(os.path.join(os.path.dirname(sql_transform.__file__), "../sql/monthly_sales_summary.sql")) as file:
        text = file.read().replace("JOIN products USING (product_id)",
                                   "JOIN products USING (product_id) WHERE order_items.price_usd IS NOT NULL")
    statement.write_text(text)
    run = lambda i: full_elt_run(spark, raw, f"{scratch}/edited-{i}", table, sql_path=str(statement))
    first, again = run(1), run(2)
    data = [c for c in first.columns if c != "loaded_at"]
    assert first.count() > 0 and diff_rows(spark_rows(first.select(data)), spark_rows(again.select(data))) is None
    statement.write_text(text + "WHERE no_such_column = 1")
    with pytest.raises(EltRunError):
        run(3)
    with pytest.raises(EltRunError) as failed:
        full_elt_run(spark, {**raw, "orders": raw["orders"].limit(0)}, f"{scratch}/edited-4", table)
    assert failed.value.step == "conformed_ingest"
    assert diff_rows(spark_rows(table.read()), spark_rows(again)) is None
    assert not spark.catalog.tableExists("order_items")


def test_staging_views_outlast_the_session(spark, data_dir):
    source, schema = f"{data_dir}/sf0.001", unique_name("marts")
    build_star_schema(spark, source, schema, new_run_dir(spark, "marts"))
    later = spark.newSession()
    for view, table in {"stg_orders": "shop_orders", "stg_order_items": "order_items",
                        "stg_products": "products", "stg_customers": "shop_users"}.items():
        assert later.table(f"{schema}.{view}").count() == read_table(spark, source, table).count()
