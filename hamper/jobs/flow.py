"""The warehouse flow in one run: mirror the source, copy it verified, build the star schema on the copy, switch over."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hamper.jobs.mirror import schema_mirror
from hamper.jobs.warehouse import verified_warehouse_copy
from hamper.operators.conform import ascii_upper
from hamper.operators.quality import not_null_failures, unique_failures
from hamper.plans.marts import dim_customers, dim_date, dim_products, fct_order_items
from hamper.plans.staging import SOURCES, STAGING
from hamper.sources.catalog import create_schema, discover_tables

LAYERS = ("raw", "staging", "marts")
FACT, FACT_KEY = "fct_order_items", "order_item_id"


def point_table(spark: SparkSession, table: str, path: str) -> None:
    """Let the catalog table show the Parquet files at `path`; files it showed before are left alone."""
    if spark.catalog.tableExists(table) and spark.table(table).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")  # an external table: its files stay
        spark.catalog.createTable(table, path=path, source="parquet")
    spark.catalog.refreshTable(table)


def warehouse_flow_run(spark: SparkSession, source_schema: str, warehouse: str, root: str) -> DataFrame:
    """Run the whole flow from the tables of `source_schema` into the schemas `<warehouse>_raw`, `_staging` and `_marts`.

    Every run writes new folders under `root`. Catalog tables are pointed at them only when the mirror, the
    verified copy and all marts are complete, so a run that fails leaves raw, staging and mart tables as the
    last good one left them. The switch itself is a few catalog updates, the marts right after each other; a
    run that stops among them is put right by the next. Returns `flow_report`.
    """
    run, mirror = f"{root.rstrip('/')}/{uuid.uuid4().hex[:12]}", f"{warehouse}_mirror"
    schema_mirror(spark, source_schema, mirror, f"{root.rstrip('/')}/mirror")
    names = [ascii_upper(name) for name in discover_tables(spark, source_schema)]
    verified_warehouse_copy(spark, mirror, f"{run}/raw", tables=[name.lower() for name in names])
    staged = {view: spark.read.parquet(f"{run}/raw/{ascii_upper(SOURCES[logical])}").selectExpr(*columns)
              for view, (logical, columns) in STAGING.items()}
    marts = {"dim_customers": dim_customers(staged["stg_customers"]), "dim_products": dim_products(staged["stg_products"]),
             "dim_date": dim_date(spark), FACT: fct_order_items(staged["stg_order_items"], staged["stg_orders"])}
    for name, df in marts.items():
        df.write.parquet(f"{run}/marts/{name}")

    for layer in LAYERS:
        create_schema(spark, f"{warehouse}_{layer}", f"{root.rstrip('/')}/{layer}")
    for name in names:
        point_table(spark, f"{warehouse}_raw.{name}", f"{run}/raw/{name}")
    for view, (logical, columns) in STAGING.items():
        spark.sql(f"CREATE OR REPLACE VIEW {warehouse}_staging.{view} AS "
                  f"SELECT {', '.join(columns)} FROM {warehouse}_raw.{SOURCES[logical]}")
    for name in marts:
        point_table(spark, f"{warehouse}_marts.{name}", f"{run}/marts/{name}")
    return flow_report(spark.newSession(), warehouse)


def flow_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row per object of the three schemas: (layer, object_name, object_type, row_count, failures).

    failures counts the failing rows of the unique and not-null tests on the fact's key; other objects have 0.
    """
    rows = []
    for layer in LAYERS:
        for found in spark.catalog.listTables(f"{warehouse}_{layer}"):
            if found.isTemporary:
                continue
            table = spark.table(f"{warehouse}_{layer}.{found.name}")
            failures = sum(df.count() for df in (unique_failures(table, FACT_KEY), not_null_failures(table, FACT_KEY))
                           ) if found.name == FACT else 0
            rows.append((layer, ascii_upper(found.name) if layer == "raw" else found.name,
                         "view" if found.tableType == "VIEW" else "table", table.count(), failures))
    return spark.createDataFrame(rows, "layer string, object_name string, object_type string, row_count long, failures long")
