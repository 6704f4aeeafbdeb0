"""Conformed ingest: raw orders, lines and products, checked against their contracts, then written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hamper.functions.calendar import month_start
from hamper.functions.keys import order_bucket
from hamper.operators.conform import INGEST_CONTRACTS, conform, conformed_columns, require_rows
from hamper.sources.sinks import counted_write

REPORT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("rows_written", T.LongType())])


# Storage layout of the conformed tables when partitioned: orders by the month of
# the order, lines by order-id range, so a month-scoped refresh reads only the
# months and id ranges it recomputes.
LAYOUT = {
    "orders": ("order_month", lambda: month_start("order_date")),
    "order_items": ("order_bucket", lambda: order_bucket("order_id")),
}


def _write(df: DataFrame, table: str, path: str, mode: str, partitioned: bool) -> int:
    if partitioned and table in LAYOUT:
        col, expr = LAYOUT[table]
        # Rebalanced by folder, or every task would write a small file into every folder.
        return counted_write(df.withColumn(col, expr()), table,
                             lambda d: d.hint("rebalance", F.col(col)).write.mode(mode).partitionBy(col).parquet(path))
    return counted_write(df, table, lambda d: d.write.mode(mode).parquet(path))


def conformed_ingest(spark: SparkSession, sources: dict[str, DataFrame], target_root: str,
                     contracts=INGEST_CONTRACTS, partitioned: bool = False) -> DataFrame:
    """Check every source first (non-empty, no duplicate names, no drift), then write each one.

    `sources` maps a contract's table name ('orders', 'order_items',
    'products') to its raw DataFrame. Conformed tables replace those under
    ``<target_root>/<table>``, laid out by LAYOUT when `partitioned`. Returns
    one row per table with the rows written, counted during the write.
    """
    for contract in contracts:
        df = sources[contract.table]
        require_rows(df, contract.table)
        conformed_columns(df.columns, contract)
    report = []
    for contract in contracts:
        out = conform(sources[contract.table], contract)
        n = _write(out, contract.table, f"{target_root.rstrip('/')}/{contract.table}", "overwrite", partitioned)
        report.append((contract.table, n))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def append_conformed(spark: SparkSession, batch: dict[str, DataFrame], target_root: str,
                     contracts=INGEST_CONTRACTS) -> DataFrame:
    """Conform a batch of newly arrived rows (any of the tables) and append them to partitioned tables.

    A batch may be empty; its columns are still checked against the contract first.
    """
    chosen = [c for c in contracts if c.table in batch]
    for contract in chosen:
        conformed_columns(batch[contract.table].columns, contract)
    report = []
    for contract in chosen:
        out = conform(batch[contract.table], contract)
        n = _write(out, contract.table, f"{target_root.rstrip('/')}/{contract.table}", "append", True)
        report.append((contract.table, n))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def read_conformed(spark: SparkSession, target_root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    root = target_root.rstrip("/")
    return tuple(spark.read.parquet(f"{root}/{c.table}") for c in INGEST_CONTRACTS)
