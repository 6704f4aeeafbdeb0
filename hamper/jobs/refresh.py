"""Summary refresh and the monthly ELT run.

The refresh builds the summary with one ``loaded_at`` for every row, writes it
as a new version, checks the written rows (at least one row, no nulls in the
seven columns, no repeated (month, product_name)) and only then publishes it.
On any failure readers keep the previous version, unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hamper.jobs.ingest import conformed_ingest, read_conformed
from hamper.jobs.sql_transform import select_from_file
from hamper.plans.summary import SUMMARY_COLUMNS, monthly_sales_summary, summary_audit, with_loaded_at
from hamper.sources.sinks import VersionedTable

SUMMARY_SCHEMA = ("month date, product_name string, total_revenue decimal(38,2), order_count bigint, "
                  "avg_order_value double, total_items_sold bigint, loaded_at timestamp_ntz")


class RefreshCheckError(RuntimeError):
    """The new summary failed a check; the previous one stays published."""


class EltRunError(RuntimeError):
    """A step of the monthly run failed; `step` names it."""

    def __init__(self, step: str, cause: BaseException):
        super().__init__(f"ELT run failed in {step}: {cause}")
        self.step = step


def check_summary(summary: DataFrame) -> None:
    """Raise RefreshCheckError unless the rows may be published (one aggregation pass)."""
    audit = summary_audit(summary).first().asDict()
    problems = []
    if audit["row_count"] == 0:
        problems.append("no rows")
    problems += [f"{c} has {audit['null_' + c]} nulls" for c in SUMMARY_COLUMNS if audit["null_" + c]]
    if audit["duplicate_keys"]:
        problems.append(f"{audit['duplicate_keys']} repeated (month, product_name) keys")
    if problems:
        raise RefreshCheckError("summary not published: " + "; ".join(problems))


def refresh_summary(spark: SparkSession, orders: DataFrame, items: DataFrame, products: DataFrame,
                    table: VersionedTable, loaded_at: dt.datetime | None = None,
                    view: str | None = None, sql_path: str | None = None) -> DataFrame:
    """Build, stage, check and publish the summary; returns what readers now see.

    With `sql_path`, that file's SELECT over orders, order_items and products defines the summary.

    With `view` (e.g. 'analytics.monthly_sales_summary'), that catalog view is
    repointed at the new version once it passes the checks.
    """
    stamp = loaded_at or dt.datetime.now().replace(microsecond=0)
    summary = monthly_sales_summary(orders, items, products) if sql_path is None else select_from_file(
        spark, sql_path, {"orders": orders, "order_items": items, "products": products})
    summary = with_loaded_at(summary, stamp).select(*SUMMARY_COLUMNS)
    path = table.stage(summary)
    check_summary(spark.read.parquet(path))
    table.publish(path, view)
    return table.read()


def full_elt_run(spark: SparkSession, raw: dict[str, DataFrame], conformed_root: str,
                 table: VersionedTable, loaded_at: dt.datetime | None = None,
                 view: str | None = None, sql_path: str | None = None) -> DataFrame:
    """Conformed ingest, then the summary refresh; a failed ingest skips the refresh.

    The conformed tables are laid out by order month and order-id range, so
    later month-scoped refreshes over them read only what they recompute.
    """
    try:
        conformed_ingest(spark, raw, conformed_root, partitioned=True)
    except Exception as exc:
        raise EltRunError("conformed_ingest", exc) from exc
    try:
        return refresh_summary(spark, *read_conformed(spark, conformed_root), table, loaded_at, view, sql_path)
    except Exception as exc:
        raise EltRunError("summary_refresh", exc) from exc
