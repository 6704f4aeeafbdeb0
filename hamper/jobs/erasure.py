"""Erase customers on request from every table that names them, keeping all sales figures."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.sources.sinks import VersionedTable, read_if_written

REPORT_COLUMNS = ["table_name", "rows_before", "rows_after", "rows_changed"]


class ErasureError(RuntimeError):
    """A requested id is still in a table that was rewritten."""


@dataclass
class NamedIn:
    """A table that names customers: its rows are removed (the customers' own table) or lose the name."""

    table: VersionedTable
    column: str = "user_id"
    remove_rows: bool = False


def _erased(df: DataFrame, ids: DataFrame, place: NamedIn) -> DataFrame:
    """`df` after the erasure. Only rows that name a customer are joined: rows without one would all meet in one task."""
    named = df.where(F.col(place.column).isNotNull())
    if place.remove_rows:
        return named.join(ids, place.column, "left_anti").unionByName(df.where(F.col(place.column).isNull()))
    marked = named.join(ids.withColumn("_requested", F.lit(True)), place.column, "left")
    name = F.when(F.col("_requested").isNull(), F.col(place.column)).alias(place.column)
    return marked.select(*[name if c == place.column else F.col(c) for c in df.columns]).unionByName(
        df.where(F.col(place.column).isNull()))


def erase_customers(spark: SparkSession, requests: DataFrame, places: dict[str, NamedIn], run_dir: str) -> DataFrame:
    """Erase the ids in the one column of `requests` from all `places`; returns a report with one row per table.

    Tables are rewritten one after another, each is checked before it replaces the old one, and readers see
    either. `run_dir` belongs to one set of requests: it keeps the requested ids, because they soon can no longer
    be looked up, and what was done to each table. A run that stopped is repeated with the same folder and
    carries on where it stopped; repeating a finished one changes nothing. Earlier versions of the tables
    stay on storage and have to be removed by whoever owns it.
    """
    root = run_dir.rstrip("/")
    ids = read_if_written(spark, f"{root}/requests")
    if ids is None:
        requests.toDF("_id").where(F.col("_id").isNotNull()).distinct().write.parquet(f"{root}/requests")
        ids = spark.read.parquet(f"{root}/requests")
    for name, place in places.items():
        own = ids.withColumnRenamed("_id", place.column)
        before = place.table.read()
        if before.join(own, place.column, "left_semi").isEmpty() and read_if_written(spark, f"{root}/report/{name}") is not None:
            continue
        found = before.join(own, place.column, "left_semi").count()
        path = place.table.stage(_erased(before, own, place))
        after = spark.read.parquet(path)
        rows, kept = before.count(), after.count()
        if not after.join(own, place.column, "left_semi").isEmpty() or kept != rows - found * place.remove_rows:
            raise ErasureError(f"table '{name}' was not replaced: the rewritten rows do not fit the requests")
        report = [(name, rows, kept, 0 if place.remove_rows else found)]
        # Noted before the switch: a run that stops in between finds the old table and writes the same again.
        spark.createDataFrame(report, "table_name string, rows_before long, rows_after long, rows_changed long") \
            .write.mode("overwrite").parquet(f"{root}/report/{name}")
        place.table.publish(path)
    return spark.read.parquet(*[f"{root}/report/{name}" for name in places]).select(*REPORT_COLUMNS)
