"""Verified warehouse copy: every raw table under upper-cased names, with landed counts checked.

The warehouse is a folder of tables (``<root>/<TABLE>`` in any format Spark
writes) or a relational database reached through JDBC; either way the
upper-cased table name survives (Spark's session catalog would lower-case it).
Tables are copied one after another; the first failure stops the run and
earlier tables stay copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hamper.operators.conform import ascii_upper, uppercase_columns
from hamper.sources.catalog import discover_tables
from hamper.sources.sinks import counted_write


class CopyMismatchError(RuntimeError):
    def __init__(self, table: str, sent: int, landed: int):
        super().__init__(f"table '{table}': sent {sent} rows but {landed} landed")
        self.table, self.sent, self.landed = table, sent, landed


COPY_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                            T.StructField("rows_sent", T.LongType()),
                            T.StructField("rows_landed", T.LongType())])
RESUME_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("action", T.StringType()),
                              T.StructField("rows_landed", T.LongType())])


class PathWarehouse:
    """Tables as folders ``<root>/<TABLE>`` in any file format Spark writes."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", options: dict | None = None):
        self.spark, self.root, self.fmt, self.options = spark, root.rstrip("/"), fmt, options or {}

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, df: DataFrame, table: str) -> None:
        df.write.format(self.fmt).options(**self.options).mode("overwrite").save(self.location(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.format(self.fmt).options(**self.options).load(self.location(table))


class JdbcWarehouse:
    """Tables of a relational warehouse reached through Spark's JDBC source.

    Each task inserts its rows in batches of `batch_size`; the table is
    replaced (dropped and recreated from the DataFrame's schema) on each copy.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None, batch_size: int = 10_000):
        self.spark, self.url = spark, url
        self.properties = {"batchsize": str(batch_size), **(properties or {})}

    def location(self, table: str) -> str:
        return table

    def write(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(self.url, table, mode="overwrite", properties=self.properties)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties={**self.properties, "preferTimestampNTZ": "true"})


def _warehouse(spark: SparkSession, target, fmt: str, options: dict | None):
    return PathWarehouse(spark, target, fmt, options) if isinstance(target, str) else target


def copy_table(spark: SparkSession, source: DataFrame, name: str, target, fmt: str = "parquet",
               options: dict | None = None, write=None) -> tuple[int, int]:
    """Upper-case, overwrite, count what was sent and what landed; raise on a mismatch.

    `target` is a folder (a PathWarehouse in `fmt`) or a warehouse object.
    `write(df, location)` replaces the warehouse's own writer for sinks that need
    their own; the landed rows are always read back through the warehouse.
    """
    wh = _warehouse(spark, target, fmt, options)
    upper = uppercase_columns(source, name)
    table = ascii_upper(name)
    if write is None:
        sent = counted_write(upper, table, lambda d: wh.write(d, table))
    else:
        sent = counted_write(upper, table, lambda d: write(d, wh.location(table)))
    landed = wh.read(table).count()
    if sent != landed:
        raise CopyMismatchError(table, sent, landed)
    return sent, landed


def verified_warehouse_copy(spark: SparkSession, source_schema: str, target, fmt: str = "parquet",
                            options: dict | None = None, tables: list[str] | None = None,
                            write=None) -> DataFrame:
    """Copy the tables one after another; the first failure raises and stops the run."""
    names = tables if tables is not None else discover_tables(spark, source_schema)
    wh = _warehouse(spark, target, fmt, options)
    report = []
    for name in names:
        sent, landed = copy_table(spark, spark.table(f"{source_schema}.{name}"), name, wh, write=write)
        report.append((ascii_upper(name), sent, landed))
    return spark.createDataFrame(report, COPY_SCHEMA)


def _already_copied(source: DataFrame, name: str, wh) -> int | None:
    """Landed row count when the target is complete (upper-cased columns, same row count), else None."""
    try:
        target = wh.read(ascii_upper(name))
        if target.columns != [ascii_upper(c) for c in source.columns]:
            return None
        landed = target.count()
    except Exception:
        return None
    return landed if landed == source.count() else None


def resume_warehouse_copy(spark: SparkSession, source_schema: str, target, fmt: str = "parquet",
                          options: dict | None = None) -> DataFrame:
    """Copy only the tables not yet verified, so the end state equals one uninterrupted run."""
    wh = _warehouse(spark, target, fmt, options)
    report = []
    for name in discover_tables(spark, source_schema):
        source = spark.table(f"{source_schema}.{name}")
        landed = _already_copied(source, name, wh)
        if landed is not None:
            report.append((ascii_upper(name), "skipped", landed))
            continue
        _, landed = copy_table(spark, source, name, wh)
        report.append((ascii_upper(name), "copied", landed))
    return spark.createDataFrame(report, RESUME_SCHEMA)
