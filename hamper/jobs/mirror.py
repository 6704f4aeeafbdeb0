"""Schema mirror and row-count reconciliation between a source schema and its copy."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hamper.sources.catalog import create_schema, discover_tables
from hamper.sources.sinks import counted_write

MIRROR_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("rows_copied", T.LongType())])


def schema_mirror(spark: SparkSession, source_schema: str, target_schema: str,
                  target_location: str | None = None, parallel: int = 4) -> DataFrame:
    """Copy every base table of `source_schema` unchanged into `target_schema` (created if absent).

    Each copy replaces the earlier one of the same name; target tables whose
    source disappeared are left alone. Each table is one scan-and-write job
    with no shuffle; up to `parallel` tables are copied at once, so small tables
    do not leave the cluster idle while a large one is copied. Returns the row
    count of each new copy, read back from it.
    """
    create_schema(spark, target_schema, target_location)

    def copy(name: str) -> tuple[str, int]:
        target = f"{target_schema}.{name}"
        counted_write(spark.table(f"{source_schema}.{name}"), name,
                      lambda d: d.write.mode("overwrite").format("parquet").saveAsTable(target))
        return name, spark.table(target).count()

    names = discover_tables(spark, source_schema)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        report = list(pool.map(copy, names))
    return spark.createDataFrame(report, MIRROR_SCHEMA)


def row_count_reconciliation(spark: SparkSession, source_schema: str, target_schema: str,
                             tables: list[str] | None = None) -> DataFrame:
    """Source and target row counts per table; a missing copy has a null target count."""
    names = tables or discover_tables(spark, source_schema)
    existing = {t.name for t in spark.catalog.listTables(target_schema)} if spark.catalog.databaseExists(
        target_schema) else set()
    parts = []
    for name in names:
        parts.append(spark.table(f"{source_schema}.{name}").agg(
            F.lit(name).alias("table_name"), F.lit("source").alias("side"), F.count(F.lit(1)).alias("n")))
        if name in existing:
            parts.append(spark.table(f"{target_schema}.{name}").agg(
                F.lit(name).alias("table_name"), F.lit("target").alias("side"), F.count(F.lit(1)).alias("n")))
    counts = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        F.max(F.when(F.col("side") == "source", F.col("n"))).alias("source_rows"),
        F.max(F.when(F.col("side") == "target", F.col("n"))).alias("target_rows"))
    return counts.withColumn("matches", F.coalesce(F.col("source_rows") == F.col("target_rows"), F.lit(False)))


TRUNCATE_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                                T.StructField("rows_before", T.LongType()),
                                T.StructField("rows_after", T.LongType())])


class TruncateError(RuntimeError):
    pass


def truncate_tables(spark: SparkSession, tables: list[str]) -> DataFrame:
    """Empty each named table, keeping its schema; a view or missing name raises before any change."""
    for name in tables:
        if not spark.catalog.tableExists(name):
            raise TruncateError(f"table '{name}' does not exist")
        db, _, tbl = name.rpartition(".")
        kinds = [t.tableType for t in spark.catalog.listTables(db or None) if t.name == tbl.lower()]
        if not kinds or kinds[0].upper() == "VIEW" or spark.catalog.getTable(name).isTemporary:
            raise TruncateError(f"'{name}' is not a base table")
    before = {name: spark.table(name).count() for name in tables}
    for name in tables:
        spark.sql(f"TRUNCATE TABLE {name}")
        spark.catalog.refreshTable(name)
    rows = [(name.rpartition(".")[2], before[name], spark.table(name).count()) for name in tables]
    return spark.createDataFrame(rows, TRUNCATE_SCHEMA)
