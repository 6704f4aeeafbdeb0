"""Schemas (databases) in the Spark catalog: registering raw tables and discovering them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hamper.sources.tables import RAW_TABLES, table_path


class NoTablesError(RuntimeError):
    def __init__(self, schema: str):
        super().__init__(f"schema '{schema}' has no base tables")
        self.schema = schema


def create_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create the schema if absent; its managed tables live under `location` when given."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`{loc}")


def register_raw_tables(spark: SparkSession, source_dir: str, schema: str,
                        tables=RAW_TABLES, location: str | None = None) -> None:
    """Expose the Parquet tables of `source_dir` as external tables of `schema`."""
    create_schema(spark, schema, location)
    for name in tables:
        spark.catalog.createTable(f"{schema}.{name}", path=table_path(source_dir, name), source="parquet")


def discover_tables(spark: SparkSession, schema: str) -> list[str]:
    """Base tables of `schema` (views and temporary views excluded), in name order; raises when none."""
    found = sorted(t.name for t in spark.catalog.listTables(schema)
                   if not t.isTemporary and (t.tableType or "").upper() != "VIEW")
    if not found:
        raise NoTablesError(schema)
    return found


DISCOVERY_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                                 T.StructField("column_count", T.IntegerType())])


def table_listing(spark: SparkSession, schema: str) -> DataFrame:
    """One row per base table with its column count (from the catalog, no scan)."""
    rows = [(name, len(spark.table(f"{schema}.{name}").columns)) for name in discover_tables(spark, schema)]
    return spark.createDataFrame(rows, DISCOVERY_SCHEMA)


def create_table_if_absent(spark: SparkSession, name: str, columns_ddl: str, location: str | None = None,
                           using: str = "parquet") -> None:
    """Create `name` with the given columns only when it does not exist; an existing table is untouched."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING {using}{loc}")
