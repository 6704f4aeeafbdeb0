"""Run a user-editable SQL file over registered tables and publish its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hamper.sources.sinks import VersionedTable


class SqlTransformError(RuntimeError):
    """The statement failed or returned no rows; the previous output stays."""


def read_statement(spark: SparkSession, sql_path: str) -> str:
    """The file's text, read at run time: a plain path on the submitting machine, or any URI Spark reads."""
    if "://" not in sql_path:
        with open(sql_path, encoding="utf-8") as fh:
            return fh.read()
    return spark.read.text(sql_path, wholetext=True).first()[0]


def select_from_file(spark: SparkSession, sql_path: str, tables: dict[str, DataFrame]) -> DataFrame:
    """The file's SELECT over `tables`, which it finds under their names; the names stay free afterwards."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(read_statement(spark, sql_path))
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)


def sql_file_transform(spark: SparkSession, sql_path: str, tables: dict[str, DataFrame],
                       output: VersionedTable) -> DataFrame:
    """Run the file's SELECT over `tables` and publish its rows if there are any."""
    try:
        path = output.stage(select_from_file(spark, sql_path, tables))
        if spark.read.parquet(path).isEmpty():
            raise SqlTransformError(f"statement in {sql_path} returned no rows")
    except SqlTransformError:
        raise
    except Exception as exc:
        raise SqlTransformError(f"statement in {sql_path} failed: {exc}") from exc
    output.publish(path)
    return output.read()
