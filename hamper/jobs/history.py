"""Stored history of a dimension: every version of a row, with the dates from and until which it was valid.

The table is partitioned by the end date. Applying an extract replaces only the partition of current
versions and adds one with the versions that end on the extract's date; older ones are never touched.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from hamper.operators.quality import unique_failures
from hamper.plans.marts import dim_customers
from hamper.plans.staging import stg_customers
from hamper.sources.sinks import read_if_written
from hamper.sources.workspace import stored


class ExtractError(ValueError):
    """The extract cannot be applied; the history stays as it was."""


class DimensionHistory:
    """Versions of a dimension's rows under `root`; `key` identifies a row across extracts."""

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key

    def read(self) -> DataFrame | None:
        """All versions, with valid_from and valid_to (null while current); None before the first extract."""
        written = read_if_written(self.spark, self.root)
        if written is None:
            return None
        fields = [f for f in written.schema.fields if f.name != "valid_to"]
        return self.spark.read.schema(StructType([*fields, StructField("valid_to", DateType())])).parquet(self.root)

    def _replace(self, versions: DataFrame) -> None:
        """Replace the partitions that occur in `versions`; a partition's files change places when all are written."""
        (versions.hint("rebalance", F.col("valid_to")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("valid_to").parquet(self.root))

    def apply(self, extract: DataFrame, day: dt.date) -> None:
        """Take in the dimension as it was on `day`.

        New rows start a version; changed and missing ones end theirs, compared column by column with nulls
        equal. Repeated rows count once. Applying an extract again changes nothing, so a run that stopped
        part-way can be repeated: ended versions are written before the current ones are replaced. An
        extract of the same day as the last one corrects it. Extracts that are empty, older than the last
        one or hold a key with two different rows or without a value are refused.
        """
        rows = stored(extract.distinct())
        if rows.isEmpty():
            raise ExtractError("the extract is empty; it would end every current version")
        if not unique_failures(rows, self.key).isEmpty() or not rows.where(F.col(self.key).isNull()).isEmpty():
            raise ExtractError(f"the extract has null or repeated values of {self.key}")
        started = rows.withColumns({"valid_from": F.lit(day), "valid_to": F.lit(None).cast("date")})
        history = self.read()
        if history is None:
            return self._replace(started)
        last = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
        if day < last:
            raise ExtractError(f"the extract of {day} is older than the last one, of {last}")

        current = history.where(F.col("valid_to").isNull())
        same = reduce(and_, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in extract.columns])
        compared = stored(current.alias("old").join(started.alias("new"), F.col(f"old.{self.key}") == F.col(f"new.{self.key}"), "full")
                          .select(F.struct("old.*").alias("old"), F.struct("new.*").alias("new"), F.coalesce(same, F.lit(False)).alias("same")))
        changed = compared.where(~F.col("same"))
        if changed.isEmpty():
            return None
        # A version that started today was never valid for a day, so it is replaced and leaves no trace.
        ended = changed.where(F.col("old.valid_from") < F.lit(day)).select("old.*").withColumn("valid_to", F.lit(day))
        if not ended.isEmpty():
            earlier = stored(history.where(F.col("valid_to") == F.lit(day)))
            self._replace(ended.unionByName(earlier).distinct())
        self._replace(compared.where(F.col(f"new.{self.key}").isNotNull()).select(
            F.when(F.col("same"), F.col("old")).otherwise(F.col("new")).alias("row")).select("row.*"))


def customer_versions(users: DataFrame) -> DataFrame:
    """The columns of the customer dimension whose history is kept."""
    customers = dim_customers(stg_customers(users))
    return customers.select(*customers.columns[:14])
