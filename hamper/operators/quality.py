"""Data-quality checks.

Each check returns its failing rows (or a one-row audit) as a DataFrame, so it
can be shown, stored or counted.
All checks are aggregations with map-side partial aggregation, so a hot key
never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_failures(df: DataFrame, columns: list[str] | str, count_name: str = "n_records") -> DataFrame:
    """Non-null key values held by more than one row, with their row counts."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    return (keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` is null, all columns kept."""
    return df.where(F.col(column).isNull())


def any_null_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a null in any of `columns`."""
    return df.where(reduce(or_, [F.col(c).isNull() for c in columns]))


def constraint_audit(df: DataFrame, columns: list[str], key: list[str]) -> DataFrame:
    """One row: row_count, null_<c> per column, and duplicate_keys (keys on more than one row).

    One grouping by key (partially aggregated map-side), then a global sum.
    """
    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in columns],
    )
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        *[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).cast("bigint").alias(f"null_{c}") for c in columns],
        F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_keys"),
    )


def duplicate_row_counts(df: DataFrame, table_name: str) -> DataFrame:
    """row_count, distinct_rows and repeated_rows of one table (null equals null).

    Rows are counted by a 64-bit hash first. Only rows whose hash occurs more than once are
    compared in full, so wide rows are not shuffled just to find that they are unique.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    hashed = df.withColumn("_hash", F.xxhash64(*cols))
    per_hash = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    again = hashed.join(per_hash.where(F.col("_n") > 1).select("_hash"), "_hash", "left_semi")
    parts = per_hash.agg(F.sum("_n").alias("rows"), F.count_if(F.col("_n") == 1).alias("distinct")).unionByName(
        again.select(*cols).distinct().agg(F.lit(0).cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct")))
    return parts.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.sum("distinct").cast("bigint").alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))


def orphan_counts(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                  child_label: str, parent_label: str) -> DataFrame:
    """Rows of `child` whose non-null `child_col` matches no `parent_col` value.

    The child is pre-aggregated to one row per value before the join, so the
    shuffle carries distinct values, not rows, and a hot value stays one row.
    """
    values = (child.where(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
    keys = parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull()).distinct() \
        .withColumn("_hit", F.lit(True))
    joined = values.join(keys, "_v", "left")
    return joined.agg(
        F.lit(child_label).alias("child_column"),
        F.lit(parent_label).alias("parent_column"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(F.col("_hit").isNull()).cast("bigint").alias("orphan_values"),
    )
