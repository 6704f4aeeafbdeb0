"""Ranking and exact order statistics that never put one group or the whole table in one task.

``global_row_number`` numbers rows in a total order without a partition-less
window: the rows are range-partitioned on the order (Spark samples the keys, so
even a hot value is spread over several partitions), sorted inside each
partition, and each row's number is its partition's offset plus its position
in the partition. Only one count per partition is aggregated across the cluster.

``exact_quantiles`` returns nearest-rank quantiles per group. A quantile sketch
brackets each target rank; only the distinct values inside the narrow bracket are
ranked exactly, with their counts, so neither a group nor a frequent value is collected whole.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamper.sources.workspace import stored


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      partitions: int | None = None, total_name: str | None = None) -> DataFrame:
    """Add `name` = 1-based position of each row in `order` (which must be a total order).

    With `total_name`, also add the total row count under that name.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored, since a second evaluation would sample the order again and cut it elsewhere.
    ordered = stored(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                     .withColumn("_pid", F.spark_partition_id())
                     .withColumn("_mid", F.monotonically_increasing_id()), "ranked")
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition, so these unpartitioned windows stay small.
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy()).alias("_total"))
    # One row per partition: a bounded table, so it is broadcast.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    out = (ordered.join(F.broadcast(offsets), "_pid")
           .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("bigint")))
    if total_name:
        out = out.withColumn(total_name, F.col("_total").cast("bigint"))
    return out.drop("_pid", "_mid", "_off", "_total")


def ntile_by_rank(rank: Column, total: Column, tiles: int) -> Column:
    """Group of rank k among n in `tiles` equal-count groups: floor(tiles*(k-1)/n) + 1."""
    return (F.floor(F.lit(tiles) * (rank - 1) / total) + 1).cast("int")


def exact_quantiles(df: DataFrame, group: list[str], value: str, quantiles: dict[str, float],
                    accuracy: int = 100_000, margin: float = 0.002) -> DataFrame:
    """Nearest-rank quantiles per group: for q, the smallest v with #(values <= v) >= ceil(q*n).

    Output: the group columns, ``n`` and one column per entry of `quantiles`
    (same type as `value`). Null values are ignored.
    """
    vals = df.where(F.col(value).isNotNull()).select(*group, F.col(value).alias("_v"))
    brackets = [min(1.0, max(0.0, q + by)) for q in quantiles.values() for by in (-margin, margin)]
    stats = vals.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", F.array(*[F.lit(b) for b in brackets]), accuracy).alias("_b"))
    targets = stats.select(*[F.col(g).alias(f"_of_{g}") for g in group], "n", F.inline(F.array(*[
        F.struct(F.lit(name).alias("_name"), F.greatest(F.ceil(F.lit(q) * F.col("n")), F.lit(1)).alias("_k"),
                 F.col("_b")[2 * i].alias("_lo"), F.col("_b")[2 * i + 1].alias("_hi"))
        for i, (name, q) in enumerate(quantiles.items())])))
    same_group = reduce(and_, [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in group])
    # One count per distinct value inside a bracket, and one (null) for all values below it.
    counts = (vals.join(targets, same_group).where(F.col("_v") <= F.col("_hi"))
              .withColumn("_v", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")))
              .groupBy(*group, "n", "_name", "_k", "_v").agg(F.count(F.lit(1)).alias("_c")))
    upto = F.sum("_c").over(Window.partitionBy(*group, "_name").orderBy(F.asc_nulls_first("_v")))
    reached = counts.withColumn("_upto", upto).where(F.col("_upto") >= F.col("_k"))
    return reached.groupBy(*group, "n").agg(
        *[F.min(F.when(F.col("_name") == name, F.col("_v"))).alias(name) for name in quantiles])
