"""Monthly run that sets bad order lines aside, so that they neither block the summary nor distort it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.jobs.ingest import conformed_ingest, read_conformed
from hamper.jobs.refresh import refresh_summary
from hamper.sources.sinks import VersionedTable
from hamper.sources.workspace import stored

UNKNOWN_ORDER, UNKNOWN_PRODUCT, MISSING_PRICE = "unknown_order", "unknown_product", "missing_price"


def with_reasons(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines, one per order_item_id (rows sharing it are copies), with the reasons to set each aside."""
    lines = items.dropDuplicates(["order_item_id"])
    known = lambda df, key: df.select(key).distinct().withColumn(f"_has_{key}", F.lit(True))
    reasons = F.array_compact(F.array(
        F.when(F.col("_has_order_id").isNull(), UNKNOWN_ORDER), F.when(F.col("_has_product_id").isNull(), UNKNOWN_PRODUCT),
        F.when(F.col("price_usd").isNull(), MISSING_PRICE)))
    return (lines.join(known(products, "product_id"), "product_id", "left").join(known(orders, "order_id"), "order_id", "left")
            .select(*[lines[c] for c in lines.columns], reasons.alias("reasons")))


def quarantined_summary_run(spark: SparkSession, raw: dict[str, DataFrame], conformed_root: str, clean: VersionedTable,
                            quarantine: VersionedTable, summary: VersionedTable, loaded_at: dt.datetime | None = None,
                            view: str | None = None) -> DataFrame:
    """Conform the raw tables, split the lines, and publish the summary of the clean ones.

    Every distinct order_item_id is in exactly one of the two published line tables: `clean`, once, or
    `quarantine`, once per reason. A re-run replaces both. When the summary fails its checks, all three
    tables stay as they were. Returns the quarantine.
    """
    conformed_ingest(spark, raw, conformed_root)
    orders, items, products = read_conformed(spark, conformed_root)
    lines = stored(with_reasons(orders, items, products))  # split once, so that no line can fall into both parts
    good = clean.stage(lines.where(F.size("reasons") == 0).drop("reasons"))
    bad = quarantine.stage(lines.select("order_item_id", F.explode("reasons").alias("reason"), "order_id", "product_id", "price_usd"))
    refresh_summary(spark, orders, spark.read.parquet(good), products, summary, loaded_at, view)
    clean.publish(good)
    quarantine.publish(bad)
    return quarantine.read()
