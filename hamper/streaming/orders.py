"""Streaming jobs over the order, line, refund and session feeds.

Each job reads its feeds as one stream (several feeds are unioned into one
tagged stream, so one checkpoint orders all their micro-batches). Each
micro-batch is landed in folders by id range or month, one idempotent write per
batch id, and matched with the landed rows of just those folders. The result
table is kept by month; a batch replaces the months that it changes. Rows that
arrive late or out of order (a line before its order) are handled exactly: they
are matched when the missing side arrives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.functions.calendar import month_start
from hamper.functions.keys import order_bucket
from hamper.functions.money import MONEY_SUM
from hamper.functions.text import norm_tag
from hamper.jobs.incremental import MONTH_SCHEMA
from hamper.operators.conform import ORDER_ITEMS_CONTRACT, ORDERS_CONTRACT, conform
from hamper.plans.summary import SUMMARY_KEY, aggregate_summary, net_revenue, summary_lines
from hamper.sources.sinks import BatchLanding, PartitionedTable, read_if_written
from hamper.streaming.feeds import run_to_end


def tagged_union(feeds: dict[str, DataFrame]) -> DataFrame:
    """One stream from feeds of different schemas: a `feed` tag plus each feed's columns, prefixed."""
    parts = [df.select(F.lit(tag).alias("feed"), *[F.col(c).alias(f"{tag}__{c}") for c in df.columns])
             for tag, df in feeds.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def untag(batch: DataFrame, tag: str, columns: list[str]) -> DataFrame:
    """The rows of one feed from a tagged micro-batch, under their own column names."""
    return batch.where(F.col("feed") == tag).select(*[F.col(f"{tag}__{c}").alias(c) for c in columns])


# -- monthly summary over streamed orders and lines --------------------------

LINE_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "price_usd"]


def _summary_table(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{root}/summary", MONTH_SCHEMA, "month")


def run_order_summary(orders_stream: DataFrame, items_stream: DataFrame, products: DataFrame,
                      root: str, checkpoint: str) -> None:
    """Keep the monthly summary current as order headers and lines stream in.

    A micro-batch matches its lines with the orders landed so far, and its orders with the lines
    landed before, within the id ranges it touches. Matched lines are landed by month of the order,
    each once, and the summary of just those months is computed anew.
    """
    spark = orders_stream.sparkSession
    order_cols, item_cols = orders_stream.columns, items_stream.columns
    landed_orders, landed_items, sold = (BatchLanding(spark, f"{root}/landing/{name}") for name in ("orders", "order_items", "sold"))
    result = _summary_table(spark, root)
    names = products.select("product_id", "product_name")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        orders = conform(untag(batch, "orders", order_cols), ORDERS_CONTRACT).select(
            "order_id", month_start("order_date").alias("month"), order_bucket("order_id").alias("order_bucket"))
        items = conform(untag(batch, "order_items", item_cols), ORDER_ITEMS_CONTRACT).select(
            *LINE_COLUMNS, order_bucket("order_id").alias("order_bucket"))
        landed_orders.write(orders, batch_id, ["order_bucket"])
        landed_items.write(items, batch_id, ["order_bucket"])
        key = ["order_bucket", "order_id"]
        matched = (items.join(landed_orders.read(batch_id), key)
                   .unionByName(landed_items.read(batch_id - 1).join(orders, key)).join(names, "product_id"))
        sold.write(matched.drop("order_bucket"), batch_id, ["month"])
        months = sold.read(batch_id, since_batch=batch_id).select("month").distinct()
        result.replace(aggregate_summary(sold.read(batch_id).join(months, "month", "left_semi")))
        batch.unpersist()

    stream = tagged_union({"orders": orders_stream, "order_items": items_stream})
    run_to_end(stream.writeStream.foreachBatch(on_batch), checkpoint)


def read_order_summary(spark: SparkSession, root: str) -> DataFrame:
    return _summary_table(spark, root).read()


# -- net revenue as refunds stream in ----------------------------------------

NET_SCHEMA = ("month date, product_name string, gross_revenue decimal(38,2), refunded_usd decimal(38,2), "
              "net_revenue decimal(38,2)")


def _net_table(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{root}/net_revenue", NET_SCHEMA, "month")


def run_refund_net_revenue(refunds_stream: DataFrame, orders: DataFrame, items: DataFrame,
                           products: DataFrame, root: str, checkpoint: str) -> None:
    """Keep net revenue per (month, product_name) current as refunds arrive, over fixed sales tables.

    The first start stores each line's group, by id range, and the table with nothing refunded. A
    micro-batch looks up its refunds' lines in the id ranges it touches, lands them by month, and
    computes just those months anew.
    """
    spark = refunds_stream.sparkSession
    result, groups_path = _net_table(spark, root), f"{root}/line_groups"
    bucket = order_bucket("order_item_id").alias("line_bucket")
    if read_if_written(spark, groups_path) is None:
        lines = summary_lines(orders, items, products)
        nothing = spark.createDataFrame([], "month date, product_name string, refunded_usd decimal(38,2)")
        result.replace(net_revenue(aggregate_summary(lines), nothing))
        # Written last: once it is there, the table above is complete.
        lines.select("order_item_id", "month", "product_name", bucket).distinct().hint("rebalance", F.col("line_bucket")) \
            .write.mode("overwrite").partitionBy("line_bucket").parquet(groups_path)
    groups = read_if_written(spark, groups_path)
    landed = BatchLanding(spark, f"{root}/landing/refunds")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        refunds = batch.select("order_item_refund_id", "order_item_id", "refund_amount_usd", bucket)
        landed.write(refunds.join(groups, ["line_bucket", "order_item_id"]).drop("line_bucket"), batch_id, ["month"])
        months = landed.read(batch_id, since_batch=batch_id).select("month").distinct()
        refunded = (landed.read(batch_id).join(months, "month", "left_semi").dropDuplicates(["order_item_refund_id"])
                    .groupBy(*SUMMARY_KEY).agg(F.sum("refund_amount_usd").alias("refunded_usd")))
        gross = result.read().join(months, "month", "left_semi").withColumnRenamed("gross_revenue", "total_revenue")
        result.replace(net_revenue(gross, refunded))

    if groups is not None:
        run_to_end(refunds_stream.writeStream.foreachBatch(on_batch), checkpoint)


def read_refund_net_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _net_table(spark, root).read()


# -- orders attributed to the traffic source of their session ----------------

ATTRIBUTION_WINDOW_HOURS = 24


ATTRIBUTION_SCHEMA = "order_id bigint, traffic_source string, price_usd decimal(18,2), month date"


def _attribution_table(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{root}/attribution", ATTRIBUTION_SCHEMA, "month")


def attribute(orders: DataFrame, sessions: DataFrame, hours: int = ATTRIBUTION_WINDOW_HOURS) -> DataFrame:
    """Per order, with its month: the traffic source of its session when placed within `hours` of the session start."""
    s = sessions.select("website_session_id", F.col("created_at").alias("_s_at"),
                        norm_tag("utm_source", "direct").alias("_source"))
    o = orders.select("order_id", "website_session_id", "created_at", "price_usd")
    in_window = ((F.col("created_at") >= F.col("_s_at"))
                 & (F.col("created_at") < F.col("_s_at") + F.expr(f"INTERVAL {hours} HOURS")))
    joined = o.join(s, "website_session_id", "left")
    matched = F.when(in_window, F.col("_source"))
    return (joined.groupBy("order_id").agg(F.first("price_usd").alias("price_usd"), F.max(matched).alias("_source"),
                                           month_start(F.first("created_at")).alias("month"))
            .select("order_id", F.coalesce("_source", F.lit("unattributed")).alias("traffic_source"), "price_usd", "month"))


def run_order_attribution(sessions_stream: DataFrame, orders_stream: DataFrame, root: str,
                          checkpoint: str) -> None:
    """Keep every order's traffic source current; a micro-batch reads and replaces only the months in its reach."""
    spark = sessions_stream.sparkSession
    s_cols, o_cols = sessions_stream.columns, orders_stream.columns
    landed_sessions = BatchLanding(spark, f"{root}/landing/sessions")
    landed_orders = BatchLanding(spark, f"{root}/landing/orders")
    result, reach = _attribution_table(spark, root), -(-ATTRIBUTION_WINDOW_HOURS // 24)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        sessions = untag(batch, "sessions", s_cols).withColumn("month", month_start("created_at"))
        orders = untag(batch, "orders", o_cols).withColumn("month", month_start("created_at"))
        landed_sessions.write(sessions, batch_id, ["month"])
        landed_orders.write(orders, batch_id, ["month"])
        # An order's session may have started in the month before, and a session's orders may come in the next.
        until = month_start(F.date_add(F.to_date("created_at"), reach))
        changed = sessions.select(F.explode(F.array("month", until)).alias("month")).unionByName(orders.select("month")).distinct()
        before = changed.select(F.explode(F.array("month", month_start(F.date_sub("month", reach)))).alias("month")).distinct()
        result.replace(attribute(landed_orders.read(batch_id).join(changed, "month", "left_semi"),
                                 landed_sessions.read(batch_id).join(before, "month", "left_semi")))
        batch.unpersist()

    stream = tagged_union({"sessions": sessions_stream, "orders": orders_stream})
    run_to_end(stream.writeStream.foreachBatch(on_batch), checkpoint)


def attribution_by_source(attributed: DataFrame) -> DataFrame:
    return attributed.groupBy("traffic_source").agg(
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("price_usd"), F.lit(0)).cast(MONEY_SUM).alias("revenue_usd"))


def read_order_attribution(spark: SparkSession, root: str) -> DataFrame:
    return attribution_by_source(_attribution_table(spark, root).read())
