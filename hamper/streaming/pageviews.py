"""Streaming jobs over the page-view feed.

What a job has seen lives under its checkpoint, so a stopped job restarted from
there neither loses nor double-counts rows; sinks hold one row per key and are
updated by key, so a replayed batch changes nothing. Hourly counts and the
de-duplicated table use Spark's state store. No watermark is set where the result
must include arbitrarily late rows; the state then grows with the number of keys,
which the RocksDB state store provider holds on local disk at scale. Session
activity keeps its page views in Parquet folders by id range instead, and reads
only those that a batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamper.functions.calendar import hour_start, month_start, seconds_between
from hamper.sources.sinks import BatchLanding, PartitionedTable
from hamper.streaming.feeds import run_to_end

# Ids follow time, so new page views touch few folders.
SESSIONS_PER_FOLDER = 1_000_000
VIEWS_PER_FOLDER = 1_000_000


def _hourly_table(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, root, "window_start timestamp_ntz, pageview_url string, pageviews bigint, month date", "month")


def _session_table(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, root, "website_session_id bigint, pageviews bigint, first_view_at timestamp_ntz, "
                                         "last_view_at timestamp_ntz, id_range bigint", "id_range")


def _run_upserts(changes: DataFrame, table: PartitionedTable, keys: list[str], checkpoint: str) -> None:
    """Bring each micro-batch's changed rows into the table."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        table.upsert(batch, keys)
        batch.unpersist()

    run_to_end(changes.writeStream.outputMode("update").foreachBatch(on_batch), checkpoint)


def hourly_counts(stream: DataFrame) -> DataFrame:
    return stream.groupBy(hour_start("created_at").alias("window_start"), "pageview_url").agg(
        F.count(F.lit(1)).alias("pageviews"))


def run_hourly_counts(stream: DataFrame, sink_root: str, checkpoint: str) -> None:
    """Count page views per (hour, URL); each micro-batch rewrites the months whose counts it changes."""
    counts = hourly_counts(stream).withColumn("month", month_start("window_start"))
    _run_upserts(counts, _hourly_table(stream.sparkSession, sink_root), ["window_start", "pageview_url"], checkpoint)


def read_hourly_counts(spark: SparkSession, sink_root: str) -> DataFrame:
    return _hourly_table(spark, sink_root).read().drop("month")


def run_dedup(stream: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Append each page view id once to a Parquet sink (exactly-once file sink + dedup state)."""
    writer = (stream.dropDuplicates(["website_pageview_id"]).writeStream
              .format("parquet").option("path", sink_path).outputMode("append"))
    run_to_end(writer, checkpoint)


def _id_range(column: str, width: int):
    return F.coalesce(F.floor(F.col(column) / width), F.lit(-1))


def run_session_activity(stream: DataFrame, sink_root: str, checkpoint: str) -> None:
    """Keep one row per session; each micro-batch rewrites the id ranges of the sessions it changes.

    Next to the offsets, the checkpoint folder holds the page views of every batch by id range, and what
    each batch added to its sessions. A batch drops the views that an earlier one brought, adds up its
    sessions' shares and upserts the sums, so a batch that is run again gives the same rows.
    """
    spark = stream.sparkSession
    seen, shares = (BatchLanding(spark, f"{checkpoint}/landing/{name}") for name in ("pageviews", "sessions"))
    result = _session_table(spark, sink_root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Dealt out by id range, copies meet in one task, which also writes the range as one file.
        views = batch.select("website_pageview_id", "website_session_id", "created_at",
                             _id_range("website_pageview_id", VIEWS_PER_FOLDER).alias("view_range"))
        seen.write(views.repartition("view_range").dropDuplicates(["view_range", "website_pageview_id"]), batch_id, ["view_range"])
        new = seen.read(batch_id, since_batch=batch_id)
        if batch_id > 0:
            before = seen.read(batch_id - 1).join(new.select("view_range").distinct(), "view_range", "left_semi").select(
                F.col("view_range").alias("_range"), F.col("website_pageview_id").alias("_id"))
            new = new.join(before, F.expr("view_range = _range AND website_pageview_id <=> _id"), "left_anti")
        share = new.groupBy("website_session_id").agg(
            F.count(F.lit(1)).alias("pageviews"), F.min("created_at").alias("first_view_at"), F.max("created_at").alias("last_view_at"))
        shares.write(share.withColumn("session_range", _id_range("website_session_id", SESSIONS_PER_FOLDER))
                     .hint("rebalance", F.col("session_range")), batch_id, ["session_range"])
        changed = shares.read(batch_id, since_batch=batch_id)
        if batch_id > 0:
            ranges = changed.select("session_range").distinct()
            changed = shares.read(batch_id).join(ranges, "session_range", "left_semi").groupBy("website_session_id").agg(
                F.sum("pageviews").alias("pageviews"), F.min("first_view_at").alias("first_view_at"),
                F.max("last_view_at").alias("last_view_at")).persist()
        result.upsert(changed.withColumn("id_range", F.floor(F.col("website_session_id") / SESSIONS_PER_FOLDER)),
                      ["website_session_id"])
        changed.unpersist()

    run_to_end(stream.writeStream.foreachBatch(on_batch), checkpoint)


def read_session_activity(spark: SparkSession, sink_root: str) -> DataFrame:
    return _session_table(spark, sink_root).read().drop("id_range")


def late_rows(pageviews: DataFrame, lateness: str = "1 hour", chunk_rows: int = 1_000_000) -> DataFrame:
    """Page views a watermarked stream would drop, per hour and URL.

    A row is dropped when its created_at is older than the latest created_at of
    the rows that arrived before it minus `lateness`. Rows arrive in the order of
    their files (by time, then name) and of their place in the file. The running
    maximum is taken within chunks of a file and over a table of one row per chunk.
    """
    rows = pageviews.select("created_at", "pageview_url", F.col("_metadata.file_modification_time").alias("_time"),
                            F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    chunk = ["_time", "_file", "_chunk"]
    rows = rows.withColumn("_chunk", F.floor(F.col("_row") / chunk_rows))
    before = rows.groupBy(*chunk).agg(F.max("created_at").alias("_latest")).select(*chunk, F.max("_latest").over(
        Window.orderBy(*chunk).rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    within = Window.partitionBy(*chunk).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.join(before, chunk).withColumn(
        "_seen", F.greatest(F.max("created_at").over(within), F.col("_before")))
    dropped = seen.where(F.col("created_at") < F.col("_seen") - F.expr(f"INTERVAL {lateness}"))
    return dropped.groupBy(hour_start("created_at").alias("window_start"), "pageview_url").agg(
        F.count(F.lit(1)).alias("late_pageviews"),
        F.max(seconds_between("_seen", "created_at")).alias("max_delay_seconds"))
