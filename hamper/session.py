"""Session construction with the settings the jobs assume."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, ANSI arithmetic, adaptive
# execution with skew-join splitting and partition coalescing, Arrow for the few
# pandas hand-offs, and streaming state kept in RocksDB (on local disk, not the
# JVM heap), since de-duplication and per-session state grow with the data.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "hamper",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with DEFAULT_CONF applied (plus `extra_conf`)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
