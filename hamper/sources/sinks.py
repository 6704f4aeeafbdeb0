"""Sinks: counted overwrites, versioned publishing, keyed merges and truncation.

Spark writes each task's files under a temporary folder and moves them into
place when the job commits, so a failed job never leaves partial files in a
target; what a plain overwrite cannot give is "keep the old rows when the new
ones fail a check". ``VersionedTable`` gives that: each refresh writes a new
version folder, checks it, and only then appends it to the table's publish
log; readers always read the newest published version.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


class WriteFailedError(RuntimeError):
    def __init__(self, table: str, cause: BaseException):
        super().__init__(f"writing table '{table}' failed: {cause}")
        self.table = table


def counted_write(df: DataFrame, table: str, write) -> int:
    """Run `write(observed_df)` and return the rows it wrote, counted during the write itself.

    Counting inside the write (an observed metric) counts exactly the rows sent,
    with no second read of a source that might change in between.
    """
    obs = Observation(f"sent_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    try:
        write(observed)
    except Exception as exc:
        raise WriteFailedError(table, exc) from exc
    return int(obs.get["rows"])


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None when there is no such folder or no file in it; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class VersionedTable:
    """A table published as immutable versions plus a publish log.

    Layout under `root`: ``versions/<id>/`` (Parquet, one folder per attempt)
    and ``log/`` (one row per successful publish: version id, path, time).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        return read_if_written(self.spark, f"{self.root}/log")

    def current_path(self) -> str | None:
        log = self._log()
        if log is None:
            return None
        row = log.orderBy(F.desc("published_at"), F.desc("version")).select("path").first()
        return row["path"] if row else None

    def read(self, empty_schema=None) -> DataFrame:
        """The newest published version (an empty frame of `empty_schema` when none)."""
        path = self.current_path()
        if path is None:
            if empty_schema is None:
                raise FileNotFoundError(f"nothing published under {self.root}")
            return self.spark.createDataFrame([], empty_schema)
        return self.spark.read.parquet(path)

    def stage(self, df: DataFrame) -> str:
        """Write `df` as a new, unpublished version; return its path."""
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        path = f"{self.root}/versions/{version}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def publish(self, path: str, view: str | None = None) -> None:
        """Make a staged version the one readers see (one small append to the log).

        With `view`, also point that catalog view at the new version, so SQL
        readers see the switch in one statement.
        """
        version = path.rsplit("/", 1)[-1]
        entry = self.spark.createDataFrame(
            [(version, path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            "version string, path string, published_at timestamp_ntz")
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        if view:
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`")


def merge_by_key(current: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `current` whose key is not in `batch`, plus `batch` once per key.

    Batch rows sharing a key are copies, so one is kept. New keys are
    inserted, changed rows take the batch's values, and the rest stay as they were.
    """
    once = batch.dropDuplicates(keys)
    kept = current.join(once.select(*keys), keys, "left_anti")
    return kept.unionByName(once)


class PartitionedTable:
    """A Parquet table with one folder per value of its column `part`; a write replaces whole folders.

    Spark's dynamic partition overwrite writes all new folders aside and moves them into place when
    the job is done, so a failed write changes nothing, other folders are never rewritten, and a
    write that is repeated (a streaming micro-batch run again after a failure) gives the same table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, part: str):
        self.spark, self.root, self.part = spark, root.rstrip("/"), part
        self.schema = StructType.fromDDL(schema)

    def read(self) -> DataFrame:
        """All rows; none before the first write."""
        try:
            return self.spark.read.schema(self.schema).parquet(self.root).select(*self.schema.names)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            # The limit tells the optimiser that there is nothing to join with.
            return self.spark.createDataFrame([], self.schema).limit(0)

    def replace(self, df: DataFrame) -> None:
        """Make `df` the content of every folder that it has rows for, in few files each."""
        (df.select(*self.schema.names).hint("rebalance", F.col(self.part)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(self.part).parquet(self.root))

    def upsert(self, changed: DataFrame, keys: list[str]) -> None:
        """Insert the rows of `changed`, once per key, and replace those with the same key in the same folder.

        Only folders that `changed` has rows for are read and rewritten. It is read more than once, and
        its rows need a value of `part`.
        """
        touched = self.read().join(changed.select(self.part).distinct(), self.part, "left_semi")
        self.replace(merge_by_key(touched, changed.select(*self.schema.names), keys))


class BatchLanding:
    """Append-only landing folder for stream micro-batches, one idempotent folder per batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schema: StructType | None = None

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        """Land one micro-batch; `partition_by` columns become folders readers can prune on."""
        self._schema = df.schema
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/batch={int(batch_id)}")

    def read(self, upto_batch: int | None = None, since_batch: int | None = None) -> DataFrame:
        """The rows landed by a range of batches; those without rows leave no file, so the schema is that of the last write."""
        reader = self.spark.read.option("basePath", self.root)
        if self._schema is not None:
            reader = reader.schema(StructType([*self._schema.fields, StructField("batch", IntegerType())]))
        df = reader.parquet(self.root)
        if upto_batch is not None:
            df = df.where(F.col("batch") <= upto_batch)
        if since_batch is not None:
            df = df.where(F.col("batch") >= since_batch)
        return df.drop("batch")
