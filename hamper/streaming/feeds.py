"""Reading the shop's tables as streams, in arrival order (row order of the files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hamper.sources.tables import table_path


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream with the schema of what is there now.

    A single file, in any store that Spark reads, is streamed as its folder filtered to that file name,
    since a file stream watches folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(place):
        return reader.option("pathGlobFilter", place.getName()).parquet(place.getParent().toString())
    return reader.parquet(path)


def stream_raw(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None):
    return stream_table(spark, table_path(source_dir, name), max_files_per_trigger)


def run_to_end(writer, checkpoint: str) -> None:
    """Start from `checkpoint` (resuming if it exists), process everything available, stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
