"""Prepare a document corpus for training: filter, remove duplicates, decontaminate and encode.

Each stage takes the session, the documents that its predecessor kept and the folder of the input
tables. All but the last return documents with their own columns; the last returns token lists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.llm.byte_bpe import encode
from hamper.llm.decontamination import find_benchmark_passages
from hamper.llm.near_duplicates import near_duplicates
from hamper.llm.quality import learn_quality, score_quality
from hamper.llm.repeated_passages import remove_repeated_passages
from hamper.sources.tables import read_table
from hamper.sources.workspace import new_run_dir, stored

LEAST_QUALITY = 0.3
PASSAGE_WORDS = 50


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    model = learn_quality(read_table(spark, sf_dir, "documents"), labels)
    scored = score_quality(docs.withColumnRenamed("score", "_own_score"), model)
    return scored.where(F.col("score") >= LEAST_QUALITY).drop("score").withColumnRenamed("_own_score", "score")


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number `_row` of their own, since ids may be null or repeat; written, so it stays the same."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()))


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One of each group of identical rows. Only rows whose hash repeats are compared in full."""
    hashed = docs.withColumn("_hash", F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    # Written first, so that its size is known: few hashes are broadcast, and no text has to be shuffled for them.
    again = stored(hashed.groupBy("_hash").count().where("count > 1").select("_hash"))
    return hashed.join(again, "_hash", "left_anti").select(*docs.columns).unionByName(
        hashed.join(again, "_hash", "left_semi").select(*docs.columns).distinct())


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; identical rows count as such."""
    rows = numbered(docs)
    copies = near_duplicates(rows, id_col="_row").where(~F.col("kept")).select("_row")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once; one with nothing else is dropped.

    Of several identical rows one is kept and judged, so that they do not cut each other.
    """
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    rows = without_repeated_rows(docs).withColumn("_no_text", F.col("text").isNull())
    found = remove_repeated_passages(rows, width=PASSAGE_WORDS, carry=[*others, "n_chars", "_no_text"])
    found = found.where((F.col("n_removed") == 0) | (F.col("kept_text") != ""))
    is_cut = F.col("n_removed") > 0
    new = {"text": F.when(is_cut, F.col("kept_text")).when(~F.col("carried._no_text"), F.col("text")),
           "n_chars": F.when(is_cut, F.length("kept_text").cast("long")).otherwise(F.col("carried.n_chars"))}
    return found.select(*[new.get(c, F.col(f"carried.{c}")).alias(c) for c in docs.columns])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = numbered(docs)
    found = find_benchmark_passages(rows, read_table(spark, sf_dir, "benchmark"), id_col="_row").select("_row").distinct()
    return rows.join(found, "_row", "left_anti").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's id and tokens."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read back."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
