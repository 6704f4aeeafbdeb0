"""Choose documents that resemble a target text collection, by importance resampling.

Every text becomes counts of hashed word runs. The gain of a hash bucket is how much more often it
occurs in the target than in the documents, and a document's weight adds up the gains of its runs from
one array. Random noise from the document's id turns the highest weights into a weighted sample without
replacement. The cutoff is found without sorting all scores: a quantile sketch gives a bracket, exact
counts outside it prove that it holds the cutoff or widen it, and only the bracket is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hamper.llm.words import LOWER
from hamper.operators.ranking import global_row_number
from hamper.sources.tables import read_table
from hamper.sources.workspace import stored

# Letters and digits of ASCII and every byte of other characters are parts of words; the rest are blanks.
_LETTERS = LOWER.translate(bytes(b if b in b"0123456789abcdefghijklmnopqrstuvwxyz" or b > 0x7F else 32 for b in range(256)))


def run_buckets(text: str, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """(words, bucket of every run of 1 to `longest` words): CRC-32 of the run joined by single spaces."""
    words = text.encode().translate(_LETTERS).split()
    ends, found = [], []  # CRCs of the runs of 1, 2, ... words that end at the last word
    for word in words:
        spaced = b" " + word
        ends = [crc32(word), *[crc32(spaced, end) for end in ends[: longest - 1]]]
        found += ends
    return len(words), np.array(found, np.uint32) % np.uint32(buckets)


def run_counts(texts: DataFrame, longest: int, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(run_buckets(text.as_py(), longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = (texts.select(F.coalesce(text_col, F.lit(""))).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())  # at most one row a bucket
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, with one more run in every bucket."""
    own, target, buckets = own.astype(float), target.astype(float), len(own)
    share = (target + 1) * (own.sum() + buckets) / ((own + 1) * (target.sum() + buckets))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def cutoff(scored: DataFrame, n: int, order: list[Column], accuracy: int = 10_000) -> Row:
    """The n-th row by `order`, whose first key is the highest `score`; n is at least 1 and at most all rows.

    `order` must be a total order. Only rows near the cutoff are sorted.
    """
    total, margin = scored.count(), 2 / accuracy
    while True:
        shares = [F.lit(min(max(1 - n / total + by, 0.0), 1.0)) for by in (-margin, margin)]
        low, high = scored.agg(F.percentile_approx("score", F.array(*shares), F.lit(accuracy))).first()[0]
        above, upto = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < n <= upto:
            inside = global_row_number(scored.where(F.col("score").between(low, high)), order)
            return inside.where(F.col("row_number") == n - above).first()
        margin *= 4


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, longest: int = 3,
             buckets: int = 10_000, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id, n_features, weight, score, rank); rank is null for documents not drawn.

    Of the documents with at least `least_words` words, `percent` in a hundred (rounded down) are drawn, those
    with the highest scores, ties to the smaller id. Words are lower-cased (A to Z) runs of ASCII letters and
    digits and of all characters beyond ASCII. Null and empty texts have no features and weigh 0. The noise in a
    score depends on the id alone, so rows that share an id share it; a null id counts as an empty one and
    comes last in ties. An empty target leaves the choice to the documents' own rare runs and to chance.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(
        run_counts(docs, longest, buckets, text_col), run_counts(target, longest, buckets, text_col)))

    @F.pandas_udf("words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words, found = run_buckets(text, longest, buckets)
            rows.append((words, len(found), gains.value[found].sum()))
        return pd.DataFrame(rows, columns=["words", "n_features", "weight"], dtype="int64")

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    scored = stored(docs.select(F.col(id_col).cast("long").alias("id"), weigh(F.coalesce(text_col, F.lit(""))).alias("found"))
                    .select("id", "found.*", (F.col("found.weight") + noise).alias("score"),
                            F.monotonically_increasing_id().alias("row")))
    able = F.col("words") >= least_words
    wanted = scored.where(able).count() * percent // 100
    if wanted:
        last = F.struct((-F.col("score")).alias("score"), F.col("id").isNull(), "id", "row")
        order = [F.desc("score"), F.asc_nulls_last("id"), F.asc("row")]
        cut = cutoff(scored.where(able), wanted, order)
        number = lambda value: F.lit(value).cast("long")
        drawn = able & (last <= F.struct(number(-cut.score), F.lit(cut.id is None), number(cut.id), number(cut.row)))
        ranked = global_row_number(scored.where(drawn), order, "rank")
        found = ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))
    else:
        found = scored.withColumn("rank", F.lit(None).cast("long"))
    return found.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def run_resampling(spark: SparkSession, source_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn towards the benchmark texts, among all documents with their weights."""
    return resample(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
