"""Phrases whose words occur together more often than apart, mined per language from a whole corpus.

Phrases are counted by length. Only phrases whose shorter parts are frequent can be frequent, so each
length is read through a filter of the frequent phrases one word shorter; the filter has a fixed size
and may let too many through, never too few, and the counts themselves are exact. The counts are then
kept as two sorted streams: a phrase's cuts in the order of their first parts and in the order of their
last parts. Merging each with the phrases in order gives the counts left and right of every cut, and
merging the phrases with the parts of longer ones gives the counts of their extensions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamper.llm.words import LOWER, find_words, mix, text_slices, translated
from hamper.sources.tables import read_table
from hamper.sources.workspace import stored

BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"  # no phrase runs across these
FILTER_BITS = 1 << 26  # 8 MB; beyond some ten million frequent phrases it lets more and more through
_STEP = np.uint64(0x9E3779B97F4A7C15)
_TABLE = np.frombuffer(LOWER.translate(bytes(10 if b in BREAKS else b for b in range(256))), np.uint8)


def _seed(lang: str) -> np.uint64:
    return np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), np.uint64)[0]


def _bits(keys: np.ndarray) -> np.ndarray:
    """Place of a phrase in the filter."""
    return (keys >> np.uint64(38)).astype(np.int64)


def _phrase_keys(hashes: np.ndarray, size: int, seed: np.uint64) -> np.ndarray:
    """Hash of the `size` words that start at each word, told apart by language."""
    count = max(len(hashes) - size + 1, 0)
    keys = np.full(count, seed)
    for i in range(size):
        keys = keys * _STEP + hashes[i : i + count]
    return mix(keys)


def _counted(texts: pa.Array, lang: str, size: int, known: np.ndarray | None) -> pa.RecordBatch:
    """The texts' distinct phrases of `size` words whose parts are in the filter, with their counts."""
    column = translated(texts, _TABLE)
    words, seed = find_words(column, lower=False), _seed(lang)
    piece = np.cumsum(words.data == 10)[words.start] + np.repeat(np.arange(len(texts)), np.diff(words.first))
    keys = _phrase_keys(words.hash, size, seed)
    whole = piece[: len(keys)] == piece[size - 1 :] if len(keys) else np.zeros(0, bool)
    if known is not None:
        bit = _bits(_phrase_keys(words.hash, size - 1, seed))
        part = known[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0
        whole &= part[: len(keys)] & part[1 : len(keys) + 1]
    at = np.flatnonzero(whole)
    distinct, first, counts = np.unique(keys[at], return_index=True, return_counts=True)
    at = at[first]
    _, sample, code = np.unique(words.hash, return_index=True, return_inverse=True)
    spelt = pa.array([words.data[words.start[i] : words.end[i]].tobytes() for i in sample], pa.binary())
    parts = [spelt.take(pa.array(code[at + i])) for i in range(size)]
    phrase = parts[0] if size == 1 else pc.binary_join_element_wise(*parts, b" ")
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(at), pa.string()), phrase.cast(pa.string()), pa.array(_bits(distinct)), pa.array(counts)],
        ["lang", "phrase", "bit", "f"])


def _counted_by_language(batch: pa.RecordBatch, size: int, known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    for lang in pc.unique(batch.column("lang")).to_pylist():
        for part in text_slices(batch.filter(pc.equal(batch.column("lang"), lang)).column("text")):
            yield _counted(part, lang, size, known)


def frequent_phrases(docs: DataFrame, longest: int, least: int, text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """(lang, phrase, size, f): every phrase of up to `longest` words with at least `least` occurrences, and all words."""
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    known, found = None, []
    for size in range(1, longest + 1):
        shared = None if known is None else docs.sparkSession.sparkContext.broadcast(known)

        def count(batches: Iterator[pa.RecordBatch], size=size, shared=shared) -> Iterator[pa.RecordBatch]:
            passed = None if shared is None else shared.value
            for batch in batches:
                yield from _counted_by_language(batch, size, passed)
                del batch  # or it stays in memory beside the next one
                pa.default_memory_pool().release_unused()

        counts = (texts.mapInArrow(count, "lang string, phrase string, bit long, f long")
                  .groupBy("lang", "phrase").agg(F.first("bit").alias("bit"), F.sum("f").alias("f")))
        counts = stored(counts if size == 1 else counts.where(F.col("f") >= least))
        found.append(counts.select("lang", "phrase", F.lit(size).alias("size"), "f"))
        if size < longest:
            known = _filter(counts.where(F.col("f") >= least))
    table = found[0]
    for counts in found[1:]:
        table = table.unionByName(counts)
    return table


def _filter(phrases: DataFrame) -> np.ndarray:
    """Bytes with a bit set for every phrase; their number does not depend on the phrases."""
    place = F.col("bit") + 1  # Spark's bitmaps number bits from 1
    rows = phrases.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    known = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows:
        begin = (row["bucket"] - 1) * len(row["bits"])
        known[begin : begin + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return known


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, percent: int = 50, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's `top` phrases of 2 to `longest` words.

    Letters A to Z are lower-cased; words are separated by spaces and tabs, and no phrase runs across
    punctuation marks or line ends. a counts the phrase and n all words of its language. Of all cuts into
    two parts, which occur l and r times, the one with the lowest score counts: a * a / (l * r) in
    millionths, rounded down, ties to the earliest. Phrases with fewer than `least` occurrences are left out,
    and so are those inside a longer one that occurs at least `percent` as often. Null texts have no words, a
    null language is `und`, and a repeated row counts each time.
    """
    counts = frequent_phrases(docs, longest, least, text_col, lang_col)
    phrases = stored(counts.where(F.col("f") >= least))
    words = F.split("phrase", " ")
    join = lambda begin, size: F.array_join(F.slice(words, begin, size), " ")
    longer = phrases.where("size > 1")

    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("f").alias("a"), "k", join(F.lit(1), F.col("k")).alias("head"),
        join(F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    left = phrases.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    both = cuts.join(left.hint("merge"), ["lang", "head"]).join(right.hint("merge"), ["lang", "tail"])
    share = F.expr("cast(cast(a as decimal(19)) * a * 1000000 div (cast(l as decimal(19)) * r) as bigint)")
    scored = (both.withColumn("score", share).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))

    sizes = F.explode(F.when(F.col("size") > 2, F.sequence(F.lit(2), F.col("size") - 1)))
    inner = (longer.select("lang", "phrase", "size", "f", sizes.alias("part"))
             .withColumn("begin", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)))
             .select("lang", join(F.col("begin"), F.col("part")).alias("phrase"), "f")
             .groupBy("lang", "phrase").agg(F.max("f").alias("extended")))
    totals = counts.where("size = 1").groupBy("lang").agg(F.sum("f").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (scored.join(inner.hint("merge"), ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("extended") < percent * F.col("a"), F.lit(True)))
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in every language of the documents."""
    return collocations(read_table(spark, source_dir, "documents"))
