"""Byte-level byte-pair encoding of whole texts, and decoding back to bytes.

Long texts are cut into overlapping chunks that are split into words in parallel. Two neighbouring
chunks are stitched at the first word boundary that both find in their overlap: from there on they
agree, because the split looks only ahead. Each piece between stitches is then encoded on its own.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamper.sources.tables import read_table

# How the vocabulary's own tokenizer splits a text into words before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_UNSURE = 3  # characters before a chunk's end in which a boundary may depend on what follows
_AT_ONCE = 100_000  # characters that the library splits by itself
_WORDS = regex.compile(SPLIT)


class Encoder:
    def __init__(self, ranks: dict[bytes, int]):
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if len(text) <= _AT_ONCE:
            return self.bpe.encode_to_numpy(text).astype(np.int32).tobytes()
        # The library's own split runs out of stack on endless white space.
        return b"".join(np.array(self.bpe._encode_single_piece(word), np.int32).tobytes() for word in _WORDS.findall(text))


def _ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@lru_cache(1)
def encoder_of(vocabulary: bytes) -> Encoder:
    return Encoder(_ranks(vocabulary))


def _lists(values: list[bytes]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) // 4 for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(values), np.int32)))


def _boundaries(text: str, begin: int, end: int) -> list[int]:
    """Word boundaries between two positions that follow a character other than white space."""
    return [at for m in _WORDS.finditer(text) if begin <= (at := m.end()) <= end and not text[at - 1].isspace()]


def encode(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
           chunk_chars: int = 32_768, overlap_chars: int = 2_048) -> DataFrame:
    """One row per document: (id, tokens), the token numbers of its whole text.

    `vocabulary_path` is a local file on the driver with a base64 token and its rank per line. Strings that
    look like special tokens are ordinary text. A null or empty text has no tokens; ids may be null or repeat.
    """
    with open(vocabulary_path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                tokens = [encoder.encode(text) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.drop_columns(["text"]).columns, _lists(tokens)],
                                                 [*part.drop_columns(["text"]).schema.names, "tokens"])

    def add_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Word boundaries in the overlaps at a chunk's start and end, as positions in the whole text."""
        for batch in batches:
            heads, tails = [], []
            for text, part in zip(batch.column("text").to_pylist(), batch.column("part").to_pylist()):
                found = _boundaries(text, 1, len(text) - _UNSURE)
                heads.append([part * chunk_chars + x for x in found if x <= overlap_chars])
                tails.append([part * chunk_chars + x for x in found if x >= chunk_chars])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(heads, pa.list_(pa.int64())), pa.array(tails, pa.list_(pa.int64()))],
                [*batch.schema.names, "head", "tail"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    is_long = F.length("text") > chunk_chars
    short = texts.where(~is_long).mapInArrow(encode_texts, f"id {kind}, tokens array<int>")

    parts = (texts.where(is_long).withColumn("row", F.monotonically_increasing_id())
             .withColumn("parts", F.ceil(F.length("text") / chunk_chars).cast("int"))
             .select("row", "id", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                     F.col("text").alias("whole"))
             .select("row", "id", "parts", "part",
                     F.expr(f"substring(whole, part * {chunk_chars} + 1, {chunk_chars + overlap_chars})").alias("text"),
                     F.when(F.col("part") == 0, F.col("whole")).alias("whole")))
    split = parts.repartition("row", "part").mapInArrow(
        add_boundaries, f"row long, id {kind}, parts int, part int, text string, whole string, "
                   "head array<long>, tail array<long>")
    order, row = Window.partitionBy("row").orderBy("part"), Window.partitionBy("row")
    stitch = F.array_min(F.array_intersect("tail", F.lead("head").over(order)))
    stitched = (split.withColumn("stop", F.when(F.col("part") == F.col("parts") - 1, F.lit(1 << 60)).otherwise(stitch))
                .withColumn("start", F.coalesce(F.lag("stop").over(order), F.lit(0)))
                .withColumn("agree", F.bool_and(F.col("stop").isNotNull()).over(row)))
    begin = F.col("start") - F.col("part") * chunk_chars
    piece = F.substring("text", (begin + 1).cast("int"), F.least(
        F.col("stop") - F.col("start"), F.lit(chunk_chars + overlap_chars)).cast("int"))
    # Chunks without a common boundary lie in one endless word; such a text is encoded in one piece.
    pieces = stitched.where(F.col("agree") | (F.col("part") == 0)).select(
        "row", "id", "part", F.when(F.col("agree"), piece).otherwise(F.col("whole")).alias("text"))
    joined = (pieces.mapInArrow(encode_texts, f"row long, id {kind}, part int, tokens array<int>")
              .groupBy("row").agg(F.first("id").alias("id"), F.sort_array(
                  F.collect_list(F.struct("part", "tokens"))).alias("pieces"))
              .select("id", F.flatten("pieces.tokens").alias("tokens")))
    return short.unionByName(joined).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary_path: str, tokens_col: str = "tokens") -> DataFrame:
    """Add `decoded`: the bytes of all tokens of a row in order; without tokens, or for null, no bytes."""
    with open(vocabulary_path, "rb") as file:
        vocabulary = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def joined_bytes(tokens: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ranks = _ranks(vocabulary.value)
        table = np.empty(max(ranks.values()) + 1, object)
        for token, rank in ranks.items():
            table[rank] = token
        for batch in tokens:
            yield pd.Series([b"" if x is None else b"".join(table[np.asarray(x, np.int64)]) for x in batch], dtype=object)

    return encoded.withColumn("decoded", joined_bytes(tokens_col))


def run_encoding_round_trip(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    both = decode(encode(read_table(spark, source_dir, "documents"), path), path)
    return both.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
