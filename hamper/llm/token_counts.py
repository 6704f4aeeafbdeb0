"""Token counts of whole texts without producing tokens.

A word's symbols form a linked list, and a heap holds its adjacent pairs by merge rank. The pair
of lowest rank is merged again and again; the word has as many tokens as it had symbols, less the
merges. The words of a vocabulary file's own tokenizer are split and normalised as the file says.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hamper.llm.words import find_words
from hamper.sources.tables import read_table

_REMEMBERED = 1_500_000  # words whose count a worker keeps at hand
_AT_ONCE = 1_000  # texts counted together


def symbols_left(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> int:
    """Number of symbols left after all merges; ranks: left << 16 | right -> rank, merged: rank -> symbol."""
    size = left = len(symbols)
    shift = size.bit_length()
    heap, before = [], symbols[0]
    for i in range(1, size):
        key, before = before << 16 | symbols[i], symbols[i]
        if key in ranks:
            heap.append(ranks[key] << shift | i - 1)
    if not heap:
        return left
    heapify(heap)
    after, before, place, find = [*range(1, size + 1)], [*range(-1, size)], (1 << shift) - 1, ranks.get
    symbols.append(-1)
    while heap:
        found = heappop(heap)
        i, rank = found & place, found >> shift
        j = after[i]
        if find(symbols[i] << 16 | symbols[j]) != rank:
            continue  # one of the two has been merged since
        left -= 1
        symbols[i] = new = merged[rank]
        symbols[j] = -1
        after[i] = k = after[j]
        before[k] = i
        if (key := new << 16 | symbols[k]) in ranks:
            heappush(heap, ranks[key] << shift | i)
        h = before[i]
        if h >= 0 and (key := symbols[h] << 16 | new) in ranks:
            heappush(heap, ranks[key] << shift | h)
    return left


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class _Counter:
    """Token counts of words, kept by the words' hashes."""

    def __init__(self, definition: str):
        spec, tokenizer = json.loads(definition), Tokenizer.from_str(definition)
        model, letters = spec["model"], _byte_letters()
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.inner, self.last = [vocab[c] for c in letters], [vocab[c + suffix] for c in letters]
        self.ranks = {vocab[a] << 16 | vocab[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [vocab[a + b] for a, b in model["merges"]]
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)").split
        self.words: dict[int, int] = {}
        self.pieces: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Tokens of a text without blanks; each special string in it is one."""
        parts = self.special(word) if "|" in word else [word]
        total = len(parts) - 1
        for part in parts:
            for piece in self.split(part.lower() if part.isascii() else self.normalize(part)):
                if (count := self.pieces.get(piece)) is None:
                    *inner, last = piece.encode()
                    symbols = [*map(self.inner.__getitem__, inner), self.last[last]]
                    self.pieces[piece] = count = symbols_left(symbols, self.ranks, self.merged)
                total += count
        return total

    def texts(self, column: pa.Array) -> np.ndarray:
        """Tokens of every text of a string column."""
        words = find_words(column, lower=False)
        distinct, at, back = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.words) > _REMEMBERED:
            self.words.clear()
            self.pieces.clear()
        known = list(map(self.words.get, distinct.tolist()))
        for i in [i for i, count in enumerate(known) if count is None]:
            word = words.data[words.start[at[i]] : words.end[at[i]]].tobytes().decode()
            known[i] = self.words[int(distinct[i])] = self.word(word)
        sums = np.concatenate([[0], np.cumsum(np.array(known, np.int64)[back])])
        return np.diff(sums[words.first])


@lru_cache(1)
def _counter(definition: str) -> _Counter:
    return _Counter(definition)


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add `n_tokens`: how many tokens the tokenizer gives a row's whole text.

    `tokenizer_path` is a local file on the driver: a byte-level BPE with word ends that drops white
    space. Its special strings inside a text count as one token each; none are added around it.
    A null or empty text has no tokens. All other columns are passed through.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(definition.value)
        for batch in texts:
            parts = [counter.texts(pa.array(batch[i : i + _AT_ONCE], pa.string())) for i in range(0, len(batch), _AT_ONCE)]
            yield pd.Series(np.concatenate(parts))

    return docs.withColumn("n_tokens", tokens(F.coalesce(text_col, F.lit(""))))


def run_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 2,048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(read_table(spark, source_dir, "documents"), path)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))
