"""Passages of many words that occur more than once in a corpus, found by fixed-block anchors.

Every document is cut into blocks of about half a window; any window of the given width then
holds one whole block. The blocks are the index, and the runs of block width that start at every
word are the probes. Where a block is hit by a probe from elsewhere, the windows around it are
compared exactly, and overlapping repeated windows join into maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hamper.llm.exchange import (ANSWER_SCHEMA, ASK_SCHEMA, BLOCK_BYTES, answer_repeats, ask_repeats, in_blocks, ordered,
                                 received, sent, unpack)
from hamper.llm.words import Words, find_words, rolling
from hamper.sources.tables import read_table

ANCHOR, WINDOW = 0, 1


def _runs(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, inside): hash of the run starting at every word; whether it ends within its text."""
    hashes = rolling(words.hash, width)
    last = np.repeat(words.first[1:], np.diff(words.first))[: len(hashes)]
    return hashes, np.arange(len(hashes)) + width <= last


def _candidates(words: Words, anchors: np.ndarray, anchor_width: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, hashes) of the windows that hold an anchor that was hit."""
    hashes, inside = _runs(words, width)
    reach = np.zeros(len(words.hash) + 1, np.int64)
    text = np.searchsorted(words.first, anchors, "right") - 1
    np.add.at(reach, np.maximum(anchors + anchor_width - width, words.first[text]), 1)
    np.add.at(reach, anchors + 1, -1)
    starts = np.flatnonzero((np.cumsum(reach)[: len(hashes)] > 0) & inside)
    return starts, hashes[starts]


def _places(answers: pa.Table, kind: int) -> np.ndarray:
    rows = answers.filter(np.asarray(answers.column("kind")) == kind)
    return unpack(rows.column("place"), np.uint32)[0].astype(np.int64)


def _kept_text(words: Words, removed: np.ndarray, texts: int) -> pa.Array:
    """The words not removed of every text, joined by one space."""
    kept = np.flatnonzero(~removed)
    owner = np.searchsorted(words.first, kept, "right") - 1
    follow = np.zeros(len(kept), bool)
    follow[:-1] = owner[1:] == owner[:-1]
    marks = np.zeros(len(words.data) + 2, np.int8)
    marks[words.start[kept]] = 1
    ends = words.end[kept] + follow
    np.add.at(marks, ends, -1)
    keep = np.cumsum(marks[: len(words.data)], dtype=np.int8) > 0
    data = words.data.copy()
    data[words.end[kept[follow]]] = 0x20
    lengths = np.bincount(owner, weights=ends - words.start[kept], minlength=texts).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), texts, [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])])


def remove_repeated_passages(docs: DataFrame, width: int = 50, id_col: str = "doc_id",
                             text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """One row per document: (id, n_words, n_removed, kept_text), and with `carry` also (text, carried).

    Every word covered by a run of `width` words that also starts elsewhere, in any document or
    further on in the same one, is removed; kept_text has the other words joined by one space.
    Words are compared as they are. Repeats are judged on the input, so all copies of a passage go.
    Null, empty and blank texts have no words and give an empty kept_text. Rows are judged one by
    one: a repeated row counts as a copy, and a null id is passed through. `carry` names columns whose values
    stay with their row as the struct `carried`, beside its text as it was (empty for null).
    """
    anchor = (width + 1) // 2
    extra = [F.struct(*[F.col(c) for c in carry]).alias("carried")] if carry else []
    blocked, blocks, route = in_blocks(docs, id_col, text_col, *extra, block_bytes=BLOCK_BYTES)
    schema = StructType.fromDDL("id long, n_words long, n_removed long, kept_text string")
    if carry:
        schema = schema.add("text", "string").add(blocked.schema["carried"])

    def ask_anchors(group: pa.Table) -> pa.Table:
        group = ordered(group)
        words = find_words(group.column("text").combine_chunks(), lower=False)
        hashes, inside = _runs(words, anchor)
        begin = np.repeat(words.first[:-1], np.diff(words.first))[: len(hashes)]
        fixed = np.flatnonzero(inside & ((np.arange(len(hashes)) - begin) % anchor == 0))
        block = group.column("block")[0].as_py()
        return route.send(ask_repeats(block, blocks, hashes[inside], hashes[fixed], fixed, np.uint32), "bucket", block)

    def answer_anchors(asks: pa.Table) -> pa.Table:
        return answer_repeats(asks, ANCHOR, np.uint32)

    def ask_windows(group: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(group) or not len(answers):
            return route.send(ask_repeats(0, blocks, *[np.zeros(0, np.uint64)] * 3, np.uint64), "bucket", 0)
        group = ordered(group)
        words = find_words(group.column("text").combine_chunks(), lower=False)
        starts, hashes = _candidates(words, _places(received(answers), ANCHOR), anchor, width)
        distinct, back, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        single = counts[back] == 1
        block = group.column("block")[0].as_py()
        return route.send(ask_repeats(block, blocks, hashes, hashes[single], starts[single], np.uint64), "bucket", block)

    def answer_windows(asks: pa.Table) -> pa.Table:
        return answer_repeats(asks, WINDOW, np.uint64)

    def cut(group: pa.Table, answers: pa.Table) -> pa.Table:
        group, answers = ordered(group), received(answers)
        words = find_words(group.column("text").combine_chunks(), lower=False) if len(group) else find_words(
            pa.array([], pa.string()), lower=False)
        starts, hashes = _candidates(words, _places(answers, ANCHOR), anchor, width)
        _, back, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        starts = np.concatenate([starts[counts[back] > 1], _places(answers, WINDOW)])
        cover = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(cover, starts, 1)
        np.add.at(cover, starts + width, -1)
        removed = np.cumsum(cover[:-1]) > 0
        gone = np.concatenate([[0], np.cumsum(removed)])[words.first]
        own = {name: group.column(name) for name in ("text", "carried") if carry}
        return pa.table({"id": group.column("id"), "n_words": np.diff(words.first), "n_removed": np.diff(gone),
                         "kept_text": _kept_text(words, removed, len(group)), **own})

    anchors = route.ask(blocked.groupBy("block").applyInArrow(ask_anchors, sent(ASK_SCHEMA)), answer_anchors, ANSWER_SCHEMA)
    windows = route.ask(blocked.groupBy("block").cogroup(anchors.groupBy("stop")).applyInArrow(
        ask_windows, sent(ASK_SCHEMA)), answer_windows, ANSWER_SCHEMA)
    return (blocked.groupBy("block").cogroup(anchors.unionByName(windows).groupBy("stop"))
            .applyInArrow(cut, schema)
            .withColumnRenamed("id", id_col))


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words and more that repeat in the corpus."""
    found = remove_repeated_passages(read_table(spark, source_dir, "documents"), width=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
