"""Byte strings of a given length that occurred earlier in a corpus, and texts without them.

Each window of bytes is filed under the smallest hash of the short grams inside it, which depends on
its content alone. Neighbouring windows mostly share that gram and travel together as one segment.
Only segments whose gram occurs more than once are sent on, to where all windows under the same gram
meet; there every window but the earliest of its kind is marked. A gram of very many segments, such as
one in a common line, would fill one task, so its windows are sent one by one under their own hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.llm.exchange import bucket_of, by_bucket, in_blocks, ordered, pack, received, sent, unpack
from hamper.llm.words import mix, text_bytes
from hamper.sources.tables import read_table

_STEP = 0x9E3779B97F4A7C15
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
GRAM, RUN, WINDOW = 0, 1, 2
FREQUENT = 1000  # segments under one gram from which on its windows are spread
BLOCK_BYTES = 2 << 20  # a hash per byte takes several times the memory of a hash per word


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the `width` bytes that start at each position, built from runs of 1, 2, 4, ... bytes."""
    count = len(data) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    run, size, done, out = _BYTE[data], 1, 0, np.zeros(count, np.uint64)
    while True:
        if width & size:
            out = out * np.uint64(pow(_STEP, size, 1 << 64)) + run[done : done + count]
            done += size
        if done == width:
            return mix(out)
        run = run[:-size] * np.uint64(pow(_STEP, size, 1 << 64)) + run[size:]
        size *= 2


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every `width` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


@dataclass
class Segments:
    """Runs of neighbouring windows filed under the same gram: windows start[i] to stop[i], both included."""

    data: np.ndarray
    offsets: np.ndarray  # where each text begins
    gram: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    window: np.ndarray  # hash of the window that starts at each byte
    distinct: np.ndarray  # segments that equal no earlier one here


def find_segments(column: pa.Array, length: int) -> Segments:
    data, offsets = text_bytes(column)
    width = max(length // 3, 1)
    grams = gram_hashes(data, width)
    place = np.arange(len(grams), dtype=np.uint64)
    least = _sliding_least((grams >> np.uint64(32) << np.uint64(32)) | place, length - width + 1) if len(
        data) >= length else np.zeros(0, np.uint64)
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(at)]
    windows = np.flatnonzero(np.arange(len(at)) + length <= ends)
    at = at[windows]
    first = np.ones(len(windows), bool)
    first[1:] = (at[1:] != at[:-1]) | (windows[1:] != windows[:-1] + 1)
    begin = np.flatnonzero(first)
    last = np.append(begin[1:], len(windows))[: len(begin)] - 1
    start, stop = windows[begin], windows[last]
    whole = gram_hashes(data, length)
    content = mix(whole[start] * np.uint64(_STEP) + whole[stop] + (stop - start).astype(np.uint64))
    # Chosen grams have small hashes; mixed again, they spread over all buckets.
    distinct = np.sort(np.unique(content, return_index=True)[1])
    return Segments(data, offsets, mix(grams[at[begin]]), start, stop, whole, distinct)


def _grams(segments: Segments, buckets: int) -> tuple[np.ndarray, ...]:
    """(grams, gram of each distinct segment, segments of each gram, bounds of the buckets)."""
    grams, back, counts = np.unique(segments.gram[segments.distinct], return_inverse=True, return_counts=True)
    return grams, back, counts, np.concatenate([[0], np.cumsum(np.bincount(bucket_of(grams, buckets), minlength=buckets))])


def _repeated(segments: Segments, buckets: int, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct segments whose gram occurs more than once, here or elsewhere: (of few segments, of very many)."""
    grams, back, _, bounds = _grams(segments, buckets)
    rows = answers.filter(np.asarray(answers.column("kind")) == GRAM)
    found, ends = unpack(rows.column("place"), np.uint8)
    level = np.zeros(len(grams), np.uint8)
    level[np.repeat(bounds[np.asarray(rows.column("bucket"))] - ends[:-1], np.diff(ends)) + np.arange(len(found))] = found
    return segments.distinct[level[back] == 1], segments.distinct[level[back] == 2]


def _first_windows(segments: Segments, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows of the chosen segments start: (the earliest of each kind, all others)."""
    counts = segments.stop[chosen] - segments.start[chosen] + 1
    place = np.repeat(segments.start[chosen] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    first = np.zeros(len(place), bool)
    first[np.unique(segments.window[place], return_index=True)[1]] = True
    return place[first], place[~first]


def _later_windows(data: np.ndarray, bounds: np.ndarray, order: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(segment, first window, number) of each run of windows that an earlier one in `order` equals."""
    hashes = gram_hashes(data, length)
    counts = np.diff(bounds)[order] - length + 1
    segment = np.repeat(order.astype(np.int32), counts)
    offset = (np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.int32)
    _, first = np.unique(hashes[bounds[segment] + offset], return_index=True)
    later = np.ones(len(segment) + 1, bool)
    later[first] = later[-1] = False
    later = later[:-1]
    begin = later.copy()
    begin[1:] &= ~later[:-1] | (offset[1:] == 0)
    run = np.cumsum(begin, dtype=np.int32) - 1
    begin = np.flatnonzero(begin)
    return segment[begin], offset[begin], np.bincount(run[later], minlength=len(begin))


def remove_repeated_bytes(docs: DataFrame, length: int = 100, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document: (id, n_bytes, n_removed, n_spans, kept), texts taken as UTF-8 bytes.

    Every byte covered by a string of `length` bytes that also starts earlier is removed: in a document
    with a smaller id, or before in the same one. Matches may overlap but never cross documents, and are
    judged on the input. n_spans counts the runs removed and kept has the other bytes. A null text is
    empty; rows with a null id come last, and rows that share an id are ordered by their text.
    """
    blocked, blocks, route = in_blocks(docs, id_col, text_col, block_bytes=BLOCK_BYTES)
    gram_schema, answer_schema = "bucket int, block int, gram binary, count binary", "block int, bucket int, kind int, place binary"
    ask_schema = ("bucket int, block int, bytes binary, sizes binary, id binary, offset binary, place binary, "
                  "window binary, window_id binary, window_offset binary, window_place binary")

    def segments_of(group: pa.Table) -> Segments:
        return find_segments(group.column("text").combine_chunks() if len(group) else pa.array([], pa.string()), length)

    def answer(asks: pa.Table, kind: int, values: np.ndarray, bounds: np.ndarray) -> pa.Table:
        return pa.table({"block": asks.column("block").combine_chunks(), "bucket": asks.column("bucket").combine_chunks(),
                         "kind": np.full(len(asks), kind, np.int32), "place": pack(values, bounds)})

    def ask_grams(group: pa.Table) -> pa.Table:
        grams, _, counts, bounds = _grams(segments_of(ordered(group)), blocks)
        block = group.column("block")[0].as_py()
        table = pa.table({"bucket": np.arange(blocks, dtype=np.int32), "block": np.full(blocks, block, np.int32),
                          "gram": pack(grams.astype(np.uint32), bounds),
                          "count": pack(np.minimum(counts, FREQUENT).astype(np.uint16), bounds)})
        return route.send(table.filter(np.diff(bounds) > 0), "bucket", block)

    def answer_grams(asks: pa.Table) -> pa.Table:
        grams, bounds = unpack(asks.column("gram"), np.uint32)
        _, back = np.unique(grams, return_inverse=True)
        total = np.bincount(back, weights=unpack(asks.column("count"), np.uint16)[0])[back]
        level = (total > 1).astype(np.uint8) + (total >= FREQUENT)
        some = np.diff(np.concatenate([[0], np.cumsum(level > 0)])[bounds]) > 0
        return answer(asks, GRAM, level, bounds).filter(some)

    def ask_segments(group: pa.Table, answers: pa.Table) -> pa.Table:
        group, answers = ordered(group), received(answers)
        found = segments_of(group)
        near, frequent = _repeated(found, blocks, answers)
        windows, _ = _first_windows(found, frequent)
        all_ids = group.column("id").fill_null(np.iinfo(np.int64).max).to_numpy()

        def origin(start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            text = np.searchsorted(found.offsets, start, "right") - 1
            return all_ids[text], start - found.offsets[text]

        bounds, (_, near, ids, offset) = by_bucket(found.gram[near], blocks, near, *origin(found.start[near]))
        sizes = found.stop[near] - found.start[near] + length
        ends = np.concatenate([[0], np.cumsum(sizes)])
        parts = [found.data[a : a + n] for a, n in zip(found.start[near], sizes)]
        data = np.concatenate(parts) if parts else found.data[:0]
        spread, (hashes, windows, window_ids, window_offset) = by_bucket(found.window[windows], blocks, windows, *origin(windows))
        block = group.column("block")[0].as_py() if len(group) else 0
        table = pa.table({"bucket": np.arange(blocks, dtype=np.int32), "block": np.full(blocks, block, np.int32),
                          "bytes": pack(data, ends[bounds]), "sizes": pack(sizes.astype(np.uint32), bounds),
                          "id": pack(ids, bounds), "offset": pack(offset, bounds),
                          "place": pack(found.start[near].astype(np.uint32), bounds),
                          "window": pack(hashes, spread), "window_id": pack(window_ids, spread),
                          "window_offset": pack(window_offset.astype(np.uint32), spread),
                          "window_place": pack(windows.astype(np.uint32), spread)})
        return route.send(table.filter(np.diff(bounds) + np.diff(spread) > 0), "bucket", block)

    def answer_segments(asks: pa.Table) -> pa.Table:
        data, sizes = unpack(asks.column("bytes"), np.uint8)[0], unpack(asks.column("sizes"), np.uint32)[0]
        ids, offset = unpack(asks.column("id"), np.int64)[0], unpack(asks.column("offset"), np.int64)[0]
        place, bounds = unpack(asks.column("place"), np.uint32)
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        segment, first, number = _later_windows(data, ends, np.lexsort((offset, ids)), length)
        row = np.searchsorted(bounds, segment, "right") - 1
        order = np.argsort(row, kind="stable")
        runs = np.column_stack([place[segment] + first, number])[order].astype(np.uint32)
        runs_of = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(asks)))])

        hashes, bounds = unpack(asks.column("window"), np.uint64)
        order = np.lexsort((unpack(asks.column("window_offset"), np.uint32)[0], unpack(asks.column("window_id"), np.int64)[0]))
        later = np.ones(len(hashes), bool)
        later[order[np.unique(hashes[order], return_index=True)[1]]] = False
        later_of = np.concatenate([[0], np.cumsum(later)])[bounds]
        return pa.concat_tables([
            answer(asks, RUN, runs.ravel(), runs_of * 2).filter(np.diff(runs_of) > 0),
            answer(asks, WINDOW, unpack(asks.column("window_place"), np.uint32)[0][later], later_of).filter(np.diff(later_of) > 0)])

    def cut(group: pa.Table, answers: pa.Table) -> pa.Table:
        group, answers = ordered(group), received(answers)
        found = segments_of(group)
        own = np.setdiff1d(np.arange(len(found.start)), found.distinct)
        places = lambda kind: unpack(answers.filter(np.asarray(answers.column("kind")) == kind).column("place"),
                                     np.uint32)[0].astype(np.int64)
        runs = places(RUN).reshape(-1, 2)
        windows = np.concatenate([_first_windows(found, _repeated(found, blocks, answers)[1])[1], places(WINDOW)])
        cover = np.zeros(len(found.data) + 1, np.int32)
        np.add.at(cover, np.concatenate([found.start[own], runs[:, 0], windows]), 1)
        np.add.at(cover, np.concatenate([found.stop[own] + length, runs.sum(axis=1) - 1 + length, windows + length]), -1)
        removed = np.cumsum(cover[:-1]) > 0
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        inner = found.offsets[:-1][np.diff(found.offsets) > 0]
        begins[inner] = removed[inner]
        total = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[found.offsets])
        sizes, gone = np.diff(found.offsets), total(removed)
        kept = pack(found.data[~removed], np.concatenate([[0], np.cumsum(sizes - gone)]))
        return pa.table({"id": group.column("id"), "n_bytes": sizes, "n_removed": gone, "n_spans": total(begins), "kept": kept})

    grams = route.ask(blocked.groupBy("block").applyInArrow(ask_grams, sent(gram_schema)), answer_grams, answer_schema)
    windows = route.ask(blocked.groupBy("block").cogroup(grams.groupBy("stop")).applyInArrow(
        ask_segments, sent(ask_schema)), answer_segments, answer_schema)
    return (blocked.groupBy("block").cogroup(grams.unionByName(windows).groupBy("stop"))
            .applyInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_col))


def run_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the strings of 100 bytes that occurred earlier."""
    found = remove_repeated_bytes(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
