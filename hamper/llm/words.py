"""Words of whole text columns as 64-bit hashes, computed column-wise.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. The functions read the bytes of an Arrow string
column directly, in slices, so memory stays bounded however long a text is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
SLICE = 1 << 18  # bytes hashed at a time; a longer word is hashed on its own

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_MULTIPLIER = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_BYTE_LOWER = _BYTE[np.frombuffer(LOWER, np.uint8)]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWER = _powers(_MULTIPLIER, SLICE)
_INVERSE = _powers(pow(_MULTIPLIER, -1, 1 << 64), SLICE)


@dataclass
class Words:
    """Words of a batch of texts: word i is bytes start[i]:end[i]; text d has words first[d]:first[d+1]."""

    data: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column without nulls; text d is bytes offsets[d]:offsets[d+1]."""
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def translated(column: pa.Array, table: np.ndarray) -> pa.Array:
    """The column with every byte replaced by its entry in a table of 256 bytes."""
    data, offsets = text_bytes(column)
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(table[data])])


def text_slices(column: pa.Array, size: int = 1 << 20) -> Iterator[pa.Array]:
    """The column in runs of texts of at most `size` bytes together; a longer text comes alone."""
    _, offsets = text_bytes(column)
    begin = 0
    while begin < len(column):
        end = max(int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1, begin + 1)
        yield column.slice(begin, end - begin)
        begin = end


def _slices(data: np.ndarray, offsets: np.ndarray):
    """(begin, end) byte ranges of at most SLICE bytes that cut no word, or hold one longer word alone."""
    begin, total = 0, len(data)
    while begin < total:
        end = min(begin + SLICE, total)
        if end < total:
            edge = int(offsets[np.searchsorted(offsets, end, "right") - 1])  # last text start at or before end
            gaps = np.flatnonzero(_IS_SPACE[data[max(begin, edge) : end]])
            cut = max(edge, max(begin, edge) + int(gaps[-1]) + 1 if len(gaps) else 0)
            if cut <= begin:
                stop = int(offsets[np.searchsorted(offsets, end, "left")])
                while end < stop and not _IS_SPACE[part := data[end : min(end + SLICE, stop)]].any():
                    end += len(part)
                if end < stop:
                    end += int(np.flatnonzero(_IS_SPACE[part])[0])
                cut = end
            end = cut
        yield begin, end
        begin = end


def find_words(column: pa.Array, lower: bool) -> Words:
    """Words of every text; with `lower`, A to Z hash like a to z."""
    data, offsets = text_bytes(column)
    table, found = (_BYTE_LOWER if lower else _BYTE), []
    for begin, end in _slices(data, offsets):
        part = data[begin:end]
        if len(part) > SLICE:
            raw = part.tobytes()
            digest = hashlib.blake2b(raw.translate(LOWER) if lower else raw, digest_size=8).digest()
            found.append((np.frombuffer(digest, np.uint64), np.array([begin]), np.array([end])))
            continue
        word = ~_IS_SPACE[part]
        edge = np.zeros(len(part) + 1, bool)  # a text starts here
        low, high = np.searchsorted(offsets, [begin, end], "left")
        edge[offsets[low:high] - begin] = True
        starts, ends = word.copy(), word.copy()
        starts[1:] &= ~word[:-1] | edge[1:-1]
        ends[:-1] &= ~word[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(table[part] * _POWER[: len(part)], out=sums[1:])
        found.append((mix((sums[ends] - sums[starts]) * _INVERSE[starts]), starts + begin, ends + begin))
    if not found:
        none = np.zeros(0, np.int64)
        return Words(data, none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
    return Words(data, hashes, starts, ends, np.searchsorted(starts, offsets))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` consecutive values, in order (none if there are fewer)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * np.uint64(_MULTIPLIER) + hashes[i : i + n]
    return mix(out)
