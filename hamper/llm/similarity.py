"""Word-shingle sets of texts and their similarity sketches.

The sketch has a fixed number of coordinates. In each round every shingle is
thrown into one coordinate at random and the smallest value stays; a coordinate
filled in an earlier round never changes. The rounds of the second half throw all
shingles into one given coordinate each, so every coordinate fills. Two sets agree
in a coordinate with a probability equal to their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from hamper.llm.words import Words, mix, rolling

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, offsets): the sorted distinct shingle hashes of text d are shingles[offsets[d]:offsets[d+1]].

    A text of fewer than `width` words has its whole word sequence as one shingle;
    a text without words has none.
    """
    first, counts = words.first, np.diff(words.first)
    every = rolling(words.hash, width)
    sets = []
    for begin, end, n in zip(first[:-1], first[1:], counts):
        if n >= width:
            sets.append(np.unique(every[begin : end - width + 1]))
        elif n:
            sets.append(rolling(words.hash[begin:end], int(n)) ^ np.uint64(n))
        else:
            sets.append(words.hash[:0])
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), offsets


def sketches(shingles: np.ndarray, offsets: np.ndarray, coordinates: int) -> np.ndarray:
    """One row of `coordinates` values per set; a row of an empty set is all ones."""
    sizes = np.diff(offsets)
    out = np.full((len(sizes), coordinates), _EMPTY)
    active = np.flatnonzero(sizes)  # sets with coordinates still empty
    values = shingles
    owner = np.repeat(np.arange(len(active)), sizes[active])
    for turn in range(2 * coordinates):
        if not len(active):
            break
        thrown = mix(values ^ mix(np.full(1, turn + 1, np.uint64)))
        if turn < coordinates:
            slot = (thrown >> np.uint64(32)) % np.uint64(coordinates)
        else:
            slot = np.full(len(values), turn - coordinates, np.uint64)
        ranked = (np.uint64(turn) << np.uint64(48)) | (mix(thrown) >> np.uint64(16))
        rows = np.full(len(active) * coordinates, _EMPTY)
        np.minimum.at(rows, owner * coordinates + slot.astype(np.int64), ranked)
        rows = np.minimum(out[active], rows.reshape(len(active), coordinates))
        out[active] = rows
        open_sets = (rows == _EMPTY).any(axis=1)
        if not open_sets.all():
            keep = open_sets[owner]
            values, owner = values[keep], (np.cumsum(open_sets) - 1)[owner[keep]]
            active = active[open_sets]
    return out


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """Hash of every group of `rows` neighbouring coordinates, one column per band."""
    bands = sketch.shape[1] // rows
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(sketch), 1))
    for i in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + sketch[:, i : bands * rows : rows])
    return keys
