"""Pack the tokens of documents into training sequences of a fixed length with little padding.

Documents longer than a sequence are cut into whole sequences and a rest. Pieces are dealt at random into
groups of bounded size, and each group is packed on its own: the longest piece first, each into the first
sequence with room for it, found by a tournament tree of free room. The few sequences that stay open are taken
apart again; their pieces, laid end to end, are cut into full sequences and, at the end, powers of two.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.llm.byte_bpe import encoder_of
from hamper.sources.tables import read_table

GROUP_BYTES = 8 << 20  # text per group; a group leaves no more than a dozen short sequences
END = 1  # the token put after every document
_TOKEN = np.dtype("<u4")


def first_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Sequence of each piece, pieces taken in the order given: the first sequence with room for it.

    The leaves of the tree hold each sequence's free room and every other node the larger of its two.
    """
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    chosen = np.empty(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        chosen[i] = node - leaves
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return chosen


def padding(filled: np.ndarray, capacity: int) -> np.ndarray:
    """Tokens that fill up a sequence; a length that is a power of two is left as it is."""
    return np.where(filled & (filled - 1) == 0, 0, capacity - filled)


def place(sizes: np.ndarray, capacity: int, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(piece, begin, length, sequence) of every part of the pieces, parts of a sequence in order.

    Pieces in a sequence with more than `slack` padding are cut to fill others.
    """
    order = np.argsort(-sizes, kind="stable")
    sequence = np.empty(len(sizes), np.int64)
    sequence[order] = first_fit(sizes[order], capacity)
    filled = np.bincount(sequence, weights=sizes).astype(np.int64)
    is_open = (padding(filled, capacity) > slack)[sequence]
    whole, loose = np.flatnonzero(~is_open), np.flatnonzero(is_open)

    ends = np.cumsum(sizes[loose])
    total = int(ends[-1]) if len(loose) else 0
    rest = total % capacity
    shorter = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    stops = np.cumsum([capacity] * (total // capacity) + shorter).astype(np.int64)
    cuts = np.union1d(ends, stops)
    begins = np.concatenate([[0], cuts[:-1]]).astype(np.int64)[: len(cuts)]
    owner = np.searchsorted(ends, begins, "right")
    piece = np.concatenate([whole, loose[owner]])
    begin = np.concatenate([np.zeros(len(whole), np.int64), begins - (ends - sizes[loose])[owner]])
    number = np.concatenate([sequence[whole], len(filled) + np.searchsorted(stops, begins, "right")])
    order = np.argsort(number, kind="stable")
    return piece[order], begin[order], np.concatenate([sizes[whole], cuts - begins])[order], number[order]


def pack_documents(docs: DataFrame, vocabulary_path: str, special: dict[str, int] | None = None, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: (id, start, tokens, doc_tokens, sequence_id, offset).

    A document is its text's tokens and one end; tokens holds a piece's part of them as little-endian 32-bit
    numbers. `vocabulary_path` is a local file on the driver with a base64 token and its rank per line, and
    `special` names strings that are one token each. start counts the document's tokens before the piece,
    offset those before it in its sequence. A null or empty text is only an end; ids may be null or repeat.
    """
    with open(vocabulary_path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    numbers = {name: np.array([number], _TOKEN).tobytes() for name, number in (special or {}).items()}
    names = re.compile("|".join(map(re.escape, numbers)) or "(?!)")

    def encode(text: str) -> bytes:
        encoder, found, begin = encoder_of(vocabulary.value), [], 0
        for match in names.finditer(text):
            found += [encoder.encode(text[begin : match.start()]), numbers[match[0]]]
            begin = match.end()
        return b"".join([*found, encoder.encode(text[begin:]), np.array([END], _TOKEN).tobytes()])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = capacity * _TOKEN.itemsize
        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                part, rows = batch.slice(begin, 200), []
                for i, text in enumerate(part.column("text")):
                    tokens = encode(text.as_py())
                    rows += [(i, at // _TOKEN.itemsize, tokens[at : at + size], len(tokens) // _TOKEN.itemsize)
                             for at in range(0, len(tokens), size)]
                at, start, tokens, total = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(at)), pa.array(start, pa.int64()),
                                                  pa.array(tokens, pa.binary()), pa.array(total, pa.int64())],
                                                 ["id", "start", "tokens", "doc_tokens"])

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("id", "ascending"), ("start", "ascending"), ("tokens", "ascending")])
        tokens = group.column("tokens").to_pylist()
        piece, begin, length, sequence = place(np.array([len(x) // _TOKEN.itemsize for x in tokens]), capacity, capacity // 64)
        before = np.cumsum(length) - length
        first = np.searchsorted(sequence, sequence)
        rows = group.take(pa.array(piece))
        parts = [tokens[i][a * _TOKEN.itemsize : (a + n) * _TOKEN.itemsize] for i, a, n in zip(piece, begin, length)]
        return pa.table({"id": rows.column("id"), "start": np.asarray(rows.column("start")) + begin,
                         "tokens": pa.array(parts, pa.binary()), "doc_tokens": rows.column("doc_tokens"),
                         "sequence_id": np.asarray(rows.column("group")) << 32 | sequence, "offset": before - before[first]})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    groups = (texts.select(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1
    dealt = texts.mapInArrow(pieces, "id long, start long, tokens binary, doc_tokens long").withColumn(
        "group", F.pmod(F.xxhash64("id", "start", "tokens"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(
        pack, "id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long").withColumnRenamed("id", id_col)


def run_packing(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of the documents lies in training sequences of 2,048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = pack_documents(read_table(spark, source_dir, "documents"), path, {"<|endoftext|>": 50256})
    return packed.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"),
                         F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
