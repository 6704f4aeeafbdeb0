"""Packed hash exchange: blocks of documents ask about hashes, buckets of hashes answer.

Looking up every window of a corpus row by row would shuffle many times its size. Here the
documents are grouped into blocks of some megabytes; a block sends each bucket one packet with all
its hashes of that bucket as a byte array, and a bucket sends each block one packet of answers.

There are as many buckets as blocks, so one row per packet would grow with the square of the corpus.
Packets therefore travel together: every hop sets one digit of the address, and a block or bucket sends
one row per value of that digit, whatever the number of packets inside. A larger corpus takes more hops.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

BLOCK_BYTES = 8 << 20  # text per block of documents
FAN_OUT = 512  # rows that a block or bucket sends at most in one hop
ASK_SCHEMA = "bucket int, block int, once binary, more binary, asked binary, place binary"
ANSWER_SCHEMA = "block int, kind int, place binary"


@dataclass(frozen=True)
class Route:
    """The way between blocks and buckets, both numbered from 0: `hops` digits of the given base."""

    hops: int
    base: int

    @staticmethod
    def between(places: int, fan_out: int) -> Route:
        hops = base = 1
        while fan_out**hops < places:
            hops += 1
        while base**hops < places:
            base += 1
        return Route(hops, base)

    def send(self, packets: pa.Table, to: str, at: int, hop: int = 0) -> pa.Table:
        """One row per next stop with its packets as lists; column `to` holds their destinations."""
        unit = self.base**hop
        stop = at + (np.asarray(packets.column(to), np.int64) // unit % self.base - at // unit % self.base) * unit
        if (np.diff(stop) < 0).any():
            order = np.argsort(stop, kind="stable")
            packets, stop = packets.take(order), stop[order]
        first = np.flatnonzero(np.diff(stop, prepend=-1))
        offsets = pa.array(np.append(first, len(stop)).astype(np.int32))
        return pa.table({"stop": stop[first].astype(np.int32)} | {
            name: pa.ListArray.from_arrays(offsets, packets.column(name).combine_chunks()) for name in packets.column_names})

    def deliver(self, rows: DataFrame, to: str) -> DataFrame:
        """Rows of `send` after their last hop: `stop` is where their packets are to go."""
        def forward(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda group: self.send(received(group), to, group.column("stop")[0].as_py(), hop)

        for hop in range(1, self.hops):
            rows = rows.groupBy("stop").applyInArrow(forward(hop), rows.schema)
        return rows

    def ask(self, asks: DataFrame, answer: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Take the blocks' rows to their buckets; rows of `answer`, whose packets have the given schema, go back."""
        def reply(group: pa.Table) -> pa.Table:
            return self.send(answer(received(group)), "block", group.column("stop")[0].as_py())

        return self.deliver(self.deliver(asks, "bucket").groupBy("stop").applyInArrow(reply, sent(schema)), "block")


def sent(schema: str) -> StructType:
    """Schema of the rows that carry packets of the given schema."""
    out = StructType().add("stop", "integer")
    for field in StructType.fromDDL(schema):
        out = out.add(field.name, ArrayType(field.dataType))
    return out


def received(rows: pa.Table) -> pa.Table:
    """The packets in the rows that arrived at one place."""
    return pa.table({name: rows.column(name).combine_chunks().flatten() for name in rows.column_names if name != "stop"})


def in_blocks(docs: DataFrame, id_col: str, text_col: str, *extra: Column,
              block_bytes: int) -> tuple[DataFrame, int, Route]:
    """(rows of id, text, block and `extra` columns, number of blocks, their route); a null text is empty."""
    text = F.coalesce(text_col, F.lit(""))
    size = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // block_bytes + 1
    spread = F.pmod(F.xxhash64(id_col, F.octet_length(text)), F.lit(blocks)).cast("int")
    return docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), spread.alias("block"),
                       *extra), blocks, Route.between(blocks, FAN_OUT)


def ordered(group: pa.Table) -> pa.Table:
    """Rows of a block by id and text. They arrive in any order, and passes exchange positions in the block."""
    return group.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks() if len(group) else group


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each 64-bit hash, from its upper half; the lower half tells hashes of a bucket apart."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary array whose row i holds values[bounds[i]:bounds[i+1]]."""
    if bounds[-1] * values.itemsize > np.iinfo(np.int32).max:
        raise OverflowError("a block or bucket sends over 2 GiB at once; use smaller blocks")
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def unpack(column: pa.ChunkedArray | pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """(values, bounds), the reverse of `pack`."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        column = column if isinstance(column, pa.Array) else column.chunk(0)
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = b"" if data is None else memoryview(data)[offsets[0] : offsets[-1]]
    return np.frombuffer(data, dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def by_bucket(hashes: np.ndarray, buckets: int, *payloads: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """(bounds, arrays): the hashes and payloads in bucket order; bucket b has bounds[b]:bounds[b+1]."""
    bucket = bucket_of(hashes, buckets)
    order = np.argsort(bucket, kind="stable")
    bounds = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])
    return bounds, [x[order] for x in (hashes, *payloads)]


def ask_repeats(block: int, buckets: int, hashes: np.ndarray, asked: np.ndarray, place: np.ndarray,
         dtype: type) -> pa.Table:
    """One packet per bucket: the distinct hashes, apart by whether they repeat here, and those to answer."""
    distinct, counts = np.unique(hashes, return_counts=True)
    columns, rows = {}, np.arange(buckets)
    for name, values in (("once", distinct[counts == 1]), ("more", distinct[counts > 1])):
        bounds, (sent,) = by_bucket(values, buckets)
        columns[name] = (sent.astype(dtype), bounds)
    bounds, (sent, places) = by_bucket(asked, buckets, place.astype(np.uint32))
    columns |= {"asked": (sent.astype(dtype), bounds), "place": (places, bounds)}
    table = pa.table({"bucket": rows.astype(np.int32), "block": np.full(buckets, block, np.int32),
                      **{k: pack(*v) for k, v in columns.items()}})
    return table.filter(np.diff(columns["once"][1]) + np.diff(columns["more"][1]) > 0)


def answer_repeats(asks: pa.Table, kind: int, dtype: type) -> pa.Table:
    """For each block, the places whose hash occurs at least twice in all blocks together."""
    once, more = unpack(asks.column("once"), dtype)[0], unpack(asks.column("more"), dtype)[0]
    distinct, counts = np.unique(np.concatenate([once, more]), return_counts=True)
    repeated = np.union1d(distinct[counts > 1], more)
    asked, bounds = unpack(asks.column("asked"), dtype)
    hit = np.isin(asked, repeated)
    sums = np.concatenate([[0], np.cumsum(hit)])[bounds]
    place = unpack(asks.column("place"), np.uint32)[0][hit]
    table = pa.table({"block": asks.column("block").combine_chunks(),
                      "kind": np.full(len(asks), kind, np.int32), "place": pack(place, sums)})
    return table.filter(np.diff(sums) > 0)
