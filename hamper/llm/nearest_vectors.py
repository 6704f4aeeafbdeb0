"""Nearest neighbours by cosine from one-bit codes of randomly rotated vectors.

Each unit vector is rotated at random and only the signs are kept, packed into bits, with one
correction factor. The signs give an unbiased estimate of the inner product with a query and a
bound on its error; only vectors whose bound reaches the best found so far are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamper.sources.tables import read_table

QUERIES_AT_A_TIME = 4_096  # queries sent to every task together
VECTORS_AT_A_TIME = 2_048
CONFIDENCE = 3.0  # error bound in standard deviations of the estimate
_BYTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32) * 2 - 1


@lru_cache(4)
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0].astype(np.float32)


def encode_vectors(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bits, factors): packed signs of the rotated unit vectors, and each vector's inner product with its own code."""
    rotated = units.astype(np.float32) @ _rotation(units.shape[1])
    factors = np.abs(rotated).sum(axis=1) / np.sqrt(units.shape[1])
    return np.packbits(rotated > 0, axis=1), factors


def estimate(queries: np.ndarray, bits: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(products, errors): estimated inner products of unit queries and coded vectors, and a bound on each error."""
    size = queries.shape[1]
    signs = _BYTES[bits].reshape(len(bits), -1)[:, :size]
    rotated = queries.astype(np.float32) @ _rotation(size)
    products = rotated @ signs.T / np.sqrt(size) / factors
    return products, CONFIDENCE * np.sqrt(np.maximum(1 - factors**2, 0) / factors**2 / max(size - 1, 1))


def _usable(vector: Column) -> Column:
    """Null for a vector that is null or zero, or holds a null, NaN or infinite component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.when(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), vector)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The `k` vectors with the largest cosine for each query row: (query_id, rank, id, score).

    Every other row is a candidate. Ties go to the smaller id, and a query with fewer candidates gets all.
    Rows without an id and vectors that are null, zero, empty or hold a null or non-finite component take no
    part; queries are compared with vectors of their own length only. Queries go to all tasks in blocks of fixed size.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), is_query.alias("is_query"),
                          _usable(F.col(vector_col).cast("array<double>")).alias("v"))
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull())
    asked = rows.where("is_query").select("id", "v")
    found = None
    last = None
    while block := asked.where(F.lit(True) if last is None else F.col("id") > last).orderBy("id").limit(
            QUERIES_AT_A_TIME).collect():
        last = block[-1]["id"]
        part = _search(rows, block, k)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = rows.select(F.col("id").alias("query_id"), "id", F.lit(0.0).alias("score")).limit(0)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _search(rows: DataFrame, block: list, k: int) -> DataFrame:
    """Each task's `k` best candidates for a block of queries."""
    sizes = {}
    for row in block:
        sizes.setdefault(len(row["v"]), []).append(row)
    packed = {size: (np.array([r["id"] for r in part]), np.array([r["v"] for r in part])) for size, part in sizes.items()}
    queries = rows.sparkSession.sparkContext.broadcast(packed)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {size: [(np.zeros(0, np.int64), np.zeros(0)) for _ in ids] for size, (ids, _) in queries.value.items()}
        units = {size: v / np.linalg.norm(v, axis=1, keepdims=True) for size, (_, v) in queries.value.items()}
        for batch in batches:
            lengths = batch.column("v").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.intersect1d(lengths, list(best)):
                own = batch.filter(pa.array(lengths == size))
                for begin in range(0, own.num_rows, VECTORS_AT_A_TIME):
                    part = own.slice(begin, VECTORS_AT_A_TIME)
                    _improve(best[size], queries.value[size], units[size], part.column("id").to_numpy(),
                             _matrix(part.column("v")), k)
        for size, lists in best.items():
            ids = np.repeat(queries.value[size][0], [len(found) for found, _ in lists])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate([x for x, _ in lists])),
                                              pa.array(np.concatenate([x for _, x in lists]))], ["query_id", "id", "score"])

    return rows.select("id", "v").mapInArrow(search, "query_id long, id long, score double")


def _improve(best: list, queries: tuple, units: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
    """Merge a batch of vectors into each query's best list, comparing exactly only those that may enter it."""
    norms = np.linalg.norm(vectors, axis=1)
    products, errors = estimate(units, *encode_vectors(vectors / norms[:, None]))
    lower = np.partition(products - errors, -min(k + 1, len(ids)), axis=1)[:, -min(k + 1, len(ids))]
    for i, (query_id, query) in enumerate(zip(*queries)):
        known, scores = best[i]
        floor = max(lower[i], scores[-1]) if len(scores) >= k else lower[i]
        near = np.flatnonzero((products[i] + errors >= floor) & (ids != query_id))
        if not len(near):
            continue
        exact = (vectors[near] * query).sum(axis=1) / (norms[near] * np.linalg.norm(query))
        known, scores = np.concatenate([known, ids[near]]), np.concatenate([scores, exact])
        top = np.lexsort((known, -scores))[:k]
        best[i] = known[top], scores[top]


def run_nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
