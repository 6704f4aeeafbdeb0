"""Near-duplicate documents: sketches, banding and exact confirmation on whole shingle sets.

Documents with equal shingle sets are grouped first, so thousands of copies count as one.
Each distinct set is sketched (see ``similarity``) and its sketch cut into bands. All sets of a
band meet in the group named by the band's smallest id, where the whole sets are compared; groups too
large for one task are compared as pairs of blocks, so no link is lost to skew. Components are
built from confirmed links alone: unrelated sets that share a band by chance never chain groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.llm.similarity import band_keys, shingle_sets, sketches
from hamper.llm.words import find_words
from hamper.operators.graph import connected_components
from hamper.sources.tables import read_table
from hamper.sources.workspace import stored

ROWS_PER_BAND = 6
BANDS = 42  # a pair at similarity 0.8 shares no band with probability 3e-6
BLOCK_SHINGLES = 1_000_000  # a group with more shingles is compared in pairs of blocks
TEXTS_AT_A_TIME = 500


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    import hashlib

    for batch in batches:
        for begin in range(0, batch.num_rows, TEXTS_AT_A_TIME):
            part = batch.slice(begin, TEXTS_AT_A_TIME)
            shingles, offsets = shingle_sets(find_words(part.column(1), lower=True), width)
            keys = band_keys(sketches(shingles, offsets, ROWS_PER_BAND * BANDS), ROWS_PER_BAND).view(np.int64)
            same = [hashlib.blake2b(shingles[a:b].tobytes(), digest_size=16).digest()
                    for a, b in zip(offsets, offsets[1:])]
            bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(offsets)), pa.array(same), bands],
                                             ["id", "n_shingles", "set_key", "bands"])


def linked_sets(shingles: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """For each non-empty set, the position of a set it is linked to, directly or through others.

    Sets are linked when 100 * intersection >= percent * union. Every linked set is visited
    once and compared with those not reached yet, so groups of close copies take few comparisons.
    """
    sizes = np.diff(offsets)
    order = np.argsort(sizes, kind="stable")
    _, codes = np.unique(shingles, return_inverse=True)
    codes = np.concatenate([codes[offsets[i] : offsets[i + 1]] for i in order])
    own = np.concatenate([[0], np.cumsum(sizes[order])])
    root = np.full(len(sizes), -1)
    seen = np.zeros(int(codes.max()) + 1, bool)
    rest, rest_codes, rest_sizes = np.arange(len(order)), codes, sizes[order]
    starts = own[:-1]
    for seed in range(len(order)):
        if root[seed] >= 0:
            continue
        queue, root[seed] = [seed], seed
        while queue:
            at = queue.pop()
            mine, size = codes[own[at] : own[at + 1]], own[at + 1] - own[at]
            low = np.searchsorted(rest_sizes * 100, size * percent, "left")
            high = np.searchsorted(rest_sizes * percent, size * 100, "right")
            if low >= high:
                continue
            stop = starts[high] if high < len(starts) else len(rest_codes)
            seen[mine] = True
            common = np.add.reduceat(seen[rest_codes[starts[low] : stop]], starts[low:high] - starts[low], dtype=np.int64)
            seen[mine] = False
            near = 100 * common >= percent * (size + rest_sizes[low:high] - common)
            if near.any():
                reached = rest[low:high][near]
                queue.extend(int(x) for x in reached if root[x] < 0)
                root[reached] = seed
                keep = np.ones(len(rest), bool)
                keep[low:high] = ~near
                rest_codes = rest_codes[np.repeat(keep, rest_sizes)]
                rest, rest_sizes = rest[keep], rest_sizes[keep]
                starts = np.cumsum(rest_sizes) - rest_sizes
    out = np.empty(len(order), np.int64)
    out[order] = order[root]
    return out


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: (id, n_shingles, component_id, kept).

    Letters A to Z are lower-cased and words are runs of non-space bytes. A document's set holds
    its distinct `width`-word shingles; documents whose sets overlap by at least `percent` of their
    union are linked, and component_id is the smallest id reachable over links. kept marks one
    document per component. Shorter texts count as one shingle; null, empty and blank texts have no
    shingles and are linked with nothing. A row without an id has a null component_id and is kept.
    """
    def link(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        words = find_words(group.column("text").combine_chunks(), lower=True)
        return pa.table({"src": ids, "dst": ids[linked_sets(*shingle_sets(words, width), percent)]})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sets = stored(texts.mapInArrow(partial(_sketch, width=width),
                                   "id long, n_shingles long, set_key binary, bands array<long>"))
    known = sets.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    distinct = stored(known.groupBy("set_key").agg(
        F.min("id").alias("first_id"), F.max("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands")))

    banded = distinct.select(F.col("first_id").alias("id"), F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("id").alias("to"), F.max("id").alias("last"))
              .where(F.col("to") < F.col("last")).select("band", "to"))
    candidates = stored(banded.join(shared, "band").where(F.col("id") != F.col("to"))
                        .select(F.col("id").alias("src"), F.col("to").alias("dst")).distinct())
    groups = candidates.select(F.col("src").alias("id"), F.col("dst").alias("group")).unionByName(
        candidates.select(F.col("dst").alias("id"), F.col("dst").alias("group")).distinct())
    groups = groups.join(distinct.select(F.col("first_id").alias("id"), "n_shingles"), "id")
    blocks = groups.groupBy("group").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = groups.join(blocks, "group").withColumn("own", own).select(
        "id", "group", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
            F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array("own")))).alias("other"), "own")
    links = (texts.join(placed, "id")
             .groupBy("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .applyInArrow(link, "src long, dst long"))
    components = connected_components(groups, links)

    of_set = distinct.join(components.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id"))
    found = known.select("id", "set_key").join(of_set, "set_key")
    found = found.groupBy("id").agg(F.min("component_id").alias("component_id"))
    return (sets.select("id", "n_shingles").join(found, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(True))))


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table on two-word shingles."""
    return near_duplicates(read_table(spark, source_dir, "documents"), width=2)
