"""Language model of a corpus as a weighted backoff automaton over runs of words.

Every run of up to `order` - 1 training words is a state, reached after reading those words. A run that is
one word longer is an arc from it with a smoothed log-probability; any other word takes the failure arc to
the state that is one word shorter, down to the root, which has an arc for each training word and one for all
unknown words. A text is read once; each word adds the weight of the failure arcs and of the arc it takes.
Counts cover all training documents; a block of documents fetches only the arcs that its own texts can take.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hamper.llm.exchange import BLOCK_BYTES, bucket_of, in_blocks, pack, received, sent, unpack
from hamper.llm.words import Words, find_words, mix
from hamper.sources.tables import read_table

ORDER = 3  # words in the longest run that is counted
PRIOR = 3.0  # weight of a shorter state's probabilities against a state's own counts
_START, _END = mix(np.array([101, 102], np.uint64))
_FULL = 255  # counts from here on are sent apart, in 64 bits


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(tokens, first): each text's words and its end, and where texts begin."""
    texts = len(words.first) - 1
    first = words.first + np.arange(texts + 1)
    tokens = np.full(first[-1], _END)
    tokens[np.arange(len(words.hash)) + np.repeat(np.arange(texts), np.diff(words.first))] = words.hash
    return tokens, first


def _runs(tokens: np.ndarray, first: np.ndarray, order: int) -> list[np.ndarray]:
    """Hashes of the runs of 1 to `order` tokens up to each token; a text's start counts as a token."""
    runs = [tokens]
    while len(runs) < order:
        before = np.roll(runs[-1], 1)
        before[first[:-1]] = _START
        runs.append(mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens))
    return runs


def _key_bytes(run: int) -> int:
    """Bytes of a hash that are sent within its bucket.

    A bucket holds some million hashes, whatever the size of the corpus: two words share five bytes with a
    chance of one in a million, and one in some thousand unseen longer runs shares four with a seen one.
    """
    return 4 if run else 5


def _send_counts(name: str, counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    large = counts >= _FULL
    return {name: pack(np.minimum(counts, _FULL).astype(np.uint8), bounds),
            f"{name}_large": pack(counts[large].astype(np.uint64), np.concatenate([[0], np.cumsum(large)])[bounds])}


def _read_counts(packets: pa.Table, name: str) -> np.ndarray:
    counts = unpack(packets.column(name), np.uint8)[0].astype(np.int64)
    counts[counts == _FULL] = unpack(packets.column(f"{name}_large"), np.uint64)[0]
    return counts


def _answer(asks: pa.Table, order: int) -> tuple[pa.Table, dict[str, int]]:
    """(totals over all blocks for each block's own runs, facts of the bucket)."""
    columns = {"block": asks.column("block"), "bucket": asks.column("bucket")}
    facts = {}
    for run in range(order):
        width = _key_bytes(run)
        raw, bounds = unpack(asks.column(f"run{run}"), np.uint8)
        keys = np.zeros((len(raw) // width, 8), np.uint8)
        keys[:, :width] = raw.reshape(-1, width)
        distinct, back = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
        totals = np.bincount(back, _read_counts(asks, f"count{run}"), len(distinct)).astype(np.int64)
        columns |= _send_counts(f"total{run}", totals[back], bounds // width)
        facts = facts or {"tokens": totals.sum(), "types": (totals > 0).sum(), "singles": (totals == 1).sum()}
    return pa.table(columns), facts


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                order: int = ORDER) -> DataFrame:
    """Score all texts with a model of those that are not `held_out`.

    One row per document: (id, held_out, n_tokens, n_known, train_tokens, base_score, score), where
    tokens are lower-cased (A to Z) words and one end, n_known counts those seen in training, and the
    scores are log10 probabilities of the text: base_score by add-one word counts alone, score by the
    automaton. Both spread probability over the training words and one class of unknown words.
    A null or blank text is only an end. Without training texts every word is unknown. Rows that share an id,
    or have none, are scored each on its own, and repeated rows count as often as they occur.
    """
    blocked, blocks, route = in_blocks(docs, id_col, text_col, F.coalesce(held_out, F.lit(False)).alias("held_out"),
                                       block_bytes=BLOCK_BYTES)
    schema = "bucket int, block int" + "".join(
        f", run{run} binary, count{run} binary, count{run}_large binary" for run in range(order))
    reply_schema = sent("block int, bucket int" + "".join(
        f", total{run} binary, total{run}_large binary" for run in range(order)))

    def ask(group: pa.Table) -> pa.Table:
        tokens, first = _tokens(find_words(group.column("text").combine_chunks(), lower=True))
        train = np.repeat(~np.asarray(group.column("held_out")), np.diff(first))
        block = group.column("block")[0].as_py()
        columns = {"bucket": np.arange(blocks, dtype=np.int32), "block": np.full(blocks, block, np.int32)}
        for run, hashes in enumerate(_runs(tokens, first, order)):
            distinct, back = np.unique(hashes, return_inverse=True)
            bounds = np.concatenate([[0], np.cumsum(np.bincount(bucket_of(distinct, blocks), minlength=blocks))])
            width = _key_bytes(run)
            columns[f"run{run}"] = pack(distinct.view(np.uint8).reshape(-1, 8)[:, :width].ravel(), bounds * width)
            columns |= _send_counts(f"count{run}", np.bincount(back, train).astype(np.int64), bounds)
        return route.send(pa.table(columns), "bucket", block)

    def answer(group: pa.Table) -> pa.Table:
        packets, facts = _answer(received(group), order)
        rows = route.send(packets, "block", group.column("stop")[0].as_py())
        first = np.arange(len(rows)) == 0  # the facts are added up over all rows
        for name, value in facts.items():
            rows = rows.append_column(name, pa.array(first * value, pa.int64()))
        return rows

    def traverse(group: pa.Table, rows: pa.Table) -> pa.Table:
        size, types, singles, ends = (rows.column(f"all_{c}")[0].as_py() for c in ("tokens", "types", "singles", "ends"))
        answers = received(rows.select(reply_schema.names)).sort_by("bucket")
        tokens, first = _tokens(find_words(group.column("text").combine_chunks(), lower=True))
        totals = [_read_counts(answers, f"total{run}")[np.unique(hashes, return_inverse=True)[1]].astype(float)
                  for run, hashes in enumerate(_runs(tokens, first, order))]
        count = totals[0]
        place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
        chance = np.where(count > 0, count, singles + 1) / (size + singles + 1)
        # From the root up to the state reached before each word. Where a state has no arc for the word, only its
        # failure arc's weight is added; a state that training never reached has no counts and changes nothing.
        for length, (state, arc) in enumerate(zip(totals, totals[1:])):
            visits = np.where(place == 0, ends, np.roll(state, 1))
            chance = np.where(place >= length, (arc + PRIOR * chance) / (visits + PRIOR), chance)
        weight = np.log10(chance)
        text = np.repeat(np.arange(len(group)), np.diff(first))
        total = lambda x: np.bincount(text, weights=x, minlength=len(group))
        return pa.table({"id": group.column("id"), "held_out": group.column("held_out"), "n_tokens": np.diff(first),
                         "n_known": total(count > 0).astype(np.int64), "train_tokens": np.full(len(group), size),
                         "base_score": total(np.log10((count + 1) / (size + types + 1))), "score": total(weight)})

    facts_schema = StructType.fromDDL("tokens long, types long, singles long")
    asks = route.deliver(blocked.groupBy("block").applyInArrow(ask, sent(schema)), "bucket")
    replies = asks.groupBy("stop").applyInArrow(answer, StructType(reply_schema.fields + facts_schema.fields))
    facts = replies.agg(*[F.sum(c).alias(f"all_{c}") for c in facts_schema.names]).join(
        blocked.agg(F.count_if(~F.col("held_out")).alias("all_ends")))
    answers = route.deliver(replies.select(reply_schema.names), "block").join(F.broadcast(facts))
    return (blocked.groupBy("block").cogroup(answers.groupBy("stop"))
            .applyInArrow(traverse, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                    "base_score double, score double").withColumnRenamed("id", id_col))


def run_text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of every document, learnt from six sevenths of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    return score_texts(read_table(spark, source_dir, "documents"), held_out)
