"""Packing into training sequences: every token once, no overlap, little padding."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hamper.llm import packing
from hamper.llm.packing import first_fit, pack_documents, padding, place


def test_first_fit_equals_a_plain_search():
    sizes = np.sort(np.random.default_rng(1).integers(1, 101, 500))[::-1]
    room, want = [100] * 500, []
    for size in sizes:
        want.append(next(i for i, free in enumerate(room) if free >= size))
        room[want[-1]] -= size
    assert first_fit(sizes, 100).tolist() == want
    assert first_fit(sizes[:0], 100).tolist() == []


@pytest.mark.parametrize("sizes", [[], [1], [100], [60, 60, 60], [99] * 7, [3, 97, 50, 49, 1, 64, 100], list(range(1, 101))])
def test_places_cover_every_piece_without_gaps(sizes):
    piece, begin, length, sequence = place(np.array(sizes, np.int64), 100, 1)
    covered = sorted((p, b, b + n) for p, b, n in zip(piece.tolist(), begin.tolist(), length.tolist()))
    for p, size in enumerate(sizes):
        own = [x[1:] for x in covered if x[0] == p]
        assert own[0][0] == 0 and own[-1][1] == size and all(a[1] == b[0] for a, b in zip(own, own[1:]))
    filled = np.bincount(sequence, weights=length).astype(int) if len(sequence) else np.zeros(0, int)
    assert all(filled <= 100) and all(padding(filled[filled > 0], 100) <= 1)


@pytest.mark.parametrize("capacity", [64, 2048])
def test_sequences_hold_the_tokens_of_the_library(spark, monkeypatch, capacity):
    monkeypatch.setattr(packing, "GROUP_BYTES", 100_000)
    rng = random.Random(6)
    parts = ["the ", "house", " ", "\n", "é", "漢", "1", "<|endoftext|>", "Word "]
    texts = [None, "", "<|endoftext|>", " " * 3_000] + ["".join(rng.choices(parts, k=rng.randint(1, 3000))) for _ in range(150)]
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)
    rows = pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", {"<|endoftext|>": 50256}, capacity).collect()
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts_of, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        tokens = np.frombuffer(r.tokens, "<u4").tolist()
        texts_of[r.doc_id].append((r.start, tokens, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(tokens)))
    for i, text in enumerate(texts):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        got = sorted(texts_of.pop(i))
        assert [t for _, tokens, _ in got for t in tokens] == want and {n for *_, n in got} == {len(want)}
        assert [start for start, *_ in got] == np.cumsum([0, *[len(x[1]) for x in got]])[:-1].tolist()
    assert not texts_of
    filled = []
    for own in sequences.values():
        own.sort()
        assert [offset for offset, _ in own] == np.cumsum([0, *[n for _, n in own]])[:-1].tolist()
        filled.append(sum(n for _, n in own))
    assert max(filled) <= capacity and padding(np.array(filled), capacity).sum() < 0.01 * sum(filled)


def test_repeated_rows_and_no_documents(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    docs = spark.createDataFrame([(1, "a b")] * 5 + [(None, None)] * 2, "doc_id long, text string")
    assert sorted(len(r.tokens) // 4 for r in pack_documents(docs, path).collect()) == [1, 1, 3, 3, 3, 3, 3]
    assert pack_documents(docs.limit(0), path).count() == 0
