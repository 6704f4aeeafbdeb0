"""Resampling towards a target against a brute-force version, on small texts made up here."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from hamper.llm.resampling import cutoff, resample

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def brute_force(docs, target, percent):
    own, wanted = (Counter(b for text in texts for b in features(text)[1]) for texts in (docs, target))
    size, target_size = sum(own.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (size + 10_000) / ((own[b] + 1) * (target_size + 10_000))))
    rows = {}
    for i, text in enumerate(docs):
        words, found = features(text)
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    able = sorted((-r[3], i) for i, r in rows.items() if r[0] >= 20)
    rank = {i: k + 1 for k, (_, i) in enumerate(able[: percent * len(able) // 100])}
    return {i: (*r[1:], rank.get(i)) for i, r in rows.items()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = ["The", "cat", "é-clair", "x1", "漢字", "don't", *(f"w{i}" for i in range(60))]
    return [None, "", " .. ", "a" * 50_000] + [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(400)]


@pytest.mark.parametrize("percent", [0, 5, 50, 100])
def test_draws_and_weights_equal_a_plain_version(spark, texts, percent):
    target = ["The cat w1 w2 w3", "w1 w2", None]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, id string, score int")
    found = resample(docs.repartition(3), spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == brute_force(texts, target, percent)


def test_cutoff_among_many_ties_and_with_a_coarse_sketch(spark):
    scores = [0] * 500 + [7] * 300 + list(range(200))
    rows = spark.createDataFrame([(s, i) for i, s in enumerate(scores)], "score long, id long")
    order = sorted((-s, i) for i, s in enumerate(scores))
    for n in (1, 150, 194, 400, 999, 1000):
        found = cutoff(rows, n, [F.desc("score"), F.asc("id")], accuracy=10)
        assert (-found.score, found.id) == order[n - 1]


def test_repeated_rows_missing_ids_and_empty_tables(spark, texts):
    docs = spark.createDataFrame([(1, texts[9] * 20)] * 7 + [(None, texts[9] * 20)] * 3, "doc_id long, text string")
    none = docs.limit(0)
    found = resample(docs, none, percent=60).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5, 6]
    assert resample(none, docs).count() == 0
