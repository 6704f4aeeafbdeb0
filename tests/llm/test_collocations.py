"""Phrase mining against a brute-force count, on small texts made up here."""

import random
import re
from collections import Counter, defaultdict

import pytest

from hamper.llm import collocations as phrases
from hamper.llm.collocations import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, longest, least, percent, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    want = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(inside[p[i : i + size]], a)
        scored = []
        for p, a in frequent.items():
            if 100 * inside[p] < percent * a:
                score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        want += [(lang, i + 1, p.decode(), -a, left, right, n, -s)
                 for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(want)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    common = ["New", "york", "city", "de", "la", "é", "漢字", "x y", "of", "the"]
    rare = [f"w{i}" for i in range(200)]
    text = lambda: "".join(rng.choice(common if rng.random() < 0.8 else rare) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", "\x0b"])
                           for _ in range(rng.randint(0, 150)))
    langs = ["en", "de", None, "und", "a b"]
    made = [(rng.choice(langs), text()) for _ in range(150)] + [("en", None), (None, ""), ("en", " ,, "), ("xx", "one two")]
    return made + made[:20] + [("en", "New york city " * 3000)]


@pytest.mark.parametrize("longest,least,top", [(3, 10, 2000), (4, 3, 25), (2, 1, 2000)])
def test_phrases_equal_a_plain_count(spark, rows, monkeypatch, longest, least, top):
    monkeypatch.setattr(phrases, "text_slices", lambda column: (column.slice(i, 7) for i in range(0, len(column), 7)))
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows],
                                 "lang string, text string, f int, phrase string").repartition(3)
    got = sorted(map(tuple, collocations(docs, longest=longest, least=least, top=top).collect()))
    assert got == brute_force(rows, longest, least, 50, top)


def test_scores_beyond_64_bits(spark, monkeypatch):
    many = 3_000_000_000  # counts of a very large corpus, put in place of counted ones
    table = spark.createDataFrame([("en", "a", 1, 2 * many), ("en", "b", 1, many), ("en", "a b", 2, many)],
                                  "lang string, phrase string, size int, f long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *args: table)
    assert [r.score for r in collocations(table).collect()] == [500_000]


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
