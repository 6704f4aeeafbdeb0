"""Corpus operators against plain brute-force versions, on small rows built here."""

import base64
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hamper.llm import byte_bpe, language_model, repeated_bytes, token_counts
from hamper.llm import near_duplicates as near_duplicates_module
from hamper.llm.decontamination import find_benchmark_passages, least_edits
from hamper.llm.language_model import score_texts
from hamper.llm.near_duplicates import near_duplicates
from hamper.llm.nearest_vectors import nearest_vectors
from hamper.llm.quality import learn_quality, score_quality
from hamper.llm.repeated_bytes import remove_repeated_bytes
from hamper.llm.repeated_passages import remove_repeated_passages
from hamper.llm.web_archive import base32_sha1, read_archive, write_archive
from hamper.sources.workspace import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts() -> list[str | None]:
    """Random prose with copies, edits, shared passages and odd texts, made up for these tests."""
    rng = random.Random(7)
    words = ["of", "the", "Ab", "é", "x,", "und", *("w%d" % i for i in range(300))]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    shared, base = prose(30), prose(80)
    texts = [None, "", "  \n", "one", "One", "a\tb", "long" * 100_000, "the " * 400]
    texts += [" ".join(prose(20) + shared + prose(20)) for _ in range(5)]
    for _ in range(12):
        copy = list(base)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(80)] = rng.choice(words)
        texts.append(" ".join(copy))
    return texts + [texts[8], texts[9]] + [" ".join(prose(rng.randint(1, 120))) for _ in range(20)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns whose names clash with those the operators use."""
    rows = [(i, t, i, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id long, block string, score double").repartition(3)


def test_near_duplicates_are_the_exact_components(docs, texts):
    sets = []
    for text in texts:
        w = WORD.findall((text or "").translate(LOWER))
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, width=2).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_chance_candidates_do_not_chain_groups(spark, monkeypatch, tmp_path):
    """Texts that each share a band with the next one only are compared with their neighbours alone."""
    links = 12
    texts = [" ".join(f"w{i}x{n}" for n in range(20)) for i in range(links)]

    def chained(batches, width):
        for batch in batches:
            ids = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_pydict({"id": ids, "n_shingles": [19] * len(ids), "set_key": [b"%d" % i for i in ids],
                                              "bands": [[i, i + 1] for i in ids]})

    def noted(shingles, offsets, percent):
        (tmp_path / f"{shingles.sum()}").write_text(str(len(offsets) - 1))
        return np.arange(len(offsets) - 1)

    monkeypatch.setattr(near_duplicates_module, "_sketch", chained)
    monkeypatch.setattr(near_duplicates_module, "linked_sets", noted)
    cloudpickle.register_pickle_by_value(near_duplicates_module)
    try:
        found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=2).collect()
    finally:
        cloudpickle.unregister_pickle_by_value(near_duplicates_module)
    assert all(r.component_id == r.doc_id for r in found)
    assert [f.read_text() for f in tmp_path.iterdir()] == ["2"] * (links - 1)


def test_repeated_passages_go_everywhere(docs, texts):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + 9]) for w in words for i in range(len(w) - 8))
    want = {}
    for doc, w in enumerate(words):
        gone = {j for i in range(len(w) - 8) if seen[tuple(w[i : i + 9])] > 1 for j in range(i, i + 9)}
        want[doc] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs, width=9).collect()}
    assert got == want


def without_later_bytes(texts: list[str | None], length: int) -> dict[int, tuple]:
    seen, want = set(), {}
    for doc, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        spans = len(re.findall(b"\1+", bytes(gone)))
        want[doc] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return want


def test_repeated_bytes_keep_their_first_occurrence(docs, texts):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in remove_repeated_bytes(docs, length=40).collect()}
    assert got == without_later_bytes(texts, 40)


def test_a_common_line_does_not_gather_in_one_task(spark, monkeypatch):
    rng = random.Random(11)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    line, heads = letters(90), [letters(120) for _ in range(900)]  # made up; some heads come back before the line
    texts = [(rng.choice(heads) if i % 3 == 0 else letters(120)) + line + letters(120) for i in range(3000)]
    whole = repeated_bytes._later_windows

    def limited(data, *rest):
        assert len(data) < 150_000, "one task gets the segments of most documents"
        return whole(data, *rest)

    monkeypatch.setattr(repeated_bytes, "_later_windows", limited)
    monkeypatch.setattr(repeated_bytes, "BLOCK_BYTES", 50_000)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(df).collect()}
    assert got == without_later_bytes(texts, 100)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_repeats_do_not_depend_on_the_order_of_arrival(spark, docs, remove):
    def shuffle(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(batch.num_rows))

    want = sorted(map(tuple, remove(docs, 20).collect()))
    spark.conf.set("spark.sql.exchange.reuse", "false")  # each pass reads the rows anew, in another order
    try:
        got = remove(docs.coalesce(1).mapInArrow(shuffle, docs.schema), 20).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sorted(map(tuple, got)) == want


def test_language_model_counts_and_probabilities(docs, texts, spark):
    held_out = F.col("doc_id") % 3 == 0
    tokens = [[*WORD.findall((t or "").translate(LOWER)), None] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 3 for w in ws)
    size, types = sum(counts.values()), len(counts)
    for r in score_texts(docs, held_out).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), size)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (size + types + 1)) for w in own))
        assert r.score < 0
    tiny = spark.createDataFrame([(0, "a b"), (1, "a c"), (2, "a b"), (3, "a a"), (4, "a zz"), (5, "a"), (6, "")],
                                 "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(tiny, F.col("doc_id") > 2).collect()}
    assert score[0] > score[1] > score[4]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model_follows_failure_arcs_and_spreads_exactly_one(spark, order):
    rng = random.Random(order)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 9))) for _ in range(40)] + ["a a zz b", "a b c a b c a b c"]
    train = [["<", *t.split(), ">"] for t in texts[:30]]
    arcs = {}  # state: counts of the words after it
    for words in train:
        for i in range(1, len(words)):
            for length in range(min(order, i + 1)):
                arcs.setdefault(tuple(words[i - length : i]), Counter())[words[i]] += 1
    root = arcs[()]
    singles = sum(n == 1 for n in root.values())

    def chance(state, word):
        if not state:
            return (root[word] or singles + 1) / (root.total() + singles + 1)
        seen = arcs.get(state, Counter())
        return (seen[word] + language_model.PRIOR * chance(state[1:], word)) / (seen.total() + language_model.PRIOR)

    for state in arcs:
        assert sum(chance(state, word) for word in [*root, "unknown"]) == pytest.approx(1)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in score_texts(df, F.col("doc_id") >= 30, order=order).collect():
        words = ["<", *texts[r.doc_id].split(), ">"]
        own = [chance(tuple(words[max(0, i - order + 1) : i]), words[i]) for i in range(1, len(words))]
        assert r.score == pytest.approx(sum(map(math.log10, own)))


def test_totals_of_common_words_pass_32_bits():
    one = lambda values: language_model.pack(values, np.array([0, len(values)]))
    count = language_model._send_counts("count0", np.array([3_000_000_000]), np.array([0, 1]))
    block = lambda i: pa.table({"bucket": [0], "block": [i], "run0": one(np.array([7, 0, 0, 0, 0], np.uint8))} | count)
    answers, facts = language_model._answer(pa.concat_tables([block(0), block(1)]), 1)
    assert list(language_model._read_counts(answers, "total0")) == [6_000_000_000] * 2
    assert facts == {"tokens": 6_000_000_000, "types": 1, "singles": 0}


def test_encoding_agrees_with_the_library_across_chunks(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rng = random.Random(3)
    parts = ["a", "b'", "'re", "'ll ", " ", "  ", "\n", "é", "漢", "1", "!", "\t", "<|endoftext|>", " word"]
    own = [t for t in texts if not t or len(t) < 5_000] + [" " * 900 + "z", "a" * 900]
    own += ["".join(rng.choices(parts, k=rng.randint(1, 900))) for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(own)), "doc_id long, text string")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("library", pat_str=byte_bpe.SPLIT, special_tokens={}, mergeable_ranks=ranks)
    both = byte_bpe.decode(byte_bpe.encode(df, path, chunk_chars=200, overlap_chars=40), path)
    got = {r.doc_id: (list(r.tokens), bytes(r.decoded)) for r in both.collect()}
    assert got == {i: (library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(own)}


def test_token_counts_agree_with_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    letters = [chr(c) for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    own = [None, "", "It's <|endoftext|>x", "x" * 3_000] + ["".join(letters[i : i + 40]) for i in range(0, len(letters), 40)]
    df = spark.createDataFrame(list(enumerate(own)), "doc_id long, text string")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(df, path).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(own)}


def test_archive_gives_back_every_record(spark):
    pages = [(3, "u3", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u2", None), (5, "u5", ""), (4, "u\r\n4", "z")]
    path = new_run_dir(spark, "archive-test")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    rows = {r.record_id: r for r in read_archive(spark, path).withColumn("sha1", base32_sha1(F.col("payload"))).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("revisit", 2)}
    for page, _, html in pages:
        assert bytes(rows[page].payload) == (html or "").encode()
    head, _, block = bytes(rows[1].record).partition(b"\r\n\r\n")
    assert head.startswith(b"WARC/1.1\r\n") and block.endswith("<p>é</p>\r\n\r\n".encode())
    assert int(re.search(rb"\nContent-Length: (\d+)", head)[1]) == len(block) - 4
    assert rows[2].sha1 == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"  # of no bytes


def test_a_url_cannot_add_header_lines(spark):
    # Made-up addresses with every character that some readers take for the end of a line.
    ends = ["\u2028", "\u2029", "\x85", "\x0b", "\x0c", "\r", "\n", "\r\n"]
    pages = [(i, f"http://x/{end}WARC-Refers-To: <urn:page:99>{end}WARC-Type: revisit{end}", f"page {i}") for i, end in enumerate(ends)]
    path = new_run_dir(spark, "archive-test")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    assert {(r.record_type, r.refers_to) for r in read_archive(spark, path).collect()} == {("response", None)}


def test_nearest_vectors_find_the_true_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in rng.standard_normal(24)]) for i in range(600)]
    vectors[7] = (7, vectors[0][1])
    vectors[8] = (8, vectors[0][1])
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0, 2.0])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(3)
    got = {}
    for r in nearest_vectors(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    units = np.array([v for _, v in vectors])
    units /= np.linalg.norm(units, axis=1)[:, None]
    hits = 0
    for query in range(0, 600, 50):
        true = [i for i in np.lexsort((np.arange(600), -(units @ units[query]).round(12))) if i != query][:5]
        hits += len(set(true) & {i for i, _ in got[query]})
        assert all(score == pytest.approx(units[i] @ units[query]) for i, score in got[query])
    assert set(got) == set(range(0, 600, 50)) and hits >= 0.9 * 60
    assert [i for i, _ in got[0]][:2] == [7, 8]


def test_quality_on_held_out_texts(spark):
    rng = random.Random(1)
    good = lambda: " ".join(rng.choices(["tree", "house", "And", "river,", "stone."], k=40))
    bad = lambda: " ".join(f"{w}$$$" for w in rng.choices(["buy", "NOW", "win"], k=40))
    rows = [(i, good() if i % 4 else bad(), i % 4 > 0) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    model = learn_quality(df.drop("good"), df.where("doc_id < 200").select("doc_id", "good"))
    scored = score_quality(df, model).where("doc_id >= 200").collect()
    assert all((r.score >= 0.3) == r.good for r in scored)
    odd = score_quality(spark.createDataFrame([(None,), ("",)], "text string"), model)
    assert all(0 <= r.score <= 1 for r in odd.collect())


def test_edit_distance_and_benchmark_passages(spark):
    assert [least_edits(*x) for x in (("abc", "xxabcx"), ("abc", "xxabx"), ("abc", ""), ("kitten", "a sitting"))] == [0, 1, 3, 2]
    item = "the quick brown fox jumps over the lazy dog while nine old owls watch from a tree"
    near = item.upper().replace("QUICK", "QUICKK").replace(" OWLS ", "\n owl ")
    rows = [(1, f"so {item} yes"), (2, f"x {near} y"), (3, item[:40]), (4, None), (5, ""), (1, f"so {item} yes")]
    items = spark.createDataFrame([(9, item), (8, None), (7, "  ")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, find_benchmark_passages(docs, items).collect())) == [(1, 9, 0), (2, 9, 2)]
    assert find_benchmark_passages(docs, items.limit(0)).count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = [near_duplicates(none), remove_repeated_passages(none), remove_repeated_bytes(none),
             score_texts(none, F.lit(False)), byte_bpe.encode(none, path),
             nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
             score_quality(none, learn_quality(none, spark.createDataFrame([], "doc_id long, good boolean")))]
    assert [df.count() for df in found] == [0] * len(found)
