"""Every pipeline stage on repeated rows, one id with two texts, missing ids and texts, and empty tables."""

import random

import pytest

import corpus_pipeline as pipeline
from hamper.sources.workspace import new_run_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 80) -> str:
    """Random words, made up for these tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(words))


def document(i, text):
    return i, text, "en", "web", None if text is None else len(text)


@pytest.fixture(scope="module")
def tables(spark):
    """A folder with labels, documents to learn from and one benchmark item."""
    folder = new_run_dir(spark, "pipeline-tables")
    good, bad = [prose(i) for i in range(60)], ["$$$ WIN now!!! " * 20] * 20
    docs = [document(1000 + i, text) for i, text in enumerate(good + bad)]
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(d[0], int(i < 60)) for i, d in enumerate(docs)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(500, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def run_stage(spark, stage, rows, tables):
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    out = stage(spark, docs, tables)
    assert out.columns == docs.columns
    return sorted(map(tuple, out.collect()), key=str)


UNRELATED = [document(i, prose(seed)) for i, seed in ((1, 101), (2, 102), (2, 103), (None, 104), (None, 105))]


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES[:4]])
def test_unrelated_texts_stay_whole_whatever_their_ids(spark, tables, stage):
    assert run_stage(spark, stage, UNRELATED, tables) == sorted(UNRELATED, key=str)
    assert run_stage(spark, stage, [], tables) == []
    assert all(row in UNRELATED or row[1] in (None, "", " \n") for row in run_stage(
        spark, stage, UNRELATED + [document(8, None), document(9, ""), document(10, " \n")], tables))


@pytest.mark.parametrize("stage", [pipeline.keep_one_of_near_duplicates, pipeline.cut_repeated_passages])
def test_one_of_several_identical_rows_survives_whole(spark, tables, stage):
    assert run_stage(spark, stage, UNRELATED * 3, tables) == sorted(UNRELATED, key=str)


def test_stages_decide_row_by_row(spark, tables):
    text, shared, item = prose(20), prose(21, 60), prose(500, 30)
    near = text.replace(" ", "  ", 3)
    kept = run_stage(spark, pipeline.keep_one_of_near_duplicates, [document(1, text), document(2, near), document(2, prose(22))], tables)
    assert document(2, prose(22)) in kept and len(kept) == 2
    parts = [document(1, f"{prose(23)} {shared}"), document(2, f"{shared} {prose(24)}"), document(2, prose(25)), document(None, shared)]
    assert run_stage(spark, pipeline.cut_repeated_passages, parts, tables) == sorted(
        [document(1, prose(23)), document(2, prose(24)), document(2, prose(25))], key=str)
    found = [document(3, f"so {item} yes"), document(3, prose(26)), document(None, item)]
    assert run_stage(spark, pipeline.drop_benchmark_passages, found, tables) == [document(3, prose(26))]


def test_the_whole_pipeline_keeps_a_document_stored_twice(spark, tables):
    rows = [*UNRELATED, UNRELATED[0], document(7, "$$$ WIN now!!! " * 20), document(8, prose(500, 30))]
    folder = new_run_dir(spark, "pipeline-run")
    learnt = spark.read.parquet(f"{tables}/documents.parquet").unionByName(spark.createDataFrame(rows, COLUMNS))
    learnt.write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    ids = [r.doc_id for r in pipeline.run(spark, folder).collect()]
    assert sorted((i for i in ids if i is None or i < 1000), key=str) == [1, 2, 2, None, None]
    assert len(ids) == 60 + 5
