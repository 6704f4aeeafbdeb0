"""Packets between blocks and buckets: all arrive, and their rows grow in proportion to the blocks."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hamper.llm import exchange, language_model, repeated_bytes, repeated_passages
from hamper.llm.exchange import Route, received, sent

PACKET = "block int, bucket int, load binary"


@pytest.mark.parametrize("places, hops, base", [(1, 1, 1), (16, 1, 16), (17, 2, 5), (160, 2, 13), (4096, 3, 16)])
def test_routes_reach_every_place(places, hops, base):
    assert Route.between(places, 16) == Route(hops, base)
    assert base <= 16 and base**hops >= places


def test_every_packet_arrives_in_a_bounded_number_of_rows(spark):
    def posted(places: int):
        route = Route.between(places, 8)

        def post(group: pa.Table) -> pa.Table:
            block = group.column("id")[0].as_py()
            loads = [f"{block}>{bucket}".encode() for bucket in range(places)]
            return route.send(pa.table({"block": pa.array([block] * places, pa.int32()),
                                        "bucket": np.arange(places, dtype=np.int32), "load": loads}), "bucket", block)

        return route, spark.range(places).groupBy("id").applyInArrow(post, sent(PACKET))

    def arrived(group: pa.Table) -> pa.Table:
        packets = received(group)
        return packets.append_column("stop", pa.array([group.column("stop")[0].as_py()] * len(packets), pa.int32()))

    rows = {}
    for places in (6, 60):
        route, first = posted(places)
        last = route.deliver(first, "bucket")
        rows[places] = max(first.count(), last.count())
        found = last.groupBy("stop").applyInArrow(arrived, PACKET + ", stop int")
        right = (F.col("stop") == F.col("bucket")) & (
            F.col("load").cast("string") == F.concat_ws(">", F.col("block"), F.col("bucket")))
        assert found.where(right).distinct().count() == found.count() == places**2
    assert rows[60] <= 10 * 8 * 6


@pytest.mark.parametrize("module, remove", [
    (repeated_bytes, lambda docs: repeated_bytes.remove_repeated_bytes(docs, 20)),
    (repeated_passages, lambda docs: repeated_passages.remove_repeated_passages(docs, 6)),
    (language_model, lambda docs: language_model.score_texts(docs, F.col("doc_id") % 5 == 0).select(
        "doc_id", "n_known", "train_tokens", F.round("score", 6)))])
def test_results_do_not_depend_on_the_number_of_hops(spark, monkeypatch, module, remove):
    rng = np.random.default_rng(3)
    shared = " ".join(f"s{n}" for n in range(9))
    texts = [(i, " ".join(f"w{n}" for n in rng.integers(0, 60, 30)) + (f" {shared} end" if i % 3 else ""))
             for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    in_one = sorted(remove(docs).collect())
    monkeypatch.setattr(module, "BLOCK_BYTES", 300)
    monkeypatch.setattr(exchange, "FAN_OUT", 4)
    assert sorted(remove(docs).collect()) == in_one
