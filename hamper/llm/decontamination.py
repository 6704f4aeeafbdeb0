"""Benchmark passages in documents, found with a bounded number of edits.

An item that occurs with at most k edits has at least one of its k + 1 pieces unchanged. All
pieces of all items are looked up in one pass over a text, and the text around each hit is
checked with the bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.sources.tables import read_table

EDITS_PER_CHAR = 0.05
ITEMS_AT_A_TIME = 10_000  # items sent to every task together


def normalize(text: str) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join(text.lower().split())


def least_edits(pattern: str, text: str) -> int:
    """Fewest edits that turn `pattern` into some part of `text`; one machine word of bits per step."""
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for i, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << i
    up, down, edits = full, 0, size
    least = size
    for char in text:
        match = places.get(char, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up, right_down = down | (full & ~(diagonal | up)), up & diagonal
        if right_up & top:
            edits += 1
        elif right_down & top:
            edits -= 1
            least = min(least, edits)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | (full & ~(diagonal | right_up)), right_up & diagonal
    return least


class PassageFinder:
    """Items cut into pieces, ready to be looked up in texts."""

    def __init__(self, items: list[tuple[int, str]], edits_per_char: float):
        self.items = [(item, text, int(len(text) * edits_per_char)) for item, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for place, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for begin, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[begin:end], []).append((place, begin))
        self.pieces = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.pieces.add_word(piece, (len(piece), owners))
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """(item id, fewest edits) for every item that occurs in a normalised text."""
        around: dict[int, list[list[int]]] = {}
        for last, (size, owners) in self.pieces.iter(text):
            for place, offset in owners:
                _, item, budget = self.items[place]
                begin = max(0, last + 1 - size - offset - budget)
                end = last + 1 - size - offset + len(item) + budget
                spans = around.setdefault(place, [])
                if spans and begin <= spans[-1][1] and begin >= spans[-1][0]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([begin, end])
        found = []
        for place, spans in around.items():
            item_id, item, budget = self.items[place]
            edits = 0 if item in text else min(least_edits(item, text[a:b]) for a, b in spans)
            if edits <= budget:
                found.append((item_id, edits))
        return sorted(found)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, edits_per_char: float = EDITS_PER_CHAR,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that it contains: (id, item_id, edits).

    An item counts as contained if its whole text occurs with at most `edits_per_char` edits per
    character, apart from case and the kind and amount of white space. Null and blank items and texts
    match nothing. Repeated rows are reported once, and rows without an id not at all. Items go to
    all tasks in blocks of fixed size.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = benchmark.where(F.col("item_id").isNotNull() & (F.trim("text") != "")).select("item_id", "text").distinct()
    schema, parts, rest = "id long, item_id long, edits int", [], asked
    while block := rest.orderBy("item_id", "text").limit(ITEMS_AT_A_TIME).collect():
        last_id, last_text = block[-1]
        rest = asked.where((F.col("item_id") > last_id) | ((F.col("item_id") == last_id) & (F.col("text") > last_text)))
        items = [(row["item_id"], text) for row in block if (text := normalize(row["text"]))]
        if items:
            parts.append(texts.mapInArrow(_search(items, edits_per_char), schema))
    found = parts[0] if parts else docs.sparkSession.createDataFrame([], schema)
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.groupBy("id", "item_id").agg(F.min("edits").alias("edits")).withColumnRenamed("id", id_col)


def _search(items: list[tuple[int, str]], edits_per_char: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(items, edits_per_char)
        for batch in batches:
            rows = [(doc, item, edits) for doc, text in zip(batch.column("id").to_pylist(), batch.column("text"))
                    for item, edits in finder.find(normalize(text.as_py()))]
            ids, found, edits = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.int64()),
                                              pa.array(edits, pa.int32())], ["id", "item_id", "edits"])

    return search


def run_benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items and the fewest edits of any."""
    found = find_benchmark_passages(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"),
                                       F.min("edits").alias("fewest_edits"))
