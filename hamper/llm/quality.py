"""Text quality classifier learnt from trusted good texts and unlabelled ones.

The learner never sees a text marked as bad. It minimises the non-negative unbiased risk: the loss
on good texts, weighted by the share of good texts, plus the loss of calling unlabelled texts
good, less the part of that loss which the good texts among them explain, and never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.llm.words import find_words, mix, text_bytes
from hamper.sources.tables import read_table

TEXTS_AT_A_TIME = 500
SAMPLE = 20_000  # labelled texts that the classifier is fitted on, at most
BINS = 10
_SIGNS = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8)


def text_features(column: pa.Array) -> np.ndarray:
    """One row per text: how it uses letters, digits and signs, and how often it repeats itself."""
    data, offsets = text_bytes(column)
    texts, sizes = len(column), np.diff(offsets)
    counts = np.bincount(np.repeat(np.arange(texts) * 256, sizes) + data, minlength=texts * 256).reshape(texts, 256)
    words = find_words(column, lower=False)
    number = np.diff(words.first)
    owner = np.repeat(np.arange(texts, dtype=np.uint64), number)
    salt = mix(owner + np.uint64(1))
    pairs = words.hash[1:] * np.uint64(3) + words.hash[:-1]
    same_text = owner[1:] == owner[:-1]

    def distinct(values: np.ndarray, of: np.ndarray) -> np.ndarray:
        _, at = np.unique(values, return_index=True)
        return np.bincount(of[at].astype(np.int64), minlength=texts)

    again = np.bincount(owner[1:][same_text & (words.hash[1:] == words.hash[:-1])].astype(np.int64), minlength=texts)
    per_word, letters = np.maximum(number, 1), np.maximum(counts[:, 65:91].sum(1) + counts[:, 97:123].sum(1), 1)
    lengths = np.bincount(owner.astype(np.int64), weights=words.end - words.start, minlength=texts)
    return np.column_stack([
        counts[:, _SIGNS] / per_word[:, None], counts[:, 65:91].sum(1) / letters, counts[:, 48:58].sum(1) / per_word,
        counts[:, 10] / per_word, counts[:, 128:].sum(1) / per_word, lengths / per_word, np.log1p(number), again / per_word,
        distinct(words.hash ^ salt, owner) / per_word, distinct(pairs[same_text] ^ salt[1:][same_text], owner[1:][same_text]) / per_word,
    ]).astype(np.float32)


@dataclass
class QualityModel:
    """A weight for each range of each feature."""

    edges: np.ndarray  # feature x inner range limits
    weights: np.ndarray  # feature x range
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that a text is good."""
        total = np.full(len(features), self.bias)
        for i, (edges, weights) in enumerate(zip(self.edges, self.weights)):
            total += weights[np.searchsorted(edges, features[:, i], "left")]
        return 1 / (1 + np.exp(-total))


def fit(good: np.ndarray, unlabelled: np.ndarray, share_good: float, steps: int = 600, rate: float = 0.05,
        decay: float = 1e-4) -> QualityModel:
    """Fit by gradient steps on the non-negative unbiased risk of the logistic loss."""
    edges = np.quantile(unlabelled, np.arange(1, BINS) / BINS, axis=0).T.astype(np.float32)
    positions = lambda x: np.stack([np.searchsorted(e, x[:, i], "left") + i * BINS for i, e in enumerate(edges)], 1)
    at_good, at_all = positions(good), positions(unlabelled)
    size = len(edges) * BINS
    weights, bias = np.zeros(size), 0.0
    moment, spread = np.zeros(size + 1), np.zeros(size + 1)

    def slope(at: np.ndarray, pull: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(at.ravel(), np.repeat(pull, at.shape[1]), size), pull.sum()) / len(at)

    for step in range(1, steps + 1):
        of_good, of_all = weights[at_good].sum(1) + bias, weights[at_all].sum(1) + bias
        p_good, p_all = 1 / (1 + np.exp(-of_good)), 1 / (1 + np.exp(-of_all))
        bad_risk = np.logaddexp(0, of_all).mean() - share_good * np.logaddexp(0, of_good).mean()
        bad_slope = slope(at_all, p_all) - share_good * slope(at_good, p_good)
        # Where the estimated loss on bad texts has fallen below zero, step back from overfitting.
        slopes = share_good * slope(at_good, p_good - 1) + bad_slope if bad_risk >= 0 else -bad_slope
        slopes[:-1] += decay * weights
        moment = 0.9 * moment + 0.1 * slopes
        spread = 0.999 * spread + 0.001 * slopes**2
        move = rate * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return QualityModel(edges, weights.reshape(-1, BINS), float(bias))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, TEXTS_AT_A_TIME):
            part = batch.slice(begin, TEXTS_AT_A_TIME)
            rows = text_features(part.column("text")).astype(np.float64)
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())
            yield pa.RecordBatch.from_arrays([part.column("good"), lists], ["good", "features"])


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id",
                  text_col: str = "text") -> QualityModel:
    """Fit on at most `sample` labelled documents, picked by a hash of their id.

    `labels` has the id and a boolean `good`. The good ones are the trusted texts; all picked ones
    with their labels hidden are the unlabelled texts, and the share of good labels is the class prior.
    Null labels are left out. Without any good label, every text scores about one half.
    """
    picked = (labels.where(F.col("good").isNotNull() & F.col(id_col).isNotNull()).select(id_col, "good")
              .orderBy(F.xxhash64(id_col), id_col).limit(sample))
    # At most `sample` rows of an id and a flag, so every task can hold them.
    texts = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(picked), id_col)
    rows = texts.select("good", "text").mapInArrow(_features, "good boolean, features array<double>").toPandas()
    good = rows["good"].to_numpy(bool)
    if not good.any():
        width = text_features(pa.array([""])).shape[1]
        return QualityModel(np.zeros((width, BINS - 1)), np.zeros((width, BINS)), 0.0)
    features = np.stack(rows["features"].to_numpy())
    return fit(features[good], features, good.mean())


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add `score`, the probability that a row's whole text is good. A null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [model.score(text_features(pa.array(texts[i : i + TEXTS_AT_A_TIME], pa.string())))
                 for i in range(0, len(texts), TEXTS_AT_A_TIME)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn("score", score(F.coalesce(text_col, F.lit(""))))


def _held_out(id_col: Column) -> Column:
    return F.crc32(id_col.cast("string")) % 5 == 0


def run_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four fifths of them."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    model = learn_quality(docs, labels.where(~_held_out(F.col("doc_id"))).select(
        "doc_id", (F.col("quality") == 1).alias("good")))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
