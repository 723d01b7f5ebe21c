"""Document quality learned from preferences between pairs of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sewaflow.llm.tables import stored
from sewaflow.llm.training import fit_logistic, labelled_sample, sigmoid

_KINDS = np.full(256, 0)
_MARKS = [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]
_KINDS[ord("a") : ord("z") + 1] = 1
_KINDS[ord("A") : ord("Z") + 1] = 2
_KINDS[ord("0") : ord("9") + 1] = 3
_KINDS[128:] = 4
_KINDS[_MARKS] = np.arange(5, 5 + len(_MARKS))


def features(text: bytes) -> list[float]:
    """Shares of letters, digits and each punctuation mark, word lengths, and how much repeats."""
    kinds = np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=5 + len(_MARKS))
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    again = sum(map(eq, words, words[1:])) / n
    return [
        *np.sqrt(kinds / max(1, len(text))),
        np.log1p(len(words)),
        len(text) / n,
        again,
        again**0.5,
        len(set(words)) / n,
        1 - len(set(lines)) / len(lines),
    ]


class QualityModel(NamedTuple):
    """Centre and spread of the features, their weights, and the score that parts good from bad."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, values: np.ndarray) -> np.ndarray:
        return (values - self.centre) / self.spread @ self.weights - self.threshold


def _feature_rows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        values = [features(x.as_py()) for x in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, pa.list_(pa.float64())), batch.column("label")], names=["features", "label"]
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample: int = 10_000, pairs: int = 50_000, seed: int = 0
) -> QualityModel:
    """Bradley-Terry ranking: weights under which good documents beat bad ones.

    Takes at most ``sample`` labelled documents (``labels``: ``doc_id``, ``label`` 1 for good, 0
    for bad) and draws ``pairs`` of a good and a bad one. The chance that the first wins is the
    logistic function of the difference of their scores. The threshold is the quantile of the
    scores of all labelled documents at their share of bad ones. With one kind of label only, every document
    scores the same, on that label's side.
    """
    known = labelled_sample(docs, labels, sample).withColumn("text", F.col("text").cast("binary"))
    rows = known.mapInArrow(_feature_rows, "features array<double>, label int").orderBy("label", "features").collect()
    label = np.array([r["label"] for r in rows], int)
    good, bad = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
    if not len(good) or not len(bad):
        size = len(features(b""))
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), 1.0 if len(bad) else -1.0)
    x = np.array([r["features"] for r in rows], float)
    centre, spread = x.mean(0), x.std(0) + 1e-6
    x = (x - centre) / spread
    draw = np.random.default_rng(seed)
    better = x[draw.choice(good, pairs)] - x[draw.choice(bad, pairs)]
    wins = draw.random(pairs) < 0.5
    weights = fit_logistic(np.where(wins[:, None], better, -better), wins.astype(float), penalty=10.0)
    model = QualityModel(centre, spread, weights, 0.0)
    return model._replace(threshold=_parting_score(_scored(docs, model.score), labels))


def _parting_score(scores: DataFrame, labels: DataFrame) -> float:
    """The score with as many labelled documents below it as are bad, halfway between two of them."""
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    labelled = stored(scores.join(known, "doc_id").select("score", "label"), "quality-scores")
    n, good = labelled.agg(F.count("*"), F.sum(F.col("label").cast("int"))).first()
    around = [min(1.0, max(0.0, (n - good + side) / n)) for side in (-0.5, 0.5)]
    return float(np.mean(labelled.agg(F.percentile_approx("score", around, 100_000)).first()[0]))


def _scored(docs: DataFrame, score: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``doc_id`` and the ``score`` of its text's features."""
    size = len(features(b""))

    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            values = np.array([features(x.as_py()) for x in batch.column("text")]).reshape(batch.num_rows, size)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score(values))], names=["doc_id", "score"])

    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(rows, "doc_id long, score double")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``: the chance that the document beats one at the threshold.

    Whole texts count; null text is scored as empty; repeated rows give repeated results;
    rows with a null ``doc_id`` are left out; other columns are ignored.
    """
    return _scored(docs, lambda values: sigmoid(model.score(values)))
