"""Toxicity of documents by a weighted lexicon, matched through disguises."""

from __future__ import annotations

import re
import string
import unicodedata
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate
from math import log
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sewaflow.llm.tables import stored
from sewaflow.llm.training import fit_logistic, labelled_sample

# Characters read as the letter they look like. The letter l counts as i, as 1 stands for both.
_LOOKS = {
    "a": "4@аαɑ", "b": "8вβ", "c": "сϲ", "d": "ԁ", "e": "3еεє", "g": "9ɡ", "h": "һн", "i": "1lіıιӏ", "j": "ј", "k": "кκ",
    "m": "м", "n": "пη", "o": "0оοσ", "p": "рρ", "q": "ԛ", "s": "5$ѕ", "t": "7тτ", "u": "υ", "v": "ѵν", "w": "ԝω",
    "x": "хχ", "y": "уγү", "z": "2",
}
_PREFIXES = range(4, 9)
_SHORT = range(2, 4)  # Shorter words count only as whole words, written with a space at their end.
# Numbers that would otherwise read as short words, as 455 would. The sign put for them looks like no letter.
_NUMBER = re.compile(r"(?<![\w@$])[0-9]{2,3}(?![\w@$])")


@cache
def _folding() -> dict[int, str | None]:
    table: dict[int, str | None] = {ord(c): " " for c in string.punctuation}
    table |= {c: " " for c in range(0x2010, 0x203B)}  # dashes and quotation marks
    table |= {c: None for c in (0xAD, *range(0x300, 0x370), *range(0x200B, 0x2010))}  # accents, invisible characters
    return table | {ord(c): letter for letter, looks in _LOOKS.items() for c in looks}


def fold(text: str) -> str:
    """Lower case without accents, look-alike letters, digit substitutions and punctuation; short numbers are one sign."""
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)
    return _NUMBER.sub("№", text.lower()).translate(_folding())


class Lexicon(NamedTuple):
    """Folded word beginnings with weights, phrases in which they are harmless, and the score's weights.

    A beginning that ends with a space is a whole word.
    """

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    curve: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for word, weight in self.weights.items():
            found.add_word(f" {word}", (len(word) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
        found.make_automaton()
        return found


def _measures(text: str, matcher: ahocorasick.Automaton) -> tuple[float, float]:
    """Total weight of the lexicon's words outside excepted phrases, and that weight per hundred words."""
    words = fold(text).split()
    if not words or not len(matcher):
        return 0.0, 0.0
    hits, harmless = [], []
    for end, (size, weight) in matcher.iter(f" {' '.join(words)} "):
        (hits if weight else harmless).append((end + 1 - size, end, weight))
    # Of the phrases that end at a word or later, the one that begins first decides: phrases can overlap.
    ends = [end for _, end, _ in harmless]
    begins = list(accumulate((start for start, _, _ in reversed(harmless)), min))[::-1]
    total = 0.0
    for start, end, weight in hits:
        later = bisect_left(ends, end)
        if later == len(ends) or begins[later] > start:
            total += weight
    return float(np.log1p(total)), float(np.log1p(100 * total / len(words)))


def _term_rows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            words = set(fold(text).split())
            seen[label].update({w[:n] for w in words for n in _PREFIXES if len(w) >= n})
            seen[label].update(f"{w} " for w in words if len(w) >= _SHORT.start)
        terms = list(seen[0] | seen[1])
        counts = [pa.array([c[t] for t in terms], pa.int64()) for c in (seen[1], seen[0])]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *counts], names=["term", "toxic", "clean"])


def _chosen(candidates: Iterable, n_toxic: int, n_clean: int) -> dict[str, float]:
    """The widest word beginnings that mark toxic documents, none inside another."""
    weights: dict[str, float] = {}
    inside: set[str] = set()
    for row in sorted(candidates, key=lambda r: (20 * r["clean"] - r["toxic"], -len(r["term"]), r["term"])):
        word = row["term"]
        starts = {word[:n] for n in range(1, len(word) + 1)}
        if word in inside or not starts.isdisjoint(weights):
            continue
        weights[word] = log((row["toxic"] + 0.5) / (n_toxic + 1)) - log((row["clean"] + 0.5) / (n_clean + 1))
        inside |= starts
    return weights


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample: int = 20_000, exceptions: tuple[str, ...] = ()
) -> Lexicon:
    """Learn the lexicon, its weights and its exceptions from labelled documents.

    Takes at most ``sample`` of ``labels`` (``doc_id``, ``label`` 1 for toxic). A word beginning
    of 4 to 8 letters, or a whole word of 2 or 3, enters if at least 19 of 20 documents with it
    are toxic and that many would not be by chance; only the sample bounds their number. Its weight is the
    logarithm of how much oftener toxic documents have it. Words of clean documents alone that begin alike
    become exceptions, beside the given phrases. Without toxic labels the lexicon is empty.
    """
    known = stored(labelled_sample(docs, labels, sample), "toxicity-sample")
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic:
        return Lexicon({}, tuple(fold(x).strip() for x in exceptions), (-5.0, 0.0, 0.0))
    counted = known.mapInArrow(_term_rows, "term string, toxic long, clean long")
    counts = stored(counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "toxicity-terms")
    share = n_toxic / (n_toxic + n_clean)
    surprise = F.col("toxic") * F.log(F.col("toxic") / ((F.col("toxic") + F.col("clean")) * share))
    matched = ~F.col("term").endswith(" ") | (F.length("term") <= _SHORT.stop)
    telling = counts.where((F.col("toxic") >= 19 * F.col("clean")) & (F.col("toxic") >= 3) & matched)
    bound = log(max(2, counts.count())) if share < 1 else 0.0
    best = telling.where(surprise >= bound).collect()
    weights = {w: max(x, 0.1) for w, x in _chosen(best, n_toxic, n_clean).items()}
    begins = [F.substring("term", 1, n).isin(list(weights)) for n in _PREFIXES]
    harmless = counts.where(F.col("term").endswith(" ") & (F.col("toxic") == 0))
    alike = harmless.where(F.greatest(*begins)).orderBy("term").collect()
    phrases = tuple(x for x in (*(" ".join(fold(e).split()) for e in exceptions), *(r["term"].strip() for r in alike)) if x)
    lexicon = Lexicon(weights, phrases)
    rows = _measured(known, lexicon, "label int").collect()
    x = np.array([(1.0, r["total"], r["density"]) for r in rows])
    return lexicon._replace(curve=tuple(fit_logistic(x, np.array([r["label"] for r in rows], float), 0.1).tolist()))


def _measured(texts: DataFrame, lexicon: Lexicon, carried: str) -> DataFrame:
    name = carried.split()[0]

    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for batch in source:
            found = [_measures(x.as_py(), matcher) for x in batch.column("text")]
            values = [pa.array([m[i] for m in found], pa.float64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(name), *values], names=[name, "total", "density"])

    return texts.select(name, "text").mapInArrow(rows, f"{carried}, total double, density double")


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 by the weight of matched words, also in proportion to length.

    The whole text is folded and matched against all words and exceptions in one pass. Null
    text is scored as empty; repeated rows give repeated results; rows with a null ``doc_id``
    are left out; other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base, by_total, by_density = (F.lit(float(c)) for c in lexicon.curve)
    score = 1 / (1 + F.exp(-(base + by_total * F.col("total") + by_density * F.col("density"))))
    return _measured(texts, lexicon, "doc_id long").select("doc_id", score.alias("score"))


