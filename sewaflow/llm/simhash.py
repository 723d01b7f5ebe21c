"""SimHash fingerprints of texts, and groups of texts whose fingerprints nearly agree."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sewaflow.llm.links import components
from sewaflow.llm.tables import stored

_AT_ONCE = 1 << 18
_HALF = 0xFFFFFFFF


def _shingle_hashes(text: bytes, words: int) -> list[int]:
    found = text.lower().split()
    if not found:
        return []
    ends = list(accumulate(len(w) + 1 for w in found))
    joined, digest = b" ".join(found), xxhash.xxh64_intdigest
    starts = [0, *ends[: max(0, len(found) - words)]]
    return [digest(joined[a : b - 1], 42) for a, b in zip(starts, ends[words - 1 :] or ends[-1:], strict=True)]


def fingerprint(text: bytes, words: int = 3) -> int:
    """64 majority votes over the bits of the XXH64 (seed 42) of every ``words``-word shingle.

    ASCII letters are lower-cased; words are stretches without ASCII white space; repeated
    shingles count each time. Fewer words make one shingle; no words give 0.
    """
    hashes = np.array(_shingle_hashes(text, words), ">u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _AT_ONCE):
        bits = np.unpackbits(hashes[at : at + _AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and its ``simhash`` (a signed 64-bit number)."""

    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            marks = pa.array([fingerprint(x.as_py(), words) for x in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), marks], names=["doc_id", "simhash"])

    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(rows, "doc_id long, simhash long")


def _half(mark: Column, half: int) -> Column:
    return F.shiftrightunsigned(mark, 32 * half).bitwiseAND(F.lit(_HALF))


def near_fingerprints(marks: DataFrame, bits: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct values of ``simhash`` that differ in at most ``bits`` (up to 3) bits.

    Multi-index hashing: two marks that differ in three bits differ in at most one bit in
    one of their halves. Every mark is stored under both halves, and looks up both halves
    and all values one bit away. A lookup only sets bits, as the other mark of a pair makes
    the opposite lookup. The whole distance is then checked.
    """
    if not 0 <= bits <= 3:
        raise ValueError("two halves with lookups one bit away find distances of 0 to 3")
    halves = F.explode(F.array(*(F.struct(F.lit(h).alias("half"), _half(F.col("simhash"), h).alias("value")) for h in (0, 1))))
    table = marks.select("simhash", halves.alias("key")).select("simhash", "key.half", "key.value")
    masks = F.array(*(F.lit(x).cast("long") for x in [0, *(1 << b for b in range(32))]))
    lookups = table.select(F.col("simhash").alias("a"), "half", "value", F.explode(masks).alias("mask")).where(
        F.col("value").bitwiseAND(F.col("mask")) == 0
    )
    lookups = lookups.select("a", "half", "mask", F.col("value").bitwiseOR(F.col("mask")).alias("value"))
    found = lookups.join(table.withColumnRenamed("simhash", "b"), ["half", "value"])
    close = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits) & ((F.col("mask") != 0) | (F.col("a") < F.col("b")))
    return found.where(close).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """Every document's ``simhash`` and ``component_id``, the smallest ``doc_id`` it is linked to.

    Documents are linked if their marks differ in at most ``bits`` bits; links chain.
    Documents with equal marks count as one while links are sought, so copies cost nothing
    there. Null, empty and blank texts have mark 0 and are linked like any other. Rows with
    a null ``doc_id`` are left out; other columns are ignored; an empty table gives an empty
    result. Returns ``doc_id``, ``simhash``, ``component_id``.
    """
    marked = stored(fingerprints(docs, words), "simhash")
    classes = stored(marked.groupBy("simhash").agg(F.min("doc_id").alias("first")), "simhash-classes")
    pairs = near_fingerprints(classes.select("simhash"), bits)
    name = {side: classes.select(F.col("simhash").alias(side), F.col("first").alias(f"{side}_id")) for side in "ab"}
    links = pairs.join(name["a"], "a").join(name["b"], "b").select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    groups = components(links).withColumnRenamed("node", "first")
    labelled = classes.join(groups, "first", "left").select(
        "simhash", F.coalesce("component", "first").alias("component_id")
    )
    return marked.join(labelled, "simhash").select("doc_id", "simhash", "component_id")
