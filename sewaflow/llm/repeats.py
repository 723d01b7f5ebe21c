"""Which items of a corpus lie in a window whose content also starts earlier: the shared search.

Rows are ``(doc_id, text)``; an item is a byte or a word. The search never sorts all
positions of the corpus. It works down from long stretches to single windows:

1. Every document is cut into runs of windows that share a sampled piece. Runs are
   sorted by piece and covered text in Spark's external sort. A run whose piece occurs
   once holds no repeat and is dropped there. A run whose whole cover occurs earlier is
   repeated as a whole.
2. What is left are the edges of repeated passages. Their single windows are sorted by
   content, and each one with an earlier equal is repeated.

Each Python batch first settles equal runs and windows among its own documents, so one
passage held by a third of all documents sends a row per batch, not one per document,
to the task that compares it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sewaflow.llm.tables import stored
from sewaflow.llm.windows import batches, expanded, merged, mix, runs, window_hashes, word_codes

_RUN = "key long, cover long, doc_id long, first int, count int, known boolean, repeated boolean"
_WINDOW = "key long, doc_id long, first int, count int, repeated boolean"
Coder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def byte_items(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte is an item."""
    return np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts], np.int64)


word_items: Coder = word_codes


def _earlier(key: np.ndarray, doc_id: np.ndarray, start: np.ndarray, within: bool) -> np.ndarray:
    """Whether each entry has an equal one in an earlier document (``within``: or earlier in its own).

    Entries of a repeated row have the same document and start; none of them is earlier than the other.
    """
    order = np.lexsort((start, doc_id, key))
    fresh = np.concatenate(([True], key[order][1:] != key[order][:-1])) if len(key) else np.zeros(0, bool)
    head = order[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
    out = np.zeros(len(key), bool)
    out[order] = doc_id[head] < doc_id[order]
    if within:
        out[order] |= start[head] < start[order]
    return out


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, list[bytes]]:
    return batch.column("doc_id").to_numpy(), batch.column("text").to_pylist()


def _run_rows(items: Coder, length: int, gram: int, within: bool):
    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            ids, texts = _texts(batch)
            for part in batches(np.array([len(t) for t in texts])):
                codes, sizes = items(texts[part])
                r = runs(codes, sizes, length, gram)
                doc_id = ids[part][r.doc]
                repeated = _earlier(r.cover, doc_id, r.first, within)
                # Of the unsettled runs around one piece, one meets other batches by the piece.
                # The rest are known to be repeats in part and meet others by all they cover.
                order = np.lexsort((r.cover, repeated, r.piece))
                fresh = np.ones(len(order), bool)
                fresh[1:] = r.piece[order][1:] != r.piece[order][:-1]
                lone, known = np.zeros(len(order), bool), np.ones(len(order), bool)
                lone[order] = fresh
                known[order] = ~(fresh & np.append(fresh[1:], True))
                key = np.where(lone, r.piece, r.cover)
                key = np.where(repeated, mix(r.cover ^ mix((doc_id + r.first).astype(np.uint64))), key)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(_signed(key)), pa.array(_signed(r.cover)), pa.array(doc_id),
                        pa.array(r.first.astype(np.int32)), pa.array(r.count.astype(np.int32)),
                        pa.array(known), pa.array(repeated),
                    ],
                    names=["key", "cover", "doc_id", "first", "count", "known", "repeated"],
                )

    return rows


def _window_rows(items: Coder, length: int, within: bool):
    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            ids, texts = _texts(batch)
            marks = [_stretches(x) for x in batch.column("marks")]
            for part in batches(np.array([len(t) for t in texts])):
                codes, sizes = items(texts[part])
                offset = np.cumsum(sizes) - sizes
                open_runs = [(f[~r], c[~r]) for f, c, r in marks[part]]
                doc = np.repeat(np.arange(len(sizes)), [c.sum() for _, c in open_runs])
                start = np.concatenate([np.sort(expanded(f, c)) for f, c in open_runs]).astype(np.int64)
                key = window_hashes(codes, length, start + offset[doc])
                doc_id = ids[part][doc]
                repeated = _earlier(key, doc_id, start, within)
                # Neighbouring windows settled here leave as one row.
                joined = np.zeros(len(key), bool)
                joined[1:] = repeated[1:] & repeated[:-1] & (start[1:] == start[:-1] + 1) & (doc[1:] == doc[:-1])
                head = np.flatnonzero(~joined)
                count = np.diff(np.append(head, len(key)))
                key = np.where(repeated, mix(key ^ mix((doc_id + start).astype(np.uint64))), key)[head]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(_signed(key)), pa.array(doc_id[head]), pa.array(start[head].astype(np.int32)),
                        pa.array(count.astype(np.int32)), pa.array(repeated[head]),
                    ],
                    names=["key", "doc_id", "first", "count", "repeated"],
                )

    return rows


def _stretches(marks: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The list of (first, count, repeated) entries of one document as three arrays."""
    if not marks.is_valid:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    first, count, repeated = (marks.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
    return first.astype(np.int64), count.astype(np.int64), repeated.astype(bool)


def spans(marks: pa.Scalar, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Separate item stretches ``[start, end)`` that the repeated windows of one document cover."""
    first, count, repeated = _stretches(marks)
    return merged(first[repeated], (first + count + length - 1)[repeated])


def _beaten(first: Column, within: bool) -> Column:
    here = F.struct("doc_id", "first") if within else F.struct("doc_id")
    return F.col("repeated") | (first < here)


def _per_document(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doc_id").agg(F.collect_list(F.struct("first", "count", "repeated")).alias("marks"))


def repeated_windows(docs: DataFrame, items: Coder, length: int, gram: int, within: bool) -> DataFrame:
    """``doc_id``, ``text`` (binary) and ``marks``: where the document's repeated windows start.

    ``docs`` has ``doc_id`` (long, one for each text) and ``text`` (binary, no nulls). A window of
    ``length`` items is repeated if an equal one starts in a document of smaller
    ``doc_id``, or, if ``within``, earlier in the same document. ``gram`` (below
    ``length``) is the size of the sampled pieces; it changes the cost, never the result.
    ``marks`` is null where nothing repeats; read it with ``spans``.
    """
    at = F.struct("doc_id", "first") if within else F.struct("doc_id")
    sample = docs.select("doc_id", "text").mapInArrow(_run_rows(items, length, gram, within), _RUN)
    same_piece = Window.partitionBy("key").orderBy("cover")
    everywhere = same_piece.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same_cover = same_piece.rangeBetween(Window.currentRow, Window.currentRow)
    compared = sample.select(
        "*",
        F.min(at).over(same_cover).alias("_first"),
        (F.min("cover").over(everywhere) != F.max("cover").over(everywhere)).alias("_differ"),
        F.max("known").over(everywhere).alias("_known"),
    )
    runs_left = compared.withColumn("repeated", _beaten(F.col("_first"), within)).where("repeated or _differ or _known")
    marks = stored(_per_document(runs_left), "repeated-runs")
    marked = stored(docs.select("doc_id", "text").join(marks, "doc_id", "left"), "marked-documents")
    edges = marked.where(F.exists("marks", lambda m: ~m["repeated"]))
    single = edges.mapInArrow(_window_rows(items, length, within), _WINDOW)
    settled = single.withColumn("_first", F.min(at).over(Window.partitionBy("key")))
    beaten = settled.withColumn("repeated", _beaten(F.col("_first"), within)).where("repeated")
    found = stored(_per_document(beaten), "repeated-windows")
    whole = F.filter("marks", lambda m: m["repeated"])
    nothing = F.array().cast(marked.schema["marks"].dataType)
    some = (
        marked.where("marks is not null")
        .join(found.withColumnRenamed("marks", "more"), "doc_id", "left")
        .select("doc_id", "text", F.concat(whole, F.coalesce("more", nothing)).alias("marks"))
    )
    return some.unionByName(marked.where("marks is null"))
