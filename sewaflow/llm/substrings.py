"""Removing byte strings that repeat earlier in a corpus, found by hashes of windows sampled by content."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sewaflow.llm.repeats import byte_items, repeated_windows, spans


def remove_repeated_substrings(docs: DataFrame, length: int = 100, gram: int = 40) -> DataFrame:
    """Per document, what is left without bytes that lie in an earlier-seen ``length``-byte string.

    No suffix array is built, as it would take 16 bytes or more for each byte of text.
    Instead, pieces sampled by content, the runs of windows around them and then the single
    windows left over are grouped and compared by 64-bit hashes. See ``repeats`` for the steps.

    A string counts as seen if it starts in a document of smaller ``doc_id`` or earlier in
    the same one. Strings are judged on the input texts, overlaps count, and no string
    crosses documents. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate
    removed stretches) and ``kept`` (binary). Null text counts as empty; texts shorter than
    ``length`` stay whole; rows with a null ``doc_id`` are left out; other columns are
    ignored. An empty table gives an empty result. Repeated rows count as one document and
    give repeated results; different texts must have different ids.
    """

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            sizes, removed, pieces, kept = [], [], [], []
            for value, marks in zip(batch.column("text"), batch.column("marks"), strict=True):
                text = value.as_py()
                start, end = spans(marks, length)
                sizes.append(len(text))
                removed.append(int((end - start).sum()))
                pieces.append(len(start))
                edges = [0, *np.stack([start, end], 1).ravel().tolist(), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, pieces)), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    source = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = repeated_windows(source, byte_items, length, gram, within=True)
    return found.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


