"""Removing word passages that an earlier document already holds, by level-wise doubling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sewaflow.llm.repeats import repeated_windows, spans, word_items


def remove_repeated_passages(docs: DataFrame, words: int = 50) -> DataFrame:
    """Per document, what is left without words in a ``words``-word passage of an earlier document.

    Level-wise doubling: pieces of ``words / 2`` words are compared first, and only those
    that repeat are extended to passages of twice that length and compared again. See
    ``repeats`` for the steps.

    Words are stretches without ASCII white space, taken unchanged. A passage counts if
    the same word sequence starts in a document of smaller ``doc_id``; repeats inside one
    document alone do not. Passages are judged on the input texts. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept`` (the kept words joined by one space). Null text
    has no words; rows with a null ``doc_id`` are left out; other columns are ignored. An
    empty table gives an empty result. Repeated rows count as one document and give repeated
    results; different texts must have different ids.
    """

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            sizes, removed, kept = [], [], []
            for value, marks in zip(batch.column("text"), batch.column("marks"), strict=True):
                text = value.as_py().split()
                start, end = spans(marks, words)
                sizes.append(len(text))
                removed.append(int((end - start).sum()))
                edges = [0, *np.stack([start, end], 1).ravel().tolist(), len(text)]
                kept.append(b" ".join(w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in text[a:b]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed)), pa.array(kept, pa.binary())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    source = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = repeated_windows(source, word_items, words, words // 2, within=False)
    return found.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept binary").withColumn(
        "kept", F.col("kept").cast("string")
    )
