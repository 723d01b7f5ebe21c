"""The corpus pipeline from documents to a mix."""

from __future__ import annotations

import corpus_pipeline
from sewaflow.llm.tables import read_table


def test_stages_keep_the_columns_of_documents(spark, data_root):
    source = f"{data_root}/sf0.001"
    docs = read_table(spark, source, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, source)
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()


def test_an_empty_table_runs_through(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.001", "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
    assert docs.count() == 0


def test_documents_without_id_reach_the_mix(spark, data_root):
    """Texts are made up for the test."""
    texts = [" ".join(f"w{i * 97 + j * j}" for j in range(60)) for i in range(6)]
    docs = spark.createDataFrame([(i if i % 2 else None, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
        rows = docs.collect()
        assert sorted(r.text for r in rows) == sorted(texts)
        assert len({r.doc_id for r in rows} - {None}) == 6


def test_repeated_rows_nulls_and_clashing_columns(spark, data_root):
    """Texts are made up for the test."""
    texts = [None, "", *(" ".join(f"w{i * 97 + j * j}" for j in range(60)) for i in range(20))]
    once = spark.createDataFrame(
        [(i, t, "a" if i % 2 else None, "x", 7) for i, t in enumerate(texts)], "doc_id long, text string, source string, score string, copy int"
    )
    docs = once.unionByName(once).repartition(3)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
        ids = sorted(r.doc_id for r in docs.select("doc_id").collect())
        # Null and empty text are near duplicates of each other.
        assert ids == (sorted([*range(22)] * 2) if name == "toxicity" else [0, *range(2, 22)])
    mixed = corpus_pipeline.mix(spark, once.unionByName(once), f"{data_root}/sf0.001").collect()
    assert len({(r.doc_id, r.copy) for r in mixed}) == len(mixed) > 0
