"""Jobs over a folder of corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sewaflow.llm.archives import read_archives, write_archives
from sewaflow.llm.captures import capture_histories
from sewaflow.llm.collocations import collocations
from sewaflow.llm.contamination import find_contamination
from sewaflow.llm.html import extract_text
from sewaflow.llm.mixing import mix_sources
from sewaflow.llm.passages import remove_repeated_passages
from sewaflow.llm.quality import fit_quality, score_quality
from sewaflow.llm.simhash import near_duplicates
from sewaflow.llm.substrings import remove_repeated_substrings
from sewaflow.llm.tables import read_table
from sewaflow.llm.tokens import commit_changes, token_totals
from sewaflow.llm.toxicity import fit_toxicity, score_toxicity
from sewaflow.llm.vectors import near_vectors
from sewaflow.sources.tables import new_run_dir


def repeated_substrings(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document keeps once byte strings of 100 or more that occur earlier are gone."""
    out = remove_repeated_substrings(read_table(spark, source_dir, "documents"))
    return out.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document keeps once 50-word passages that an earlier document holds are gone."""
    out = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    return out.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of documents whose fingerprints nearly agree."""
    found = near_duplicates(read_table(spark, source_dir, "documents"), words=3, bits=3)
    mark = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return found.select("doc_id", mark.alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each embedding's number of near-equal ones, its group, and whether it stands for the group."""
    found = near_vectors(read_table(spark, source_dir, "embeddings"), cosine=0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources, weighted 1, 2, 3 in turn, takes."""
    found = mix_sources(read_table(spark, source_dir, "documents"))
    return found.withColumn("taken", F.col("copies") * F.col("size")).drop("copies")


def corpus_tokens(spark: SparkSession, source_dir: str, root: str | None = None, batch: str = "documents") -> DataFrame:
    """Token totals per source and language once all documents are committed as one batch.

    With a lasting ``root`` the totals grow batch by batch, and a batch counts once.
    """
    root = root or new_run_dir(spark, "token-totals")
    arrived = read_table(spark, source_dir, "documents").withColumn("sign", F.lit(1))
    commit_changes(arrived, root, batch, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_totals(spark, root)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_text(read_table(spark, source_dir, "pages"))


def page_captures(spark: SparkSession, source_dir: str) -> DataFrame:
    """What web archives of all pages hold of each one: its content, or a reference to an equal page."""
    path = new_run_dir(spark, "archives")
    write_archives(read_table(spark, source_dir, "pages"), path)
    found = capture_histories(read_archives(spark, path))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that occur most above chance."""
    return collocations(read_table(spark, source_dir, "documents"))


def _held_out():
    """Whether a document's label is kept for testing: one in three, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def training_labels(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """``doc_id`` and ``label`` of the labelled documents that may be learned from."""
    return read_table(spark, source_dir, "labels").where(~_held_out()).select("doc_id", F.col(name).alias("label"))


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is a good one, judged by its text alone."""
    docs = read_table(spark, source_dir, "documents")
    scored = score_quality(docs, fit_quality(docs, training_labels(spark, source_dir, "quality")))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic, judged by its text alone."""
    docs = read_table(spark, source_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, source_dir, "toxic")))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold 13-word passages of benchmark items, and whether in a twentieth of their words."""
    found = find_contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
