"""From raw documents to a training mix: drop toxic and near-equal documents, cut repeats, decontaminate, mix.

``run(spark, folder)`` applies the stages to ``documents`` in turn. Each stage is a function of
the session, the documents so far and the source folder (for labels and benchmark items);
what it returns is written as Parquet and read again for the next one. Documents without an
id get one from their text in the first stage, so that all stages judge them like the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sewaflow.llm.contamination import find_contamination
from sewaflow.llm.mixing import mix_sources
from sewaflow.llm.queries import training_labels
from sewaflow.llm.simhash import near_duplicates
from sewaflow.llm.substrings import remove_repeated_substrings
from sewaflow.llm.tables import read_table, stored
from sewaflow.llm.toxicity import fit_toxicity, score_toxicity


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the listed ids, which are stored first so that Spark knows how many there are."""
    return docs.join(stored(dropped.select("doc_id"), "dropped"), "doc_id", "left_anti").select(docs.columns)


def _identified(docs: DataFrame) -> DataFrame:
    """``docs`` with an id of 2**62 or more, made from the text, where there is none. Equal texts get the same id."""
    made = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    return docs.withColumn("doc_id", F.coalesce("doc_id", made))


def _once(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated row once; rows without an id all stay. Only rows of repeated ids are shuffled."""
    again = stored(docs.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id"), "repeated-ids")
    single = docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(again, "doc_id", "left_anti").unionByName(single).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents with a toxicity score of 0.7 or more, once all have an id."""
    docs = _identified(docs)
    lexicon = fit_toxicity(docs, training_labels(spark, source_dir, "toxic"))
    return _without(docs, score_toxicity(docs, lexicon).where("score >= 0.7"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group whose fingerprints differ in 3 bits or fewer."""
    docs = _once(docs)
    return _without(docs, near_duplicates(docs, words=3, bits=3).where("doc_id != component_id"))


def cut_repeated_substrings(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut out strings of 100 bytes or more that occur earlier; documents with nothing else are left out.

    Parts of characters that a cut leaves behind go with it.
    """
    docs = _once(docs)
    cut = remove_repeated_substrings(docs).where("n_removed > 0").select("doc_id", "n_bytes", "n_removed", "kept")
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    changed = stored(cut.select("doc_id", F.when(F.col("n_removed") < F.col("n_bytes"), text).alias("_text")), "cut")
    joined = docs.join(changed.withColumn("_cut", F.lit(True)), "doc_id", "left").where("_cut is null or _text is not null")
    new = {"text": F.coalesce("_text", "text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("_cut"), F.length("_text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return joined.withColumns(new).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more are passages of benchmark items."""
    return _without(docs, find_contamination(docs, read_table(spark, source_dir, "benchmark")).where("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words; ``copy`` counts from 1."""
    docs = _once(docs).drop("copy")
    taken = mix_sources(docs).where("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return docs.join(taken, "doc_id").select(*docs.columns, "copy")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated substrings", cut_repeated_substrings),
    ("contamination", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training mix of all documents in ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
