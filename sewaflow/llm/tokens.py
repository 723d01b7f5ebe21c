"""Running token totals of a corpus, kept up to date from batches of changes."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sewaflow.functions.parse import WHITE_SPACE
from sewaflow.sources.sinks import path_exists

# How the rank files split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space too long for the splitting pattern, which looks back over all of it.
_BLANK = re.compile(f"[{WHITE_SPACE}]{{10000,}}")
GROUP = ["source", "lang", "tokenizer"]


@cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def _count(encoding: tiktoken.Encoding, text: str) -> int:
    """Number of tokens of a text. Long white space is encoded on its own, up to the sign that goes with the next word."""
    total = at = 0
    for run in _BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[at : run.start()])) + len(encoding._encode_single_piece(text[run.start() : end]))
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def token_counts(texts: DataFrame, rank_file: str) -> DataFrame:
    """``texts`` (``source``, ``lang``, ``sign``, ``text``) with ``tokens`` in place of the text; null text has none."""
    with open(rank_file, "rb") as f:
        ranks = f.read()

    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in source:
            counts = [_count(encoding, x or "") for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("source", "lang", "sign")), pa.array(counts, pa.int64())],
                names=["source", "lang", "sign", "tokens"],
            )

    columns = texts.select("source", "lang", F.col("sign").cast("int").alias("sign"), "text")
    return columns.mapInArrow(rows, "source string, lang string, sign int, tokens long")


def commit_changes(changes: DataFrame, root: str, batch: str, rank_file: str) -> bool:
    """Add one batch of changes to the totals kept under ``root``; False if it is already there.

    ``changes`` has ``source``, ``lang``, ``text`` and ``sign``: 1 for a document that came in,
    -1 for one that left; a revised document has both its old text with -1 and its new one with
    1. Texts are counted with the byte-pair ranks in ``rank_file`` (a local file of the driver),
    and a digest of that file names the tokenizer version. The batch adds one signed row per
    source, language and version, in a folder of its own that counts once it is complete: a
    batch sent twice changes nothing, one that was stopped half-way is written anew.
    """
    if not re.fullmatch(r"[\w.-]+", batch):
        raise ValueError("a batch name has only letters, digits, dot, dash and underscore")
    folder = f"{root.rstrip('/')}/batch={batch}"
    if path_exists(changes.sparkSession, f"{folder}/_SUCCESS"):
        return False
    with open(rank_file, "rb") as f:
        version = hashlib.sha256(f.read()).hexdigest()[:12]
    counted = token_counts(changes, rank_file).withColumn("tokenizer", F.lit(version))
    added = counted.groupBy(*GROUP).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
    )
    added.write.mode("overwrite").parquet(folder)
    return True


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current ``documents`` and ``tokens`` per source, language and tokenizer version.

    Null is a group of its own. Groups whose documents have all left are gone.
    """
    schema = "source string, lang string, tokenizer string, documents long, tokens long"
    changes = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/batch=*")
    totals = changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents != 0 or tokens != 0")
