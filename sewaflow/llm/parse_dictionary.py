"""A corpus as a dictionary of overlapping chunks, cut where its own words say so.

Wherever a hash of ``overlap`` consecutive words hits a fixed pattern, one chunk ends after
them and the next begins with them. Equal passages are therefore cut alike wherever they
stand, and the dictionary holds their chunks once, with the number of times they occur.
Every run of up to ``overlap + 1`` words lies whole inside a chunk; it belongs to the chunk
in which it starts before the overlap with the next one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sewaflow.llm.tables import stored
from sewaflow.llm.windows import mix

# What parts pieces of text; words part at spaces and tabs. A piece's end is a token of its own.
_ENDS = b".,;:!?\n\x0b\x0c\r"
END = b"."
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _ENDS, b"abcdefghijklmnopqrstuvwxyz " + END * len(_ENDS))
_STOPS = re.compile(rb"\.[ .]*")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = "lang string, last boolean, chunk binary, hash long, n long"


def tokens_of(text: bytes) -> list[bytes]:
    """Words in ASCII lower case, with ``END`` between pieces."""
    return _STOPS.sub(b" . ", text.translate(_PLAIN)).split(b" ")


def word_hashes(tokens: list[bytes]) -> tuple[dict[bytes, int], np.ndarray]:
    """Each distinct token's number, in order of appearance, and their hashes."""
    distinct = {t: i for i, t in enumerate(dict.fromkeys(tokens))}
    return distinct, np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))


class _Hashes(dict):
    """Hashes of words, each reckoned once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _chunks(tokens: list[bytes], hashes: _Hashes, overlap: int, mean: int) -> Iterator[tuple[bool, list[bytes]]]:
    codes = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    rolled = codes[: max(0, len(codes) - overlap + 1)]
    for i in range(1, overlap):
        rolled = mix(rolled * _STEP + codes[i : i + len(rolled)])
    start = 0
    for at in np.flatnonzero(mix(rolled) % np.uint64(mean) == 0).tolist():
        if at > start:
            yield False, tokens[start : at + overlap]
            start = at
    yield True, tokens[start:]


def chunk_dictionary(docs: DataFrame, overlap: int, mean: int = 32) -> tuple[DataFrame, DataFrame]:
    """Distinct chunks of the texts of each ``lang``, and the words in them.

    ``docs`` has ``lang`` and ``text`` without nulls. Chunks (``lang``, ``chunk``, ``last``, ``n``) have
    about ``mean`` words more than the overlap; the ``last`` one of a text overlaps with none. ``n``
    says how often each occurs. Words (``lang``, ``word``, its ``hash``, ``n``) are counted in the distinct chunks
    of each batch, times their number, in the part before the overlap.
    """

    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            found: Counter[tuple] = Counter()
            words: dict[str, Counter[bytes]] = defaultdict(Counter)
            hashes = _Hashes()
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                tokens = [t for t in tokens_of(text.as_py()) if t]
                for last, part in _chunks(tokens, hashes, overlap, mean) if tokens else ():
                    found[lang, last, b" ".join(part)] += 1
            for (lang, last, chunk), n in found.items():
                own = chunk.split(b" ") if last else chunk.split(b" ")[:-overlap]
                words[lang].update(own if n == 1 else {word: n * times for word, times in Counter(own).items()})
            # A word is a row without ``last``.
            found.update({(lang, None, word): n for lang, counts in words.items() for word, n in counts.items() if word != END})
            columns = zip(*found, strict=True) if found else ([],) * 3
            arrays = [pa.array(list(c), t) for c, t in zip(columns, (pa.string(), pa.bool_(), pa.binary()), strict=True)]
            marks = np.fromiter((0 if last is not None else hashes[text] for _, last, text in found), np.uint64, len(found))
            counts = [pa.array(marks.view(np.int64)), pa.array(found.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays([*arrays, *counts], names=["lang", "last", "chunk", "hash", "n"])

    each = docs.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(rows, _CHUNK)
    counted = stored(each.groupBy("lang", "last", "chunk", "hash").agg(F.sum("n").alias("n")), "chunks")
    words = counted.where("last is null").select("lang", F.col("chunk").alias("word"), "hash", "n")
    return counted.where("last is not null"), words
