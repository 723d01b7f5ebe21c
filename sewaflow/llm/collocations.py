"""Phrases whose words stand together more often than chance, mined from a dictionary of chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sewaflow.llm.parse_dictionary import END, chunk_dictionary, word_hashes
from sewaflow.llm.tables import stored
from sewaflow.llm.windows import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
# Bits of a table that says which words, pairs or triples may be frequent: 8 MB, whatever the corpus.
_BITS = 1 << 26
_TOKENS = 1_000_000
# Counts that a task holds before it sends some of them.
_HELD = 1_000_000
_PHRASE = "lang string, phrase binary, size int, n long"


def _frequent_bits(phrases: DataFrame) -> np.ndarray:
    """A bit for the ``hash`` of every row; others may share it."""
    place = F.col("hash").bitwiseAND(F.lit(_BITS - 1)) + 1
    maps = phrases.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(_BITS // 8, np.uint8)
    for row in maps.toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        out[(row["bucket"] - 1) * len(part) :][: len(part)] = part
    return out


def _marked(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(_BITS - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


class _Chunks:
    """The words of a batch of chunks end to end, as numbers of a list of distinct ones."""

    def __init__(self, table: pa.Table, overlap: int):
        chunks = table.column("chunk").to_pylist()
        self.tokens = b" ".join(chunks).split(b" ")
        sizes = np.fromiter((c.count(b" ") + 1 for c in chunks), np.int64, len(chunks))
        distinct, hashes = word_hashes(self.tokens)
        self.ids = np.fromiter(map(distinct.__getitem__, self.tokens), np.int64, len(self.tokens))
        self.distinct = len(distinct)
        langs = table.column("lang").combine_chunks().dictionary_encode()
        self.names = langs.dictionary.to_pylist()
        self.lang = np.repeat(langs.indices.to_numpy().astype(np.int64), sizes)
        self.times = np.repeat(table.column("n").to_numpy(), sizes)
        self.codes = hashes[self.ids]
        place, ends = np.arange(len(self.tokens)), np.repeat(np.cumsum(sizes), sizes)
        # Words left from each one on, up to the end of its piece or of the chunk.
        stops = np.where(self.ids == distinct.get(END, -1), place, ends)
        self.room = np.minimum.accumulate(stops[::-1])[::-1] - place
        self.owned = place < ends - np.repeat(np.where(table.column("last").to_numpy(), 0, overlap), sizes)

    def places(self, good: np.ndarray, size: int) -> np.ndarray:
        """Where phrases of ``size`` words start whose two parts of one word less are both ``good``."""
        return np.flatnonzero((self.room >= size) & good & np.append(good[1:], False))

    def hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        seeds = np.fromiter((xxhash.xxh64_intdigest(n) for n in self.names), np.uint64, len(self.names))
        out = self.codes[at] + seeds[self.lang[at]]
        for i in range(1, size):
            out = mix(out * _STEP + self.codes[at + i])
        return out

    def marked(self, tables: list[np.ndarray]) -> list[np.ndarray]:
        """For one word, two words and so on: whether the phrase that starts at each place may be frequent."""
        out = [_marked(self.codes, tables[0])]
        for size, bits in enumerate(tables[1:], 2):
            at = self.places(out[-1], size)
            out.append(np.zeros(len(self.tokens), bool))
            out[-1][at] = _marked(self.hashes(at, size), bits)
        return out


def _added_up(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """One row for each distinct key, with the sum of its ``n``, the last column."""
    *keys, n = counts[0].schema.names
    sums = pa.Table.from_batches(counts).group_by(keys, use_threads=False).aggregate([(n, "sum")])
    return sums.select([*keys, f"{n}_sum"]).rename_columns([*keys, n]).to_batches(100_000)


def _grouped(chunks: DataFrame, overlap: int, work: Callable[[_Chunks], pa.RecordBatch], schema: str) -> DataFrame:
    """The counts ``work`` makes of the chunks, about ``_TOKENS`` words at a time, added up within each task."""

    def counts(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens = [], 0
        for batch in source:
            held += [batch] if batch.num_rows else []
            tokens += batch.column("chunk").nbytes // 6
            if tokens >= _TOKENS:
                yield work(_Chunks(pa.Table.from_batches(held), overlap))
                held, tokens = [], 0
        if held:
            yield work(_Chunks(pa.Table.from_batches(held), overlap))

    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in counts(source):
            held.append(batch)
            if sum(b.num_rows for b in held) > _HELD:
                held = _added_up(held)
                if sum(b.num_rows for b in held) > _HELD // 2:
                    yield from held
                    held = []
        if held:
            yield from _added_up(held)

    return chunks.select("lang", "last", "chunk", "n").mapInArrow(rows, schema)


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands first, and its total."""
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.concatenate(([True], keys[order][1:] != keys[order][:-1]))) if len(keys) else order
    return order[heads], np.add.reduceat(times[order], heads) if len(keys) else times


def frequent_phrases(chunks: DataFrame, words: DataFrame, most_words: int, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and exact count ``f`` of all phrases of 2 to ``most_words`` words that occur ``least`` times.

    A phrase can only be frequent if all its words are, and all its pairs and triples of
    neighbours. Three tables of fixed size say which may be: one of the frequent words, one of
    the pairs made of them, one of the triples made of those, both counted by their hashes.
    Others may pass too; the exact counts of the phrases then drop them.
    """
    overlap = most_words - 1
    # However large the corpus, a phrase found everywhere then leaves a few counts, not one for every file.
    # Most pairs are rare: adding them up over more chunks would spare little and take much memory.
    wide = chunks.coalesce(2 * chunks.sparkSession.sparkContext.defaultParallelism)
    tables = [_frequent_bits(words.where(F.col("n") >= least).select(F.col("hash")))]

    def hashed(size: int, known: list[np.ndarray]) -> Callable[[_Chunks], pa.RecordBatch]:
        def count(c: _Chunks) -> pa.RecordBatch:
            at = c.places(c.marked(known)[-1], size)
            at = at[c.owned[at]]
            hashes = c.hashes(at, size)
            first, total = _summed(hashes, c.times[at])
            return pa.RecordBatch.from_arrays([pa.array(hashes[first].view(np.int64)), pa.array(total)], names=["hash", "n"])

        return count

    for size in range(2, min(most_words, 3) + 1):
        counted = _grouped(chunks if size == 2 else wide, overlap, hashed(size, [*tables]), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
        tables.append(_frequent_bits(counted.where(F.col("n") >= least)))

    def phrases(c: _Chunks) -> pa.RecordBatch:
        good = c.marked(tables)
        at = np.flatnonzero(good[1] & c.owned)
        key = c.lang[at] * c.distinct + c.ids[at]
        columns: list[list] = [[], [], [], []]
        for size in range(2, most_words + 1):
            known = min(size, len(good))
            go = (c.room[at] >= size) & good[known - 1][at + size - known]
            # Phrases are numbered word by word, so no two different ones are ever mixed up.
            at, key = at[go], key[go] * c.distinct + c.ids[at[go] + size - 1]
            key = np.unique(key, return_inverse=True)[1]
            first, total = _summed(key, c.times[at])
            starts = at[first].tolist()
            columns[0] += [c.names[i] for i in c.lang[at[first]].tolist()]
            columns[1] += [b" ".join(c.tokens[i : i + size]) for i in starts]
            columns[2] += [size] * len(starts)
            columns[3] += total.tolist()
        kinds = (pa.string(), pa.binary(), pa.int32(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], names=["lang", "phrase", "size", "n"])

    each = _grouped(wide, overlap, phrases, _PHRASE).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("f"))
    return each.where(F.col("f") >= least).withColumn("phrase", F.col("phrase").cast("string"))


def _words(first: Column, length: Column) -> Column:
    return F.array_join(F.slice("_words", first, length), " ")


def collocations(
    docs: DataFrame, most_words: int = 5, least: int = 100, inside_percent: int = 100, most: int = 2000
) -> DataFrame:
    """The phrases of each language that occur most above chance.

    ``docs`` has ``text`` and ``lang``. Texts are taken in ASCII lower case and split at full
    stops, commas, colons, semicolons, question and exclamation marks and line breaks; words
    part at spaces and tabs. Phrases have 2 to ``most_words`` words, never cross such a mark,
    and occur at least ``least`` times. A phrase cut in two parts has the score
    ``1000 * a * n / (l * r)``, rounded down: ``a``, ``l`` and ``r`` count the phrase and its
    parts, ``n`` all words of the language. Its lowest-scoring cut counts. Phrases that lie
    in a longer one which occurs ``inside_percent`` percent as often or more are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of the first
    ``most`` by score, count and phrase. Null languages count as ``und``; null texts are empty;
    repeated rows count each time; other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    chunks, words = chunk_dictionary(texts, overlap=most_words - 1)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = stored(frequent_phrases(chunks, words, most_words, least), "frequent-phrases")
    single = words.where(F.col("n") >= least).select("lang", F.col("word").cast("string").alias("phrase"), F.lit(1).alias("size"), F.col("n").alias("f"))
    known = phrases.unionByName(single)
    longer = phrases.withColumn("_words", F.split("phrase", " ", -1))

    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("f").alias("a"), "k", _words(F.lit(1), F.col("k")).alias("_left"), _words(F.col("k") + 1, F.col("size") - F.col("k")).alias("_right")
    )

    def part(name: str, count: str) -> DataFrame:
        return known.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))

    parted = cuts.join(part("_left", "l"), ["lang", "_left"]).join(part("_right", "r"), ["lang", "_right"]).join(totals, "lang")
    whole = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "l", "r", "n")}
    scored = parted.withColumns({"_over": 1000 * whole["a"] * whole["n"], "_under": whole["l"] * whole["r"]})
    lowest = F.min(F.struct(F.expr("_over div _under").alias("score"), "k", "a", "l", "r", "n"))
    best = scored.groupBy("lang", "phrase").agg(lowest.alias("_best")).select("lang", "phrase", "_best.*")

    spans = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda m: F.transform(F.sequence(F.lit(1), F.col("size") - m + 1), lambda i: F.array_join(F.slice("_words", i, m), " ")),
        )
    )
    inner = longer.where("size > 2").select("lang", F.explode(F.array_distinct(spans)).alias("phrase"), "f")
    around = inner.groupBy("lang", "phrase").agg(F.max("f").alias("_around"))
    alone = best.join(around, ["lang", "phrase"], "left").where(
        F.col("_around").isNull() | (100 * F.col("_around") < inside_percent * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
