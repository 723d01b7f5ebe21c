"""Benchmark passages inside documents, found through a positional inverted index.

Everything here is DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sewaflow.llm.tables import stored

# All that parts words: ASCII characters other than letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """The words of a text column, ASCII letters in lower case; null for null."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, _BETWEEN), "")


def phrase_table(items: DataFrame) -> DataFrame:
    """``phrase`` (a number), ``item_id`` and ``words`` of every item that has an id and words."""
    phrases = items.select("item_id", words_of("text").alias("words")).where("item_id is not null and size(words) > 0")
    return stored(phrases.distinct().select(F.monotonically_increasing_id().alias("phrase"), "*"), "phrases")


def _word_counts(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every word of every phrase with its ``place`` there, and how often (``n``) the documents hold it."""
    placed = phrases.select("phrase", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    each = docs.where("doc_id is not null").select(F.explode(words_of("text")).alias("word"))
    counts = each.join(placed.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("n"))
    return stored(placed.join(counts, "word", "left").fillna(0, ["n"]), "phrase-words")


def exact_probes(words: DataFrame, window: int) -> DataFrame:
    """The two rarest words of every window of every phrase: ``phrase``, ``place``, ``word``, ``size``.

    Windows with a word that no document holds are left out, as they occur nowhere.
    """
    length = F.least(F.lit(window), F.col("size"))
    first = F.greatest(F.col("place") - length + 1, F.lit(0))
    last = F.least(F.col("place"), F.col("size") - length)
    each = Window.partitionBy("phrase", "at")
    ranked = words.withColumn("at", F.explode(F.sequence(first, last))).withColumns(
        {"rank": F.row_number().over(each.orderBy("n", "word", "place")), "least": F.min("n").over(each)}
    )
    return stored(ranked.where("rank <= 2 and least > 0").select("phrase", "place", "word", "size").distinct(), "exact-probes")


def near_probes(words: DataFrame, spread: int, most: int = 3) -> DataFrame:
    """The ``most`` rarest words of every phrase: ``phrase``, ``word``, its ``bit``, ``all`` bits, and how far the phrase may ``reach``.

    Phrases that have one distinct word, or one that no document holds, are left out.
    """
    distinct = words.select("phrase", "size", "word", "n").distinct()
    each = Window.partitionBy("phrase")
    ranked = distinct.withColumns({
        "rank": F.row_number().over(each.orderBy("n", "word")), "least": F.min("n").over(each), "distinct": F.count("*").over(each),
    })
    wanted = ranked.where(f"rank <= {most} and least > 0 and distinct > 1")
    return stored(
        wanted.select(
            "phrase", "word", F.expr("shiftleft(1, rank - 1)").alias("bit"),
            F.expr(f"shiftleft(1, least(distinct, {most})) - 1").cast("int").alias("all"), (F.col("size") * spread).alias("reach"),
        ),
        "near-probes",
    )


def index_postings(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings ``word``, ``doc_id``, ``position`` (from 0) of every occurrence of the ``vocabulary``'s words."""
    each = docs.where("doc_id is not null").select("doc_id", F.posexplode(words_of("text")).alias("position", "word"))
    return stored(each.join(vocabulary.select("word").distinct(), "word"), "postings")


def aligned_phrases(postings: DataFrame, probes: DataFrame, window: int) -> DataFrame:
    """Where phrases may lie in documents: ``doc_id``, ``phrase``, ``start`` (of the phrase's first word).

    Each posting of a probe, less the word's place in the phrase, is a possible start; two
    words must agree on it. Every true occurrence of a window is among the results.
    """
    starts = postings.join(probes, "word").withColumn("start", F.col("position") - F.col("place"))
    agreed = starts.groupBy("doc_id", "phrase", "start").agg(F.count("*").alias("n"), F.first("size").alias("size"))
    return agreed.where(F.col("n") >= F.least(F.lit(min(2, window)), F.col("size"))).select("doc_id", "phrase", "start")


def crowded_areas(postings: DataFrame, probes: DataFrame) -> DataFrame:
    """Where a phrase's rarest words come together: ``doc_id``, ``phrase``, ``area`` (its first position).

    Areas are twice the phrase's reach long and overlap by half, so each stretch of that
    reach lies in one of them.
    """
    block = F.expr("position div reach")
    hits = postings.join(probes, "word").withColumn("block", F.explode(F.array(block, block - 1))).where("block >= 0")
    seen = hits.withColumn("area", F.col("block") * F.col("reach")).groupBy("doc_id", "phrase", "area", "all")
    return seen.agg(F.bit_or("bit").alias("seen")).where("seen = all").select("doc_id", "phrase", F.col("area").cast("int").alias("area"))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05, spread: int = 2) -> DataFrame:
    """Which words of each document lie in passages of benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. A passage is
    ``window`` consecutive words of an item, or all words of a shorter one. The words of items
    are counted first; the index then holds only the postings of each passage's and item's
    rarest words. Where these agree, the text is compared word for word.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside passages), ``items`` (ids found, sorted
    as strings), ``near_items`` (ids of the items all of whose words, in any order, lie within a
    stretch of the document ``spread`` times as long as the item) and ``contaminated``: at least
    ``share`` of the words are hit. Null texts have no words; items without id or words match
    nothing, and items of one distinct word are never near; rows with a null ``doc_id`` are left
    out; repeated rows give repeated results; other columns are ignored.
    """
    phrases = phrase_table(items)
    words = _word_counts(docs, phrases)
    exact, near = exact_probes(words, window), near_probes(words, spread)
    postings = index_postings(docs, exact.select("word").unionByName(near.select("word")))
    nowhere = F.lit(None).cast("int")
    places = aligned_phrases(postings, exact, window).withColumn("area", nowhere).unionByName(
        crowded_areas(postings, near).withColumn("start", nowhere)
    )
    each = places.groupBy("doc_id", "phrase").agg(F.collect_set("start").alias("starts"), F.collect_set("area").alias("areas"))
    entry = F.struct("item_id", "words", "starts", "areas")
    per_document = each.join(phrases, "phrase").groupBy("doc_id").agg(F.collect_list(entry).alias("places"))
    joined = docs.where("doc_id is not null").select("doc_id", "text").join(per_document, "doc_id", "left")
    told = joined.select("doc_id", "places", words_of("text").alias("found"))

    def length(place: Column) -> Column:
        return F.least(F.lit(window), F.size(place["words"]))

    def occurrences(place: Column) -> Column:
        """Positions in the document at which a passage of the item begins."""

        def same(start: Column, at: Column) -> Column:
            here = F.slice("found", F.greatest(start + at, F.lit(0)) + 1, length(place))
            return (start + at >= 0) & (here == F.slice(place["words"], at + 1, length(place)))

        offsets = F.sequence(F.lit(0), F.size(place["words"]) - length(place))
        return F.flatten(
            F.transform(place["starts"], lambda s: F.transform(F.filter(offsets, lambda at: same(s, at)), lambda at: s + at))
        )

    def together(place: Column) -> Column:
        """Whether all words of the item lie within its reach somewhere."""
        reach = F.size(place["words"]) * spread

        def holds_all(start: Column, n: Column) -> Column:
            return F.size(F.array_except(place["words"], F.slice("found", start + 1, n))) == 0

        return F.exists(
            place["areas"],
            lambda a: holds_all(a, 2 * reach) & F.exists(F.sequence(a, a + reach), lambda start: holds_all(start, reach)),
        )

    def matched(p: Column) -> Column:
        return F.struct(
            p["item_id"].cast("string").alias("item_id"), length(p).alias("length"),
            occurrences(p).alias("at"), together(p).alias("near"),
        )

    def ids(condition: Callable[[Column], Column]) -> Column:
        some = F.array_sort(F.array_distinct(F.transform(F.filter("matches", condition), lambda m: m["item_id"])))
        return F.coalesce(some, F.array().cast("array<string>"))

    seen = told.select("doc_id", F.size("found").alias("n_words"), F.transform("places", matched).alias("matches"))
    hit = F.transform("matches", lambda m: F.flatten(F.transform(m["at"], lambda at: F.sequence(at, at + m["length"] - 1))))
    counted = seen.select(
        "doc_id",
        F.greatest(F.coalesce("n_words", F.lit(0)), F.lit(0)).cast("long").alias("n_words"),
        F.greatest(F.coalesce(F.size(F.array_distinct(F.flatten(hit))), F.lit(0)), F.lit(0)).cast("long").alias("n_hit"),
        ids(lambda m: F.size(m["at"]) > 0).alias("items"),
        ids(lambda m: m["near"]).alias("near_items"),
    )
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * share))
