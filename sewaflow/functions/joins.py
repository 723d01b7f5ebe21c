"""Joining texts with the names that occur in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names that every executor may hold at once, some 50 MB; more are dealt out with the texts.
_HELD_NAMES = 500_000


def substring_matches(
    texts: DataFrame, text_col: str, names: DataFrame, name_col: str, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Pairs of a text row and a name that occurs in its text.

    The result has the columns of ``texts`` aliased ``t`` and of ``names``
    aliased ``n``. With equality ``keys`` shared by both sides they are joined on
    the keys, with the substring test as a further condition. Without keys each name is
    indexed by the one of its three-character pieces that fewest names have (by all of a
    shorter name), and looked up by the pieces of the texts. The pieces take many times the
    room of the texts, which Spark does not foresee, so it may never broadcast them: up to
    ``_HELD_NAMES`` names are broadcast, more are joined by shuffle.
    """
    t = texts.alias("t")
    n = names.alias("n")
    contains = F.col(f"t.{text_col}").contains(F.col(f"n.{name_col}"))
    if keys:
        return t.join(n, [F.col(f"t.{k}") == F.col(f"n.{k}") for k in keys] + [contains])
    indexed = _rarest_pieces(names, name_col)
    # Shorter pieces are cut from the texts only if there are names that short.
    shorter = F.concat(F.array(F.lit("")), _pieces(text_col, 1), _pieces(text_col, 2))
    any_short = names.select(F.bool_or(F.length(name_col) < 3)).scalar()
    cut = F.concat(_pieces(text_col, 3), F.when(any_short, shorter).otherwise(F.array().cast("array<string>")))
    pieces = texts.withColumn("_piece", F.explode(F.array_distinct(cut))).alias("t")
    few = names.count() <= _HELD_NAMES
    found = pieces.join(indexed.hint("broadcast" if few else "merge").alias("n"), (F.col("t._piece") == F.col("n._piece")) & contains)
    return found.drop(F.col("t._piece")).drop(F.col("n._piece"))


def _pieces(text: str, size: int) -> Column:
    """The stretches of ``size`` characters of a text; all of a shorter one, once."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.substring(F.col(text), i, F.lit(size)))


def _rarest_pieces(names: DataFrame, name_col: str) -> DataFrame:
    """``names`` with ``_piece``: the piece of three characters that fewest of them have."""
    each = names.select(name_col).distinct().withColumn("_piece", F.explode(F.array_distinct(_pieces(name_col, 3))))
    common = each.groupBy("_piece").agg(F.count("*").alias("_n"))
    rarest = each.join(common.hint("merge"), "_piece").groupBy(name_col).agg(F.min_by("_piece", F.struct("_n", "_piece")).alias("_piece"))
    return names.join(rarest, name_col)
