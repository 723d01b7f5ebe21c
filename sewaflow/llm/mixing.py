"""Mixing sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sewaflow.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
_SLICES = 256
_STEPS = 1 << 20


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Words each source should give: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null last, take
    ``weights`` in turn and share the total size in proportion. No target exceeds ``most``
    times its source's size; what is cut off is shared again by weight among the others.
    One row per source is ordered in one task, so sources must be labels, not documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    limits = totals.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * F.lit(float(most)))
    # In order of limit per weight, suppose that all sources before one are cut to their
    # limit and share out the rest. That level is highest where the supposition is true.
    by_need = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    levels = limits.withColumn("_level", left / F.sum("_weight").over(after))
    shared = levels.withColumn("_level", F.max("_level").over(everything))
    target = F.least(F.col("_limit"), F.col("_level") * F.col("_weight"))
    return shared.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``.

    ``docs`` has ``doc_id`` (unique), ``text`` and ``source``; ``size`` is the number of words
    without ASCII white space (null text: 0). Each document of a source is expected
    ``target / source_size`` times. Systematic sampling adds these expectations up along the
    source, from one random offset, and takes a document once per whole number crossed. The
    order runs from short to long documents, so each length gives its share and the words
    taken come within about one document per length class of the target.

    The running sum needs no task per source: documents fall into slices by length and id,
    slices are counted, and only a slice is numbered in one task. Equal input and ``seed``
    give equal results. Sources without words have target 0 and give nothing. Rows with a
    null ``doc_id`` are left out; other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    length_class = F.floor(4 * F.log2(F.col("size") + 1)).cast("int")
    slice_ = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_SLICES)).cast("int")
    sized = stored(
        docs.where("doc_id is not null")
        .select("doc_id", "source", size.alias("size"))
        .withColumns({"_class": length_class, "_slice": slice_}),
        "sizes",
    )
    targets = source_targets(sized, weights, most)
    place = ["source", "_class", "_slice"]
    earlier = Window.partitionBy("source").orderBy("_class", "_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = sized.groupBy(*place).agg(F.count("*").alias("_n"))
    slices = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    slices = _with(slices, targets, ["source"])
    number = F.row_number().over(Window.partitionBy(*place).orderBy("size", "doc_id"))
    rank = F.col("_before") + F.col("_number")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = (F.pmod(F.xxhash64("source", F.lit(seed + 1)), F.lit(_STEPS)) + 0.5) / _STEPS
    crossed = F.floor(offset + expected * rank) - F.floor(offset + expected * (rank - 1))
    return _with(sized.withColumn("_number", number), slices, place).select(
        "doc_id", "size", "source_size", "target", crossed.cast("long").alias("copies")
    )


def _with(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on keys of which null equals null."""
    renamed = right.select(*(F.col(c).alias(f"_r_{c}" if c in keys else c) for c in right.columns))
    same = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    condition = same[0]
    for s in same[1:]:
        condition = condition & s
    return left.join(renamed, condition).drop(*(f"_r_{k}" for k in keys))
