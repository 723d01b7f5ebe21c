"""Hard negatives: vectors of other labels that score nearly as high as an anchor's own positives."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sewaflow.llm.rtree import best_in_windows, packed_tree
from sewaflow.llm.tables import stored

_ALL = np.iinfo(np.int64)
_FOUND = "anchor_id long, window long, id long, score long"
# Anchors that meet a tile in one task.
_ANCHORS = 4096


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _windows(positive: np.ndarray, percent: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest whole scores within ``percent`` of each positive's."""
    return -(-percent[0] * positive // 100), percent[1] * positive // 100


def _search(vectors: DataFrame, asked: DataFrame, same: bool, k: int, percent: tuple[int, int] | None = None) -> DataFrame:
    """The ``k`` best vectors for every score window of every anchor in ``asked``: ``anchor_id``, ``window``, ``id``, ``score``, ``rank``.

    ``asked`` has ``tile``, ``vec_id``, ``label``, ``point`` and the ``scores`` of positives; without
    ``percent`` there is one window, which holds every score. Anchors and tiles meet in groups of
    bounded size; each tile answers by its own tree, and the best of all tiles count.
    """

    def best(tile: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(tile) and len(anchors):
            tree = packed_tree(_matrix(tile.column("point")), tile.column("vec_id").to_numpy(), tile.column("label").to_numpy())
            queries = zip(
                anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(), _matrix(anchors.column("point")),
                anchors.column("scores").to_pylist(), strict=True,
            )
            for anchor, label, point, scores in queries:
                low, high = _windows(np.array(scores, np.int64), percent) if percent else (np.array([_ALL.min]), np.array([_ALL.max]))
                answers = best_in_windows(tree, point, label, same, anchor, low, high, k)
                found += [(anchor, w, one, score) for w, answer in enumerate(answers) for score, one in answer]
        columns = np.array(found, np.int64).reshape(-1, 4).T
        return pa.table([pa.array(c) for c in columns], names=["anchor_id", "window", "id", "score"])

    asked = stored(asked, "anchors")
    slices = asked.select("vec_id").distinct().count() // _ANCHORS + 1
    here = vectors.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    there = asked.withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int"))
    found = here.groupBy("tile", "slice").cogroup(there.groupBy("tile", "slice")).applyInArrow(best, _FOUND)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    table: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    tile_rows: int = 8192,
) -> DataFrame:
    """For each anchor and each of its nearest vectors of its label, the best of other labels that score close to it.

    ``table`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` says which rows are anchors.
    Components are multiplied by ``scale`` and rounded down, so that scores, the inner products,
    are whole numbers and ties are exact. An anchor's positives are the first ``positives`` other
    vectors of its label by score, ties by smaller id. Their negatives score between the two
    shares in ``percent`` of what the positive does. Vectors are dealt to tiles by label and
    first coordinate, and each tile is searched through an R-tree of its own.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows with a null id or label, a null vector, or one with a null, NaN or
    infinite component take no part. Repeated rows count once; different vectors must have
    different ids. Shorter vectors count as zero where they end. Scores must fit 64 bits.
    """
    sound = F.forall("_x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    wide = table.where("vec_id is not null and label is not null and embedding is not null")
    whole = wide.withColumn("_x", F.col("embedding").cast("array<double>")).where(sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("_x", lambda v: F.floor(v * scale).cast("long")).alias("point"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
    )
    distinct = stored(whole.distinct(), "whole-vectors")
    size = distinct.agg(F.count("*").alias("rows"), F.coalesce(F.max(F.size("point")), F.lit(0)).alias("longest")).first()
    padded = F.concat("point", F.array_repeat(F.lit(0).cast("long"), F.lit(size["longest"]) - F.size("point")))
    dealt = distinct.withColumn("point", padded).repartitionByRange(size["rows"] // tile_rows + 1, "label", F.get("point", F.lit(0)), "vec_id")
    vectors = stored(dealt.withColumn("tile", F.spark_partition_id()), "vector-tiles")

    anchors = vectors.where("anchor").select("vec_id", "label", "point")
    own_tiles = vectors.select("label", "tile").distinct()
    asked = anchors.join(own_tiles, "label").withColumn("scores", F.array().cast("array<long>"))
    found = stored(_search(vectors, asked, True, positives), "positives")

    scores = F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"])
    known = anchors.join(found.groupBy(F.col("anchor_id").alias("vec_id")).agg(scores.alias("scores")), "vec_id")
    tiles = vectors.agg(F.coalesce(F.max("tile"), F.lit(0))).first()[0]
    everywhere = known.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles))))
    hard = _search(vectors, everywhere, False, negatives, percent)
    positive = found.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(positive, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
