"""Groups of nearly equal embedding vectors, found by lattice hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sewaflow.llm.lattice import nearest_cells
from sewaflow.llm.links import components
from sewaflow.llm.tables import stored
from sewaflow.llm.windows import mix

_CELL = "node long, slot int, cell long, own boolean"


def _cells(unit: np.ndarray, table: int, blocks: int, scale: float) -> np.ndarray:
    """Hashes of the vectors' own cell (column 0) and of its neighbours, in one table."""
    dims, choices = unit.shape[1], []
    for block in range(blocks):
        plane = np.random.default_rng([dims, table, block]).normal(size=(dims, 8)) * scale
        weights = np.random.default_rng([8, table, block]).integers(1, 1 << 62, 8) * 2 + 1
        choices.append([(c * weights).sum(1).astype(np.uint64) for c in nearest_cells(unit @ plane)])
    return np.stack([mix(sum(mix(c) for c in cells)) for cells in product(*choices)], 1).view(np.int64)


def lattice_cells(vectors: DataFrame, tables: int, blocks: int, scale: float) -> DataFrame:
    """Lattice cells of every vector (``node``, ``vector``): ``slot`` (table), ``cell``, whether it is its ``own``."""

    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            nodes, values = batch.column("node").to_numpy(), batch.column("vector")
            sizes = np.diff(values.offsets.to_numpy())
            for dims in np.unique(sizes):
                here = sizes == dims
                unit = values.filter(pa.array(here)).flatten().to_numpy().reshape(-1, dims)
                unit = unit / np.abs(unit).max(1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                for table in range(tables):
                    cells = _cells(unit, table, blocks, scale)
                    n = cells.shape[1]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(nodes[here], n)), pa.array(np.full(cells.size, table, np.int32)),
                            pa.array(cells.ravel()), pa.array(np.tile(np.arange(n) == 0, len(cells))),
                        ],
                        names=["node", "slot", "cell", "own"],
                    )

    return vectors.select("node", "vector").mapInArrow(rows, _CELL)


def near_vectors(
    table: DataFrame, cosine: float = 0.95, tables: int = 12, blocks: int = 2, scale: float = 0.6
) -> DataFrame:
    """Every vector's number of near ones, and its group.

    ``table`` has a ``vec_id`` for every vector and an ``embedding`` (array of numbers). In each of
    ``tables`` hash tables a vector is projected to ``8 * blocks`` random directions and
    decoded to points of the E8 lattice; it is stored in its own cell and looks into the
    neighbouring ones. Pairs that meet are linked if their cosine, in double precision, is at
    least ``cosine``. At the defaults a pair at 0.95 is found with a chance of 0.97 and one
    at 0.97 nearly always; more ``tables`` find more. Unrelated pairs meet with a chance of
    about 4e-5 a table: for corpora of many millions of vectors take 3 or 4 ``blocks`` and
    more tables.

    Equal vectors count as one until the end. Vectors that are null, empty, zero, or hold a
    null, NaN or infinite component are linked with nothing, as are vectors of different
    length. Returns ``vec_id``, ``n_links`` (other vectors at ``cosine`` or above that were
    found) and ``component_id`` (smallest ``vec_id`` reachable by links, itself included).
    Repeated rows count once and give repeated results; rows with a null ``vec_id`` are left
    out; other columns are ignored.
    """
    wide = table.where("vec_id is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    number = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = wide.where((F.size("vector") > 0) & number & F.exists("vector", lambda x: x != 0))
    distinct = stored(sound.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count_distinct("vec_id").alias("n")), "vectors")
    cells = stored(lattice_cells(distinct, tables, blocks, scale), "cells")
    stored_at = cells.where("own").select(F.col("node").alias("b"), "slot", "cell")
    met = cells.join(stored_at, ["slot", "cell"]).where("node != b")
    pairs = met.select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    unit = distinct.select("node", "vector", length.alias("length"))
    side = {s: unit.select(*(F.col(c).alias(f"{s}_{c}") for c in unit.columns)) for s in "ab"}
    both = pairs.join(side["a"], F.col("a") == F.col("a_node")).join(side["b"], F.col("b") == F.col("b_node"))
    dot = F.aggregate(F.zip_with("a_vector", "b_vector", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    alike = (F.size("a_vector") == F.size("b_vector")) & (dot / (F.col("a_length") * F.col("b_length")) >= cosine)
    links = stored(both.where(alike).select("a", "b"), "vector-links")
    each = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sizes = distinct.select(F.col("node").alias("b"), "n")
    others = each.join(sizes, "b").groupBy("a").agg(F.sum("n").alias("others")).withColumnRenamed("a", "node")
    found = (
        distinct.join(others, "node", "left")
        .join(components(links), "node", "left")
        .select(
            "vector",
            (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return wide.join(found, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
