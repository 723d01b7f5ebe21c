"""Consecutive positions (1, 2, 3 ...) over a table or within groups, without one-task windows.

A window ordered over a whole table, or over one hot group, sorts all of its rows
in one task. Instead the rows are range-partitioned and sorted by the group and
ordering columns, so a large group spreads over many partitions in order. Each
(partition, group) piece is counted; a row's position is the count of its group
in earlier partitions plus its index within its own piece. The sorted rows are
checkpointed first, so the partition a row fell into cannot change between the
counting and the numbering, even if executors are lost and stages rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sewaflow.sources.tables import ensure_checkpoint_dir


def with_positions(
    df: DataFrame,
    order: list[str | Column],
    name: str = "position",
    start: int = 1,
    group_by: list[str] | None = None,
) -> DataFrame:
    """``df`` with ``name`` = ``start``, ``start + 1`` ... in ``order``, restarting per ``group_by``.

    Ties in ``order`` get distinct positions in a stable, arbitrary order.
    """
    groups = list(group_by or [])
    ensure_checkpoint_dir(df.sparkSession)
    keys = [*groups, *order]
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    frozen = tagged.checkpoint(eager=True)
    pieces = frozen.groupBy("_part", *groups).agg(F.count("*").alias("_n"), F.min("_mono").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return (
        frozen.join(offsets, ["_part", *groups])
        .withColumn(name, F.col("_offset") + (F.col("_mono") - F.col("_first")) + F.lit(start))
        .drop("_part", "_mono", "_first", "_offset")
    )
