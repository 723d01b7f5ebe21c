"""Sets of row numbers as bitmaps, to know which rows of a growing table were seen before.

A set has one row for each ``bucket`` of 32,768 consecutive numbers, with one of its ``bits``
for each number. Stretches without gaps are bitmaps full of ones, which compress to
almost nothing, so the set of a table with dense row numbers stays small however long the
table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_set(rows: DataFrame, column: str = "row_id") -> DataFrame:
    """The set of the numbers in ``column``; nulls are left out."""
    numbers = rows.where(F.col(column).isNotNull()).select(F.col(column).cast("long").alias("n"))
    return numbers.groupBy(F.bitmap_bucket_number("n").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("n")).alias("bits")
    )


def joined_sets(sets: DataFrame) -> DataFrame:
    """One set of all numbers in ``sets``, whose buckets may repeat."""
    return sets.groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def rows_outside(rows: DataFrame, known: DataFrame, column: str = "row_id") -> DataFrame:
    """The ``rows`` whose number in ``column`` is not in the set ``known`` (each bucket once).

    Each bucket holds a bounded number of rows, so the join has no hot key.
    """
    number = F.col(column).cast("long")
    place = F.bitmap_bit_position(number)
    seen = known.select(F.col("bucket").alias("_bucket"), F.col("bits").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    new = F.col("_bits").isNull() | (F.getbit(byte, (place % 8).cast("int")) == 0)
    return rows.withColumn("_bucket", F.bitmap_bucket_number(number)).join(seen, "_bucket", "left").where(new).select(rows.columns)
