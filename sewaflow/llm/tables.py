"""Reading corpus tables and storing intermediate results where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sewaflow.sources.tables import new_run_dir, read_table

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

__all__ = ["read_table", "stored"]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table under the shared work folder and read it back.

    The table cuts the lineage: a lost executor costs no earlier step. The shuffle
    files that led to it are freed at once, so a chain of steps needs the disk of its
    largest step, not of all of them.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
