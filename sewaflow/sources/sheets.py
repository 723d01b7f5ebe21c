"""Readers for spreadsheet exports: CSV with a header, CSV after a preamble, API grids.

Every reader returns all-text columns; typing happens in ``operators.cleaning``.
Empty cells are NULL and quoted empty cells are empty text, as the sheet had
them. Row order is kept as an explicit ``row_id`` where a reader owns it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sewaflow.sources.tables import new_run_dir



# Token the CSV parser gives a quoted empty cell, so it is not confused with an
# empty (NULL) one; it is turned back into empty text straight after the scan.
_QUOTED_EMPTY = "\u0000quoted-empty\u0000"
_log = logging.getLogger("sewaflow")


def _csv(spark: SparkSession, header: bool, schema: StructType | None = None):
    r = spark.read.option("header", header).option("multiLine", True).option("escape", '"').option(
        "emptyValue", _QUOTED_EMPTY
    ).option("mode", "PERMISSIVE")
    return r.schema(schema) if schema is not None else r


def _unmark(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(
        *[F.when(F.col(f"`{c}`") == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) if c in columns
          else F.col(f"`{c}`") for c in df.columns]
    )


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A CSV export with its header on the first record, every column as text.

    Quoted fields may hold line breaks (``multiLine``), so each file is read by
    one task; many files give parallelism.
    """
    df = _csv(spark, True, schema).csv(path)
    return _unmark(df, df.columns)


def _most_cells(spark: SparkSession, path: str) -> int:
    """At least as many cells as any line of the files has."""
    commas = F.length("value") - F.length(F.replace("value", F.lit(",")))
    return (spark.read.text(path).agg(F.max(commas)).first()[0] or 0) + 1


def scan_header_offset(spark: SparkSession, path: str, header_row: int = 7) -> DataFrame:
    """CSV exports whose header is record ``header_row`` of each file, after a preamble.

    Returns the columns that the first file's header names, as text, plus ``row_id``,
    the 1-based position of each data record among all data records with files taken
    in name order. Header cells without a name are left out, wherever they stand; a
    header lies on one line. No files, or a first file without that record, give an
    empty table.

    The files are parsed once, into a table under the shared work folder. A file is never
    split (quoted fields may hold line breaks), so its records lie in order in one
    partition, and their stored ids tell their places however later reads are divided.
    """
    schema = StructType([StructField(f"_c{i}", StringType()) for i in range(_most_cells(spark, path))])
    parsed = _csv(spark, False, schema).csv(path).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_at")
    )
    stored = new_run_dir(spark, "scan_header_offset")
    parsed.write.parquet(stored)
    records = spark.read.parquet(stored)
    sizes = records.groupBy("_file").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    held = F.greatest(F.col("_n") - header_row, F.lit(0))
    files = sizes.withColumn("_before", F.coalesce(F.sum(held).over(earlier), F.lit(0)))
    placed = records.join(files, "_file").withColumn("_record", F.col("_at") - F.col("_first") + 1)
    first_file = sizes.select(F.min("_file")).scalar()
    header = placed.where((F.col("_file") == first_file) & (F.col("_record") == header_row)).first()
    if header is None:
        return spark.createDataFrame([], "row_id long")
    named = {c: header[c] for c in schema.names if header[c] is not None and header[c] != _QUOTED_EMPTY}
    data = placed.where(F.col("_record") > header_row)
    row_id = (F.col("_before") + F.col("_record") - header_row).alias("row_id")
    return _unmark(data.select(row_id, *(F.col(c).alias(name) for c, name in named.items())), list(named.values()))


def grid_names(header: list[str | None]) -> list[str]:
    """Column names of a grid header: blank cells become ``_col_{i}`` (0-based)."""
    return [f"_col_{i}" if h is None or str(h).strip() == "" else str(h) for i, h in enumerate(header)]


def scan_sheet_grid(grid: DataFrame, header_row: int = 1) -> DataFrame:
    """Records of a sheet grid, given as rows ``(row_no, cells array<string>)``.

    The header is the row numbered ``header_row``; data rows follow it and keep
    their row number as ``row_id``. With a repeated header name the right-most
    column wins. Missing cells are empty text, as the sheet API returns them.
    """
    header = grid.where(F.col("row_no") == header_row).select("cells").first()
    names = grid_names(list(header[0]) if header else [])
    winner = {n: i for i, n in enumerate(names)}
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        _log.warning("repeated grid headers, right-most kept: %s", ", ".join(repeated))
    cols = [F.coalesce(F.try_element_at("cells", F.lit(i + 1)), F.lit("")).alias(n)
            for n, i in sorted(winner.items(), key=lambda kv: kv[1])]
    return grid.where(F.col("row_no") > header_row).select(F.col("row_no").alias("row_id"), *cols)


def normalize_headers(df: DataFrame, lower: bool = False, required: tuple[str, ...] = ()):
    """Strip (and optionally lower-case) column names; report required names that are missing.

    Returns the renamed DataFrame and a report with one row per input column
    (original, cleaned, 0-based position, missing = false) and one row per
    required name absent after cleaning (original and position NULL, missing = true).
    """
    cleaned = [c.strip().lower() if lower else c.strip() for c in df.columns]
    renamed = df.toDF(*cleaned)
    rows = [(o, c, i, False) for i, (o, c) in enumerate(zip(df.columns, cleaned))]
    rows += [(None, r, None, True) for r in required if r not in cleaned]
    report = df.sparkSession.createDataFrame(rows, "original string, cleaned string, position int, missing boolean")
    return renamed, report


