"""Writing tables: idempotent appends and all-or-nothing publication.

A table that grows is a folder of runs, one for each append. A run counts once it is
complete, so what a stopped write leaves behind is never read. Two-table writes are not
atomic on plain Parquet, so every append first removes rows whose key is already stored;
a rerun after a stop finishes the job without writing a row twice. Report sets are written under a fresh version
folder and only then named current, so readers never see half a run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CASE = "spark.sql.caseSensitive"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str, prefix: str, complete: bool = False) -> list[str]:
    """What follows ``prefix`` in the names of the folders in ``path``; ``complete``: only finished tables."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()]
    names = [n for n in names if n.startswith(prefix)]
    return [n.removeprefix(prefix) for n in names if not complete or path_exists(spark, f"{path}/{n}/_SUCCESS")]


def append_run(df: DataFrame, path: str, run: str | None = None) -> DataFrame:
    """Write ``df`` as one more run of the growing table at ``path``; returns what was written."""
    folder = f"{path}/run={run or uuid.uuid4().hex}"
    df.write.mode("overwrite" if run else "errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def appended(spark: SparkSession, path: str, runs: list[str] | None = None) -> DataFrame | None:
    """The rows of all complete runs (or of the named ones) at ``path``; None without any."""
    runs = subfolders(spark, path, "run=", complete=True) if runs is None else runs
    return spark.read.parquet(*(f"{path}/run={r}" for r in runs)) if runs else None


def append_new(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` are not yet stored at ``path``; returns those rows.

    The anti join against what is already there makes a retried append add nothing twice.
    """
    stored = appended(df.sparkSession, path)
    return append_run(df if stored is None else df.join(stored.select(*keys), keys, "left_anti").select(df.columns), path)


@contextmanager
def case_kept(spark: SparkSession) -> Iterator[None]:
    """Column names that differ only in case stay apart inside; the session's own setting returns after."""
    before = spark.conf.get(_CASE)
    spark.conf.set(_CASE, "true")
    try:
        yield
    finally:
        spark.conf.set(_CASE, before)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file at once: readers see the old text or the new one, never part of it."""
    new, fs = _fs(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(new, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(new), fs.makeQualified(_fs(spark, path)[0]), how)


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
    )
    line = reader.readLine()
    reader.close()
    return line or ""


class Publication:
    """A set of output tables that becomes visible all at once.

    Tables are written to ``{root}/v={version}/{name}``; when every one is
    complete, ``{root}/CURRENT`` is rewritten to name the version. A failed run
    leaves the previous version current and readable.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = uuid.uuid4().hex
        self.written: dict[str, str] = {}

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        path = f"{self.root}/v={self.version}/{name}"
        w = df.write.mode("errorifexists")
        w = w.partitionBy(*partition_by) if partition_by else w
        if len({c.lower() for c in df.columns}) < len(df.columns):  # columns named after values
            with case_kept(self.spark):
                w.parquet(path)
        else:
            w.parquet(path)
        self.written[name] = path
        return path

    def write_many(self, tables: dict, workers: int = 4) -> dict[str, str]:
        """Write independent tables as concurrent Spark jobs; returns their paths.

        Values are DataFrames, or (DataFrame, partition columns) pairs.

        Small report tables leave most of a cluster idle one at a time; submitting
        them together lets the scheduler run their stages side by side.
        """
        from concurrent.futures import ThreadPoolExecutor

        jobs = {name: value if isinstance(value, tuple) else (value,) for name, value in tables.items()}
        alone = [n for n, (df, *_) in jobs.items() if len({c.lower() for c in df.columns}) < len(df.columns)]
        with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tables)))) as pool:
            futures = {name: pool.submit(self.write, name, *job) for name, job in jobs.items() if name not in alone}
            written = {name: f.result() for name, f in futures.items()}
        # These change a setting of the session, so no other write may run meanwhile.
        return written | {name: self.write(name, *jobs[name]) for name in alone}

    def commit(self) -> None:
        write_text(self.spark, f"{self.root}/CURRENT", self.version)

    @staticmethod
    def current(spark: SparkSession, root: str, name: str) -> DataFrame:
        version = read_text(spark, f"{root.rstrip('/')}/CURRENT").strip()
        return spark.read.parquet(f"{root.rstrip('/')}/v={version}/{name}")


def rows_by_header(
    rows: DataFrame, target: DataFrame, position: str = "sheet_row", order: str = "request_id", keep: tuple[str, ...] = ()
) -> tuple[DataFrame, list[str]]:
    """Form rows in the columns of a sheet-shaped (all-text) table, matched by exact name.

    Target columns without a source column are NULL; dates are written as
    ``yyyy-MM-dd`` and numbers as plain text; ``position`` continues after the
    largest stored value in ``order`` order. ``keep`` names source columns to carry
    along. Also returns the source columns that the target lacks.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

    from sewaflow.functions.positions import with_positions

    dropped = [c for c in rows.columns if c not in target.columns]

    def as_text(c: str):
        field = rows.schema[c].dataType
        if isinstance(field, DateType):
            return F.date_format(c, "yyyy-MM-dd")
        if isinstance(field, (TimestampType, TimestampNTZType)):
            return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        if isinstance(field, StringType):
            return F.col(c)
        return F.col(c).cast("string")

    top = target.select(F.coalesce(F.max(position), F.lit(0)).cast("long")).scalar()
    numbered = with_positions(rows, [order], name="_pos")
    cols = [F.col(c) for c in keep]
    for c in target.columns:
        if c == position:
            cols.append((top + F.col("_pos")).cast(target.schema[c].dataType).alias(c))
        elif c in rows.columns:
            cols.append(as_text(c).cast(target.schema[c].dataType).alias(c))
        else:
            cols.append(F.lit(None).cast(target.schema[c].dataType).alias(c))
    return numbered.select(*cols), dropped


def append_by_header(rows: DataFrame, target: DataFrame, position: str = "sheet_row", order: str = "request_id"):
    """The stored rows followed by form rows (see ``rows_by_header``), and the source columns left out.

    Columns that the target lacks are logged once as a warning.
    """
    import logging

    numbered, dropped = rows_by_header(rows, target, position, order)
    if dropped:
        logging.getLogger("sewaflow").warning("append_by_header drops columns absent from the target: %s", ", ".join(dropped))
    return target.unionByName(numbered), dropped


def append_to_sheet(rows: DataFrame, sheet: DataFrame, path: str, key: str = "request_id") -> None:
    """Append form rows to the additions of a sheet stored at ``path``, each ``key`` once.

    ``sheet`` holds all rows so far, additions included; new rows take its columns and
    continue its ``sheet_row``. ``key`` is stored beside them, so a retry adds nothing.
    """
    stored = appended(rows.sparkSession, path)
    if stored is not None:
        rows = rows.join(stored.select(key), key, "left_anti")
    append_run(rows_by_header(rows, sheet, order=key, keep=(key,))[0], path)
