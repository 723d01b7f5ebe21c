"""Structured Streaming versions of the ledger jobs.

The posting log is append-only, so it is read as a file stream. Postings may
be back-dated to any day of their event, so no watermark is used: a watermark
on the business date would drop valid money. Re-delivered rows (the same
``sheet_row``) count once, also when a copy arrives in a much later file: the set
of row numbers seen so far is kept as bitmaps, which stay small because sheets
number their rows without gaps. Sums per event, day and account are kept beside
them; rounding and empty-day filling happen on the final sums only.

Every sink is exactly-once across stops and restarts: each batch starts from what
the batches before it left and writes to folders named by its own id, so a
replayed batch overwrites its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sewaflow.functions.row_sets import joined_sets, row_set, rows_outside
from sewaflow.operators.cleaning import type_event_txns
from sewaflow.operators.events import post_transactions
from sewaflow.operators.ledger import (
    ROLLUP_COLUMNS,
    balances_from_rollup,
    daily_cashflow_from_rollup,
    joined_rollups,
    latest_transactions,
    ledger_rollup,
)
from sewaflow.sources.sinks import append_run, read_text, subfolders, write_text


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a single file becomes a one-file glob."""
    p = path.rstrip("/")
    return p if not p.endswith(".parquet") else f"{p[:-1]}[{p[-1]}]"


def read_file_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A parquet file stream with the schema of what is there now."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(path))


class Snapshots:
    """Versioned snapshots of a small result table written from ``foreachBatch``.

    Each micro-batch writes the folder named by its batch id. A batch replayed
    after a restart rewrites only the folder that the same query wrote for that
    batch id, which is what makes the sink exactly-once.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Make ``df`` the snapshot of this batch; returns what was written."""
        version = f"{batch_id:012d}"
        df.write.mode("overwrite").parquet(f"{self.root}/v={version}")
        write_text(df.sparkSession, f"{self.root}/CURRENT", version)
        return df.sparkSession.read.schema(df.schema).parquet(f"{self.root}/v={version}")

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The complete snapshot of the last batch below ``batch_id``; None if there is none."""
        done = [int(v) for v in subfolders(spark, self.root, "v=", complete=True) if int(v) < batch_id]
        return spark.read.parquet(f"{self.root}/v={max(done):012d}") if done else None

    def current(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/v={read_text(spark, f'{self.root}/CURRENT').strip()}")


def _run(writer, trigger_once: bool) -> StreamingQuery:
    q = (writer.trigger(availableNow=True) if trigger_once else writer).start()
    if trigger_once:
        q.awaitTermination()
    return q


class _SeenRows:
    """Which postings of a stream arrived in earlier batches."""

    def __init__(self, root: str):
        self.sets = Snapshots(f"{root.rstrip('/')}/rows")

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's postings that are new, each once."""
        known = self.sets.before(batch.sparkSession, batch_id)
        once = batch.dropDuplicates(["row_id"])
        return once if known is None else rows_outside(once, known)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        new, known = row_set(rows), self.sets.before(rows.sparkSession, batch_id)
        self.sets.write(new if known is None else joined_sets(known.unionByName(new)), batch_id)


def stream_ledger_ingest(raw_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the typed, de-duplicated posting log to a table of one run per batch (see ``sinks.appended``)."""
    seen = _SeenRows(out_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        seen.add(append_run(seen.fresh(batch, batch_id), f"{out_path}/ledger", f"{batch_id:012d}"), batch_id)

    writer = type_event_txns(raw_stream).writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(writer, available_now)


def _stream_sums(
    raw_stream: DataFrame, report: Callable[[DataFrame], DataFrame], out_root: str, checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Keep ``report`` of all postings current: each batch adds its sums to those of the batches before."""
    seen, reports, sums = _SeenRows(out_root), Snapshots(out_root), Snapshots(f"{out_root.rstrip('/')}/sums")

    def publish(batch: DataFrame, batch_id: int) -> None:
        fresh = seen.fresh(batch, batch_id).persist()
        before = sums.before(batch.sparkSession, batch_id)
        new = ledger_rollup(fresh)
        total = sums.write(joined_rollups(new if before is None else before.unionByName(new)), batch_id)
        seen.add(fresh, batch_id)
        fresh.unpersist()
        reports.write(report(total), batch_id)

    typed = type_event_txns(raw_stream, ROLLUP_COLUMNS)
    return _run(typed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish), available_now)


def stream_account_balances(
    raw_stream: DataFrame, events: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep balances per open event and account current."""
    return _stream_sums(raw_stream, lambda sums: balances_from_rollup(events, sums), out_root, checkpoint, available_now)


def stream_daily_cashflow(
    raw_stream: DataFrame, events: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep daily sales and expenses of open events current."""
    return _stream_sums(raw_stream, lambda sums: daily_cashflow_from_rollup(events, sums), out_root, checkpoint, available_now)


def stream_latest_transactions(
    raw_stream: DataFrame, out_root: str, checkpoint: str, k: int = 5, available_now: bool = True
) -> StreamingQuery:
    """Keep each event's ``k`` latest postings current, whatever order files arrive in.

    The report itself is the state: each batch is ranked together with the report of
    the batches before it. A batch that runs again after a stop starts from the same
    earlier report, so it neither loses nor repeats a posting.
    """
    snaps = Snapshots(out_root)
    typed = type_event_txns(raw_stream, ("event_id", "txn_id", "timestamp"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        before = snaps.before(batch.sparkSession, batch_id)
        rows = batch if before is None else batch.unionByName(before.drop("rank"))
        snaps.write(latest_transactions(rows.dropDuplicates(["row_id"]), k), batch_id)

    writer = typed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(writer, available_now)


def stream_post_transactions(
    request_stream: DataFrame, events: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Validate posting requests as they arrive; append decisions, postings and rejects per batch."""
    from sewaflow.operators.events import posting_rows

    root = out_root.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        decided = post_transactions(batch, events)
        path = f"{root}/decisions/batch={batch_id:012d}"
        decided.write.mode("overwrite").parquet(path)
        frozen = batch.sparkSession.read.parquet(path)
        posting_rows(batch, frozen).write.mode("overwrite").parquet(f"{root}/ledger/batch={batch_id:012d}")
        rejected = frozen.where(~F.col("accepted")).select("request_id", "reason").join(batch, "request_id")
        rejected.write.mode("overwrite").parquet(f"{root}/rejected/batch={batch_id:012d}")

    writer = request_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(writer, available_now)
