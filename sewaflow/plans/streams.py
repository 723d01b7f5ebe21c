"""Streaming jobs over a folder of exports, run until the files present are processed.

Each job keeps its checkpoint and outputs in ``out_dir`` and returns the table it keeps
there; called again with the same folder it resumes where it stopped. Without one it
starts in a fresh folder under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sewaflow.plans.exports import Exports
from sewaflow.sources.sinks import appended
from sewaflow.sources.tables import new_run_dir, table_path
from sewaflow.streaming import ledger as live


def _ledger_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return live.read_file_stream(spark, table_path(source_dir, "event_txns"))


def stream_ledger_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    run = out_dir or new_run_dir(spark, "stream_ledger_ingest")
    live.stream_ledger_ingest(_ledger_stream(spark, source_dir), f"{run}/out", f"{run}/checkpoint")
    return appended(spark, f"{run}/out/ledger")


def stream_account_balances(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    run = out_dir or new_run_dir(spark, "stream_account_balances")
    events = Exports(spark, source_dir).events
    live.stream_account_balances(_ledger_stream(spark, source_dir), events, f"{run}/out", f"{run}/checkpoint")
    return live.Snapshots(f"{run}/out").current(spark)


def stream_daily_cashflow(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    run = out_dir or new_run_dir(spark, "stream_daily_cashflow")
    events = Exports(spark, source_dir).events
    live.stream_daily_cashflow(_ledger_stream(spark, source_dir), events, f"{run}/out", f"{run}/checkpoint")
    return live.Snapshots(f"{run}/out").current(spark)


def stream_latest_transactions(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    run = out_dir or new_run_dir(spark, "stream_latest_transactions")
    live.stream_latest_transactions(_ledger_stream(spark, source_dir), f"{run}/out", f"{run}/checkpoint")
    return live.Snapshots(f"{run}/out").current(spark)


def stream_post_transactions(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    run = out_dir or new_run_dir(spark, "stream_post_transactions")
    events = Exports(spark, source_dir).events
    requests = live.read_file_stream(spark, table_path(source_dir, "txn_requests"))
    live.stream_post_transactions(requests, events, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out/decisions").drop("batch").select(
        "request_id", "accepted", "reason", "txn_id", "date", "total", F.col("account_name")
    )
