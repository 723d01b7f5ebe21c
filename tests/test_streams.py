"""Streaming jobs equal their batch twins after a stop and a restart.

The posting log is split into files that arrive in two deliveries; the second
holds back-dated postings arriving late and copies of rows already delivered in
the first. Each stream runs to the end of the first delivery, stops, and resumes
from its checkpoint when the second lands.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from sewaflow.operators import cleaning, events as event_ops, ledger
from sewaflow.sources.sinks import appended
from sewaflow.streaming import ledger as live
from tests.compare import diff, spark_rows


@pytest.fixture(scope="module")
def deliveries(spark, data_root):
    src = f"{data_root}/sf0.01"
    raw = spark.read.parquet(f"{src}/event_txns.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    late = raw.where(F.col("sheet_row") % 5 == 0)
    copies = raw.where(F.col("sheet_row") % 7 == 0)
    raw.where(F.col("sheet_row") % 5 != 0).repartition(4).write.parquet(f"{folder}/txns/a")
    second = late.unionByName(copies)
    requests = spark.read.parquet(f"{src}/txn_requests.parquet")
    requests.where(F.col("request_id") % 2 == 0).repartition(3).write.parquet(f"{folder}/requests/a")
    events = cleaning.clean_event_list(spark.read.parquet(f"{src}/event_list.parquet"))
    return {
        "folder": folder, "raw": raw, "second": second, "events": events,
        "requests": requests,
    }


def _two_deliveries(spark, deliveries, start, kind):
    folder = deliveries["folder"]
    glob = f"{folder}/{kind}/*/*.parquet"
    start(live.read_file_stream(spark, glob, max_files=1))
    if kind == "txns":
        deliveries["second"].repartition(3).write.mode("overwrite").parquet(f"{folder}/{kind}/b")
    else:
        deliveries["requests"].where(F.col("request_id") % 2 == 1).repartition(2).write.mode("overwrite").parquet(
            f"{folder}/{kind}/b"
        )
    start(live.read_file_stream(spark, glob, max_files=2))


def test_balances_stream_equals_batch(spark, deliveries):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = deliveries["events"]
    _two_deliveries(spark, deliveries, lambda s: live.stream_account_balances(s, events, f"{out}/o", f"{out}/c"), "txns")
    got = spark_rows(live.Snapshots(f"{out}/o").current(spark))
    want = spark_rows(ledger.account_balances(events, cleaning.clean_event_txns(deliveries["raw"])))
    assert got == want, diff(got, want)


def test_daily_cashflow_stream_equals_batch(spark, deliveries):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = deliveries["events"]
    _two_deliveries(spark, deliveries, lambda s: live.stream_daily_cashflow(s, events, f"{out}/o", f"{out}/c"), "txns")
    got = spark_rows(live.Snapshots(f"{out}/o").current(spark))
    want = spark_rows(ledger.event_daily_cashflow(events, cleaning.clean_event_txns(deliveries["raw"])))
    assert got == want, diff(got, want)


def test_latest_stream_equals_batch(spark, deliveries):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _two_deliveries(spark, deliveries, lambda s: live.stream_latest_transactions(s, f"{out}/o", f"{out}/c"), "txns")
    got = spark_rows(live.Snapshots(f"{out}/o").current(spark))
    want = spark_rows(ledger.latest_transactions(cleaning.clean_event_txns(deliveries["raw"])))
    assert got == want, diff(got, want)


def test_ingest_stream_counts_copies_once(spark, deliveries):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _two_deliveries(spark, deliveries, lambda s: live.stream_ledger_ingest(s, f"{out}/o", f"{out}/c"), "txns")
    got = spark_rows(appended(spark, f"{out}/o/ledger"))
    want = spark_rows(cleaning.clean_event_txns(deliveries["raw"]))
    assert got == want, diff(got, want)


def test_posting_stream_equals_batch(spark, deliveries):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = deliveries["events"]
    _two_deliveries(spark, deliveries, lambda s: live.stream_post_transactions(s, events, f"{out}/o", f"{out}/c"), "requests")
    got = spark_rows(spark.read.parquet(f"{out}/o/decisions").drop("batch"))
    want = spark_rows(event_ops.post_transactions(deliveries["requests"], events))
    assert got == want, diff(got, want)
    appended = spark.read.parquet(f"{out}/o/ledger")
    assert appended.count() == appended.select("txn_id").distinct().count()


def test_latest_stream_survives_a_stop_before_its_commit(spark, tmp_path):
    """The batch's report is written, its commit is not; two restarts keep every event."""
    rows = "sheet_row long, event_id string, txn_id string, timestamp string"
    source, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))

    def deliver(events):
        data = [(e * 10 + i, f"E{e}", f"t{e}{i}", f"2026-01-0{i + 1} 08:00:00") for e in events for i in range(3)]
        spark.createDataFrame(data, rows).coalesce(1).write.mode("append").parquet(source)

    def run():
        live.stream_latest_transactions(live.read_file_stream(spark, source), out, checkpoint)
        return {(r.event_id, r["rank"], r.txn_id) for r in live.Snapshots(out).current(spark).collect()}

    deliver([1, 2])
    run()
    deliver([3])
    want = run()
    assert len(want) == 9
    for name in ("1", ".1.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink(missing_ok=True)
    assert run() == want
    assert run() == want
