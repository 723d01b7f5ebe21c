"""Validated request jobs: one rejected request per rule, and reruns that add nothing twice.

Requests, names and ids are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sewaflow.operators import cleaning, events as event_ops, orders as order_ops
from sewaflow.plans import writes
from sewaflow.plans.exports import Exports
from sewaflow.sources.sinks import Publication, appended
from tests.rows import EVENT_COLUMNS, INVOICE_COLUMNS, ORDER_COLUMNS, sheet

T = dt.datetime(2026, 3, 2, 10, 0, 0)


@pytest.fixture(scope="module")
def event_table(spark):
    return cleaning.clean_event_list(sheet(spark, EVENT_COLUMNS, [
        dict(row=2, event_id="EVT1", event_name="Fair", start_date="2026-03-01", end_date="2026-03-03",
             account_types="CASH,TNG", status="active"),
        dict(row=3, event_id="EVT2", event_name="Closed fair", start_date="2026-03-01", end_date="2026-03-03",
             account_types="CASH", status="closed"),
    ]))


def test_post_transactions_one_reason_per_rule(spark, event_table):
    schema = ("request_id long, requested_at timestamp_ntz, event_id string, username string, date date, type string, "
              "item string, category string, amount decimal(18,2), for_account string, receipt string")
    ok = dict(event_id="EVT1", username="u", date=dt.date(2026, 3, 2), type="IN", item="Sales", category="Sales Event",
              amount=Decimal("10.00"), for_account="CASH", receipt=None)
    cases = {
        1: ({}, None),
        2: ({"event_id": "EVT9"}, "no_event"),
        3: ({"event_id": "EVT2"}, "no_event"),
        4: ({"date": dt.date(2026, 3, 9)}, "bad_date"),
        5: ({"type": "in"}, "bad_type"),
        6: ({"item": "Expenses Event"}, "bad_item"),
        7: ({"category": "Utilities"}, "bad_category"),
        8: ({"for_account": "BNK1"}, "bad_account"),
        9: ({"amount": Decimal("-1.00")}, "bad_amount"),
        10: ({"date": None}, None),
    }
    rows = [(rid, T) + tuple({**ok, **change}[k] for k in ok) for rid, (change, _) in cases.items()]
    got = {r.request_id: r for r in event_ops.post_transactions(spark.createDataFrame(rows, schema), event_table).collect()}
    assert {rid: got[rid].reason for rid in cases} == {rid: want for rid, (_, want) in cases.items()}
    assert got[1].total == Decimal("10.00") and got[1].account_name == "Fair" and len(got[1].txn_id) == 64
    assert got[10].date == dt.date(2026, 3, 2)


def test_register_events_one_reason_per_rule(spark):
    schema = ("request_id long, requested_at timestamp_ntz, created_by string, event_name string, job_number string, "
              "event_type string, start_date date, end_date date, account_types array<string>")
    ok = dict(created_by="u", event_name="Fair", job_number="J1", event_type="FUN FEST",
              start_date=dt.date(2026, 3, 1), end_date=dt.date(2026, 3, 3), account_types=["CASH", "TNG"])
    cases = {
        1: ({}, None),
        2: ({"event_name": "  "}, "no_name"),
        3: ({"account_types": []}, "no_accounts"),
        4: ({"account_types": ["CASH", "PAYPAL"]}, "bad_account"),
        5: ({"event_type": "Mega Arena"}, "bad_type"),
        6: ({"end_date": dt.date(2026, 2, 1)}, "bad_dates"),
    }
    rows = [(rid, T) + tuple({**ok, **change}[k] for k in ok) for rid, (change, _) in cases.items()]
    got = {r.request_id: r for r in event_ops.register_events(spark.createDataFrame(rows, schema)).collect()}
    assert {rid: got[rid].reason for rid in cases} == {rid: want for rid, (_, want) in cases.items()}
    assert (got[1].event_id, got[1].duration, got[1].accounts) == ("EVT20260302100000-1", 3, "CASH,TNG")


def test_create_quotations_rules_conflicts_and_numbers(spark):
    stock = cleaning.clean_stock_list(sheet(spark, ("branch", "product_name", "active"), [
        dict(row=2, branch="North", product_name="SLIDE", active="TRUE"),
        dict(row=3, branch="North", product_name="POOL 1", active="TRUE"),
    ]))
    stored = cleaning.clean_invoice_list(sheet(spark, INVOICE_COLUMNS, [
        dict(row=2, quotation_num="Q-2603999", invoice_num="R-2603005", TYPE="INV-R", branch="North",
             delivery_date="2026-03-20", item_1="POOL 10", timestamp="2026-03-01 08:00:00"),
    ]))
    orders = stored.drop("TYPE", "outstanding_payment")
    schema = ("request_id long, requested_at timestamp_ntz, salesperson string, email string, branch string, "
              "delivery_date date, items array<string>, nama_pelanggan string, nama_tempat string, bil_jam string, "
              "drop_point string, item_3 string, harga_1 decimal(18,2), harga_2 decimal(18,2), harga_3 decimal(18,2), "
              "tax_on boolean")
    ok = dict(salesperson="ana", email="a@x", branch=" North", delivery_date=dt.date(2026, 3, 21), items=["slide"],
              nama_pelanggan="C", nama_tempat="P", bil_jam=None, drop_point="Nilai", item_3=None,
              harga_1=Decimal("100.00"), harga_2=None, harga_3=None, tax_on=None)
    cases = {
        1: ({}, None),
        2: ({"delivery_date": None}, "no_delivery_date"),
        3: ({"items": []}, "no_items"),
        4: ({"bil_jam": "24 jam"}, "bad_duration"),
        5: ({"items": ["POOL 1"], "delivery_date": dt.date(2026, 3, 20)}, "unavailable"),
        6: ({"items": ["TENT"]}, "unavailable"),
        7: ({}, None),
    }
    rows = [(rid, T + dt.timedelta(minutes=rid)) + tuple({**ok, **change}[k] for k in ok) for rid, (change, _) in cases.items()]
    got = {r.request_id: r for r in order_ops.create_quotations(spark.createDataFrame(rows, schema), orders, stored, stock).collect()}
    assert {rid: got[rid].reason for rid in cases} == {rid: want for rid, (_, want) in cases.items()}
    assert (got[1].quotation_num, got[7].quotation_num) == ("Q-26031000", "Q-26031001")
    assert (got[1].invoice_num, got[1].subtotal, got[1].tax, got[1].total) == (
        "R-2603006", Decimal("180.00"), Decimal("14.40"), Decimal("194.40"))
    assert (got[1].conflict, got[7].conflict) == (False, True)


@pytest.mark.parametrize("job, table", [
    (writes.create_quotations, "order_list"),
    (writes.register_events, "event_list"),
    (writes.post_transactions, "event_txns"),
])
def test_rerun_adds_nothing_twice(spark, data_root, job, table):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = job(spark, f"{data_root}/sf0.001", out_dir=out).where("accepted").count()
    job(spark, f"{data_root}/sf0.001", out_dir=out)
    assert appended(spark, f"{out}/{table}").count() == first


def test_batches_build_on_each_other(spark, data_root):
    source, out = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    requests = spark.read.parquet(f"{source}/quote_requests.parquet")
    halves = [requests.where(F.col("request_id") % 2 == r) for r in (0, 1)]
    numbers = [
        r.quotation_num for half in halves for r in writes.create_quotations(spark, source, out, half).where("accepted").collect()
    ]
    added = appended(spark, f"{out}/order_list")
    assert added.count() == len(numbers) == len(set(numbers)) > 1
    before = spark.read.parquet(f"{source}/order_list.parquet")
    everything = Exports(spark, source, out).raw("order_list")
    assert everything.columns == before.columns
    top = before.agg(F.max("sheet_row")).first()[0]
    assert sorted(r.sheet_row for r in added.collect()) == list(range(top + 1, top + 1 + len(numbers)))

    quoted = Exports(spark, source, out).orders.where(F.col("quotation_num") == numbers[0]).first()
    blank = spark.read.parquet(f"{source}/confirm_requests.parquet").limit(1).collect()[0].asDict()
    request = {k: None for k in blank} | {
        "request_id": 1, "requested_at": quoted.timestamp, "quotation_num": numbers[0],
        "salesperson": quoted.salesperson, "proof_url": "https://x/proof.png",
    }
    confirms = spark.createDataFrame([request], spark.read.parquet(f"{source}/confirm_requests.parquet").schema)
    decided = writes.confirm_quotations(spark, source, out, confirms).first()
    assert decided.reason != "not_found"


def test_refresh_publishes_one_complete_version(spark, data_root):
    import os

    from sewaflow.plans import reports
    from sewaflow.sources.sinks import read_text

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = {r.output: r.rows for r in reports.refresh_all_reports(spark, f"{data_root}/sf0.001", out_dir=out).collect()}
    version = read_text(spark, f"{out}/CURRENT").strip()
    root = f"{out}/v={version}"
    months = [d for d in os.listdir(f"{root}/clean_invoice_list") if d.startswith("delivery_month=")]
    assert months and spark.read.parquet(f"{root}/clean_invoice_list").count() == counts["clean_invoice_list"]
    assert spark.read.parquet(f"{root}/availability_summary").count() == counts["availability_summary"]
    assert {f for f in os.listdir(out) if not f.endswith(".crc")} == {"CURRENT", f"v={version}"}


def _confirmed(spark, folder, branch, items):
    """One stored quotation of branch North, confirmed with an edited branch; returns decision and both sheets."""
    stored = dict(row=2, quotation_num="Q-2603001", type_status="Quotation", salesperson="ana", branch="North", item_1="SLIDE",
                  harga_1="350", harga_2="junk", tax="1.5")
    sheet(spark, ORDER_COLUMNS, [{**stored, "invoice_num": "R-2603009"}]).write.parquet(f"{folder}/order_list.parquet")
    sheet(spark, INVOICE_COLUMNS, [{**stored, "invoice_num": "R-old", "TYPE": "INV-R"}]).write.parquet(f"{folder}/invoice_list.parquet")
    stock = [dict(row=2, branch="North", product_name="SLIDE", active="TRUE"), dict(row=3, branch="South", product_name="POOL", active="TRUE")]
    sheet(spark, ("branch", "product_name", "active"), stock).write.parquet(f"{folder}/stock_list.parquet")
    schema = ("request_id long, requested_at timestamp_ntz, quotation_num string, salesperson string, proof_url string, link_location string, "
              "branch string, delivery_date date, items array<string>, item_2 string, item_3 string, harga_1 decimal(18,2), harga_2 decimal(18,2), "
              "harga_3 decimal(18,2), tax decimal(18,2), nama_pelanggan string, no_tel string, no_tin string, nama_tempat string, bil_jam string")
    row = (1, T, "Q-2603001", "ana", "p.png", "map", branch, None, items, None, None, None, None, Decimal("20.00"), *[None] * 6)
    out = f"{folder}/out"
    decided = writes.confirm_quotations(spark, folder, out, spark.createDataFrame([row], schema)).first()
    return decided, *(Publication.current(spark, f"{out}/snapshots", name).first() for name in ("order_book", "invoices"))


@pytest.mark.parametrize("branch, items, reason", [
    ("South", None, "not_in_catalog"), (" South", ["pool"], None), (None, None, None), (None, ["pool"], "not_in_catalog"),
])
def test_confirmation_uses_the_edited_branch(spark, tmp_path, branch, items, reason):
    decided, book, invoice = _confirmed(spark, str(tmp_path), branch, items)
    assert decided.reason == reason
    for row in (book, invoice):
        assert row.updated == (reason is None)
        if not reason:
            assert (row.harga_1, row.harga_2, row.harga_3, row.total) == ("350.00", "0.00", "20.00", "371.50")
            assert (row.invoice_num, row.branch) == ("R-2603009", "North")


@pytest.mark.parametrize("job, tables", [
    (writes.register_events, ("decisions/events", "event_list", "rejected/events")),
    (writes.post_transactions, ("decisions/postings", "event_txns", "rejected/postings")),
])
def test_unfinished_writes_do_not_count(spark, data_root, tmp_path, job, tables):
    """Each table in turn holds only what a stopped first write leaves; the run then ends like any other."""
    source = f"{data_root}/sf0.001"
    want = None
    for i, broken in enumerate([None, *tables]):
        out = f"{tmp_path}/{i}"
        if broken:
            os.makedirs(f"{out}/{broken}/run=stopped/_temporary/0")
            with open(f"{out}/{broken}/run=stopped/part-00000.parquet", "wb") as f:
                f.write(b"PAR1 cut off")
        job(spark, source, out)
        got = [sorted(map(str, appended(spark, f"{out}/{t}").collect())) for t in tables]
        want = want or got
        assert got == want
