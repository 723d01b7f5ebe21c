"""Validated write jobs: quotations, confirmations, events and postings.

Each job decides a batch of requests, freezes the decisions as a written table
(so the appends below read exactly what was decided, even if executors are lost
and stages rerun), and appends accepted rows and rejected requests keyed on their
request id, so a rerun into the same folder adds nothing twice. Accepted rows are
stored as additions to the sheets, in their full columns, and the jobs read them with
the sheets when given the same folder. Unfinished writes of a stopped run do not count. Every write goes to a new folder or appends; nothing
written by an earlier run is removed, and stored input tables are never changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sewaflow.operators import events as ev_ops
from sewaflow.operators import orders as order_ops
from sewaflow.plans.exports import Exports
from sewaflow.sources.sinks import Publication, append_new, append_run, append_to_sheet, appended
from sewaflow.sources.tables import new_run_dir


def _rejected(requests: DataFrame, decisions: DataFrame, path: str) -> None:
    bad = decisions.where(~F.col("accepted")).select("request_id", "reason").join(requests, "request_id")
    append_new(bad, path, ["request_id"])


def _decide(requests: DataFrame, path: str, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The stored decisions on ``requests``; only those without one are decided now."""
    spark = requests.sparkSession
    known = appended(spark, path)
    fresh = requests if known is None else requests.join(known.select("request_id"), "request_id", "left_anti").select(requests.columns)
    append_run(decide(fresh), path)
    return appended(spark, path).join(requests.select("request_id"), "request_id", "left_semi")


def create_quotations(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, requests: DataFrame | None = None
) -> DataFrame:
    """Decide, price and number quote requests; append accepted ones to both document sheets.

    Batches sent to one ``out_dir`` build on each other: numbers continue, and what one
    batch booked is taken for the next. ``Exports(spark, source_dir, out_dir)`` reads the
    sheets with the new rows.
    """
    out = out_dir or new_run_dir(spark, "create_quotations")
    x = Exports(spark, source_dir, out)
    requests = x.raw("quote_requests") if requests is None else requests
    decided = _decide(
        requests, f"{out}/decisions/quotations", lambda new: order_ops.create_quotations(new, x.orders, x.invoices, x.stock)
    )
    order_book_rows, invoice_rows = order_ops.quotation_fanout(requests, decided)
    append_to_sheet(order_book_rows, x.raw("order_list"), f"{out}/order_list")
    append_to_sheet(invoice_rows, x.raw("invoice_list"), f"{out}/invoice_list")
    _rejected(requests, decided, f"{out}/rejected/quotations")
    return decided


def _confirm(
    spark: SparkSession, source_dir: str, out: str, confirms: DataFrame | None = None
) -> tuple[Exports, DataFrame, DataFrame]:
    x = Exports(spark, source_dir, out)
    confirms = x.raw("confirm_requests") if confirms is None else confirms
    decided = append_run(
        order_ops.confirm_quotations(confirms, x.orders, x.invoices, x.stock), f"{out}/decisions/confirmations"
    )
    return x, confirms, decided


def confirm_quotations(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, confirms: DataFrame | None = None
) -> DataFrame:
    """Decide confirmations and write new snapshots of the order book and invoice table.

    Quotations created into the same ``out_dir`` can be confirmed too.
    """
    out = out_dir or new_run_dir(spark, "confirm_quotations")
    x, confirms, decided = _confirm(spark, source_dir, out, confirms)
    _snapshots(spark, out, x, confirms, decided)
    _rejected(confirms, decided, f"{out}/rejected/confirmations")
    return decided.select("request_id", "accepted", "reason", "quotation_num", "subtotal", "tax", "total")


def _snapshots(spark: SparkSession, out: str, x: Exports, confirms: DataFrame, decided: DataFrame) -> dict[str, str]:
    """New snapshots of both document sheets, published together under ``{out}/snapshots``."""
    pub = Publication(spark, f"{out}/snapshots")
    sheets = {"order_book": x.raw("order_list"), "invoices": x.raw("invoice_list")}
    updates = {
        name: append_run(order_ops.document_updates(confirms, raw, decided), f"{out}/updates/{name}") for name, raw in sheets.items()
    }
    pub.write_many({name: order_ops.update_by_key(raw, updates[name]) for name, raw in sheets.items()})
    pub.commit()
    return pub.written


def update_by_key(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The order book after accepted confirmations, as a new snapshot (the invoice table likewise)."""
    out = out_dir or new_run_dir(spark, "update_by_key")
    x, confirms, decided = _confirm(spark, source_dir, out)
    written = _snapshots(spark, out, x, confirms, decided)
    return spark.read.parquet(written["order_book"]).select(
        F.col("sheet_row").alias("row_id"), "quotation_num", "type_status", "doc_date", "proof_attached",
        "delivery_date", "item_1", "total", "updated",
    )


def register_events(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decide event registrations and append accepted events to the event table."""
    out = out_dir or new_run_dir(spark, "register_events")
    x = Exports(spark, source_dir, out)
    requests = x.raw("event_requests")
    decided = _decide(requests, f"{out}/decisions/events", ev_ops.register_events)
    append_to_sheet(ev_ops.event_rows(requests, decided), x.raw("event_list"), f"{out}/event_list")
    _rejected(requests, decided, f"{out}/rejected/events")
    return decided


def post_transactions(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, requests: DataFrame | None = None
) -> DataFrame:
    """Decide posting requests and append accepted postings to the ledger.

    Events registered into the same ``out_dir`` can be posted to.
    """
    out = out_dir or new_run_dir(spark, "post_transactions")
    x = Exports(spark, source_dir, out)
    requests = x.raw("txn_requests") if requests is None else requests
    decided = _decide(requests, f"{out}/decisions/postings", lambda new: ev_ops.post_transactions(new, x.events))
    append_to_sheet(ev_ops.posting_rows(requests, decided), x.raw("event_txns"), f"{out}/event_txns")
    _rejected(requests, decided, f"{out}/rejected/postings")
    return decided
