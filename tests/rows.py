"""Builders of small sheet tables for hand-worked cases.

All names, numbers and ids here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INVOICE_COLUMNS = (
    "quotation_num", "invoice_num", "timestamp", "type_status", "salesperson", "branch", "nama_pelanggan",
    "nama_tempat", "delivery_date", "bil_jam", "item_1", "item_2", "item_3", "harga_1", "harga_2", "harga_3",
    "subtotal", "tax", "total", "doc_date", "proof_attached", "Tick", "no_tel", "no_tin", "link_location",
    "TYPE", "outstanding_payment", "wa_link", "wa_cust",
)
ORDER_COLUMNS = INVOICE_COLUMNS[:25] + ("email", "expiry_date", "wa_link", "wa_cust")
EVENT_COLUMNS = (
    "event_id", "timestamp", "created_by", "event_name", "job_number", "event_type", "start_date", "end_date",
    "duration", "account_types", "status",
)
TXN_COLUMNS = (
    "txn_id", "timestamp", "event_id", "account_name", "username", "date", "type", "item", "category", "amount",
    "total", "for_account", "receipt",
)


def sheet(spark: SparkSession, columns: tuple[str, ...], rows: list[dict]) -> DataFrame:
    """A text sheet: every listed column as string, plus ``sheet_row`` from each row's ``row``."""
    schema = ", ".join(f"`{c}` string" for c in columns) + ", sheet_row bigint"
    data = [tuple(r.get(c) for c in columns) + (r["row"],) for r in rows]
    return spark.createDataFrame(data, schema)
