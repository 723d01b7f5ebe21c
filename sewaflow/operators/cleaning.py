"""Landing sheet exports as typed tables.

Every sheet row keeps its position as ``row_id`` (the export's ``sheet_row``),
which orders rows wherever the business rules say "first" or "in sheet order".
Text columns are copied as written; only typed columns are parsed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sewaflow.functions.parse import money, plain_date, sheet_date, sheet_ts, split_list, strip

# Document columns shared by the order book and the invoice table, in sheet order.
DOCUMENT_COLUMNS = (
    "quotation_num", "invoice_num", "timestamp", "type_status", "salesperson", "branch",
    "nama_pelanggan", "nama_tempat", "delivery_date", "bil_jam", "item_1", "item_2", "item_3",
    "harga_1", "harga_2", "harga_3", "subtotal", "tax", "total", "doc_date", "proof_attached",
    "Tick", "no_tel", "no_tin", "link_location", "wa_link", "wa_cust",
)
_MONEY_COLUMNS = {"harga_1", "harga_2", "harga_3", "subtotal", "tax", "total", "outstanding_payment"}
_TS_COLUMNS = {"timestamp", "doc_date"}
_DATE_COLUMNS = {"delivery_date", "expiry_date"}

# Values of the stock sheet's ``active`` column that mean "listed", after
# stripping and lower-casing.
ACTIVE_VALUES = ("true", "1", "yes")


def _typed(name: str):
    if name in _MONEY_COLUMNS:
        return money(name).alias(name)
    if name in _TS_COLUMNS:
        return sheet_ts(name).alias(name)
    if name in _DATE_COLUMNS:
        return sheet_date(name).alias(name)
    return F.col(name)


def _documents(raw: DataFrame, extra: tuple[str, ...]) -> DataFrame:
    cols = [F.col("sheet_row").alias("row_id")]
    cols += [_typed(c) for c in DOCUMENT_COLUMNS + extra]
    return raw.select(*cols)


def clean_invoice_list(raw: DataFrame, total_text: bool = False) -> DataFrame:
    """The invoice sheet as a typed table; one row per sheet row, none dropped.

    ``total_text`` adds the total as written, for views that show all its decimals.
    """
    if total_text:
        raw = raw.withColumn("total_text", F.col("total"))
    return _documents(raw, ("TYPE", "outstanding_payment", *(["total_text"] if total_text else [])))


def clean_order_list(raw: DataFrame) -> DataFrame:
    """The order-book sheet as a typed table; one row per sheet row, none dropped."""
    return _documents(raw, ("email", "expiry_date"))


def clean_stock_list(raw: DataFrame) -> DataFrame:
    """Listed branch products: stripped branch, stripped upper-cased product name.

    Rows whose ``active`` cell is not true/1/yes, or whose branch or product is
    blank, are dropped. A product listed twice for a branch stays twice. In a sheet
    without an ``active`` column every product is listed.
    """
    branch = strip("branch")
    product = F.upper(strip("product_name"))
    listed = F.lower(strip("active")).isin(*ACTIVE_VALUES) if "active" in raw.columns else F.lit(True)
    return raw.where(listed & (branch != "") & (product != "")).select(
        F.col("sheet_row").alias("row_id"),
        branch.alias("branch"),
        product.alias("product_name"),
    )


def clean_event_list(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """The event sheet as a typed table; an event id may still repeat.

    ``distinct=False`` skips counting identical rows once, for callers that take
    one row per event id anyway.
    """
    duration = strip("duration")
    typed = raw.select(
        F.col("sheet_row").alias("row_id"),
        "event_id",
        sheet_ts("timestamp").alias("timestamp"),
        "created_by",
        "event_name",
        "job_number",
        "event_type",
        plain_date("start_date").alias("start_date"),
        plain_date("end_date").alias("end_date"),
        F.when(duration.rlike(r"^-?[0-9]+\z"), duration.try_cast("int")).alias("duration"),
        split_list("account_types", drop_empty=True).alias("account_types"),
        "status",
    )
    return typed.distinct() if distinct else typed


LEDGER_COLUMNS = (
    "txn_id", "timestamp", "event_id", "account_name", "username", "date", "type", "item", "category",
    "amount", "total", "for_account", "receipt",
)


def type_event_txns(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Typed posting rows (``row_id`` plus ``columns``, default all), not de-duplicated."""
    typed = {
        "timestamp": sheet_ts("timestamp"),
        "date": plain_date("date"),
        "amount": money("amount"),
        "total": money("total"),
    }
    wanted = [c for c in (columns if columns is not None else LEDGER_COLUMNS) if c != "row_id"]
    return raw.select(
        F.col("sheet_row").alias("row_id"), *[typed[c].alias(c) if c in typed else F.col(c) for c in wanted]
    )


def clean_event_txns(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The posting log as a typed ledger; re-delivered identical rows count once.

    Copies share their ``sheet_row`` (kept as ``row_id``) and distinct rows never
    do, so a distinct over ``row_id`` plus any subset of columns removes exactly
    the copies. Passing the ``columns`` a report needs lets the scan read and
    the de-duplication shuffle only those, instead of whole rows.
    """
    return type_event_txns(raw, columns).distinct()


def coerce_numeric(invoices_raw: DataFrame) -> DataFrame:
    """Money text two ways: junk as 0 (sales views) and junk as NULL (salesperson views)."""
    t, o = money("total"), money("outstanding_payment")
    return invoices_raw.select(
        F.col("sheet_row").alias("row_id"),
        F.col("total").alias("total_raw"),
        F.coalesce(t, F.lit(0).cast("decimal(18,2)")).alias("total_zero"),
        t.alias("total_null"),
        F.coalesce(o, F.lit(0).cast("decimal(18,2)")).alias("outstanding_zero"),
        o.alias("outstanding_null"),
    )


def coerce_dates(invoices_raw: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """Delivery dates and creation times of both document sheets, parsed per row."""

    def one(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            F.col("sheet_row").alias("row_id"),
            F.col("delivery_date").alias("delivery_raw"),
            sheet_date("delivery_date").alias("delivery_date"),
            sheet_ts("timestamp").alias("created"),
        )

    return one(invoices_raw, "invoice_list").unionByName(one(orders_raw, "order_list"))
