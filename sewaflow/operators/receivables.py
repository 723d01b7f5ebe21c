"""Salesperson work lists, document numbering and document checks.

The lists are computed for every salesperson in one job; a salesperson filter
is optional. Invoice lists have no ``TYPE`` filter, unlike the sales reports.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sewaflow.functions.parse import plain_decimal, sheet_date, strip


def _ts(value: dt.datetime):
    """A wall-clock literal, independent of the Python and session time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _for(df: DataFrame, salesperson: str | None) -> DataFrame:
    return df if salesperson is None else df.where(F.col("salesperson") == F.lit(salesperson))


_INVOICE_COLUMNS = ("row_id", "salesperson", "invoice_num", "delivery_date", "total", "outstanding_payment")


def _owed_invoices(invoices: DataFrame) -> DataFrame:
    return invoices.where((F.col("type_status") == "Invoice") & (F.col("outstanding_payment") > 0))


def invoices_to_deliver(invoices: DataFrame, as_of: dt.datetime, salesperson: str | None = None) -> DataFrame:
    """Invoices with money owed whose delivery (midnight) is after ``as_of``."""
    ahead = F.col("delivery_date").cast("timestamp_ntz") > _ts(as_of)
    return _for(_owed_invoices(invoices).where(ahead), salesperson).select(*_INVOICE_COLUMNS)


def invoices_pending_payment(invoices: DataFrame, as_of: dt.datetime, salesperson: str | None = None) -> DataFrame:
    """Invoices with money owed whose delivery (midnight) is at or before ``as_of``."""
    passed = F.col("delivery_date").cast("timestamp_ntz") <= _ts(as_of)
    return _for(_owed_invoices(invoices).where(passed), salesperson).select(*_INVOICE_COLUMNS)


def open_quotations(orders: DataFrame, as_of: dt.datetime, salesperson: str | None = None) -> DataFrame:
    """Quotations not yet confirmed; expired once ``as_of`` passes the expiry midnight."""
    expired = F.coalesce(_ts(as_of) > F.col("expiry_date").cast("timestamp_ntz"), F.lit(False))
    return _for(orders.where(F.col("type_status") == "Quotation"), salesperson).select(
        "row_id", "salesperson", "quotation_num", "delivery_date", "expiry_date", "total", expired.alias("expired")
    )


def salesperson_worklists(invoices: DataFrame, orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The three lists of every salesperson, tagged by list name, in one table."""

    def invoice_list(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("list"),
            "row_id",
            "salesperson",
            F.col("invoice_num").alias("doc_num"),
            "delivery_date",
            F.lit(None).cast("boolean").alias("expired"),
        )

    quotes = open_quotations(orders, as_of).select(
        F.lit("open_quotation").alias("list"),
        "row_id",
        "salesperson",
        F.col("quotation_num").alias("doc_num"),
        "delivery_date",
        "expired",
    )
    return (
        invoice_list(invoices_to_deliver(invoices, as_of), "to_deliver")
        .unionByName(invoice_list(invoices_pending_payment(invoices, as_of), "pending_payment"))
        .unionByName(quotes)
    )


def document_lines(invoices: DataFrame) -> DataFrame:
    """Report text of confirmed invoices: heading and ``RM`` amounts to two places."""

    def text(c: str):
        return F.coalesce(F.col(c), F.lit(""))

    heading = F.concat(
        text("item_1"), F.lit(" "), text("bil_jam"), F.lit(" | "), text("nama_tempat"), F.lit(" | "),
        F.coalesce(F.date_format("delivery_date", "dd-MMM-yyyy"), F.lit("")),
    )
    return invoices.where(F.col("type_status") == "Invoice").select(
        "row_id",
        heading.alias("heading"),
        F.concat(F.lit("RM "), F.col("total").cast("string")).alias("total_text"),
        F.concat(F.lit("RM "), F.col("outstanding_payment").cast("string")).alias("balance_text"),
    )


def pad3(n):
    """A counter as text with at least three digits (``lpad`` would cut ``1000``)."""
    s = n.cast("string")
    return F.when(F.length(s) < 3, F.lpad(s, 3, "0")).otherwise(s)


def _months(orders_raw_or_typed: DataFrame) -> DataFrame:
    ts = F.col("timestamp")
    return (
        orders_raw_or_typed.where(ts.isNotNull())
        .select(F.date_format(ts, "yyMM").alias("month"))
        .distinct()
    )


def _next_numbers(orders: DataFrame, column: str, prefix: str, stripped: bool) -> DataFrame:
    value = strip(column) if stripped else F.col(column)
    pattern = rf"^{prefix}([0-9]{{4}})([0-9]{{3,}})\z"
    counted = orders.select(
        F.regexp_extract(value, pattern, 1).alias("month"),
        F.regexp_extract(value, pattern, 2).try_cast("decimal(38,0)").alias("n"),
    ).where(F.col("month") != "")
    top = counted.groupBy("month").agg(F.max("n").alias("top"))
    nxt = (F.coalesce(F.col("top"), F.lit(0)) + 1).cast("decimal(38,0)")
    return _months(orders).join(top, "month", "left").select(
        "month", F.concat(F.lit(prefix), F.col("month"), pad3(nxt)).alias("next_num")
    )


def next_quotation_number(orders: DataFrame) -> DataFrame:
    """Next free ``Q-yyMM###`` number for every month with orders; gaps are not reused."""
    return _next_numbers(orders, "quotation_num", "Q-", stripped=False)


def next_invoice_number(orders: DataFrame) -> DataFrame:
    """Next free ``R-yyMM###`` number per month, from stripped, well-formed invoice numbers."""
    return _next_numbers(orders, "invoice_num", "R-", stripped=True)


def duplicate_documents(orders: DataFrame) -> DataFrame:
    """Stripped quotation numbers held by two or more order rows, with those rows."""
    key = strip("quotation_num")
    return (
        orders.where(key != "")
        .groupBy(key.alias("quotation_num"))
        .agg(F.count("*").alias("n"), F.sort_array(F.collect_list("row_id")).alias("row_ids"))
        .where(F.col("n") >= 2)
    )


def _first_by_key(df: DataFrame, prefix: str) -> DataFrame:
    key = strip("quotation_num")
    first = F.min_by(F.struct("type_status", "total", "delivery_date"), F.col("row_id"))
    return (
        df.where(key != "")
        .groupBy(key.alias("quotation_num"))
        .agg(F.count("*").alias(f"n_{prefix}"), first.alias(f"_{prefix}"))
    )


def order_invoice_reconciliation(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per stripped document number: row counts in both tables and whether their first rows agree.

    Each side is reduced to one row per key before the join (``min_by`` keeps the
    first row by sheet order), so only one small row per key is shuffled.
    """
    o = _first_by_key(orders, "orders")
    i = _first_by_key(invoices, "invoices")
    both = F.col("_orders").isNotNull() & F.col("_invoices").isNotNull()

    def match(field: str):
        return F.when(both, F.col(f"_orders.{field}").eqNullSafe(F.col(f"_invoices.{field}")))

    return o.join(i, "quotation_num", "full").select(
        "quotation_num",
        F.coalesce(F.col("n_orders"), F.lit(0)).alias("n_orders"),
        F.coalesce(F.col("n_invoices"), F.lit(0)).alias("n_invoices"),
        match("type_status").alias("status_match"),
        match("total").alias("total_match"),
        match("delivery_date").alias("delivery_match"),
    )


# Age buckets of money owed, by whole days since delivery.
AGE_BUCKETS = ((30, "0-30"), (60, "31-60"), (90, "61-90"))


def receivables_aging(invoices: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Money owed on invoices per salesperson, branch and age since delivery.

    Buckets: ``not_due`` (delivery after ``as_of``), ``0-30``, ``31-60``,
    ``61-90``, ``over_90`` days, and ``undated``.
    """
    owed = _owed_invoices(invoices)
    delivered = F.col("delivery_date")
    age = F.datediff(F.lit(as_of.date()), delivered)
    bucket = F.when(delivered.isNull(), F.lit("undated")).when(
        delivered.cast("timestamp_ntz") > _ts(as_of), F.lit("not_due")
    )
    for limit, name in AGE_BUCKETS:
        bucket = bucket.when(age <= limit, F.lit(name))
    bucket = bucket.otherwise(F.lit("over_90"))
    return owed.groupBy("salesperson", "branch", bucket.alias("bucket")).agg(
        F.count("*").alias("invoices"), F.sum("outstanding_payment").cast("decimal(38,2)").alias("outstanding")
    )


def document_quality(orders_raw: DataFrame) -> DataFrame:
    """Order-book documents that break a rule of the quotation form, with every rule broken, in rule order.

    Sums are checked, with blank cells as 0, only where every amount is a plain number.
    """
    amounts = ("harga_1", "harga_2", "harga_3", "subtotal", "tax", "total")
    blank = {c: F.col(c).isNull() | (strip(c) == "") for c in amounts}
    value = {c: F.when(blank[c], F.lit(0)).otherwise(plain_decimal(c)) for c in amounts}
    bad_amount = reduce(or_, (~blank[c] & plain_decimal(c).isNull() for c in amounts))
    rules = [
        ("bad_number", ~F.coalesce(strip("quotation_num").rlike(r"^Q-[0-9]{4}[0-9]{3,}\z"), F.lit(False))),
        ("no_delivery_date", sheet_date("delivery_date").isNull()),
        ("no_items", F.col("item_1").isNull() | (strip("item_1") == "")),
        ("bad_amount", bad_amount),
        ("bad_subtotal", ~bad_amount & (value["subtotal"] != value["harga_1"] + value["harga_2"] + value["harga_3"])),
        ("bad_total", ~bad_amount & (value["total"] != value["subtotal"] + value["tax"])),
    ]
    problems = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))
    return orders_raw.select(F.col("sheet_row").alias("row_id"), "quotation_num", problems.alias("problems")).where(
        F.size("problems") > 0
    )


def quotation_conversion(orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per month quoted and salesperson: quotations made, confirmed, lapsed and still open at ``as_of``.

    Rows without a readable entry time or a salesperson form groups of their own; other
    statuses than ``Invoice`` and ``Quotation`` count as quoted only.
    """
    invoice, quotation = F.col("type_status") == "Invoice", F.col("type_status") == "Quotation"
    lapsed = F.coalesce(F.col("expiry_date").cast("timestamp_ntz") < _ts(as_of), F.lit(False))
    total = F.sum(F.when(invoice, F.col("total")))
    return (
        orders.groupBy(F.date_format("timestamp", "yyyy-MM").alias("month"), "salesperson")
        .agg(
            F.count("*").alias("quoted"),
            F.count_if(invoice).alias("confirmed"),
            F.count_if(quotation & lapsed).alias("expired"),
            F.count_if(quotation & ~lapsed).alias("open"),
            F.coalesce(total, F.lit(0)).cast("decimal(38,2)").alias("confirmed_total"),
        )
        .withColumn("conversion", F.col("confirmed") / F.col("quoted"))
    )
