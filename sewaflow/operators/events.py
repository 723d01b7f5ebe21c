"""Event registration and cash postings as validated batch jobs.

Each request is accepted or rejected with the first rule it breaks. Ids are
derived from the request itself, so a retried request gets the same id and an
append keyed on it adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sewaflow.functions.parse import strip
from sewaflow.operators.ledger import event_of_id

# Accounts an event may take money into.
ACCOUNT_TYPES = ("CASH", "QR BANK", "TNG", "BNK1", "BNK2", "BNK3")
EVENT_TYPES = ("MEGA ARENA", "FUN FEST")
# Items and categories allowed for money in (IN) and money out (OUT).
IN_ITEMS = ("Sales", "Petty Cash", "Others")
OUT_ITEMS = ("Expenses Event", "Petty Cash", "Others")
IN_CATEGORIES = ("Sales Event", "Petty Cash")
OUT_CATEGORIES = ("Petrol/Diesel", "Land Rental", "Utilities", "Purchase - tools/equipment", "Accommodation", "Others")


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    out = None
    for name, failed in checks:
        out = F.when(failed, F.lit(name)) if out is None else out.when(failed, F.lit(name))
    return out


def event_id_of(requested_at: Column, request_id: Column) -> Column:
    """``EVT`` + request time ``yyyyMMddHHmmss`` + ``-`` + request id."""
    return F.concat(F.lit("EVT"), F.date_format(requested_at, "yyyyMMddHHmmss"), F.lit("-"), request_id.cast("string"))


def txn_id_of(request_id: Column) -> Column:
    """Lower-case hex SHA-256 of the request id written in decimal."""
    return F.sha2(request_id.cast("string"), 256)


def record_ids(event_requests: DataFrame, txn_requests: DataFrame) -> DataFrame:
    """Ids of new events and postings; the same request always gets the same id."""
    ev = event_requests.select(
        F.lit("event").alias("kind"), "request_id", event_id_of(F.col("requested_at"), F.col("request_id")).alias("id")
    )
    tx = txn_requests.select(F.lit("txn").alias("kind"), "request_id", txn_id_of(F.col("request_id")).alias("id"))
    return ev.unionByName(tx)


def register_events(requests: DataFrame) -> DataFrame:
    """Decide event registrations and derive id, length, account list and status."""
    accounts = F.col("account_types")
    bad_account = F.exists(accounts, lambda a: a.isNull() | ~a.isin(*ACCOUNT_TYPES))
    reason = _first_reason([
        ("no_name", F.col("event_name").isNull() | (strip("event_name") == "")),
        ("no_accounts", accounts.isNull() | (F.size(accounts) == 0)),
        ("bad_account", bad_account),
        ("bad_type", ~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False))),
        ("bad_dates", F.col("start_date").isNull() | F.col("end_date").isNull() | (F.col("end_date") < F.col("start_date"))),
    ])
    d = requests.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())

    def ok(c: Column) -> Column:
        return F.when(F.col("accepted"), c)

    return d.select(
        "request_id",
        "accepted",
        "reason",
        ok(event_id_of(F.col("requested_at"), F.col("request_id"))).alias("event_id"),
        ok((F.datediff("end_date", "start_date") + 1).cast("int")).alias("duration"),
        ok(F.array_join(accounts, ",")).alias("accounts"),
        ok(F.lit("active")).alias("status"),
    )


def event_rows(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Event sheet rows (text) of accepted registrations."""
    a = decisions.where("accepted").join(requests, "request_id")
    return a.select(
        "request_id",
        "event_id",
        F.date_format("requested_at", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        "created_by", "event_name", "job_number", "event_type",
        F.date_format("start_date", "yyyy-MM-dd").alias("start_date"),
        F.date_format("end_date", "yyyy-MM-dd").alias("end_date"),
        F.col("duration").cast("string").alias("duration"),
        F.col("accounts").alias("account_types"),
        "status",
    )


def _with_event(requests: DataFrame, events: DataFrame) -> DataFrame:
    ev = event_of_id(events).select(
        "event_id",
        F.col("status").alias("_status"),
        F.col("start_date").alias("_start"),
        F.col("end_date").alias("_end"),
        F.col("account_types").alias("_accounts"),
        F.col("event_name").alias("_event_name"),
        F.lit(True).alias("_known"),
    )
    return requests.join(ev, "event_id", "left")


def _posting_date() -> Column:
    today = F.to_date("requested_at")
    within = today.between(F.col("_start"), F.col("_end"))
    return F.coalesce(F.col("date"), F.when(within, today).otherwise(F.col("_start")))


def default_txn_date(requests: DataFrame, events: DataFrame) -> DataFrame:
    """The business date of each posting request, filled when missing.

    A missing date becomes the day of the request when that lies within the
    event, else the event's start.
    """
    j = _with_event(requests, events)
    return j.select("request_id", _posting_date().alias("date"), F.col("date").isNull().alias("defaulted"))


def post_transactions(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Decide posting requests and derive id, date, signed total and event name."""
    j = _with_event(requests, events).withColumn("_date", _posting_date())
    t, item, cat = F.col("type"), F.col("item"), F.col("category")
    is_in, is_out = t == "IN", t == "OUT"
    good_item = F.when(is_in, item.isin(*IN_ITEMS)).when(is_out, item.isin(*OUT_ITEMS))
    good_cat = F.when(is_in, cat.isin(*IN_CATEGORIES)).when(is_out, cat.isin(*OUT_CATEGORIES))
    reason = _first_reason([
        ("no_event", F.col("_known").isNull() | ~F.col("_status").eqNullSafe("active")),
        ("bad_date", ~F.coalesce(F.col("_date").between(F.col("_start"), F.col("_end")), F.lit(False))),
        ("bad_type", ~F.coalesce(t.isin("IN", "OUT"), F.lit(False))),
        ("bad_item", ~F.coalesce(good_item, F.lit(False))),
        ("bad_category", ~F.coalesce(good_cat, F.lit(False))),
        ("bad_account", ~F.coalesce(F.array_contains("_accounts", F.col("for_account")), F.lit(False))),
        ("bad_amount", F.col("amount").isNull() | (F.col("amount") < 0)),
    ])
    d = j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())

    def ok(c: Column) -> Column:
        return F.when(F.col("accepted"), c)

    signed = F.when(is_out, -F.col("amount")).otherwise(F.col("amount")).cast("decimal(18,2)")
    return d.select(
        "request_id",
        "accepted",
        "reason",
        ok(txn_id_of(F.col("request_id"))).alias("txn_id"),
        ok(F.col("_date")).alias("date"),
        ok(signed).alias("total"),
        ok(F.col("_event_name")).alias("account_name"),
    )


def posting_rows(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Ledger rows (text, as the posting log stores them) of accepted postings."""
    a = decisions.where("accepted").join(requests.drop("date"), "request_id")
    return a.select(
        "request_id",
        "txn_id",
        F.date_format("requested_at", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        "event_id",
        "account_name",
        "username",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "type",
        "item",
        "category",
        F.col("amount").cast("string").alias("amount"),
        F.col("total").cast("string").alias("total"),
        "for_account",
        "receipt",
    )
