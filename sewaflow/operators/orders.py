"""Quotation pricing, numbering, creation and confirmation as batch jobs.

The order form of a single user becomes a batch over a request table: each
request is accepted or rejected with a reason, the first failing rule deciding.
Stored tables are read, never changed; writes go to new tables (see
``sewaflow.plans.writes``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sewaflow.functions.joins import substring_matches
from sewaflow.functions.parse import MONEY, split_list, strip
from sewaflow.functions.positions import with_positions
from sewaflow.sources.tables import ensure_checkpoint_dir
from sewaflow.operators.ledger import first_rows
from sewaflow.operators.receivables import pad3

# Default delivery charge by drop point (RM); an entered fee wins.
DELIVERY_FEES = {"Kelantan": 50, "Nilai": 80, "Kulai": 50, "Johor": 100}
SALES_TAX = Decimal("0.08")
# Rental lengths a quotation may name; a missing length means 24 hours.
RENTAL_LENGTHS = ("6 Jam", "12 Jam", "24 Jam", "36 Jam", "48 Jam")
DEFAULT_LENGTH = "24 Jam"
DELIVERY_ITEM = "Caj Penghantaran"
PRICES = ("harga_1", "harga_2", "harga_3")
PROOF_SUFFIX = r"(?i)\.(png|jpg|jpeg)\z"


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def delivery_fees(requests: DataFrame) -> DataFrame:
    """Default fee by exact drop point (0 otherwise) and the charged ``harga_2``."""
    table = F.create_map(*[x for k, v in DELIVERY_FEES.items() for x in (F.lit(k), F.lit(v).cast(MONEY))])
    fee = F.when(F.col("drop_point").isNull(), _zero()).otherwise(
        F.coalesce(F.try_element_at(table, F.col("drop_point")), _zero())
    )
    return requests.select("request_id", fee.alias("fee"), F.coalesce(F.col("harga_2"), fee).alias("harga_2"))


def _priced(requests: DataFrame, rate: Decimal) -> DataFrame:
    fee = F.create_map(*[x for k, v in DELIVERY_FEES.items() for x in (F.lit(k), F.lit(v).cast(MONEY))])
    h2 = F.coalesce(F.col("harga_2"), F.coalesce(F.try_element_at(fee, F.col("drop_point")), _zero()))
    subtotal = _money(F.coalesce(F.col("harga_1"), _zero()) + h2 + F.coalesce(F.col("harga_3"), _zero()))
    taxed = F.coalesce(F.col("tax_on"), F.lit(True))
    tax = _money(F.when(taxed, F.bround(F.col("subtotal") * F.lit(rate), 2)).otherwise(_zero()))
    return (
        requests.withColumn("harga_2", _money(h2))
        .withColumn("subtotal", subtotal)
        .withColumn("tax", tax)
        .withColumn("total", _money(F.col("subtotal") + F.col("tax")))
    )


def price_orders(requests: DataFrame, rate: Decimal = SALES_TAX) -> DataFrame:
    """Subtotal of the three prices, tax rounded half-to-even to cents when taxed, total."""
    return _priced(requests, rate).select("request_id", "harga_2", "subtotal", "tax", "total")


def quotation_expiry(requests: DataFrame, days: int = 5) -> DataFrame:
    """Expiry date: the calendar day of the request plus ``days``."""
    return requests.select("request_id", F.date_add(F.to_date("requested_at"), days).alias("expiry_date"))


def _stored_max(orders: DataFrame, column: str, prefix: str) -> DataFrame:
    pattern = rf"^{prefix}([0-9]{{4}})([0-9]{{3,}})\z"
    v = strip(column)
    return (
        orders.select(
            F.regexp_extract(v, pattern, 1).alias("month"),
            F.regexp_extract(v, pattern, 2).try_cast("decimal(38,0)").alias("n"),
        )
        .where(F.col("month") != "")
        .groupBy("month")
        .agg(F.max("n").alias(f"_top_{prefix[0]}"))
    )


def assign_document_numbers(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Quotation and invoice numbers continuing each month's stored counters.

    Stored history is only aggregated, to one maximum per month. New requests
    are ranked within their month by (requested_at, request_id) with
    distributed positions, so a month holding most of a batch is still ranked
    by many tasks.
    """
    month = F.date_format("requested_at", "yyMM")
    tops = _stored_max(orders, "quotation_num", "Q-").join(_stored_max(orders, "invoice_num", "R-"), "month", "full")
    ranked = with_positions(
        requests.select("request_id", "requested_at", month.alias("month")),
        ["requested_at", "request_id"],
        name="_rank",
        group_by=["month"],
    )
    j = ranked.join(tops, "month", "left")

    def number(prefix: str) -> Column:
        n = (F.coalesce(F.col(f"_top_{prefix[0]}"), F.lit(0)) + F.col("_rank")).cast("decimal(38,0)")
        return F.concat(F.lit(prefix), F.col("month"), pad3(n))

    return j.select("request_id", number("Q-").alias("quotation_num"), number("R-").alias("invoice_num"))


def _stored_first(orders: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """The first stored row per stripped document number.

    With ``requests``, only the numbers the requests name are resolved: the
    stored history is semi-joined to the batch's keys before the per-key
    aggregate, so a small batch never aggregates the whole order book.
    """
    keyed = orders.withColumn("_key", strip("quotation_num")).where(F.col("_key").isNotNull())
    if requests is not None:
        keys = requests.select(strip("quotation_num").alias("_key")).where(F.col("_key").isNotNull()).distinct()
        keyed = keyed.join(keys, "_key", "left_semi")
    return first_rows(keyed, ["_key"])


def reprice_orders(confirms: DataFrame, orders: DataFrame) -> DataFrame:
    """Subtotal and total from edited prices, else stored ones, else 0; tax carried over."""
    stored = _stored_first(orders, confirms).select(
        "_key", *[F.col(c).alias(f"_s_{c}") for c in ("harga_1", "harga_2", "harga_3", "tax")],
        F.lit(True).alias("_matched"),
    )
    j = confirms.withColumn("_key", strip("quotation_num")).join(stored, "_key", "left")
    return _repriced(j).select("request_id", "matched", "subtotal", "tax", "total")


def _repriced(j: DataFrame) -> DataFrame:
    def pick(c: str) -> Column:
        return F.coalesce(F.col(c), F.col(f"_s_{c}"), _zero())

    return (
        j.withColumn("matched", F.coalesce(F.col("_matched"), F.lit(False)))
        .withColumns({f"_{c}": _money(pick(c)) for c in PRICES})
        .withColumn("subtotal", _money(F.col("_harga_1") + F.col("_harga_2") + F.col("_harga_3")))
        .withColumn("tax", _money(pick("tax")))
        .withColumn("total", _money(F.col("subtotal") + F.col("tax")))
    )


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    out = None
    for name, failed in checks:
        out = F.when(failed, F.lit(name)) if out is None else out.when(failed, F.lit(name))
    return out


def _booked_on_request_days(requests: DataFrame, invoices: DataFrame, stock: DataFrame) -> DataFrame:
    """(day, branch, product) booked by stored rentals on the days and branches requested."""
    wanted = requests.select(strip("branch").alias("branch"), F.col("delivery_date").alias("day")).distinct()
    bookings = (
        invoices.where((F.col("TYPE") == "INV-R") & F.col("item_1").isNotNull())
        .select(F.col("delivery_date").alias("day"), strip("branch").alias("branch"), F.upper("item_1").alias("item"))
        .join(wanted, ["day", "branch"], "left_semi")
    )
    names = stock.select("branch", "product_name").distinct()
    pairs = substring_matches(bookings, "item", names, "product_name", ("branch",))
    return pairs.select(
        F.col("t.day").alias("day"), F.col("t.branch").alias("branch"), F.col("n.product_name").alias("product")
    ).distinct()


def create_quotations(
    requests: DataFrame, orders: DataFrame, invoices: DataFrame, stock: DataFrame, rate: Decimal = SALES_TAX
) -> DataFrame:
    """Decide, price and number a batch of quotation requests.

    Availability is checked against the stored tables as they were before the
    batch; a later request of the batch naming an item, branch and day that an
    earlier accepted request already named is still accepted, flagged
    ``conflict``.
    """
    items = requests.select(
        "request_id", "requested_at", strip("branch").alias("branch"), F.col("delivery_date").alias("day"),
        F.explode("items").alias("_item"),
    ).withColumn("product", F.upper(strip("_item")))
    listed = stock.select("branch", F.col("product_name").alias("product")).distinct().withColumn("_listed", F.lit(True))
    booked = _booked_on_request_days(requests, invoices, stock).withColumn("_booked", F.lit(True))
    free = (
        items.join(listed, ["branch", "product"], "left")
        .join(booked, ["day", "branch", "product"], "left")
        .groupBy("request_id")
        .agg(F.bool_and(F.coalesce(F.col("_listed"), F.lit(False)) & F.col("_booked").isNull()).alias("_all_free"))
    )
    length = F.coalesce(F.col("bil_jam"), F.lit(DEFAULT_LENGTH))
    reason = _first_reason([
        ("no_delivery_date", F.col("delivery_date").isNull()),
        ("no_items", F.col("items").isNull() | (F.size("items") == 0)),
        ("bad_duration", ~length.isin(*RENTAL_LENGTHS)),
        ("unavailable", ~F.coalesce(F.col("_all_free"), F.lit(False))),
    ])
    ensure_checkpoint_dir(requests.sparkSession)
    # Numbering, pricing and conflict checks all read the decisions; checkpointing
    # them computes the availability check once and fixes what was decided.
    decided = (
        requests.join(free, "request_id", "left")
        .withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .checkpoint(eager=True)
    )
    accepted = decided.where("accepted")
    numbers = assign_document_numbers(accepted, orders)
    prices = price_orders(accepted, rate)
    firsts = (
        items.join(accepted.select("request_id"), "request_id", "left_semi")
        .groupBy("branch", "day", "product")
        .agg(F.min(F.struct("requested_at", "request_id")).alias("_first"))
    )
    conflicts = (
        items.join(accepted.select("request_id"), "request_id", "left_semi")
        .join(firsts, ["branch", "day", "product"])
        .groupBy("request_id")
        .agg(F.bool_or(F.struct("requested_at", "request_id") > F.col("_first")).alias("_conflict"))
    )
    return (
        decided.join(numbers, "request_id", "left")
        .join(prices, "request_id", "left")
        .join(conflicts, "request_id", "left")
        .select(
            "request_id",
            "accepted",
            "reason",
            (F.col("accepted") & F.coalesce(F.col("_conflict"), F.lit(False))).alias("conflict"),
            "quotation_num",
            "invoice_num",
            "subtotal",
            "tax",
            "total",
            F.when(F.col("accepted"), F.date_add(F.to_date("requested_at"), 5)).alias("expiry_date"),
        )
    )


def quotation_rows(requests: DataFrame, decisions: DataFrame, for_invoices: bool) -> DataFrame:
    """Sheet rows (text) of accepted quotations for the order book or the invoice table."""
    a = decisions.where("accepted").join(requests.drop("harga_2"), "request_id").join(
        delivery_fees(requests).select("request_id", "harga_2"), "request_id"
    )

    def txt(c: Column) -> Column:
        return c.cast("string")

    cols = [
        F.col("request_id"), F.col("quotation_num"), F.col("invoice_num"),
        F.date_format("requested_at", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        F.lit("Quotation").alias("type_status"), F.col("salesperson"), F.col("branch"),
        F.col("nama_pelanggan"), F.col("nama_tempat"),
        F.date_format("delivery_date", "yyyy-MM-dd").alias("delivery_date"),
        F.coalesce(F.col("bil_jam"), F.lit(DEFAULT_LENGTH)).alias("bil_jam"),
        F.array_join("items", " , ").alias("item_1"), F.lit(DELIVERY_ITEM).alias("item_2"), F.col("item_3"),
        txt(F.coalesce(F.col("harga_1"), _zero())).alias("harga_1"), txt(F.col("harga_2")).alias("harga_2"),
        txt(F.coalesce(F.col("harga_3"), _zero())).alias("harga_3"),
        txt(F.col("subtotal")).alias("subtotal"), txt(F.col("tax")).alias("tax"), txt(F.col("total")).alias("total"),
    ]
    if for_invoices:
        cols += [F.lit("INV-R").alias("TYPE"), F.lit(None).cast("string").alias("outstanding_payment")]
    else:
        cols += [F.col("email"), F.date_format("expiry_date", "yyyy-MM-dd").alias("expiry_date")]
    return a.select(*cols)


def quotation_fanout(requests: DataFrame, decisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each accepted quotation as an order-book row and as an invoice-table row.

    Only the order book gets ``email`` and ``expiry_date``; only the invoice
    table gets ``TYPE = 'INV-R'``. Both read the same frozen decisions.
    """
    return quotation_rows(requests, decisions, for_invoices=False), quotation_rows(requests, decisions, for_invoices=True)


def _confirm_items() -> Column:
    """Edited items when given, else the stored ``item_1`` tokens (empty tokens kept)."""
    edited = F.transform("items", lambda t: strip(t))
    return F.when(F.col("items").isNotNull(), edited).otherwise(split_list("_s_item_1", drop_empty=False))


def confirm_quotations(confirms: DataFrame, orders: DataFrame, invoices: DataFrame, stock: DataFrame) -> DataFrame:
    """Decide and reprice confirmations; the earliest valid request per document wins.

    Items are checked against the catalogue of the edited branch, or of the stored one
    without an edit. Beside the decision come ``stored_row`` and what the sheets get from
    it: the three prices and the order's invoice number.
    """
    stored = _stored_first(orders, confirms)
    branches = stock.select(F.col("branch").alias("_branch")).distinct().withColumn("_stocked", F.lit(True))
    fallback = stock.select(F.min("branch")).scalar()
    s = stored.select(
        "_key",
        F.col("row_id").alias("_s_row"),
        F.col("type_status").alias("_s_status"),
        F.col("salesperson").alias("_s_salesperson"),
        F.col("expiry_date").alias("_s_expiry"),
        strip("branch").alias("_s_branch"),
        F.col("item_1").alias("_s_item_1"),
        F.col("invoice_num").alias("_s_invoice_num"),
        *[F.col(c).alias(f"_s_{c}") for c in ("harga_1", "harga_2", "harga_3", "tax")],
        F.lit(True).alias("_matched"),
    )
    wanted = confirms.select(strip("quotation_num").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    in_invoices = (
        invoices.select(strip("quotation_num").alias("_key"))
        .join(wanted, "_key", "left_semi")
        .distinct()
        .withColumn("_inv", F.lit(True))
    )
    j = (
        confirms.withColumn("_key", strip("quotation_num"))
        .join(s, "_key", "left")
        .join(in_invoices, "_key", "left")
        .withColumn("_branch", F.coalesce(strip("branch"), F.col("_s_branch")))
        .join(branches, "_branch", "left")
        .withColumn("_rbranch", F.when(F.col("_stocked"), F.col("_branch")).otherwise(fallback))
        .withColumn("_items", _confirm_items())
    )
    catalog = stock.select(F.col("branch").alias("_rbranch"), F.col("product_name").alias("_p")).distinct()
    listed = (
        j.select("request_id", "_rbranch", F.explode("_items").alias("_it"))
        .withColumn("_p", F.upper("_it"))
        .join(catalog.withColumn("_ok", F.lit(True)), ["_rbranch", "_p"], "left")
        .groupBy("request_id")
        .agg(F.bool_and(F.coalesce(F.col("_ok"), F.lit(False))).alias("_all_listed"))
    )
    ensure_checkpoint_dir(confirms.sparkSession)
    # The stored-row lookups feed the catalogue check and the decision; computed once.
    j = j.join(listed, "request_id", "left").checkpoint(eager=True)
    checks = [
        ("unknown", F.col("_matched").isNull() | F.col("_inv").isNull()),
        ("not_quotation", ~F.col("_s_status").eqNullSafe("Quotation")),
        ("not_owner", ~F.col("_s_salesperson").eqNullSafe(F.col("salesperson"))),
        ("expired", F.coalesce(F.col("requested_at") > F.col("_s_expiry").cast("timestamp_ntz"), F.lit(False))),
        ("no_proof", ~F.coalesce(F.col("proof_url").rlike(PROOF_SUFFIX), F.lit(False))),
        ("no_location", F.col("link_location").isNull() | (strip("link_location") == "")),
        ("not_in_catalog", ~F.coalesce(F.col("_all_listed"), F.lit(True))),
    ]
    j = j.withColumn("_reason", _first_reason(checks))
    first_valid = (
        j.where(F.col("_reason").isNull())
        .groupBy("_key")
        .agg(F.min(F.struct("requested_at", "request_id")).alias("_winner"))
    )
    j = j.join(first_valid, "_key", "left")
    dup = F.col("_reason").isNull() & (F.struct("requested_at", "request_id") != F.col("_winner"))
    j = j.withColumn("reason", F.when(dup, F.lit("duplicate")).otherwise(F.col("_reason")))
    j = _repriced(j).withColumn("accepted", F.col("reason").isNull())

    def when_ok(c: str, name: str | None = None) -> Column:
        return F.when(F.col("accepted"), F.col(c)).alias(name or c)

    return j.select(
        "request_id", "accepted", "reason", "quotation_num", when_ok("subtotal"), when_ok("tax"), when_ok("total"),
        F.col("_s_row").alias("stored_row"), *[when_ok(f"_{c}", c) for c in PRICES], when_ok("_s_invoice_num", "invoice_num"),
    )


def document_updates(confirms: DataFrame, orders_raw: DataFrame, decisions: DataFrame) -> DataFrame:
    """The sheet rows that accepted confirmations change, with their new values.

    ``orders_raw`` is the sheet as text; ``decisions`` is the output of
    :func:`confirm_quotations`. Only the first row per stripped document number in
    this sheet is changed.
    """
    settled = (*PRICES, "subtotal", "tax", "total", "invoice_num")
    ok = decisions.where("accepted").select("request_id", *[F.col(c).alias(f"_r_{c}") for c in settled]).join(confirms, "request_id")
    keys = ok.select(strip("quotation_num").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    firsts = (
        orders_raw.select(strip("quotation_num").alias("_key"), "sheet_row")
        .join(keys, "_key", "left_semi")
        .groupBy("_key")
        .agg(F.min("sheet_row").alias("_first"))
    )
    return ok.withColumn("_key", strip("quotation_num")).join(firsts, "_key").select(
        F.col("_first").alias("sheet_row"),
        F.col("requested_at").alias("_u_doc_date"),
        F.col("proof_url").alias("_u_proof"),
        F.col("link_location").alias("_u_link"),
        F.date_format("delivery_date", "yyyy-MM-dd").alias("_u_delivery_date"),
        *[F.col(c).alias(f"_u_{c}") for c in ("nama_pelanggan", "no_tel", "no_tin", "nama_tempat", "bil_jam", "item_2", "item_3")],
        F.array_join("items", ", ").alias("_u_item_1"),
        *[F.col(f"_r_{c}").cast("string").alias(f"_u_{c}") for c in settled],
        F.lit(True).alias("_updated"),
    )


def update_by_key(orders_raw: DataFrame, updates: DataFrame) -> DataFrame:
    """A new snapshot of a document sheet with ``updates`` (see :func:`document_updates`) applied.

    Null edits keep the stored text; prices and totals are those of the decision, and the
    invoice number is the order book's, in either sheet. Store ``updates`` first: Spark then knows their size,
    and need not shuffle the sheet to change a few of its rows.
    """
    j = orders_raw.join(updates, "sheet_row", "left")
    hit = F.coalesce(F.col("_updated"), F.lit(False))

    def edit(c: str) -> Column:
        return F.when(hit, F.coalesce(F.col(f"_u_{c}"), F.col(c))).otherwise(F.col(c)).alias(c)

    def force(c: str, value: Column) -> Column:
        return F.when(hit, value).otherwise(F.col(c)).alias(c)

    replaced = {
        "type_status": force("type_status", F.lit("Invoice")),
        "doc_date": force("doc_date", F.date_format("_u_doc_date", "yyyy-MM-dd HH:mm:ss")),
        "proof_attached": force("proof_attached", F.col("_u_proof")),
        "Tick": force("Tick", F.lit("")),
        "link_location": force("link_location", F.col("_u_link")),
        **{c: force(c, F.col(f"_u_{c}")) for c in (*PRICES, "subtotal", "tax", "total", "invoice_num")},
    }
    for c in ("delivery_date", "nama_pelanggan", "no_tel", "no_tin", "nama_tempat", "bil_jam", "item_1", "item_2", "item_3"):
        replaced[c] = edit(c)
    cols = [replaced.get(c, F.col(c)) for c in orders_raw.columns]
    return j.select(*cols, hit.alias("updated"))
