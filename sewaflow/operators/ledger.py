"""Event cash ledger: signed postings, daily cash flow, balances, totals, latest postings.

Inputs are the typed event table (``clean_event_list``) and the typed,
de-duplicated ledger (``clean_event_txns``). An event is open for reports when
its status is exactly ``active``; when an event id repeats, its first row by
sheet order is the event. A posting counts as money in only when its type is
exactly ``IN``; daily cash flow ignores the type and goes by the item.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sewaflow.functions.parse import strip

_SUM = "decimal(38,2)"
def _zero():
    return F.lit(0).cast("decimal(18,2)")
SALES_ITEM = "Sales"
# Ledger columns each report reads (besides row_id); jobs narrow the ledger to
# these before de-duplicating it.
SIGNED_COLUMNS = ("event_id", "type", "amount")
ROLLUP_COLUMNS = ("event_id", "date", "type", "item", "amount", "for_account")
LATEST_COLUMNS = ("event_id", "txn_id", "timestamp")
STATEMENT_COLUMNS = ("event_id", "date", "type", "amount", "for_account")
QUALITY_COLUMNS = ("txn_id", "event_id", "date", "type", "amount", "for_account")
REPORT_COLUMNS = ("txn_id", "timestamp", "event_id", "date", "type", "item", "amount", "for_account")
EXPENSE_ITEM = "Expenses Event"


def with_signed(postings: DataFrame) -> DataFrame:
    """Add ``amt`` (junk as 0) and ``signed`` (``amt`` for exactly ``IN``, else ``-amt``)."""
    amt = F.coalesce(F.col("amount"), _zero())
    return postings.withColumn("amt", amt).withColumn(
        "signed", F.when(F.col("type") == "IN", F.col("amt")).otherwise(-F.col("amt")).cast("decimal(18,2)")
    )


def signed_ledger(postings: DataFrame) -> DataFrame:
    """Every posting with its signed total; the stored total is ignored."""
    return with_signed(postings).select("row_id", "event_id", "type", "amt", F.col("signed").alias("total"))


def first_rows(df: DataFrame, keys: list[str], order: str = "row_id") -> DataFrame:
    """The first row by ``order`` per key, as one aggregate (combined map-side)."""
    others = [c for c in df.columns if c not in keys]
    first = F.min_by(F.struct(*others), F.col(order))
    return df.groupBy(*keys).agg(first.alias("_first")).select(*keys, "_first.*")


def event_of_id(events: DataFrame) -> DataFrame:
    """One event per id, its first row by sheet order, any status."""
    return first_rows(events.where(F.col("event_id").isNotNull()), ["event_id"])


def open_events(events: DataFrame) -> DataFrame:
    """Events with status exactly ``active``, one (the first active row) per id."""
    return event_of_id(events.where(F.col("status") == "active"))


def active_events(events: DataFrame) -> DataFrame:
    """Event rows open for posting; an id listed twice stays twice."""
    return events.where(F.col("status") == "active").select("row_id", "event_id", "event_name")


def first_match(events: DataFrame) -> DataFrame:
    """Each active event name resolved to its first active row."""
    named = events.where((F.col("status") == "active") & F.col("event_name").isNotNull())
    return first_rows(named.select("event_name", "event_id", "row_id"), ["event_name"])


def event_transactions(events: DataFrame, postings: DataFrame, item: str | None = None) -> DataFrame:
    """Postings of open events, optionally of one item only."""
    ev = open_events(events).select("event_id", "event_name")
    p = with_signed(postings)
    if item is not None:
        p = p.where(F.col("item") == F.lit(item))
    return p.join(ev, "event_id").select("row_id", "event_id", "event_name", "date", "item", "signed")


def event_days(events: DataFrame) -> DataFrame:
    """One row per day from start to end (both included) of each event, with its length."""
    valid = F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date"))
    return events.where(valid).select(
        "event_id",
        F.explode(F.sequence("start_date", "end_date")).alias("day"),
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("duration"),
    )


def ledger_rollup(postings: DataFrame) -> DataFrame:
    """Postings summed per (event, business date, account).

    Daily cash flow and balances are both sums of this much smaller table, so
    the postings are scanned and shuffled once, after a map-side partial sum.
    """
    p = with_signed(postings)
    return p.groupBy("event_id", "date", "for_account").agg(
        F.sum(F.when(F.col("item") == SALES_ITEM, F.col("amt"))).alias("sales_amt"),
        F.sum(F.when(F.col("item") == EXPENSE_ITEM, F.col("amt"))).alias("expense_amt"),
        F.sum("signed").alias("signed_sum"),
    )


def joined_rollups(rollups: DataFrame) -> DataFrame:
    """One rollup from the rows of several, as if their postings had been summed together."""
    sums = ("sales_amt", "expense_amt", "signed_sum")
    return rollups.groupBy("event_id", "date", "for_account").agg(*(F.sum(F.col(c).cast(_SUM)).alias(c) for c in sums))


def daily_cashflow_from_rollup(events: DataFrame, rollup: DataFrame) -> DataFrame:
    days = event_days(open_events(events)).select("event_id", "day")
    per_day = (
        rollup.where(F.col("date").isNotNull())
        .groupBy("event_id", F.col("date").alias("day"))
        .agg(F.sum("sales_amt").alias("s"), F.sum("expense_amt").alias("e"))
    )
    return days.join(per_day, ["event_id", "day"], "left").select(
        "event_id",
        "day",
        F.bround(F.coalesce(F.col("s"), _zero()), 0).cast(_SUM).alias("sales"),
        (-F.bround(F.coalesce(F.col("e"), _zero()), 0)).cast(_SUM).alias("expenses"),
    )


def balances_from_rollup(events: DataFrame, rollup: DataFrame) -> DataFrame:
    ids = open_events(events).select("event_id")
    bal = rollup.groupBy("event_id", "for_account").agg(F.sum("signed_sum").cast(_SUM).alias("balance"))
    return bal.join(ids, "event_id", "left_semi").withColumn("negative", F.col("balance") < 0)


def totals_from_parts(events: DataFrame, daily: DataFrame, balances: DataFrame) -> DataFrame:
    ids = open_events(events).select("event_id")
    d = daily.groupBy("event_id").agg(F.sum("sales").alias("s"), F.abs(F.sum("expenses")).alias("e"))
    b = balances.groupBy("event_id").agg(F.sum("balance").alias("b"))
    zero = F.lit(0).cast(_SUM)
    return ids.join(d, "event_id", "left").join(b, "event_id", "left").select(
        "event_id",
        F.coalesce(F.col("s"), zero).cast(_SUM).alias("sales"),
        F.coalesce(F.col("e"), zero).cast(_SUM).alias("expenses"),
        F.coalesce(F.col("b"), zero).cast(_SUM).alias("balance"),
    )


def event_daily_cashflow(events: DataFrame, postings: DataFrame) -> DataFrame:
    """Per open event and event day: sales and minus expenses, each rounded half-to-even to units.

    Empty days are 0; postings dated outside the event's days are left out.
    """
    return daily_cashflow_from_rollup(events, ledger_rollup(postings))


def account_balances(events: DataFrame, postings: DataFrame) -> DataFrame:
    """Signed, unrounded balance per open event and account, over all items and dates."""
    return balances_from_rollup(events, ledger_rollup(postings))


def event_totals(events: DataFrame, postings: DataFrame) -> DataFrame:
    """Per open event: total daily sales, absolute total expenses, sum of balances."""
    return totals_from_rollup(events, ledger_rollup(postings))


def totals_from_rollup(events: DataFrame, rollup: DataFrame) -> DataFrame:
    return totals_from_parts(
        events, daily_cashflow_from_rollup(events, rollup), balances_from_rollup(events, rollup)
    )


def latest_transactions(postings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest postings per event id by entry time (NULL last), later rows first on ties.

    The rank filter lets Spark cut each partition to ``k`` rows per event
    before the shuffle, so a hot event sends no more than that per task.
    """
    w = Window.partitionBy("event_id").orderBy(F.desc_nulls_last("timestamp"), F.desc("row_id"))
    return (
        postings.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("event_id", F.col("rank").cast("int").alias("rank"), "row_id", "txn_id", "timestamp")
    )


def cash_report_parts(events: DataFrame, postings: DataFrame, k: int = 5) -> dict[str, DataFrame]:
    """Daily flow, balances, totals and latest postings from one scan of the ledger.

    The ledger columns the reports need are persisted once; the rollup and the
    latest-postings ranking both read that copy. Call ``release`` on the
    result's ``_base`` when done.
    """
    base = postings.select("row_id", *REPORT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    rollup = ledger_rollup(base)
    daily = daily_cashflow_from_rollup(events, rollup)
    balances = balances_from_rollup(events, rollup)
    return {
        "event_daily_cashflow": daily,
        "account_balances": balances,
        "event_totals": totals_from_parts(events, daily, balances),
        "latest_transactions": latest_transactions(base, k),
        "_base": base,
    }


def ledger_quality(postings: DataFrame, events: DataFrame) -> DataFrame:
    """Postings that break a posting rule, with every rule broken, in rule order.

    Rules that need the event are skipped when the event id is unknown.
    """
    ev = event_of_id(events).select(
        "event_id",
        F.col("status").alias("_status"),
        F.col("start_date").alias("_start"),
        F.col("end_date").alias("_end"),
        F.col("account_types").alias("_accounts"),
        F.lit(True).alias("_known"),
    )
    j = postings.join(ev, "event_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    in_event = F.coalesce(F.col("date").between(F.col("_start"), F.col("_end")), F.lit(False))
    has_account = F.coalesce(F.array_contains("_accounts", F.col("for_account")), F.lit(False))
    rules = [
        ("unknown_event", ~known),
        ("inactive_event", known & ~F.col("_status").eqNullSafe("active")),
        ("bad_date", known & ~in_event),
        ("bad_account", known & ~has_account),
        ("bad_amount", F.col("amount").isNull() | (F.col("amount") < 0)),
        ("bad_type", ~F.coalesce(F.col("type").isin("IN", "OUT"), F.lit(False))),
    ]
    problems = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in rules]), lambda x: x.isNotNull())
    return j.select("row_id", "txn_id", problems.alias("problems")).where(F.size("problems") > 0)


def duplicate_txn_ids(postings: DataFrame) -> DataFrame:
    """Posting ids held by two or more distinct postings, with their rows."""
    return (
        postings.where(F.col("txn_id").isNotNull())
        .groupBy("txn_id")
        .agg(F.count("*").alias("n"), F.sort_array(F.collect_list("row_id")).alias("row_ids"))
        .where(F.col("n") >= 2)
    )


def posting_lines(raw_txns: DataFrame) -> DataFrame:
    """One report line per posting: direction, grouped amount, account, date and event name."""
    from sewaflow.functions.parse import money

    def text(c):
        return F.coalesce(c, F.lit(""))

    direction = F.when(F.col("type") == "IN", F.lit("IN")).otherwise(F.lit("OUT"))
    amount = F.coalesce(F.format_number(money("amount"), 2), F.lit("n/a"))
    line = F.concat(
        direction, F.lit(" RM "), amount, F.lit(" | "), text(F.col("for_account")), F.lit(" | "),
        text(strip("date")), F.lit(" - "), text(F.col("account_name")),
    )
    needed = raw_txns.select("sheet_row", "type", "amount", "for_account", "date", "account_name").distinct()
    return needed.select(F.col("sheet_row").alias("row_id"), line.alias("line"))


def ledger_total_mismatches(postings: DataFrame) -> DataFrame:
    """Postings whose stored total disagrees with the signed amount.

    ``issue`` is ``missing`` when the stored total is unreadable, ``sign`` when
    it is the signed amount with the wrong sign, else ``amount``.
    """
    p = with_signed(postings)
    stored, signed = F.col("total"), F.col("signed")
    issue = (
        F.when(stored.isNull(), F.lit("missing"))
        .when((stored == -signed) & (signed != 0), F.lit("sign"))
        .otherwise(F.lit("amount"))
    )
    return p.where(~stored.eqNullSafe(signed)).select(
        "row_id", "event_id", "txn_id", stored.alias("stored_total"), signed.alias("signed_total"), issue.alias("issue")
    )


def account_statements(events: DataFrame, postings: DataFrame) -> DataFrame:
    """Per open event, account and day with postings: opening balance, money in, money out, closing balance.

    Postings without a readable date form the account's last row; days outside the event count.
    Postings are summed per day first, so the running balance orders days, not postings.
    """
    p = with_signed(postings).withColumn("into", F.col("type").eqNullSafe("IN"))
    zero = F.lit(0).cast(_SUM)
    days = p.groupBy("event_id", "for_account", F.col("date").alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("into"), F.col("amt"))), zero).cast(_SUM).alias("money_in"),
        F.coalesce(F.sum(F.when(~F.col("into"), F.col("amt"))), zero).cast(_SUM).alias("money_out"),
        F.sum("signed").cast("decimal(28,2)").alias("_net"),
    )
    account = Window.partitionBy("event_id", "for_account").orderBy(F.asc_nulls_last("day"))
    closing = F.sum("_net").over(account.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(_SUM)
    return (
        days.join(open_events(events).select("event_id"), "event_id", "left_semi")
        .withColumn("closing", closing)
        .select(
            "event_id", "for_account", "day", (F.col("closing") - F.col("_net")).cast(_SUM).alias("opening"),
            "money_in", "money_out", "closing", (F.col("closing") < 0).alias("overdrawn"),
        )
    )


PROFIT_COLUMNS = ("event_id", "item", "category", "amount")
LATE_COLUMNS = ("event_id", "timestamp", "date", "item", "amount")


def _upper_or_null(c: str) -> Column:
    text = F.upper(strip(c))
    return F.when(text != "", text)


def event_profit_and_loss(events: DataFrame, postings: DataFrame) -> DataFrame:
    """Sales, expenses and profit per event and category, with subtotals per event, per event type and for all.

    ``level`` names what a row sums up: ``category``, ``event``, ``type`` or ``all``. Events count
    whatever their status. Postings are summed per event and category before they meet their
    event, so the busiest event sends no more rows than others.
    """
    into = {SALES_ITEM: "sales", EXPENSE_ITEM: "expenses"}
    amt = F.coalesce("amount", _zero())
    sums = (F.sum(F.when(F.col("item") == item, amt).otherwise(_zero())).cast(_SUM).alias(name) for item, name in into.items())
    each = postings.where(F.col("item").isin(*into)).groupBy("event_id", _upper_or_null("category").alias("category")).agg(*sums)
    kinds = event_of_id(events).select("event_id", _upper_or_null("event_type").alias("event_type"))
    rolled = each.join(kinds, "event_id").rollup("event_type", "event_id", "category")
    totals = rolled.agg(F.grouping_id().alias("_depth"), *(F.sum(name).cast(_SUM).alias(name) for name in into.values()))
    level = F.element_at(F.create_map(*(F.lit(x) for x in (0, "category", 1, "event", 3, "type", 7, "all"))), F.col("_depth").cast("int"))
    return totals.select(
        level.alias("level"), "event_type", "event_id", "category", "sales", "expenses", (F.col("sales") - F.col("expenses")).cast(_SUM).alias("profit")
    )


def late_cash_restatements(events: DataFrame, postings: DataFrame) -> DataFrame:
    """Event days with sales or expenses entered after midnight: the figures of that night and those of now.

    A posting without a readable entry time counts as late. Figures are rounded as in
    ``event_daily_cashflow``, which may hide a change; the day is listed all the same.
    """
    entered, day = F.col("timestamp"), F.col("date")
    late = entered.isNull() | (entered >= F.date_add("date", 1).cast("timestamp_ntz"))
    p = postings.where(F.col("item").isin(SALES_ITEM, EXPENSE_ITEM) & day.isNotNull()).withColumn("_late", late)
    amt = F.coalesce("amount", _zero())

    def total(item: str, when: Column) -> Column:
        return F.bround(F.coalesce(F.sum(F.when((F.col("item") == item) & when, amt)), _zero()), 0).cast(_SUM)

    per_day = p.groupBy("event_id", day.alias("day")).agg(
        F.count_if("_late").alias("late"),
        total(SALES_ITEM, ~F.col("_late")).alias("sales_then"), total(SALES_ITEM, F.lit(True)).alias("sales_now"),
        (-total(EXPENSE_ITEM, ~F.col("_late"))).cast(_SUM).alias("expenses_then"), (-total(EXPENSE_ITEM, F.lit(True))).cast(_SUM).alias("expenses_now"),
        F.max(F.when(F.col("_late"), entered)).alias("last_entry"),
    )
    days = event_days(open_events(events)).select("event_id", "day")
    return per_day.where("late > 0").join(days, ["event_id", "day"], "left_semi")
