"""Standard jobs over one folder of exports.

Each job takes a SparkSession and the folder holding the exports
(``invoice_list.parquet``, ``stock_list.parquet`` ...), and returns the result
as a lazy DataFrame; jobs that must write tables do so under the shared work
folder and return what they wrote. Reports use the standard report clock
``REPORT_AS_OF`` and week ``REPORT_WEEK`` unless told otherwise.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sewaflow.operators import audit, availability, calendars, cleaning, events, ledger, orders, receivables, sales
from sewaflow.plans.exports import REPORT_AS_OF, REPORT_WEEK, Exports
from sewaflow.sources import sheets, sinks
from sewaflow.sources.tables import new_run_dir

Week = tuple[dt.date, dt.date]


def _written(df: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    """Write ``df`` to a new folder of ``out_dir`` (default: the shared work folder); return the written table."""
    path = f"{out_dir.rstrip('/')}/{job}/run={uuid.uuid4().hex}" if out_dir else new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Landing ------------------------------------------------------------------


def clean_invoice_list(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The invoice sheet as a typed table, one row per sheet row."""
    return _written(Exports(spark, source_dir).invoices, "clean_invoice_list", out_dir)


def clean_order_list(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The order-book sheet as a typed table, one row per sheet row."""
    return _written(Exports(spark, source_dir).orders, "clean_order_list", out_dir)


def clean_stock_list(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Listed branch products: active rows, stripped branch, upper-cased product."""
    return _written(Exports(spark, source_dir).stock, "clean_stock_list", out_dir)


def clean_event_list(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The event sheet as a typed table, identical rows once."""
    return _written(Exports(spark, source_dir).event_table, "clean_event_list", out_dir)


def clean_event_txns(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The posting log as a typed ledger, re-delivered rows once."""
    return _written(Exports(spark, source_dir).postings, "clean_event_txns", out_dir)


def coerce_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice money text read two ways: junk as 0 and junk as NULL."""
    return cleaning.coerce_numeric(Exports(spark, source_dir).raw("invoice_list"))


def coerce_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery dates and creation times of both document sheets, parsed per row."""
    x = Exports(spark, source_dir)
    return cleaning.coerce_dates(x.raw("invoice_list"), x.raw("order_list"))


# Availability and catalogue -------------------------------------------------


def availability_summary(spark: SparkSession, source_dir: str, week: Week = REPORT_WEEK) -> DataFrame:
    """Per day of the week and stocked branch: booked products, free products, free count."""
    x = Exports(spark, source_dir)
    return availability.availability_summary(x.stock, x.rentals, *week)


def extract_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue products named in each rental's items (substring match)."""
    x = Exports(spark, source_dir)
    return availability.extract_products(x.stock, x.rentals)


def booked_by_branch(spark: SparkSession, source_dir: str, week: Week = REPORT_WEEK) -> DataFrame:
    """Stocked products of each branch booked on each day of the week."""
    x = Exports(spark, source_dir)
    return availability.booked_by_branch(x.stock, x.rentals, *week)


def available_by_branch(spark: SparkSession, source_dir: str, week: Week = REPORT_WEEK) -> DataFrame:
    """Stock rows of each branch still free on each day of the week."""
    x = Exports(spark, source_dir)
    return availability.available_by_branch(x.stock, x.rentals, *week)


def bookings_on_date(spark: SparkSession, source_dir: str, week: Week = REPORT_WEEK) -> DataFrame:
    """Rentals delivered on each day of the week."""
    return availability.bookings_on_date(Exports(spark, source_dir).rentals, *week)


def branch_rentals(spark: SparkSession, source_dir: str, branch: str | None = "Central") -> DataFrame:
    """Rentals of one branch by exact name (default Central)."""
    return availability.branch_rentals(Exports(spark, source_dir).rentals, branch)


def booked_all(spark: SparkSession, source_dir: str, week: Week = REPORT_WEEK) -> DataFrame:
    """Catalogue products named by any booking of each day, any branch."""
    x = Exports(spark, source_dir)
    return availability.booked_all(x.stock, x.rentals, *week)


def available_all(spark: SparkSession, source_dir: str, week: Week = REPORT_WEEK) -> DataFrame:
    """Catalogue products named by no booking of each day, any branch."""
    x = Exports(spark, source_dir)
    return availability.available_all(x.stock, x.rentals, *week)


def unavailable_all(spark: SparkSession, source_dir: str, week: Week = REPORT_WEEK) -> DataFrame:
    """Booked catalogue products of each day with their catalogue position."""
    x = Exports(spark, source_dir)
    return availability.unavailable_all(x.stock, x.rentals, *week)


def product_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each branch's products in sheet order, repeats kept."""
    return availability.product_catalog(Exports(spark, source_dir).stock)


def branch_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct branches of the stock and of the rentals."""
    x = Exports(spark, source_dir)
    return availability.branch_list(x.stock, x.rentals)


def resolve_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's items checked against its resolved branch's catalogue."""
    x = Exports(spark, source_dir)
    return availability.resolve_order_items(x.orders, x.stock)


# Calendars -----------------------------------------------------------------


def public_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Public delivery calendar entries, without customer or money fields."""
    return calendars.public_calendar(Exports(spark, source_dir).dated)


def branch_colors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schedule colour of each branch by order of first appearance."""
    return calendars.branch_colors(Exports(spark, source_dir).rentals)


def schedule_calendar(spark: SparkSession, source_dir: str, branch: str | None = None) -> DataFrame:
    """Branch schedule entries with colour and details per dated rental."""
    x = Exports(spark, source_dir)
    dated = sales.rental_invoices(cleaning.clean_invoice_list(x.raw("invoice_list"), total_text=True), dated=True)
    return calendars.schedule_calendar(dated, x.rentals, branch)


def month_grid(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Every day of the report month with its bookings' labels and colours."""
    x = Exports(spark, source_dir)
    return calendars.month_grid(x.dated, x.rentals, as_of)


def bookings_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated rentals grouped per delivery day in sheet order."""
    return calendars.bookings_by_date(Exports(spark, source_dir).dated)


# Sales ---------------------------------------------------------------------


def rental_invoices(spark: SparkSession, source_dir: str, dated: bool = True) -> DataFrame:
    """Rental documents, by default only those with a delivery date."""
    out = sales.rental_invoices(Exports(spark, source_dir).invoices, dated)
    return out.select("row_id", "quotation_num", "invoice_num", "branch", "delivery_date")


def dashboard_kpis(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Headline figures for the report month: orders, sales, outstanding, upcoming."""
    return sales.dashboard_kpis(Exports(spark, source_dir).rentals, as_of)


def branch_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time sales per branch exactly as written."""
    return sales.branch_sales(Exports(spark, source_dir).rentals)


def salesperson_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per salesperson and month over the last six delivery months."""
    return sales.salesperson_monthly(Exports(spark, source_dir).rentals)


def salesperson_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-by-salesperson sales matrix over the last six delivery months."""
    return sales.salesperson_pivot(sales.salesperson_monthly(Exports(spark, source_dir).rentals))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per delivery month, undated rentals in their own bucket."""
    return sales.monthly_revenue(Exports(spark, source_dir).rentals)


def latest_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals of the six months ending at the latest delivery month."""
    out = sales.latest_months(Exports(spark, source_dir).rentals)
    return out.select("row_id", "delivery_date", "salesperson", "branch", "total")


def upcoming_rentals(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Rentals to deliver in the week after the report clock."""
    return sales.upcoming_rentals(Exports(spark, source_dir).rentals, as_of)


def outstanding_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals with money owed, earliest delivery first."""
    return sales.outstanding_invoices(Exports(spark, source_dir).rentals)


def approx_customer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers per branch and delivery month."""
    return sales.approx_customer_counts(Exports(spark, source_dir).rentals)


def order_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of rental totals per branch."""
    return sales.order_total_quantiles(Exports(spark, source_dir).rentals)


# Receivables and documents ---------------------------------------------------


def invoices_to_deliver(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Owed invoices whose delivery is still ahead, for every salesperson."""
    return receivables.invoices_to_deliver(Exports(spark, source_dir).invoices, as_of)


def invoices_pending_payment(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Owed invoices whose delivery has passed, for every salesperson."""
    return receivables.invoices_pending_payment(Exports(spark, source_dir).invoices, as_of)


def open_quotations(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Unconfirmed quotations, flagged when expired."""
    return receivables.open_quotations(Exports(spark, source_dir).orders, as_of)


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report text lines of confirmed invoices."""
    return receivables.document_lines(Exports(spark, source_dir).invoices)


def next_quotation_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next free quotation number of every month with orders."""
    return receivables.next_quotation_number(Exports(spark, source_dir).orders)


def next_invoice_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next free invoice number of every month with orders."""
    return receivables.next_invoice_number(Exports(spark, source_dir).orders)


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Document numbers held by more than one order."""
    return receivables.duplicate_documents(Exports(spark, source_dir).orders)


def order_invoice_reconciliation(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per document number: counts in both tables and whether their first rows agree."""
    x = Exports(spark, source_dir)
    return _written(receivables.order_invoice_reconciliation(x.orders, x.invoices), "order_invoice_reconciliation", out_dir)


# Ledger --------------------------------------------------------------------


def active_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event rows open for posting."""
    return ledger.active_events(Exports(spark, source_dir).event_table)


def signed_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every posting with its signed total."""
    return ledger.signed_ledger(Exports(spark, source_dir).ledger(*ledger.SIGNED_COLUMNS))


def event_transactions(spark: SparkSession, source_dir: str, item: str | None = None) -> DataFrame:
    """Postings of open events, optionally of one item."""
    x = Exports(spark, source_dir)
    return ledger.event_transactions(x.events, x.ledger(*ledger.SIGNED_COLUMNS, "date", "item"), item)


def event_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per day of each event, with the event's length."""
    return ledger.event_days(ledger.event_of_id(Exports(spark, source_dir).events))


def event_daily_cashflow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily rounded sales and expenses of each open event."""
    x = Exports(spark, source_dir)
    return ledger.event_daily_cashflow(x.events, x.ledger(*ledger.ROLLUP_COLUMNS))


def account_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance per open event and account, flagged when negative."""
    x = Exports(spark, source_dir)
    return ledger.account_balances(x.events, x.ledger(*ledger.ROLLUP_COLUMNS))


def event_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per open event: total sales, total expenses, closing balance."""
    x = Exports(spark, source_dir)
    return ledger.event_totals(x.events, x.ledger(*ledger.ROLLUP_COLUMNS))


def latest_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most recently entered postings of each event."""
    return ledger.latest_transactions(Exports(spark, source_dir).ledger(*ledger.LATEST_COLUMNS))


def first_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each active event name resolved to its first active row."""
    return ledger.first_match(Exports(spark, source_dir).events)


def ledger_quality(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Postings that break posting rules, with every rule broken."""
    x = Exports(spark, source_dir)
    return _written(ledger.ledger_quality(x.ledger(*ledger.QUALITY_COLUMNS), x.events), "ledger_quality", out_dir)


def duplicate_txn_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posting ids shared by distinct postings."""
    return ledger.duplicate_txn_ids(Exports(spark, source_dir).ledger("txn_id"))


def posting_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One report text line per posting."""
    return ledger.posting_lines(Exports(spark, source_dir).raw("event_txns"))


# Pricing, numbering, requests -------------------------------------------------


def price_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subtotal, tax and total of every quote request."""
    return orders.price_orders(Exports(spark, source_dir).raw("quote_requests"))


def delivery_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default delivery fee by drop point and the charged fee of every quote request."""
    return orders.delivery_fees(Exports(spark, source_dir).raw("quote_requests"))


def quotation_expiry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expiry date of every quote request."""
    return orders.quotation_expiry(Exports(spark, source_dir).raw("quote_requests"))


def reprice_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subtotal and total of every confirmation from edited and stored prices."""
    x = Exports(spark, source_dir)
    return orders.reprice_orders(x.raw("confirm_requests"), x.orders)


def assign_document_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quotation and invoice numbers for every quote request, continuing each month's counters."""
    x = Exports(spark, source_dir)
    return orders.assign_document_numbers(x.raw("quote_requests"), x.orders)


def default_txn_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business date of every posting request, filled when missing."""
    x = Exports(spark, source_dir)
    return events.default_txn_date(x.raw("txn_requests"), x.events)


def record_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retry-stable ids of new events and postings."""
    x = Exports(spark, source_dir)
    return events.record_ids(x.raw("event_requests"), x.raw("txn_requests"))


def login_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every login attempt labelled accepted or refused, admins flagged."""
    x = Exports(spark, source_dir)
    return audit.login_audit(x.raw("login_attempts"), x.raw("user_list"))


def append_by_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """The posting log with every posting request appended by column name."""
    x = Exports(spark, source_dir)
    combined, _ = sinks.append_by_header(x.raw("txn_requests"), x.raw("event_txns"))
    return combined


# Further reports -------------------------------------------------------------


def receivables_aging(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Money owed per salesperson, branch and age since delivery."""
    return receivables.receivables_aging(Exports(spark, source_dir).invoices, as_of)


def ledger_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings whose stored total disagrees with the signed amount."""
    x = Exports(spark, source_dir)
    return ledger.ledger_total_mismatches(x.ledger("event_id", "txn_id", "type", "amount", "total"))


def branch_utilisation(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Share of stock-row days booked per branch over the month of ``as_of``."""
    x = Exports(spark, source_dir)
    first = as_of.date().replace(day=1)
    last = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    return availability.branch_utilisation(x.stock, x.rentals, first, last)


def account_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily statement of every account of the open events."""
    x = Exports(spark, source_dir)
    return ledger.account_statements(x.events, x.ledger(*ledger.STATEMENT_COLUMNS))


def event_profit_and_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, expenses and profit by category of each event, with subtotals."""
    x = Exports(spark, source_dir)
    return ledger.event_profit_and_loss(x.events, x.ledger(*ledger.PROFIT_COLUMNS))


def late_cash_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event days whose cash figures changed by postings entered after the day."""
    x = Exports(spark, source_dir)
    return ledger.late_cash_restatements(x.events, x.ledger(*ledger.LATE_COLUMNS))


def rented_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that customers rent together more often than chance."""
    x = Exports(spark, source_dir)
    return availability.rented_together(x.stock, x.rentals)


def double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that two or more rentals claim at one branch on one day, over all dates."""
    x = Exports(spark, source_dir)
    return availability.double_bookings(x.stock, x.dated)


def document_quality(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order-book documents that break rules of the quotation form, written for review."""
    return _written(receivables.document_quality(Exports(spark, source_dir).raw("order_list")), "document_quality", out_dir)


def quotation_conversion(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """How many quotations each salesperson turned into invoices, by month quoted."""
    return receivables.quotation_conversion(Exports(spark, source_dir).orders, as_of)


def land_stock_exports(exports: list[DataFrame], out_dir: str | None = None) -> DataFrame:
    """Stock exports of differing layouts as one typed branch catalogue.

    Columns are found by name, whatever their order, padding and case; every product of an
    export without an ``active`` column is listed.
    """
    parts = [cleaning.clean_stock_list(sheets.normalize_headers(e, lower=True)[0]) for e in exports]
    return _written(reduce(DataFrame.unionByName, parts).withColumn("row_id", F.col("row_id").cast("long")), "land_stock_exports", out_dir)
