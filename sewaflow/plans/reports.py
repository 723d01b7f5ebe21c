"""Report sets: the sales dashboard, the event cash page, the work lists, the nightly refresh.

Each job writes every report as its own table under one version folder and
names the version current only when all are written, so a failed run leaves
the previous reports readable. It returns one row per report with its row
count, read back from what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sewaflow.functions import row_sets
from sewaflow.operators import availability, calendars, cleaning, ledger, receivables, sales
from sewaflow.plans.exports import REPORT_AS_OF, REPORT_WEEK, Exports
from sewaflow.sources.sinks import Publication, append_run, appended, case_kept, path_exists, subfolders
from sewaflow.sources.tables import new_run_dir

# Columns of typed rentals the dashboard reports read.
_DASHBOARD_COLUMNS = (
    "row_id", "delivery_date", "branch", "item_1", "nama_pelanggan", "salesperson", "invoice_num", "total",
    "outstanding_payment",
)


def _counts(spark: SparkSession, pub: Publication, label: str) -> DataFrame:
    with case_kept(spark):  # the salesperson matrix has a column for each name as written
        rows = [(name, spark.read.parquet(path).count()) for name, path in pub.written.items()]
    return spark.createDataFrame(rows, f"{label} string, rows bigint")


def write_sales_dashboard(pub: Publication, rentals: DataFrame, as_of: dt.datetime, prefix: str = "") -> None:
    """Write the KPI row and six reports from one typed rentals input, persisted once."""
    shared = rentals.select(*_DASHBOARD_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    shared.count()
    monthly = sales.salesperson_monthly(shared)
    reports = {
        "dashboard_kpis": sales.dashboard_kpis(shared, as_of),
        "upcoming_rentals": sales.upcoming_rentals(shared, as_of),
        "branch_sales": sales.branch_sales(shared),
        "salesperson_monthly": monthly,
        "salesperson_pivot": sales.salesperson_pivot(monthly),
        "outstanding_invoices": sales.outstanding_invoices(shared),
        "monthly_revenue": sales.monthly_revenue(shared),
    }
    pub.write_many({prefix + name: df for name, df in reports.items()})
    shared.unpersist()


def sales_dashboard(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """The admin sales dashboard for all rentals; returns (report, rows).

    Given the output folder of the jobs that quote and confirm, it reports from the
    invoices as they left them and is published there.
    """
    pub = Publication(spark, f"{out_dir}/sales_dashboard" if out_dir else new_run_dir(spark, "sales_dashboard"))
    invoices = Exports(spark, source_dir, out_dir).invoices
    if out_dir and path_exists(spark, f"{out_dir}/snapshots/CURRENT"):
        invoices = cleaning.clean_invoice_list(Publication.current(spark, f"{out_dir}/snapshots", "invoices"))
    write_sales_dashboard(pub, sales.rental_invoices(invoices), as_of)
    pub.commit()
    return _counts(spark, pub, "report")


def write_event_cash_report(pub: Publication, events: DataFrame, postings: DataFrame, prefix: str = "") -> str:
    """Write daily flow, balances, totals and latest postings from one scan of the ledger."""
    parts = ledger.cash_report_parts(events, postings)
    base = parts.pop("_base")
    base.count()
    pub.write_many({prefix + name: df for name, df in parts.items()})
    base.unpersist()
    return pub.written[prefix + "event_totals"]


def event_cash_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The event cash-flow page for every open event; returns the written totals.

    Given the output folder of the jobs that register and post, it counts what they added
    and is published there.
    """
    pub = Publication(spark, f"{out_dir}/event_cash_report" if out_dir else new_run_dir(spark, "event_cash_report"))
    x = Exports(spark, source_dir, out_dir)
    totals = write_event_cash_report(pub, x.events, x.ledger(*ledger.REPORT_COLUMNS))
    pub.commit()
    return spark.read.parquet(totals)


def write_worklists(
    pub: Publication, invoices: DataFrame, orders: DataFrame, as_of: dt.datetime, prefix: str = ""
) -> DataFrame:
    lists = {
        "to_deliver": receivables.invoices_to_deliver(invoices, as_of),
        "pending_payment": receivables.invoices_pending_payment(invoices, as_of),
        "open_quotation": receivables.open_quotations(orders, as_of),
    }
    pub.write_many({prefix + name: df for name, df in lists.items()})
    return receivables.salesperson_worklists(invoices, orders, as_of)


def salesperson_worklists(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Every salesperson's three work lists, each written as its own table; returns their union."""
    pub = Publication(spark, new_run_dir(spark, "salesperson_worklists"))
    x = Exports(spark, source_dir)
    union = write_worklists(pub, x.invoices, x.orders, as_of)
    pub.write("salesperson_worklists", union)
    pub.commit()
    return spark.read.parquet(pub.written["salesperson_worklists"])


def refresh_all_reports(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Nightly run: land the five exports as typed tables, then rebuild every report from them.

    Reports read the written typed tables, not the exports, so each export is
    parsed once. Every table of the run is written under one version folder,
    which becomes current only at the end. Returns (output, rows) for every
    query output written.
    """
    root = out_dir or new_run_dir(spark, "refresh_all_reports")
    pub = Publication(spark, root)
    x = Exports(spark, source_dir)
    typed = {
        "clean_invoice_list": x.invoices,
        "clean_order_list": x.orders,
        "clean_stock_list": x.stock,
        "clean_event_list": x.event_table,
        "clean_event_txns": x.postings,
    }
    partition_by = {"clean_invoice_list": "delivery_month", "clean_event_txns": "business_month"}
    month_of = {"delivery_month": "delivery_date", "business_month": "date"}
    landing = {}
    for name, df in typed.items():
        part = partition_by.get(name)
        if part:
            # Month folders let reports that read a few days skip the rest of the table; a range
            # partition on (month, row) spreads a busy month over several tasks, in sheet order.
            df = df.withColumn(part, F.date_format(month_of[part], "yyyy-MM")).repartitionByRange(part, "row_id")
        landing[name] = (df, [part]) if part else df
    pub.write_many(landing)
    t = {
        name: spark.read.parquet(path).drop(*partition_by.values()) if name in partition_by else spark.read.parquet(path)
        for name, path in pub.written.items()
    }
    week_months = [F.date_format(F.lit(d), "yyyy-MM") for d in REPORT_WEEK]
    invoices, orders, stock = t["clean_invoice_list"], t["clean_order_list"], t["clean_stock_list"]
    events, postings = t["clean_event_list"], t["clean_event_txns"]
    rentals = sales.rental_invoices(invoices)
    dated = sales.rental_invoices(invoices, dated=True)
    counts: dict[str, int] = {name: spark.read.parquet(p).count() for name, p in pub.written.items()}

    write_sales_dashboard(pub, rentals, as_of, prefix="sales_dashboard/")
    counts["sales_dashboard"] = sum(1 for name in pub.written if name.startswith("sales_dashboard/"))

    union = write_worklists(pub, invoices, orders, as_of, prefix="salesperson_worklists/")
    counts["salesperson_worklists"] = spark.read.parquet(pub.write("salesperson_worklists/all", union)).count()

    week_rentals = sales.rental_invoices(
        spark.read.parquet(pub.written["clean_invoice_list"])
        .where(F.col("delivery_month").between(*week_months))
        .drop("delivery_month")
    )
    reports = {
        "availability_summary": availability.availability_summary(stock, week_rentals, *REPORT_WEEK),
        "schedule_calendar": calendars.schedule_calendar(dated, rentals),
        "public_calendar": calendars.public_calendar(dated),
        "month_grid": calendars.month_grid(dated, rentals, as_of),
    }
    for name, path in pub.write_many(reports).items():
        counts[name] = spark.read.parquet(path).count()

    totals = write_event_cash_report(pub, events, postings, prefix="event_cash_report/")
    counts["event_cash_report"] = spark.read.parquet(totals).count()

    pub.commit()
    return spark.createDataFrame(sorted(counts.items()), "output string, rows bigint")


def refresh_ledger(delivery: DataFrame, events: DataFrame, out_dir: str) -> tuple[int, DataFrame]:
    """Add a delivery of raw postings to the lasting ledger in ``out_dir`` and publish its event totals anew.

    Only the new postings are read. Which rows the ledger holds is known from sets of their
    numbers, and the report adds up the signed sums that each delivery left per event, day and
    account. Postings already stored are skipped, so a delivery sent twice adds nothing. The
    earlier report stays readable until the new one is complete. Returns the rows added and
    the report.
    """
    spark = delivery.sparkSession
    _sum_up_deliveries(spark, out_dir)
    postings = cleaning.clean_event_txns(delivery)
    known = appended(spark, f"{out_dir}/rows")
    fresh = postings if known is None else row_sets.rows_outside(postings, row_sets.joined_sets(known))
    added = append_run(fresh, f"{out_dir}/ledger")
    _sum_up_deliveries(spark, out_dir)
    pub = Publication(spark, f"{out_dir}/report")
    rollup = ledger.joined_rollups(appended(spark, f"{out_dir}/sums"))
    path = pub.write("event_totals", ledger.totals_from_rollup(events, rollup))
    pub.commit()
    return added.count(), spark.read.parquet(path)


def _sum_up_deliveries(spark: SparkSession, out_dir: str) -> None:
    """Write row numbers and sums of the stored deliveries that lack them: a new one, or one whose refresh was stopped."""
    stored = subfolders(spark, f"{out_dir}/ledger", "run=", complete=True)
    for name, summary in (("rows", row_sets.row_set), ("sums", ledger.ledger_rollup)):
        done = set(subfolders(spark, f"{out_dir}/{name}", "run=", complete=True))
        for run in sorted(set(stored) - done):
            append_run(summary(appended(spark, f"{out_dir}/ledger", [run])), f"{out_dir}/{name}", run)
