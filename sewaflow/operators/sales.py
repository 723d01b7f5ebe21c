"""Sales reports over rentals: KPIs, revenue by branch, salesperson and month.

Rentals are invoice-table documents with ``TYPE = 'INV-R'`` exactly. Quotations
are written with that type too, so they count as sales until a caller filters
on ``type_status``. Delivery dates compare as midnight timestamps against the
report clock ``as_of``, which keeps its time of day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sewaflow.functions.parse import strip

_SUM = "decimal(38,2)"
def _zero():
    return F.lit(0).cast("decimal(18,2)")


def rental_invoices(invoices: DataFrame, dated: bool = False) -> DataFrame:
    """Rental documents; with ``dated``, only those with a readable delivery date."""
    out = invoices.where(F.col("TYPE") == "INV-R")
    return out.where(F.col("delivery_date").isNotNull()) if dated else out


def _at_midnight(c: str = "delivery_date"):
    return F.col(c).cast("timestamp_ntz")


def _ts(value: dt.datetime):
    """A wall-clock literal, independent of the Python and session time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _sales(c: str = "total"):
    """Sales views count junk money as 0."""
    return F.coalesce(F.col(c), _zero())


def dashboard_kpis(rentals: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """One row: orders and sales from the month start on, total outstanding, upcoming deliveries."""
    month_start = as_of.replace(day=1)
    delivered = _at_midnight()
    this_month = delivered >= _ts(month_start)
    upcoming = delivered.between(_ts(as_of), _ts(as_of + dt.timedelta(days=days)))
    return rentals.agg(
        F.count_if(this_month).alias("orders"),
        F.coalesce(F.sum(F.when(this_month, _sales())), _zero()).cast(_SUM).alias("sales"),
        F.coalesce(F.sum(_sales("outstanding_payment")), _zero()).cast(_SUM).alias("outstanding"),
        F.count_if(upcoming).alias("upcoming"),
    )


def kpi_lines(kpis: DataFrame) -> DataFrame:
    """The KPI row as dashboard text: counts as written, money grouped to whole units."""
    from sewaflow.functions.text import kpi_text

    return kpis.select(
        F.col("orders").cast("string").alias("orders"),
        F.concat(F.lit("RM "), kpi_text("sales")).alias("sales"),
        F.concat(F.lit("RM "), kpi_text("outstanding")).alias("outstanding"),
        F.col("upcoming").cast("string").alias("upcoming"),
    )


def branch_sales(rentals: DataFrame) -> DataFrame:
    """All-time sales per branch exactly as written; NULL is a branch of its own."""
    return rentals.groupBy("branch").agg(F.sum(_sales()).cast(_SUM).alias("sales"))


def latest_months(rentals: DataFrame, months: int = 6) -> DataFrame:
    """Rentals delivered in the ``months`` calendar months ending at the latest delivery month.

    The latest month is a scalar subquery, computed once and folded into the
    filter, so no rental is joined or collected to find it.
    """
    month = F.trunc("delivery_date", "month")
    latest = rentals.select(F.max(month)).scalar()
    return rentals.where(month.between(F.add_months(latest, 1 - months), latest))


def salesperson_monthly(rentals: DataFrame, months: int = 6) -> DataFrame:
    """Sales per (month, salesperson) over the last ``months`` delivery months."""
    return (
        latest_months(rentals, months)
        .groupBy(F.date_format("delivery_date", "yyyy-MM").alias("month"), "salesperson")
        .agg(F.sum(_sales()).cast(_SUM).alias("sales"))
    )


def salesperson_pivot(monthly: DataFrame, salespeople: list[str] | None = None) -> DataFrame:
    """``salesperson_monthly`` as a month-by-salesperson matrix, gaps filled with 0.

    Pass ``salespeople`` to fix the columns; otherwise they are the distinct
    non-null salespeople of ``monthly`` (one small distinct query), in name order.
    """
    named = monthly.where(F.col("salesperson").isNotNull())
    if salespeople is None:
        salespeople = [r[0] for r in named.select("salesperson").distinct().orderBy("salesperson").collect()]
    # Values are picked by comparison, not by column name, so names that differ only in case stay apart.
    columns = [
        F.coalesce(F.max(F.when(F.col("salesperson") == F.lit(s), F.col("sales"))), F.lit(0).cast(_SUM)).alias(s)
        for s in salespeople
    ]
    return named.groupBy("month").agg(F.count("*").alias("_n"), *columns).drop("_n").orderBy("month")


def monthly_revenue(rentals: DataFrame) -> DataFrame:
    """Sales per delivery month (``yyyy-MM``); undated rentals form the NULL month."""
    return rentals.groupBy(F.date_format("delivery_date", "yyyy-MM").alias("month")).agg(
        F.sum(_sales()).cast(_SUM).alias("sales")
    )


def upcoming_rentals(rentals: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Rentals delivered in ``[as_of, as_of + days]``, by delivery date then row."""
    window = _at_midnight().between(_ts(as_of), _ts(as_of + dt.timedelta(days=days)))
    return (
        rentals.where(window)
        .select("row_id", "delivery_date", "branch", "item_1", "nama_pelanggan", "salesperson")
        .orderBy("delivery_date", "row_id")
    )


def outstanding_invoices(rentals: DataFrame) -> DataFrame:
    """Rentals with money owed, earliest delivery first, undated last."""
    return (
        rentals.where(F.col("outstanding_payment") > 0)
        .select("row_id", "invoice_num", "salesperson", "branch", "total", "outstanding_payment", "delivery_date")
        .orderBy(F.asc_nulls_last("delivery_date"), "row_id")
    )


def approx_customer_counts(rentals: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct customers per (branch, delivery month).

    Uses mergeable HLL sketches, built map-side, so a hot branch never moves
    its customer names through one task. Small groups are counted exactly by
    the sketch's list mode; with ``lg_k = 14`` large ones are within about
    0.8% (one standard error). A blank name is a customer too, which sketches would
    skip as empty text, so every name gets a sign in front.
    """
    customer = F.concat(F.lit("="), F.lower(strip("nama_pelanggan")))
    return rentals.groupBy("branch", F.date_format("delivery_date", "yyyy-MM").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(customer, lg_k)).cast("double").alias("customers")
    )


def order_total_quantiles(rentals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of rental totals per branch."""
    total = F.col("total").cast("double")
    q = F.percentile_approx(total, [0.5, 0.9], accuracy)
    return rentals.groupBy("branch").agg(F.count("total").alias("n"), q.alias("_q")).select(
        "branch", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )
