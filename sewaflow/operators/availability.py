"""Stock availability per branch and day.

A booking of a day is a rental delivered that day. It blocks every catalogue
product whose name occurs in its upper-cased ``item_1`` text, so a booking of
``POOL 10`` also blocks ``POOL 1``. Bookings block products of their own
(stripped) branch only, and only on the delivery day.

Inputs are the typed stock table (``clean_stock_list``) and rentals (typed
invoices with ``TYPE = 'INV-R'``). The days are a bounded range, because the
output grows as stock rows times days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sewaflow.functions.joins import substring_matches
from sewaflow.functions.parse import split_list, strip


def _days(first: dt.date, last: dt.date):
    return F.sequence(F.lit(first), F.lit(last))


def _bookings(rentals: DataFrame, first: dt.date, last: dt.date, by_branch: bool) -> DataFrame:
    cols = [F.col("delivery_date").alias("day"), F.upper("item_1").alias("item")]
    if by_branch:
        cols.append(strip("branch").alias("branch"))
    return rentals.where(
        F.col("delivery_date").between(F.lit(first), F.lit(last)) & F.col("item_1").isNotNull()
    ).select(*cols)


def booked_by_branch(stock: DataFrame, rentals: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(day, branch, product) for every stocked product named by a booking of that branch and day."""
    names = stock.select("branch", "product_name").distinct()
    pairs = substring_matches(_bookings(rentals, first, last, True), "item", names, "product_name", ("branch",))
    return pairs.select(F.col("t.day").alias("day"), F.col("t.branch").alias("branch"), F.col("n.product_name").alias("product_name")).distinct()


def _stock_days(stock: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return stock.withColumn("day", F.explode(_days(first, last)))


def available_by_branch(stock: DataFrame, rentals: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Stock rows free on each day: one booking blocks every repeat of its product."""
    booked = booked_by_branch(stock, rentals, first, last)
    return _stock_days(stock, first, last).join(
        booked, ["day", "branch", "product_name"], "left_anti"
    ).select("day", "row_id", "branch", "product_name")


def availability_summary(stock: DataFrame, rentals: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per day and stocked branch: sorted booked products, free products in sheet order, free count."""
    booked = booked_by_branch(stock, rentals, first, last).withColumn("is_booked", F.lit(True))
    flagged = _stock_days(stock, first, last).join(booked, ["day", "branch", "product_name"], "left")
    is_booked = F.coalesce(F.col("is_booked"), F.lit(False))
    free = F.when(~is_booked, F.struct("row_id", "product_name"))
    return (
        flagged.groupBy("day", "branch")
        .agg(
            F.sort_array(F.collect_set(F.when(is_booked, F.col("product_name")))).alias("booked"),
            F.transform(F.array_sort(F.collect_list(free)), lambda x: x["product_name"]).alias("available"),
        )
        .withColumn("available_count", F.size("available"))
    )


def extract_products(stock: DataFrame, rentals: DataFrame) -> DataFrame:
    """(rental row, catalogue product) for every product name found in the rental's items."""
    names = stock.select("product_name").distinct()
    texts = rentals.where(F.col("item_1").isNotNull()).select("row_id", F.upper("item_1").alias("item"))
    pairs = substring_matches(texts, "item", names, "product_name")
    return pairs.select(F.col("t.row_id").alias("row_id"), F.col("n.product_name").alias("product_name"))


def booked_all(stock: DataFrame, rentals: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(day, product) for every catalogue product named by some booking of the day, any branch."""
    names = stock.select("product_name").distinct()
    texts = _bookings(rentals, first, last, False).distinct()
    pairs = substring_matches(texts, "item", names, "product_name")
    return pairs.select(F.col("t.day").alias("day"), F.col("n.product_name").alias("product_name")).distinct()


def available_all(stock: DataFrame, rentals: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(day, product) for every distinct catalogue product no booking of the day names."""
    names = stock.select("product_name").distinct().withColumn("day", F.explode(_days(first, last)))
    return names.join(booked_all(stock, rentals, first, last), ["day", "product_name"], "left_anti").select(
        "day", "product_name"
    )


def catalogue_positions(stock: DataFrame) -> DataFrame:
    """Each distinct product with its first sheet row, the catalogue order."""
    return stock.groupBy("product_name").agg(F.min("row_id").alias("position"))


def unavailable_all(stock: DataFrame, rentals: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Booked products of each day with their catalogue position."""
    return booked_all(stock, rentals, first, last).join(catalogue_positions(stock), "product_name").select(
        "day", "product_name", "position"
    )


def product_catalog(stock: DataFrame, by_branch: bool = True) -> DataFrame:
    """Each branch's products in sheet order, repeats kept.

    With ``by_branch=False``: the distinct products of all branches, each with
    the sheet row where it first appears, which gives the catalogue order.
    """
    if not by_branch:
        return catalogue_positions(stock)
    listed = F.array_sort(F.collect_list(F.struct("row_id", "product_name")))
    return (
        stock.groupBy("branch")
        .agg(F.transform(listed, lambda x: x["product_name"]).alias("products"))
        .withColumn("n", F.size("products"))
    )


def branch_list(stock: DataFrame, rentals: DataFrame) -> DataFrame:
    """Distinct branches of the stock (stripped) and of the rentals (as written)."""
    s = stock.select(F.lit("stock").alias("source"), "branch").distinct()
    r = rentals.where(F.col("branch").isNotNull()).select(F.lit("rentals").alias("source"), "branch").distinct()
    return s.unionByName(r)


def bookings_on_date(rentals: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rentals delivered on each day of the range."""
    return rentals.where(F.col("delivery_date").between(F.lit(first), F.lit(last))).select(
        F.col("delivery_date").alias("day"), "row_id", "branch", "item_1"
    )


def branch_rentals(rentals: DataFrame, branch: str | None = None) -> DataFrame:
    """Rentals of one branch by exact match (spaces and case count), or all rentals."""
    out = rentals if branch is None else rentals.where(F.col("branch") == F.lit(branch))
    return out.select("row_id", "branch", "delivery_date")


def resolve_order_items(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Each order's items checked against the catalogue of its resolved branch.

    The branch is the order's stripped branch when the stock lists it, else the
    first stocked branch in sort order. Items are the comma-separated tokens of
    ``item_1``, stripped, empty tokens kept; an item is in the catalogue when
    its upper-cased text equals a product stocked at that branch.
    """
    branches = stock.select(F.col("branch").alias("_branch")).distinct().withColumn("_known", F.lit(True))
    fallback = stock.select(F.min("branch")).scalar()
    o = orders.select("row_id", strip("branch").alias("_branch"), "item_1").join(
        branches, "_branch", "left"
    )
    resolved = F.when(F.col("_known"), F.col("_branch")).otherwise(fallback)
    items = o.select(
        "row_id",
        resolved.alias("branch"),
        F.posexplode(split_list("item_1", drop_empty=False)).alias("position", "item"),
    )
    catalog = stock.select("branch", F.col("product_name").alias("_product")).distinct().withColumn(
        "_listed", F.lit(True)
    )
    return (
        items.withColumn("_product", F.upper("item"))
        .join(catalog, ["branch", "_product"], "left")
        .select(
            "row_id",
            F.col("position").cast("int").alias("position"),
            "item",
            "branch",
            F.coalesce(F.col("_listed"), F.lit(False)).alias("in_catalog"),
        )
    )


def branch_utilisation(stock: DataFrame, rentals: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per stocked branch: stock-row days in the range, how many were booked, and the share."""
    booked = booked_by_branch(stock, rentals, first, last).withColumn("_booked", F.lit(True))
    flagged = _stock_days(stock, first, last).join(booked, ["day", "branch", "product_name"], "left")
    return (
        flagged.groupBy("branch")
        .agg(F.count("*").alias("product_days"), F.count_if(F.col("_booked").isNotNull()).alias("booked_days"))
        .withColumn("utilisation", F.col("booked_days") / F.col("product_days"))
    )


def double_bookings(stock: DataFrame, rentals: DataFrame) -> DataFrame:
    """Stocked products that two or more rentals name for the same branch and day.

    Here an item names only the product it equals (``POOL 10`` does not claim ``POOL 1``), and a
    product repeated in one rental or in the stock list counts once. Quotations hold stock too.
    """
    items = F.array_distinct(F.transform(split_list("item_1", drop_empty=True), F.upper))
    claims = rentals.where(F.col("delivery_date").isNotNull()).select(
        F.col("delivery_date").alias("day"), strip("branch").alias("branch"), F.explode(items).alias("product_name"),
        "row_id", (F.col("type_status") == "Invoice").alias("_invoice"),
    )
    return (
        claims.join(stock.select("branch", "product_name").distinct(), ["branch", "product_name"], "left_semi")
        .groupBy("day", "branch", "product_name")
        .agg(
            F.count("*").alias("rentals"),
            F.count_if("_invoice").alias("invoices"),
            F.sort_array(F.collect_list("row_id")).alias("row_ids"),
        )
        .where("rentals >= 2")
    )


def rented_together(stock: DataFrame, rentals: DataFrame) -> DataFrame:
    """Pairs of catalogue products that rentals name together, and how much more often than chance.

    An item names only the product it equals, at any branch, and counts once in a rental. ``lift``
    is the number of rentals with both, over what it would be if customers chose them independently.
    """
    items = F.array_distinct(F.transform(split_list("item_1", drop_empty=True), F.upper))
    named = rentals.select("row_id", F.explode(items).alias("product")).join(
        stock.select(F.col("product_name").alias("product")).distinct(), "product", "left_semi"
    )
    each = named.groupBy("row_id").agg(F.sort_array(F.collect_set("product")).alias("products"))
    later = F.transform("products", lambda a, i: F.transform(F.slice("products", i + 2, F.size("products")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    pairs = each.select(F.explode(F.flatten(later)).alias("p")).groupBy("p.a", "p.b").agg(F.count("*").alias("together"))
    single = each.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    both = pairs.join(single.select(F.col("product").alias("a"), F.col("n").alias("rentals_a")), "a").join(
        single.select(F.col("product").alias("b"), F.col("n").alias("rentals_b")), "b"
    )
    lift = F.col("together").cast("double") * each.select(F.count("*")).scalar() / (F.col("rentals_a") * F.col("rentals_b"))
    return both.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "together", "rentals_a", "rentals_b", lift.alias("lift"))
