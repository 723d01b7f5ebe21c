"""Delivery calendars: public entries, branch schedule and the month grid.

Dated rentals are rentals with a readable delivery date. Branch colours follow
the order in which branches first appear among all rentals (dated or not).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sewaflow.functions.parse import plain_number

# Colours of the first five branches seen on the schedule, then the default.
PALETTE = ("#18c936", "#f39c12", "#3498db", "#9b59b6", "#e74c3c")
DEFAULT_COLOR = "#18c936"
# Colours of public calendar entries.
PUBLIC_COLORS = {"background_color": "#4caf50", "border_color": "#4caf50", "text_color": "#ffffff"}


def _text(c: str):
    return F.coalesce(F.col(c), F.lit(""))


def _iso(c: str = "delivery_date"):
    return F.date_format(c, "yyyy-MM-dd")


def public_calendar(dated: DataFrame) -> DataFrame:
    """One entry per dated rental: ``{item_1} ({invoice_num})``, no customer or money field."""
    title = F.concat(_text("item_1"), F.lit(" ("), _text("invoice_num"), F.lit(")"))
    return dated.select(
        "row_id",
        title.alias("title"),
        _iso().alias("start"),
        _iso().alias("end"),
        *[F.lit(v).alias(k) for k, v in PUBLIC_COLORS.items()],
    )


def branch_colors(rentals: DataFrame) -> DataFrame:
    """Each branch value (NULL included) with its first row, rank of first appearance and colour.

    The window ranks the distinct branch values only, a table as small as the
    number of branch spellings, never the rentals themselves.
    """
    firsts = rentals.groupBy("branch").agg(F.min("row_id").alias("first_row"))
    slot = F.row_number().over(Window.orderBy("first_row"))
    palette = F.array(*[F.lit(c) for c in PALETTE])
    color = F.when(F.col("branch").isNull(), F.lit(DEFAULT_COLOR)).otherwise(
        F.coalesce(F.try_element_at(palette, F.col("slot")), F.lit(DEFAULT_COLOR))
    )
    return firsts.withColumn("slot", slot.cast("int")).withColumn("color", color)


def _with_colors(dated: DataFrame, rentals: DataFrame) -> DataFrame:
    """``dated`` with ``color``; only the few branches with a colour of their own are sent to every task."""
    colors = (
        branch_colors(rentals)
        .where(F.col("branch").isNotNull() & (F.col("slot") <= len(PALETTE)))
        .select(F.col("branch").alias("_cb"), F.col("color").alias("_color"))
        .limit(len(PALETTE))
    )
    joined = dated.join(F.broadcast(colors), dated["branch"] == F.col("_cb"), "left")
    return joined.withColumn("color", F.coalesce(F.col("_color"), F.lit(DEFAULT_COLOR))).drop("_cb", "_color")


def _amount(table: DataFrame):
    """The total as written in the sheet where the table has it, else the total in cents."""
    exact = plain_number("total_text") if "total_text" in table.columns else F.col("total").cast("double")
    return F.coalesce(exact, F.lit(0.0))


def schedule_calendar(dated: DataFrame, rentals: DataFrame, branch: str | None = None) -> DataFrame:
    """Schedule entries with branch colour and details; unreadable totals show as 0.

    A branch filter narrows the entries but not the colours, which are ranked
    over all rentals.
    """
    entries = dated if branch is None else dated.where(F.col("branch") == F.lit(branch))
    both_empty = (_text("item_1") == "") & (_text("bil_jam") == "")
    branch_name = F.coalesce(F.col("branch"), F.lit("Unknown"))
    title = F.when(both_empty, branch_name).otherwise(
        F.concat(_text("item_1"), F.lit(" - "), _text("bil_jam"))
    )
    props = F.struct(
        _text("invoice_num").alias("quotation"),
        _text("salesperson").alias("salesperson"),
        _amount(entries).alias("total"),
        branch_name.alias("branch"),
    )
    return _with_colors(entries, rentals).select(
        "row_id", title.alias("title"), _iso().alias("start"), _iso().alias("end"), "color", props.alias("props")
    )


def month_grid(dated: DataFrame, rentals: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every day of ``as_of``'s month with its bookings' labels and colours in sheet order."""
    first = as_of.date().replace(day=1)
    last = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    month = dated.where(F.col("delivery_date").between(F.lit(first), F.lit(last)))
    label = F.concat_ws(
        " - ", F.coalesce(F.col("branch"), F.lit("Unknown")), _text("item_1"), _text("bil_jam"), _text("salesperson")
    )
    per_day = (
        _with_colors(month, rentals)
        .groupBy(F.col("delivery_date").alias("day"))
        .agg(F.array_sort(F.collect_list(F.struct("row_id", label.alias("label"), "color"))).alias("_b"))
    )
    days = rentals.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    empty = F.array().cast("array<string>")
    return (
        days.join(per_day, "day", "left")
        .select(
            "day",
            F.coalesce(F.transform("_b", lambda x: x["label"]), empty).alias("labels"),
            F.coalesce(F.transform("_b", lambda x: x["color"]), empty).alias("colors"),
        )
        .withColumn("n", F.size("labels"))
    )


def bookings_by_date(dated: DataFrame) -> DataFrame:
    """Dated rentals per delivery day, their rows ascending."""
    return dated.groupBy(F.col("delivery_date").alias("day")).agg(
        F.sort_array(F.collect_list("row_id")).alias("row_ids"), F.count("*").cast("int").alias("n")
    )
