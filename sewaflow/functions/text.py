"""Report text: joining lists, rendering dates, and KPI figures as the pages show them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators the sheets use when a list is written into one cell.
ACCOUNT_SEPARATOR = ","
QUOTED_ITEMS_SEPARATOR = " , "
CONFIRMED_ITEMS_SEPARATOR = ", "
# Date renderings used by the sheets and reports.
DATE_FORMATS = {
    "iso_date": "yyyy-MM-dd",
    "iso_time": "yyyy-MM-dd HH:mm:ss",
    "day_month_year": "dd-MMM-yyyy",
    "counter_month": "yyMM",
}


def join_list(c: Column | str, sep: str, empty: str | None = None) -> Column:
    """An array as one text cell; an empty array shows ``empty`` when given."""
    col = F.col(c) if isinstance(c, str) else c
    joined = F.array_join(col, sep)
    return joined if empty is None else F.when(F.size(col) == 0, F.lit(empty)).otherwise(joined)


def format_date(c: Column | str, style: str) -> Column:
    """A date or timestamp rendered in one of :data:`DATE_FORMATS`."""
    return F.date_format(c, DATE_FORMATS[style])


def kpi_text(c: Column | str) -> Column:
    """A money figure grouped by thousands with no decimals, as the dashboard shows it."""
    return F.format_number(F.col(c) if isinstance(c, str) else c, 0)
