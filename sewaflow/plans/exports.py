"""Typed views of one folder of exports, shared by the jobs."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sewaflow.operators import cleaning, sales
from sewaflow.sources.sinks import appended
from sewaflow.sources.tables import read_table

# The report clock and the availability week the standard jobs run for.
REPORT_AS_OF = dt.datetime(2026, 3, 10, 9, 0, 0)
REPORT_WEEK = (dt.date(2026, 3, 10), dt.date(2026, 3, 16))


class Exports:
    """Raw and typed tables of one export folder; each is built lazily once.

    With ``additions``, the output folder of the jobs that quote, register and post, every
    sheet is read with the rows that those jobs have appended to it.
    """

    def __init__(self, spark: SparkSession, source_dir: str, additions: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.additions = additions.rstrip("/") if additions else None

    def raw(self, name: str) -> DataFrame:
        table = read_table(self.spark, self.source_dir, name)
        added = appended(self.spark, f"{self.additions}/{name}") if self.additions else None
        return table if added is None else table.unionByName(added.select(table.columns))

    @cached_property
    def invoices(self) -> DataFrame:
        return cleaning.clean_invoice_list(self.raw("invoice_list"))

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_order_list(self.raw("order_list"))

    @cached_property
    def stock(self) -> DataFrame:
        return cleaning.clean_stock_list(self.raw("stock_list"))

    @cached_property
    def events(self) -> DataFrame:
        """Typed events as listed; reports resolve one row per event id themselves."""
        return cleaning.clean_event_list(self.raw("event_list"), distinct=False)

    @cached_property
    def event_table(self) -> DataFrame:
        """The typed event table, identical rows counted once."""
        return cleaning.clean_event_list(self.raw("event_list"))

    @cached_property
    def postings(self) -> DataFrame:
        return cleaning.clean_event_txns(self.raw("event_txns"))

    def ledger(self, *columns: str) -> DataFrame:
        """The de-duplicated typed ledger narrowed to ``row_id`` and ``columns``."""
        return cleaning.clean_event_txns(self.raw("event_txns"), columns)

    @cached_property
    def rentals(self) -> DataFrame:
        return sales.rental_invoices(self.invoices)

    @cached_property
    def dated(self) -> DataFrame:
        return sales.rental_invoices(self.invoices, dated=True)
