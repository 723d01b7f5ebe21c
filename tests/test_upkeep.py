"""Row sets, lasting ledgers after a stop, and the order book's history. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sewaflow.functions.parse import money, plain_date, sheet_ts
from sewaflow.functions.row_sets import joined_sets, row_set, rows_outside
from sewaflow.operators import cleaning, ledger, receivables, sales
from sewaflow.plans import reports, upkeep
from sewaflow.sources.sinks import append_run, appended
from tests.compare import spark_rows
from tests.rows import EVENT_COLUMNS, INVOICE_COLUMNS, TXN_COLUMNS, sheet


def test_row_sets(spark):
    random.seed(3)
    numbers = [*range(32_700, 32_800), *random.sample(range(-10**6, 10**12), 200), 0, -1]
    parts = [spark.createDataFrame([(n,) for n in numbers[i::2]], "row_id long") for i in (0, 1)]
    known = joined_sets(row_set(parts[0]).unionByName(row_set(parts[1])))
    asked = [*numbers, 32_699, 32_800, 1, -2, 10**13]
    left = rows_outside(spark.createDataFrame([(n,) for n in asked], "row_id long"), known)
    assert {r.row_id for r in left.collect()} == set(asked) - set(numbers)


def test_a_stopped_refresh_is_caught_up(spark, tmp_path):
    events = cleaning.clean_event_list(sheet(spark, EVENT_COLUMNS, [
        dict(row=2, event_id="E", start_date="2026-01-01", end_date="2026-01-03", status="active"),
    ]))
    rows = [
        dict(row=i, event_id="E", date=f"2026-01-0{i % 3 + 1}", type="IN", item="Sales", amount="10", for_account="CASH") for i in range(20)
    ]
    first, second = sheet(spark, TXN_COLUMNS, rows[:12]), sheet(spark, TXN_COLUMNS, rows[8:])
    append_run(cleaning.clean_event_txns(first), f"{tmp_path}/ledger")  # stopped before its sums were written
    added, report = reports.refresh_ledger(second, events, str(tmp_path))
    assert added == 8 and appended(spark, f"{tmp_path}/ledger").count() == 20
    whole = ledger.event_totals(events, cleaning.clean_event_txns(sheet(spark, TXN_COLUMNS, rows)))
    assert spark_rows(report) == spark_rows(whole)


def test_history_keeps_every_version(spark, tmp_path):
    days = [dt.date(2026, 1, d) for d in (1, 2, 3, 4)]
    exports = [{1: "a", 2: "b", 3: None}, {1: "a", 2: "B", 3: None}, {1: "a", 3: "c"}, {1: "a", 2: "b", 3: "c"}]
    for day, export in zip(days, exports, strict=True):
        table = spark.createDataFrame(list(export.items()), "sheet_row long, cell string")
        history = upkeep.add_to_history(table, day, str(tmp_path))
    again = upkeep.add_to_history(table, days[-1], str(tmp_path))
    assert spark_rows(again) == spark_rows(history)
    for day, export in zip(days, exports, strict=True):
        valid = again.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
        assert {r.sheet_row: r.cell for r in valid.collect()} == export
    assert {(r.sheet_row, r.version) for r in again.collect()} == {(1, 1), (2, 1), (2, 2), (2, 3), (3, 1), (3, 2)}


def test_history_stores_only_changes(spark, tmp_path):
    def stored():
        return spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(str(tmp_path)).count()

    cells = {i: ("a", None) for i in range(20)}
    steps = [{}, {3: (None, "a")}, {3: ("a", None), 4: ("", "a")}, {}]
    for day, (step, rows) in enumerate(zip(steps, [20, 21, 23, 23], strict=True), 1):
        cells |= step
        table = spark.createDataFrame([(k, *v) for k, v in cells.items()] * 2, "sheet_row long, x string, y string")
        history = upkeep.add_to_history(table, dt.date(2026, 1, day), str(tmp_path))
        assert history.count() == stored() == rows
    with pytest.raises(ValueError, match="columns"):
        upkeep.add_to_history(table.drop("y"), dt.date(2026, 1, 5), str(tmp_path))


def test_text_must_match_to_its_end(spark):
    row = spark.createDataFrame([("2026-01-01 08:00:00\n", "Q-2603009\n", "2026-03-01 08:00:00")], "a string, quotation_num string, t string")
    assert row.select(sheet_ts("a")).first()[0] is None
    orders = row.select("quotation_num", F.col("t").cast("timestamp_ntz").alias("timestamp"))
    assert receivables.next_quotation_number(orders).first().next_num == "Q-2603001"
    stripped = row.select(money(F.lit("5\n")), plain_date(F.lit("2026-01-01\n"))).first()
    assert (float(stripped[0]), stripped[1]) == (5.0, dt.date(2026, 1, 1))


def test_blank_customers_count(spark):
    invoices = cleaning.clean_invoice_list(sheet(spark, INVOICE_COLUMNS, [
        dict(row=i, TYPE="INV-R", nama_pelanggan=name) for i, name in enumerate(["Ana", " ana", " ", None])
    ]))
    assert sales.approx_customer_counts(invoices).first().customers == 2
