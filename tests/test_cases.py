"""Hand-worked cases: small made-up sheets with known answers, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sewaflow.operators import availability, calendars, cleaning, ledger, receivables, sales
from sewaflow.sources import sheets
from tests.rows import EVENT_COLUMNS, INVOICE_COLUMNS, TXN_COLUMNS, sheet

AS_OF = dt.datetime(2026, 3, 10, 9, 0, 0)
D = dt.date


@pytest.fixture(scope="module")
def invoices(spark):
    def row(n, q, inv, typ, status, branch, sp, date, item, total, owed):
        return dict(row=n, quotation_num=q, invoice_num=inv, TYPE=typ, type_status=status, branch=branch,
                    salesperson=sp, delivery_date=date, item_1=item, total=total, outstanding_payment=owed,
                    timestamp="2026-03-05 10:00:00")

    rows = [
        row(1, "Q-2603001", "R-2603001", "INV-R", "Invoice", "North", "ana", "2026-03-01", "SLIDE", "100", "40"),
        row(2, "Q-2603002", "R-2603002", "INV-R", "Invoice", "North", "ana", "10-Mar-2026", "pool 10", "200", "50"),
        row(3, "Q-2603007", "R-2603007", "INV-R", "Quotation", "South ", "ben", "2026-03-10", "CASTLE", "300", None),
        row(4, "Q-2603004", " R-2603009 ", "INV-R", "Invoice", "South", "ana", "2026-03-17", "SLIDE , CASTLE", "400", "400"),
        row(5, "Q-2602011", "R-2602011", "INV-R", "Invoice", "North", "ben", "2026-05-02", "SLIDE", "1,200.00", "-10"),
        row(6, "Q-2511001", "R-2511001", "INV-R", "Invoice", None, "ben", "2025-11-30", "SLIDE", "60", "0"),
        row(7, "Q-2602012", "R-2602012", "INV-R", "Invoice", "North", "ana", "tbc", None, "70", "70"),
        row(8, "Q-2603005", "X-1", "OTHER", "Invoice", "North", "ana", "2026-03-10", "SLIDE", "999", "5"),
    ]
    return cleaning.clean_invoice_list(sheet(spark, INVOICE_COLUMNS, rows))


@pytest.fixture(scope="module")
def stock(spark):
    rows = [
        dict(row=1, branch="North", product_name="pool 1", active="TRUE"),
        dict(row=2, branch="North", product_name="Pool 10", active=" yes "),
        dict(row=3, branch="North", product_name="Slide", active="1"),
        dict(row=4, branch="North", product_name="Castle", active="no"),
        dict(row=5, branch=" South", product_name="Castle", active="true"),
        dict(row=6, branch="South", product_name="Slide", active="true"),
        dict(row=7, branch="\tSouth", product_name="  ", active="true"),
        dict(row=8, branch="South", product_name="Tent", active=None),
    ]
    return cleaning.clean_stock_list(sheet(spark, ("branch", "product_name", "active"), rows))


@pytest.fixture(scope="module")
def cash(spark):
    ev = sheet(spark, EVENT_COLUMNS, [
        dict(row=2, event_id="EVT1", event_name="Fair", start_date="2026-03-01", end_date="2026-03-03",
             account_types="CASH, TNG,", status="active"),
        dict(row=3, event_id="EVT2", event_name="Reversed", start_date="2026-03-05", end_date="2026-03-01",
             account_types="CASH", status="active"),
    ])

    def t(n, date, typ, item, amount, acct):
        return dict(row=n, txn_id=f"t{n}", timestamp=f"2026-03-0{n} 12:00:00" if n < 10 else None,
                    event_id="EVT1", date=date, type=typ, item=item, amount=amount, for_account=acct)

    txns = sheet(spark, TXN_COLUMNS, [
        t(1, "2026-03-01", "IN", "Sales", "100.25", "CASH"),
        t(2, "2026-03-01", "IN", "Sales", "0.25", "TNG"),
        t(3, "2026-03-01", "OUT", "Expenses Event", "21.50", "CASH"),
        t(4, "2026-03-03", "IN", "Petty Cash", "50", "CASH"),
        t(5, "2026-03-03", "in", "Sales", "11.50", "TNG"),
        t(6, "2026-03-05", "IN", "Sales", "30", "CASH"),
        t(7, "2026-03-03", "OUT", "Expenses Event", "abc", "CASH"),
        t(7, "2026-03-03", "OUT", "Expenses Event", "abc", "CASH"),
    ])
    return cleaning.clean_event_list(ev), cleaning.clean_event_txns(txns)


def rentals_of(invoices):
    return sales.rental_invoices(invoices)


def test_dashboard_kpis(invoices):
    r = sales.dashboard_kpis(rentals_of(invoices), AS_OF).first()
    assert (r.orders, r.sales, r.outstanding, r.upcoming) == (4, Decimal("900.00"), Decimal("550.00"), 1)


def test_branch_sales_keeps_spaces_and_nulls(invoices):
    got = {r.branch: r.sales for r in sales.branch_sales(rentals_of(invoices)).collect()}
    assert got == {"South": Decimal("400"), "North": Decimal("370"), "South ": Decimal("300"), None: Decimal("60")}


def test_salesperson_monthly_window_ends_at_latest_month(invoices):
    got = {(r.month, r.salesperson): r.sales for r in sales.salesperson_monthly(rentals_of(invoices)).collect()}
    assert got == {("2026-03", "ana"): Decimal("700"), ("2026-03", "ben"): Decimal("300"), ("2026-05", "ben"): Decimal("0")}


def test_salesperson_pivot_fills_zero(invoices):
    rows = sales.salesperson_pivot(sales.salesperson_monthly(rentals_of(invoices))).collect()
    assert [tuple(r) for r in rows] == [("2026-03", Decimal("700"), Decimal("300")), ("2026-05", Decimal("0"), Decimal("0"))]


def test_monthly_revenue_has_undated_bucket(invoices):
    got = {r.month: r.sales for r in sales.monthly_revenue(rentals_of(invoices)).collect()}
    assert got == {"2025-11": Decimal("60"), "2026-03": Decimal("1000"), "2026-05": Decimal("0"), None: Decimal("70")}


def test_outstanding_invoices_order_nulls_last(invoices):
    assert [r.row_id for r in sales.outstanding_invoices(rentals_of(invoices)).collect()] == [1, 2, 4, 7]


def test_worklists_have_no_type_filter(invoices):
    ahead = [r.row_id for r in receivables.invoices_to_deliver(invoices, AS_OF).collect()]
    passed = sorted(r.row_id for r in receivables.invoices_pending_payment(invoices, AS_OF).collect())
    assert ahead == [4] and passed == [1, 2, 8]


def test_next_numbers_skip_gaps_spaces_and_junk(spark, invoices):
    orders = invoices.drop("TYPE", "outstanding_payment")
    q = receivables.next_quotation_number(orders).where("month = '2603'").first().next_num
    r = receivables.next_invoice_number(orders).where("month = '2603'").first().next_num
    assert (q, r) == ("Q-2603008", "R-2603010")


def test_next_number_passes_999(spark):
    rows = [dict(row=i, quotation_num=f"Q-2605{n}", invoice_num="R-2605999", timestamp="2026-05-01 08:00:00")
            for i, n in enumerate(["998", "999", "0999"], start=2)]
    orders = cleaning.clean_order_list(sheet(spark, tuple(c for c in INVOICE_COLUMNS if c not in ("TYPE", "outstanding_payment")) + ("email", "expiry_date"), rows))
    assert receivables.next_quotation_number(orders).first().next_num == "Q-26051000"
    assert receivables.next_invoice_number(orders).first().next_num == "R-26051000"


def test_availability_summary_substring_and_branches(invoices, stock):
    got = {
        r.branch: (r.booked, r.available, r.available_count)
        for r in availability.availability_summary(stock, rentals_of(invoices), D(2026, 3, 10), D(2026, 3, 10)).collect()
    }
    assert got == {"North": (["POOL 1", "POOL 10"], ["SLIDE"], 1), "South": (["CASTLE"], ["SLIDE"], 1)}


def test_booked_and_available_partition_stock_days(invoices, stock):
    first, last = D(2026, 3, 9), D(2026, 3, 18)
    r = rentals_of(invoices)
    free = availability.available_by_branch(stock, r, first, last).count()
    booked_rows = availability.booked_by_branch(stock, r, first, last).join(
        stock.withColumnRenamed("row_id", "sr"), ["branch", "product_name"]
    ).count()
    assert free + booked_rows == stock.count() * 10


def test_stock_cleaning_drops_blank_and_inactive(stock):
    assert sorted((r.row_id, r.branch, r.product_name) for r in stock.collect()) == [
        (1, "North", "POOL 1"), (2, "North", "POOL 10"), (3, "North", "SLIDE"), (5, "South", "CASTLE"), (6, "South", "SLIDE")
    ]


def test_event_daily_cashflow_rounds_half_even(cash):
    events, postings = cash
    got = {(r.event_id, r.day): (r.sales, r.expenses) for r in ledger.event_daily_cashflow(events, postings).collect()}
    assert got == {
        ("EVT1", D(2026, 3, 1)): (Decimal("100"), Decimal("-22")),
        ("EVT1", D(2026, 3, 2)): (Decimal("0"), Decimal("0")),
        ("EVT1", D(2026, 3, 3)): (Decimal("12"), Decimal("0")),
    }


def test_account_balances_sign_only_exact_in(cash):
    events, postings = cash
    got = {r.for_account: r.balance for r in ledger.account_balances(events, postings).collect()}
    assert got == {"TNG": Decimal("-11.25"), "CASH": Decimal("158.75")}


def test_event_totals_and_reversed_event(cash):
    events, postings = cash
    got = {r.event_id: (r.sales, r.expenses, r.balance) for r in ledger.event_totals(events, postings).collect()}
    assert got == {"EVT1": (Decimal("112"), Decimal("22"), Decimal("147.50")), "EVT2": (0, 0, 0)}


def test_latest_transactions_by_entry_time(cash):
    _, postings = cash
    assert [r.row_id for r in ledger.latest_transactions(postings).orderBy("rank").collect()] == [7, 6, 5, 4, 3]


def test_event_list_accounts_drop_empty_tokens(cash):
    events, _ = cash
    assert events.where("event_id = 'EVT1'").first().account_types == ["CASH", "TNG"]


def test_positions_are_consecutive_within_groups(spark):
    from pyspark.sql import functions as F

    from sewaflow.functions.positions import with_positions

    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 3).cast("string"))).alias("g"),
        (F.col("id") * 7919 % 5000).alias("k"),
    ).repartition(13)
    got = with_positions(df, ["k"], group_by=["g"]).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.k, r.position))
    for rows in by_group.values():
        rows.sort()
        assert [p for _, p in rows] == list(range(1, len(rows) + 1))


def test_header_offset_reader_numbers_records_across_files(spark, tmp_path):
    from sewaflow.sources.sheets import scan_header_offset

    # Made-up exports: a preamble with a quoted line break and extra commas, a blank header cell.
    preamble = ['"Export"', "a,b,c,d,e,f,g", '"note\nmore"', ",,", "x", "---"]
    files = {
        "part-1.csv": ["k,,v", '"1","skip","a"', '"2",,""'],
        "part-2.csv": ["k,,v", '"3","skip","line\nbreak"'],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(preamble + lines) + "\n")
    rows = scan_header_offset(spark, str(tmp_path)).orderBy("row_id").collect()
    assert [tuple(r) for r in rows] == [(1, "1", "a"), (2, "2", ""), (3, "3", "line\nbreak")]


def test_grid_reader_names_blank_and_repeated_headers(spark):
    from sewaflow.sources.sheets import scan_sheet_grid

    grid = spark.createDataFrame(
        [(1, ["id", "", "total", "total", None]), (2, ["a", "x", "1", "2", None]), (3, ["b", None, None, "4"])],
        "row_no long, cells array<string>",
    )
    out = scan_sheet_grid(grid)
    assert out.columns == ["row_id", "id", "_col_1", "total", "_col_4"]
    assert [tuple(r) for r in out.orderBy("row_id").collect()] == [(2, "a", "x", "2", ""), (3, "b", "", "4", "")]


def test_append_by_header_continues_rows_and_warns_once(spark, caplog):
    import logging

    from sewaflow.sources.sinks import append_by_header

    # Made-up sheet rows and form rows.
    target = spark.createDataFrame([("t1", "5.00", 7), ("t2", None, 9)], "txn_id string, amount string, sheet_row long")
    rows = spark.createDataFrame(
        [(12, Decimal("1.50"), "x"), (11, Decimal("2.00"), "y")], "request_id long, amount decimal(18,2), note string"
    )
    with caplog.at_level(logging.WARNING, logger="sewaflow"):
        combined, dropped = append_by_header(rows, target)
    assert dropped == ["request_id", "note"]
    assert sum("drops columns" in m for m in caplog.messages) == 1
    assert sorted((tuple(r) for r in combined.collect()), key=lambda r: r[2]) == [
        ("t1", "5.00", 7), ("t2", None, 9), (None, "2.00", 10), (None, "1.50", 11)
    ]


def test_names_of_every_length_are_found_in_texts(spark):
    from sewaflow.functions.joins import substring_matches

    texts = spark.createDataFrame(
        [(1, "POOL 10 , SLIDE"), (2, "XL"), (3, ""), (4, "AB SLIDE XL"), (5, "PO")], "id long, item string"
    )
    names = spark.createDataFrame([("POOL 1",), ("POOL 10",), ("SLIDE",), ("XL",), ("PO",), ("A",)], "name string")

    found = substring_matches(texts, "item", names, "name").select("t.id", "n.name")
    assert sorted((r[0], r[1]) for r in found.collect()) == [
        (1, "PO"), (1, "POOL 1"), (1, "POOL 10"), (1, "SLIDE"), (2, "XL"),
        (4, "A"), (4, "SLIDE"), (4, "XL"), (5, "PO"),
    ]


@pytest.mark.parametrize("held", [10, 1])
def test_pieces_of_texts_are_never_broadcast(spark, capsys, monkeypatch, held):
    from sewaflow.functions import joins

    # More names than texts, so that Spark would take the texts for the smaller side.
    monkeypatch.setattr(joins, "_HELD_NAMES", held)
    texts = spark.createDataFrame([(1, "POOL 10 , SLIDE")], "id long, item string")
    names = spark.createDataFrame([("POOL 1",), ("SLIDE",), *[(f"TENT {i}",) for i in range(held - 2)]], "name string")
    found = joins.substring_matches(texts, "item", names, "name").select("t.id", "n.name")
    assert sorted((r[0], r[1]) for r in found.collect()) == [(1, "POOL 1"), (1, "SLIDE")]
    found.explain()
    join = next(line for line in capsys.readouterr().out.splitlines() if "Contains(" in line)
    assert ("BroadcastHashJoin" in join and "BuildRight" in join) if held > 1 else "SortMergeJoin" in join


def test_csv_reader_tells_empty_text_from_missing(spark, tmp_path):
    from sewaflow.sources.sheets import scan_csv

    # A made-up export: quoted empty text, an empty cell, a quoted line break, doubled quotes, edge spaces.
    (tmp_path / "export.csv").write_text('name,note,code\n"A","","x"\n"B",,"y"\n"C","two\nlines","say ""hi"""\n" D ","x ","z"\n')
    rows = sorted(tuple(r) for r in scan_csv(spark, str(tmp_path)).collect())
    assert rows == [(" D ", "x ", "z"), ("A", "", "x"), ("B", None, "y"), ("C", "two\nlines", 'say "hi"')]


def test_preamble_header_of_80_columns_with_a_blank_cell(spark, tmp_path):
    names = [f"c{i}" if i != 63 else "" for i in range(80)]
    for file in range(6):
        lines = ["a note", "x,y", ",".join(names), *(",".join(f"{file}-{r}-{i}" for i in range(80)) for r in range(3))]
        (tmp_path / f"{file}.csv").write_text("\n".join(lines) + "\n")
    found = sheets.scan_header_offset(spark, str(tmp_path), header_row=3)
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        rows = sorted(found.collect())
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
    assert found.columns == ["row_id", *(n for n in names if n)]
    assert [r.row_id for r in rows] == list(range(1, 19))
    assert [r.c79 for r in rows] == [f"{f}-{r}-79" for f in range(6) for r in range(3)]


def test_pivot_keeps_salespeople_that_differ_in_case(spark):
    monthly = spark.createDataFrame(
        [("2026-01", "ana", 1), ("2026-01", "Ana", 2), ("2026-02", "Ana", 3)], "month string, salesperson string, sales int"
    )
    wide = sales.salesperson_pivot(monthly)
    assert wide.columns == ["month", "Ana", "ana"]
    assert [tuple(map(str, r)) for r in wide.collect()] == [("2026-01", "2.00", "1.00"), ("2026-02", "3.00", "0.00")]


def test_schedule_shows_all_decimals_of_a_total(spark):
    raw = sheet(spark, INVOICE_COLUMNS, [
        dict(row=i, TYPE="INV-R", branch="North", delivery_date="2026-03-10", total=t)
        for i, t in enumerate([" 12.345 ", "RM 80", None])
    ])
    dated = cleaning.clean_invoice_list(raw, total_text=True)
    entries = calendars.schedule_calendar(dated, dated).orderBy("row_id").collect()
    assert [r.props.total for r in entries] == [12.345, 0.0, 0.0]


def test_stock_without_an_active_column_is_all_listed(spark):
    stock = spark.createDataFrame([("North", "slide", 1), (" ", "x", 2)], "branch string, product_name string, sheet_row long")
    assert [tuple(r) for r in cleaning.clean_stock_list(stock).collect()] == [(1, "North", "SLIDE")]
