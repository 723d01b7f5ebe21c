"""Plan checks: the jobs stay JVM-side, prune columns, and avoid pairwise joins."""

from __future__ import annotations

import pytest

from sewaflow.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    "availability_summary", "booked_by_branch", "available_by_branch", "extract_products", "schedule_calendar",
    "month_grid", "dashboard_kpis", "salesperson_monthly", "event_daily_cashflow", "account_balances",
    "event_totals", "latest_transactions", "ledger_quality", "order_invoice_reconciliation", "resolve_order_items",
    "price_orders", "assign_document_numbers", "login_audit",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_batch_plans(spark, data_root, name):
    p = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_branch_bookings_join_on_branch_not_pairs(spark, data_root):
    p = plan(jobs.booked_by_branch(spark, f"{data_root}/sf0.01"))
    assert "CartesianProduct" not in p and "NestedLoopJoin" not in p
    assert "HashJoin" in p


def test_latest_postings_cut_before_shuffle(spark, data_root):
    p = plan(jobs.latest_transactions(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in p


def test_scan_reads_only_needed_columns(spark, data_root):
    p = plan(jobs.branch_sales(spark, f"{data_root}/sf0.01"))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<branch:string,total:string,TYPE:string>" in scan
    assert "PushedFilters: [IsNotNull(TYPE), EqualTo(TYPE,INV-R)]" in scan


def test_ledger_rollup_aggregates_before_shuffle(spark, data_root):
    p = plan(jobs.account_balances(spark, f"{data_root}/sf0.01"))
    assert "partial_sum" in p
