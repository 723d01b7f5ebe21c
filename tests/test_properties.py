"""Properties that hold on any input: totals agree, numbers are unique, partitioning changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sewaflow.operators import ledger
from sewaflow.plans import jobs
from sewaflow.plans.exports import Exports
from tests.compare import spark_rows

SOURCES = ["sf0.01", "odd"]


@pytest.mark.parametrize("sf", SOURCES)
def test_branch_and_month_totals_agree(spark, data_root, sf):
    source = f"{data_root}/{sf}"
    by_branch = jobs.branch_sales(spark, source).agg(F.sum("sales")).first()[0]
    by_month = jobs.monthly_revenue(spark, source).agg(F.sum("sales")).first()[0]
    assert by_branch == by_month


@pytest.mark.parametrize("sf", SOURCES)
def test_balances_sum_to_signed_ledger_of_open_events(spark, data_root, sf):
    x = Exports(spark, f"{data_root}/{sf}")
    postings = x.ledger(*ledger.ROLLUP_COLUMNS)
    balances = ledger.account_balances(x.events, postings).agg(F.sum("balance")).first()[0] or 0
    open_ids = ledger.open_events(x.events).select("event_id")
    signed = ledger.signed_ledger(postings).join(open_ids, "event_id").agg(F.sum("total")).first()[0] or 0
    assert balances == signed


@pytest.mark.parametrize("sf", SOURCES)
def test_new_document_numbers_are_unique(spark, data_root, sf):
    numbers = jobs.assign_document_numbers(spark, f"{data_root}/{sf}")
    n = numbers.count()
    assert numbers.select("quotation_num").distinct().count() == n
    assert numbers.select("invoice_num").distinct().count() == n


@pytest.mark.parametrize("name", ["availability_summary", "latest_transactions", "month_grid", "event_totals", "product_catalog"])
def test_partition_count_changes_nothing(spark, data_root, name):
    source = f"{data_root}/sf0.01"
    before = spark_rows(getattr(jobs, name)(spark, source))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = spark_rows(getattr(jobs, name)(spark, source))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


@pytest.mark.parametrize("sf", SOURCES)
def test_every_request_is_decided_once(spark, data_root, sf):
    from sewaflow.operators import events as event_ops

    x = Exports(spark, f"{data_root}/{sf}")
    requests = x.raw("txn_requests")
    decided = event_ops.post_transactions(requests, x.events)
    assert decided.count() == requests.count() == decided.select("request_id").distinct().count()
    assert decided.where(F.col("accepted") == F.col("reason").isNotNull()).count() == 0
