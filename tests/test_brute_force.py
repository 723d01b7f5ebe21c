"""Jobs without an exact SQL statement, checked against brute-force computations."""

from __future__ import annotations

import bisect

import pytest

from sewaflow.plans import jobs
from tests.compare import duck_connection


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_pivot_matches_pandas_pivot(spark, data_root, sf):
    source = f"{data_root}/{sf}"
    monthly = jobs.salesperson_monthly(spark, source).toPandas()
    monthly = monthly[monthly.salesperson.notna()]
    want = monthly.pivot(index="month", columns="salesperson", values="sales").fillna(0).sort_index()
    got = jobs.salesperson_pivot(spark, source).toPandas().set_index("month")
    assert list(got.columns) == sorted(want.columns)
    assert list(got.index) == list(want.index)
    for c in want.columns:
        assert [float(x) for x in got[c]] == [float(x) for x in want[c]]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, data_root, sf):
    source = f"{data_root}/{sf}"
    con = duck_connection(source)
    money = "CASE WHEN regexp_full_match(trim(total), '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(trim(total) AS DECIMAL(18,2)) END"
    rows = con.execute(
        f"SELECT branch, list(CAST({money} AS DOUBLE) ORDER BY {money}) FILTER (WHERE {money} IS NOT NULL) "
        "FROM invoice_list WHERE \"TYPE\" = 'INV-R' GROUP BY branch"
    ).fetchall()
    exact = {b: (v or []) for b, v in rows}
    got = {r.branch: r for r in jobs.order_total_quantiles(spark, source).collect()}
    assert set(got) == set(exact)
    for branch, values in exact.items():
        r = got[branch]
        assert r.n == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            if not values:
                assert est is None
                continue
            lo, hi = bisect.bisect_left(values, est), bisect.bisect_right(values, est)
            target = q * len(values)
            slack = 0.01 * len(values) + 1
            assert lo - slack <= target <= hi + slack, (branch, q, est)


def test_customer_counts_within_five_percent(spark, data_root):
    source = f"{data_root}/sf0.1"
    con = duck_connection(source)
    exact = dict(
        ((b, m), n)
        for b, m, n in con.execute(
            "SELECT branch, strftime(COALESCE(TRY_CAST(try_strptime(trim(delivery_date), '%Y-%m-%d') AS DATE), "
            "TRY_CAST(try_strptime(trim(delivery_date), '%d-%b-%Y') AS DATE)), '%Y-%m'), "
            "count(DISTINCT lower(trim(nama_pelanggan))) FROM invoice_list WHERE \"TYPE\" = 'INV-R' GROUP BY 1, 2"
        ).fetchall()
    )
    got = {(r.branch, r.month): r.customers for r in jobs.approx_customer_counts(spark, source).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.05 * n, k
