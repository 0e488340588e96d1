"""Test that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from claimtally.definitions import expand_definitions
from claimtally.jobs.summaries.monthly import approx_paying_matters
from claimtally.plans.payments.profiles import approx_payment_quantiles
from claimtally.plans.promises.keeping import approx_time_to_pay
from tests.compare import index_by_key, run_sql

AMOUNTS_PER_CLIENT = """
    SELECT client_id, list(amount ORDER BY amount) FROM payments WHERE amount > 0 GROUP BY client_id
"""

WAITS_PER_CATEGORY = """
    SELECT category_id, list(wait ORDER BY wait)
    FROM (
        SELECT ptp_id, (epoch_us(kept_ts) - epoch_us(ptp_ts)) // 1000000 AS wait
        FROM ${promise_outcomes}
        WHERE kept_ts IS NOT NULL
    )
    JOIN ${promise_categories} USING (ptp_id)
    GROUP BY category_id
"""

PAYING_MATTERS = """
    SELECT client_id, date_trunc('month', payment_ts)::DATE AS month_start, count(*) AS n_payments,
           count(DISTINCT matter_id) AS n_matters
    FROM payments
    WHERE matter_id IS NOT NULL AND client_id IS NOT NULL AND payment_ts IS NOT NULL AND amount > 0
    GROUP BY GROUPING SETS ((client_id, month_start), (client_id), (month_start))
"""


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_sorted_groups(data_dir, sql):
    return dict(
        row.values() for row in run_sql(data_dir, expand_definitions(sql)).to_pylist()
    )


def assert_is_percentile(estimate, sorted_values, percentile):
    n_below = bisect_left(sorted_values, estimate)
    n_at_or_below = bisect_right(sorted_values, estimate)
    assert n_below < n_at_or_below, f"{estimate} does not occur"
    assert 100 * n_below <= (percentile + 0.5) * len(sorted_values)
    assert 100 * n_at_or_below >= (percentile - 0.5) * len(sorted_values)


def test_payment_quantiles(spark, data_dir):
    amounts = query_sorted_groups(data_dir, AMOUNTS_PER_CLIENT)
    estimates = index_by_key(approx_payment_quantiles(spark, data_dir), "client_id")
    assert estimates.keys() == amounts.keys()
    for client_id, row in estimates.items():
        values = amounts[client_id]
        assert (row.n_payments, row.min_amount, row.max_amount) == (
            len(values),
            values[0],
            values[-1],
        )
        for percentile in (25, 50, 75, 90, 99):
            assert_is_percentile(row[f"p{percentile}"], values, percentile)


def test_time_to_pay(spark, data_dir):
    wait_seconds = query_sorted_groups(data_dir, WAITS_PER_CATEGORY)
    estimates = index_by_key(approx_time_to_pay(spark, data_dir), "category_id")
    assert estimates.keys() == wait_seconds.keys()
    for category_id, row in estimates.items():
        assert row.n_promises == len(wait_seconds[category_id])
        for percentile in (50, 90, 99):
            assert_is_percentile(
                row[f"p{percentile}_seconds"], wait_seconds[category_id], percentile
            )


def test_paying_matters(spark, data_dir):
    exact_rows = run_sql(data_dir, PAYING_MATTERS).to_pylist()
    exact_by_key = {(row["client_id"], row["month_start"]): row for row in exact_rows}
    estimates = approx_paying_matters(spark, data_dir).collect()
    assert len(estimates) == len(exact_by_key)
    for row in estimates:
        expected = exact_by_key[row.client_id, row.month_start]
        grain = (
            "client"
            if row.month_start is None
            else "month" if row.client_id is None else "client_month"
        )
        assert (row.grain, row.n_payments) == (grain, expected["n_payments"])
        assert row.approx_matters == pytest.approx(
            expected["n_matters"], rel=0.05, abs=2
        )
