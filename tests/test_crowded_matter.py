"""Test a skewed matter with many promises and many payments against brute-force results."""

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimtally.operators.intervals import join_points_to_intervals
from claimtally.plans.inputs import read_timeline
from claimtally.plans.matching.diagnostics import contested_payments
from claimtally.plans.matching.scenarios import one_to_one_matching
from claimtally.sources.state import open_tables
from claimtally.tuning import DENSE_GROUP_ROWS, HOT_KEY_ROWS
from tests.compare import collect_sorted_values
from tests.tables import arrangement, payment, promise, write_tables

# Score of the single rule that applies to each method for payments of 150 or more.
SCORES = {"Mandate": 80, "Transfer": 70, "Card": 65}

CONTEST_COLUMNS = "payment_id n_claims n_agents winner_ptp_id rival_ptp_id rival_rank"


def make_dense_matter(size, falling):
    """Build a dense matter within one matching window. With decreasing amounts, no promise dominates a later one."""
    rng = random.Random(1)
    start = datetime(2024, 3, 1)
    step = timedelta(days=10) / size
    promises = [
        promise(
            i,
            1,
            ptp_ts=start + i // 2 * 2 * step,
            first_payment=3 * size - i if falling else rng.randint(size, 4 * size),
            payment_method=rng.choice(list(SCORES)),
            user_id=min(rng.randint(1, 30), 12),
        )
        for i in range(size)
    ]
    payments = [
        payment(
            i,
            1,
            payment_ts=start + (i + size // 2) * step,
            amount=rng.randint(size, 4 * size),
        )
        for i in range(size)
    ]
    baseline = payment(size, 1, payment_ts=datetime(2020, 1, 1), amount=10**6)
    return {
        "promises": promises,
        "payments": [*payments, baseline],
        "arrangements": [arrangement(1)],
    }


def brute_force(promises, payments, **_):
    promise_times = np.array([row["ptp_ts"] for row in promises], "datetime64[us]")
    amounts, agents = (
        np.array([row[name] for row in promises])
        for name in ("first_payment", "user_id")
    )
    scores = np.array([SCORES[row["payment_method"]] for row in promises])
    contests = []
    matches = []
    is_unmatched = np.ones(len(promises), bool)
    for payment_row in payments:
        payment_ts = np.datetime64(payment_row["payment_ts"])
        has_same_day_credit = (scores == SCORES["Transfer"]) & (
            promise_times >= payment_ts.astype("datetime64[D]")
        )
        ranked = np.lexsort((-scores, ~has_same_day_credit))
        ranked = ranked[
            (
                (promise_times <= payment_ts)
                & (5 * payment_row["amount"] >= 4 * amounts)
            )[ranked]
        ]
        if len(claims_per_agent := Counter(agents[ranked])) > 1:
            rival_index = np.argmax(agents[ranked] != agents[ranked[0]])
            counts = len(ranked), len(claims_per_agent)
            contests.append(
                (
                    payment_row["payment_id"],
                    *counts,
                    ranked[0],
                    ranked[rival_index],
                    rival_index + 1,
                )
            )
        for ptp_id in ranked[is_unmatched[ranked]][:1]:
            is_unmatched[ptp_id] = False
            matches.append((payment_row["payment_id"], ptp_id, ptp_id == ranked[0]))
    return contests, matches


def assert_matches_brute_force(spark, data_dir, tables):
    contests, matches = brute_force(**tables)
    assert (
        collect_sorted_values(contested_payments(spark, data_dir), CONTEST_COLUMNS)
        == contests
    )
    assert (
        collect_sorted_values(
            one_to_one_matching(spark, data_dir), "payment_id ptp_id same_promise"
        )
        == matches
    )


@pytest.mark.parametrize("falling", [False, True])
def test_contested_payments_and_one_to_one_matches_equal_brute_force(
    spark, tmp_path, falling
):
    tables = make_dense_matter(1400, falling)
    assert_matches_brute_force(spark, write_tables(tmp_path, **tables), tables)


def test_contested_payments_equal_brute_force_when_all_groups_are_dense(
    spark, tmp_path
):
    session = spark.newSession()
    tables = make_dense_matter(300, falling=True)
    session.conf.set(DENSE_GROUP_ROWS.name, 0)
    contested_df = contested_payments(session, write_tables(tmp_path, **tables))
    assert (
        collect_sorted_values(contested_df, CONTEST_COLUMNS) == brute_force(**tables)[0]
    )


def find_earliest_promises(promises, payment_row):
    """Return ID pairs for the payment's earliest in-window, earliest kept and earliest same-day kept promises."""
    payment_ts = payment_row["payment_ts"]
    amount = payment_row["amount"]
    in_window = [
        row
        for row in promises
        if payment_ts - timedelta(days=30) <= row["ptp_ts"] <= payment_ts
    ]
    kept_promises = [
        row
        for row in in_window
        if amount is not None and 5 * amount >= 4 * row["first_payment"]
    ]
    same_day = [
        row for row in kept_promises if row["ptp_ts"].date() == payment_ts.date()
    ]
    return {
        (payment_row["payment_id"], rows[0]["ptp_id"])
        for rows in (in_window, kept_promises, same_day)
        if rows
    }


def test_pairs_with_decreasing_amounts_are_pruned_to_earliest_candidates(
    strained_spark, tmp_path
):
    rng = random.Random(3)
    start = datetime(2024, 3, 1)
    hour = timedelta(hours=1)
    decreasing = [
        promise(
            i, 1, ptp_ts=start + i // 2 * 8 * hour, first_payment=900 - i, user_id=None
        )
        for i in range(300)
    ]
    mixed = [
        promise(
            i,
            1,
            ptp_ts=start + 3 * i * hour,
            first_payment=rng.randint(600, 900),
            user_id=7,
        )
        for i in range(300, 400)
    ]
    amounts = [None, *range(460, 740, 4)]
    payments = [
        payment(i, 1, payment_ts=start + 4 * i * hour, amount=rng.choice(amounts))
        for i in range(500)
    ]
    data_dir = write_tables(
        tmp_path, promises=[*decreasing, *mixed, *decreasing[:9]], payments=payments
    )
    timeline = read_timeline(open_tables(strained_spark, data_dir))
    pairs = collect_sorted_values(
        timeline.leading_pairs(timeline.terms("user_id"), ["user_id"]),
        "payment_id ptp_id",
    )
    expected_decreasing, expected_mixed = (
        {pair for row in payments for pair in find_earliest_promises(group, row)}
        for group in (decreasing, mixed)
    )
    assert [pair for pair in pairs if pair[1] < 300] == sorted(expected_decreasing)
    assert expected_mixed <= set(pairs)


def test_unprunable_pairs_are_balanced_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set(HOT_KEY_ROWS.name, 5000)
    timeline = read_timeline(
        open_tables(session, write_tables(tmp_path, **make_dense_matter(2000, True)))
    )
    intervals_df = timeline.terms().withColumns(
        {"since": F.col("ptp_ts"), "until": F.col("expires_ts")}
    )
    window = timeline.policy.window
    pairs_df = join_points_to_intervals(
        timeline.payments,
        intervals_df,
        "matter_id",
        "payment_ts",
        window,
        spread_by="payment_id",
    )
    partition_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) > 3_000_000 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )
