"""Boundary tests for the matching rules. Each case uses one matter and hand-calculated expected results."""

from dataclasses import dataclass, field
from datetime import datetime

import pytest

from claimtally.plans.matching.claims import winning_claims
from claimtally.plans.matching.diagnostics import match_trace, unclaimed_payments
from tests.compare import index_by_key
from tests.tables import arrangement, payment, promise, write_tables


@dataclass
class Case:
    """A matching test case. `winner` holds the expected promise index, rule ID and priority credit flag."""

    winner: tuple[int, int, bool] | None
    paid: dict = field(default_factory=dict)
    promises: tuple[dict, ...] = ({},)
    earlier_amounts: tuple = ()
    arrangement: dict = field(default_factory=dict)
    reason: str | None = None


def unclaimed_case(reason, **overrides):
    return Case(None, reason=reason, **overrides)


CASES = {
    "plain": Case((0, 11, False)),
    "paid at the promise time": Case((0, 11, True), {"payment_ts": "2024-03-01 10:00"}),
    "paid just before": unclaimed_case(
        "no_promise_in_window", paid={"payment_ts": "2024-03-01 09:59:59.999999"}
    ),
    "paid after exactly 30 days": Case(
        (0, 11, False), {"payment_ts": "2024-03-31 10:00"}
    ),
    "paid just later": unclaimed_case(
        "no_promise_in_window", paid={"payment_ts": "2024-03-31 10:00:00.000001"}
    ),
    "exactly 80%": Case(
        (0, 11, False), {"amount": "80.16"}, ({"first_payment": "100.20"},)
    ),
    "a cent less": unclaimed_case(
        "below_tolerance",
        paid={"amount": "80.15"},
        promises=({"first_payment": "100.20"},),
    ),
    "monthly amount is met": Case(
        (0, 11, False), promises=({"first_payment": 900, "monthly_amount": 100},)
    ),
    "no amount promised": unclaimed_case(
        "below_tolerance", promises=({"first_payment": None},)
    ),
    "no amount paid": unclaimed_case("incomplete", paid={"amount": None}),
    "top of the lower band": Case((0, 11, False), {"amount": "149.99"}),
    "foot of the upper band": Case((0, 7, False), {"amount": 150}),
    "settlement": Case((0, 3, False), promises=({"is_settlement": True},)),
    "settlement without a rule": unclaimed_case(
        "no_rule", promises=({"is_settlement": True, "payment_method": "Voucher"},)
    ),
    "no settlement flag": unclaimed_case(
        "no_rule", promises=({"is_settlement": None},)
    ),
    "no agent": unclaimed_case("no_agent", promises=({"user_id": None},)),
    "case and trailing spaces": Case(
        (0, 11, False), promises=({"payment_method": "tRANSFER  "},)
    ),
    "leading space": unclaimed_case(
        "unmapped_method", promises=({"payment_method": " Transfer"},)
    ),
    "unknown category": unclaimed_case(
        "unmapped_method", promises=({"payment_method": "Points"},)
    ),
    "inactive mapping": Case(
        (0, 11, False), promises=({"payment_method": "CAFÉ LINK"},)
    ),
    "expired rule counts, inactive does not": Case(
        (0, 13, False), promises=({"payment_method": "Voucher"},)
    ),
    "ended 14 days ago": Case(
        (0, 11, False), arrangement={"is_active": False, "end_ts": "2024-12-18 07:30"}
    ),
    "ended just earlier": unclaimed_case(
        "no_arrangement",
        arrangement={"is_active": False, "end_ts": "2024-12-18 07:29:59"},
    ),
    "neither active nor ended": unclaimed_case(
        "no_arrangement", arrangement={"is_active": None}
    ),
    "increase by exactly the margin": Case(
        (0, 7, True), {"amount": 700}, earlier_amounts=(500,)
    ),
    "a cent under the margin": Case(
        (0, 7, False), {"amount": "699.99"}, earlier_amounts=(500,)
    ),
    "increase by exactly the ratio": Case(
        (0, 7, True), {"amount": 2400}, earlier_amounts=(2000,)
    ),
    "a cent under the ratio": Case(
        (0, 7, False), {"amount": "2399.99"}, earlier_amounts=(2000,)
    ),
    "the largest earlier payment counts": Case(
        (0, 7, False), {"amount": 400}, earlier_amounts=(1000, 100)
    ),
    "a later promise makes the payment its own baseline": Case(
        (0, 7, False),
        {"amount": 1200},
        ({}, {"ptp_ts": "2024-03-10", "user_id": None}),
        (1000,),
    ),
    "same-day credit beats a higher score": Case(
        (0, 7, True),
        {"amount": 200, "payment_ts": "2024-03-01 15:00"},
        ({}, {"payment_method": "Mandate", "ptp_ts": "2024-02-28"}),
    ),
    "a higher score beats an earlier promise": Case(
        (1, 5, False),
        {"amount": 200},
        ({}, {"payment_method": "Mandate", "ptp_ts": "2024-03-04"}),
    ),
    "category priority settles equal scores": Case(
        (1, 11, False),
        promises=({"payment_method": "Card", "ptp_ts": "2024-02-28"}, {}),
    ),
    "the earlier promise wins": Case(
        (1, 11, False), promises=({}, {"ptp_ts": "2024-02-28", "user_id": 2})
    ),
    "the lower id settles a full tie": Case(
        (0, 11, False), promises=({}, {"user_id": 2})
    ),
}
MATTER_IDS = {name: 100 * index for index, name in enumerate(CASES, start=1)}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    promises, payments, arrangements = [], [], []
    for name, case in CASES.items():
        matter_id = MATTER_IDS[name]
        promises += [
            promise(matter_id + n, matter_id, **overrides)
            for n, overrides in enumerate(case.promises)
        ]
        payments.append(payment(matter_id, matter_id, **case.paid))
        for n, amount in enumerate(case.earlier_amounts, start=1):
            payments.append(
                payment(
                    matter_id + n,
                    matter_id,
                    amount=amount,
                    payment_ts=datetime(2024, 1, n),
                )
            )
        arrangements.append(arrangement(matter_id, **case.arrangement))
    input_dir = tmp_path_factory.mktemp("matching")
    return write_tables(
        input_dir, promises=promises, payments=payments, arrangements=arrangements
    )


@pytest.fixture(scope="module")
def winners(spark, data_dir):
    return index_by_key(winning_claims(spark, data_dir), "payment_id")


@pytest.fixture(scope="module")
def losers(spark, data_dir):
    return index_by_key(unclaimed_payments(spark, data_dir), "payment_id")


@pytest.mark.parametrize("name", CASES)
def test_payment_has_expected_winning_claim_or_unclaimed_reason(winners, losers, name):
    case, payment_id = CASES[name], MATTER_IDS[name]
    if case.winner is None:
        assert payment_id not in winners
        assert losers[payment_id].reason == case.reason
    else:
        claim = winners[payment_id]
        assert (
            claim.ptp_id - payment_id,
            claim.rule_id,
            claim.has_priority_credit,
        ) == case.winner
        assert payment_id not in losers


def test_winning_claim_preserves_raw_payment_method(winners):
    assert (
        winners[MATTER_IDS["case and trailing spaces"]].payment_method == "tRANSFER  "
    )


def test_trace_distinguishes_outranked_promise_from_winner(spark, data_dir):
    trace = index_by_key(match_trace(spark, data_dir), "ptp_id")
    first_id = MATTER_IDS["the earlier promise wins"]
    assert (
        trace[first_id].n_rule_matched,
        trace[first_id].n_won,
        trace[first_id].outcome,
    ) == (1, 0, "outranked")
    assert (trace[first_id + 1].n_won, trace[first_id + 1].outcome) == (1, "won")


def test_eligibility_is_evaluated_as_of_run_timestamp(spark, data_dir):
    later_winners = index_by_key(
        winning_claims(spark, data_dir, run_ts=datetime(2025, 1, 1, 7, 30, 1)),
        "payment_id",
    )
    assert MATTER_IDS["plain"] in later_winners
    assert MATTER_IDS["ended 14 days ago"] not in later_winners
