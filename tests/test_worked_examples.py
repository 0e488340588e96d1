"""Tests for reports and jobs on small datasets with hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from claimtally.catalog import QUERIES
from tests.compare import side_by_side, collect_sorted_values
from tests.tables import (
    arrangement,
    history_row,
    ownership_row,
    error,
    matter,
    payment,
    promise,
    rate,
    rule_set,
    write_tables,
)

parse_ts = datetime.fromisoformat
NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)
MARCH = date(2024, 3, 1)


def paid(payment_id, matter_id, month_day, amount, owner_id, loaded=None, **overrides):
    timestamps = {
        "payment_ts": f"2024-{month_day} 12:00",
        "loaded_ts": f"2024-{loaded or month_day} 23:00",
    }
    owner_fields = {
        "owner_user_id": owner_id,
        "commissionable_amount": amount if owner_id else None,
    }
    return payment(
        payment_id, matter_id, amount=amount, **timestamps | owner_fields | overrides
    )


# At 10%, the stored owners earn: agent 1, 150 (first payment) and 100; agent 2, the cap (first payment, debit
# order), plus one payment with no rate. The ownership run then assigns payments 2 and 5 to agent 2.
PAYROLL = {
    "payments": [
        paid(1, 1, "11-20", 1000, 1, loaded="12-15"),
        paid(2, 1, "12-10", 1000, 1),
        paid(3, 2, "12-10", 10_000, 2),
        paid(4, 3, "12-11", 500, 2, client_id=2),
        paid(5, 1, "12-20", 200, None),
    ],
    "ownership": [
        ownership_row(
            1, 1, matter_id=1, payment_amount=1000, ownership_ts="2024-11-20"
        ),
        ownership_row(
            2, 2, matter_id=1, payment_amount=1000, ownership_ts="2024-12-10"
        ),
        ownership_row(
            3,
            3,
            matter_id=2,
            user_id=2,
            payment_method="Mandate",
            ownership_ts="2024-11-09",
        ),
        ownership_row(4, 4, matter_id=3, payment_amount=500, user_id=3),
    ],
    "promises": [promise(1, 1, user_id=2, ptp_ts="2024-12-05")],
    "arrangements": [arrangement(1)],
    "matters": [matter(1), matter(2, 9000)],
    "rates": [rate(1)],
    "commission_rules": [
        rule_set(1, 1, 1, 5000, "multiply"),
        rule_set(2, 2, "1.25", 2200, "add"),
    ],
}

PAYROLL_RESULTS = {
    "configured_commission": (
        "payment_id rule_set_id final_rate commission",
        [
            (1, 2, Decimal("0.2"), 200),
            (2, 2, Decimal("0.1"), 100),
            (3, 2, Decimal("0.225"), 2200),
            (4, 2, None, None),
        ],
    ),
    "commission_what_if": (
        None,
        [
            (1, 1, 200, 250, -50, 0),
            (1, 2, 1000, 2000, -1000, 0),
            (2, 1, 300, 250, 50, 0),
            (2, 2, 2200, 2000, 200, 1),
        ],
    ),
    "rerun_commission_cycles": (
        "payment_id user_id commission day(calculated_ts)",
        [
            (1, 1, 150, 1),
            (2, 2, 100, 2),
            (3, 2, 2000, 2),
            (4, 2, None, 2),
            (5, 2, 20, 2),
        ],
    ),
    "commission_adjustments": (
        None,
        [
            (1, NOVEMBER, 150, 150, 0, 0, 0),
            (1, DECEMBER, 100, 0, -100, 0, 1),
            (2, DECEMBER, 2000, 2120, 120, 2, 0),
        ],
    ),
    "commission_history": (
        "payment_id round_no user_id commission previous_commission change_reason",
        [
            (1, 2, 1, 150, None, "new"),
            (2, 1, 1, 150, None, "new"),
            (2, 2, 2, 100, 150, "owner"),
            (3, 1, 2, 2000, None, "new"),
            (3, 2, 2, 2000, 2000, "unchanged"),
            (4, 1, 2, None, None, "new"),
            (4, 2, 2, None, None, "unchanged"),
            (5, 2, 2, 20, None, "new"),
        ],
    ),
    "agent_monthly_statement": (
        None,
        [
            (1, NOVEMBER, 1, 0, 1, 0, 0, 1000, 150, 150),
            (1, DECEMBER, 1, 0, 0, 0, 0, 1000, 100, 250),
            (2, DECEMBER, 2, 1, 2, 1, 1, 10_500, 2000, 2000),
        ],
    ),
    "client_commission_rollup": (
        "grain client_id n_payments n_agents collected commission_total",
        [
            ("client", 1, 3, 2, 12_000, 2250),
            ("client", 2, 1, 1, 500, 0),
            ("client_month", 1, 1, 1, 1000, 150),
            ("client_month", 1, 2, 2, 11_000, 2100),
            ("client_month", 2, 1, 1, 500, 0),
            ("month", None, 1, 1, 1000, 150),
            ("month", None, 3, 2, 11_500, 2100),
            ("total", None, 4, 2, 12_500, 2250),
        ],
    ),
    "agent_leaderboard": (
        None,
        [
            (NOVEMBER, 1, 150, 1, None),
            (DECEMBER, 1, 100, 2, 1),
            (DECEMBER, 2, 2000, 1, None),
        ],
    ),
    "agent_rolling_collections": (
        "user_id day_amount amount_30d matters_30d",
        [
            (1, 1000, 1000, 1),
            (1, 1000, 2000, 1),
            (2, 500, 10_500, 2),
            (2, 10_000, 10_000, 1),
        ],
    ),
    "commission_exceptions": (None, [(4, 2, 2, 500, "no_rate")]),
    "missed_cycle_payments": (
        None,
        [(date(2024, 11, 20), 1, 1, 1, 150, parse_ts("2024-12-15 23:00"))],
    ),
    "rate_coverage_gaps": (
        None,
        [(2, date(2024, 12, 11), date(2024, 12, 11), 1, 1, 1, 500)],
    ),
    "balance_capped_payments": (None, [(3, 2, 2, 31, 10_000, 9000, 1000)]),
    "stamp_payments": (
        "payment_id owner_user_id commissionable_amount",
        [(1, 1, 1000), (2, 2, 1000), (3, 2, 10_000), (4, 2, 500), (5, 2, 200)],
    ),
    "record_ownership_changes": (
        "history_id ownership_id previous_user_id new_user_id new_rule_score reason",
        [
            (1, 2, 1, 2, 70, "Higher priority payment method"),
            (2, 5, None, 2, 70, "Initial ownership assignment"),
        ],
    ),
    "reconcile_stamps": (
        None,
        [(3, "amount_differs", 3, 2, 2), (4, "owner_differs", 4, 3, 2)],
    ),
    "activation_cohorts": (
        None,
        [
            (NOVEMBER, 0, 1, 1, 1, 1000),
            (NOVEMBER, 1, 1, 1, 1, 1200),
            (DECEMBER, 0, 2, 2, 1, 10_500),
        ],
    ),
    "heavy_matters": (None, [(1, 3), (2, 1), (3, 1)]),
}

# Payment 1 is claimed at scores 80 and 70 by agent 1, and at 65 by agent 2 in a later batch. Payment 3 is
# claimed under an expired rule, and payment 4 is too small for any rule for its promise's payment method.
CLAIMS = {
    "promises": [
        promise(1, 1, payment_method="Mandate"),
        promise(2, 1),
        promise(
            3,
            1,
            payment_method="Card",
            user_id=2,
            ptp_ts="2024-03-03",
            loaded_ts="2024-03-04 02:00",
        ),
        promise(4, 2, payment_method="Voucher", first_payment="100.20"),
        promise(5, 3, payment_method="Mandate"),
        promise(6, 3, user_id=2, first_payment=500),
        promise(7, 3, user_id=2, first_payment="100.01", ptp_ts="2024-12-20"),
    ],
    "payments": [
        payment(1, 1, amount=200),
        payment(2, 1, amount=30, payment_ts="2024-02-01"),
        payment(3, 2, amount="80.16"),
        payment(4, 3),
        payment(5, 3, amount=80, payment_ts="2024-12-21"),
    ],
    "arrangements": [
        arrangement(1),
        arrangement(2, False, "2024-12-18 07:30"),
        arrangement(3),
        arrangement(4, False, "2024-12-18 07:29"),
    ],
    "matters": [matter(3, 900)],
}

CLAIMS_RESULTS = {
    "eligible_matters": (
        None,
        [(1, True, None), (2, False, parse_ts("2025-01-01 07:30")), (3, True, None)],
    ),
    "promise_payment_window": (
        "ptp_id payment_id days_after amount_ok",
        [
            (1, 1, 4, True),
            (2, 1, 4, True),
            (3, 1, 2, True),
            (4, 3, 4, True),
            (5, 4, 4, True),
        ]
        + [(6, 4, 4, False), (7, 5, 1, False)],
    ),
    "payment_baseline": (
        "matter_id day(batch_ts) n_prior previous_amount",
        [(1, 2, 1, 30), (1, 4, 1, 30), (3, 2, 1, 100)],
    ),
    "rank_candidates": (
        "payment_id claim_rank ptp_id rule_score",
        [(1, 1, 1, 80), (1, 2, 2, 70), (1, 3, 3, 65), (3, 1, 4, 40)],
    ),
    "contested_payments": (None, [(1, 3, 2, 1, 1, 2, 3, 3, "rule_score")]),
    "batch_order_drift": (
        None,
        [(1, 2, parse_ts("2024-03-04 02:00"), 2, 3, 65, 1, 1, 80)],
    ),
    "dated_rule_impact": (
        None,
        [(3, Decimal("80.16"), 1, 4, 13, None, None, None, "unowned")],
    ),
    "rule_band_gaps": (None, [(1, False, None, 150, 1, 100)]),
    "match_failures": (
        "outcome n_promises n_matters n_agents",
        [
            ("below_tolerance", 2, 1, 1),
            ("no_rule", 1, 1, 1),
            ("outranked", 2, 1, 2),
            ("won", 2, 2, 1),
        ],
    ),
    "rule_usage": (
        "rule_id n_claims n_wins won_amount",
        [
            (3, 0, 0, 0),
            (5, 1, 1, 200),
            (7, 1, 0, 0),
            (8, 1, 0, 0),
            (11, 0, 0, 0),
            (12, 0, 0, 0),
        ]
        + [(13, 1, 1, Decimal("80.16")), (14, 0, 0, 0)],
    ),
    "promise_kept_rates": (
        None,
        [(1, MARCH, 4, 4, 0, 1, 5 / 6), (2, MARCH, 2, 1, 0, 1 / 2, 5 / 6)],
    ),
    "open_promises": (
        None,
        [(7, 3, 2, parse_ts("2025-01-19"), Decimal("80.01"), 80, 900)],
    ),
    "broken_promise_streaks": (None, [(3, 2, 1, 1, 1, parse_ts("2024-03-01 10:00"))]),
    "promise_renewal_chains": (
        "matter_id n_promises n_agents n_payments paid_amount",
        [
            (1, 3, 2, 1, 200),
            (2, 1, 1, 1, Decimal("80.16")),
            (3, 1, 1, 1, 80),
            (3, 2, 2, 1, 100),
        ],
    ),
}


def taken(history_id, ownership_id, month, previous_user_id, new_user_id, score=50):
    user_fields = {"previous_user_id": previous_user_id, "new_user_id": new_user_id}
    overrides = user_fields | {"previous_rule_score": 50, "new_rule_score": score}
    return history_row(
        history_id,
        ownership_id,
        action_type="UPDATE",
        modified_ts=f"2024-{month}-01",
        **overrides,
    )


# Ownership records 1 and 2 are reassigned from agent 1 to agent 2 and back. Record 2 is later deleted.
AUDIT = {
    "ownership": [ownership_row(1, 1)],
    "ownership_history": [
        history_row(1, 1, modified_ts="2024-08-01"),
        taken(2, 1, "10", 1, 2, score=40),
        taken(3, 1, "11", 2, 1),
        taken(4, 2, "11", 1, 2),
        taken(5, 2, "12", 2, 1),
    ],
    "payments": [
        payment(1, 1, owner_user_id=1),
        payment(2, 1, owner_user_id=2),
        payment(3, None),
    ],
    "error_log": [
        error(1, error_procedure="merge", error_message="Row 12 of 345\nat line 8"),
        error(
            2,
            error_procedure="merge",
            error_message="Row 6 of 7",
            ptp_id=9,
            error_ts="2024-03-04",
        ),
    ],
    "rates": [rate(1)],
}

AUDIT_RESULTS = {
    "ownership_periods": (
        "ownership_id period_no user_id month(valid_from) month(valid_to)",
        [
            (1, 1, 1, 8, 10),
            (1, 2, 2, 10, 11),
            (1, 3, 1, 11, None),
            (2, 1, 2, 11, 12),
            (2, 2, 1, 12, None),
        ],
    ),
    "ownership_as_of": (None, [(1, 2, 40, parse_ts("2024-10-01"), 2, 1, 1)]),
    "ownership_transfers": (None, [(1, 2, 2, 1, 100, 2), (2, 1, 2, 0, 100, 2)]),
    "agent_dispute_groups": (None, [(1, 1, 2, 1), (2, 1, 2, 1)]),
    "double_posted_payments": (None, [(2, 1, 1, 100, 2, 2, True)]),
    "error_log_summary": (
        None,
        [
            (
                "merge",
                "Row # of #",
                2,
                1,
                1,
                2,
                parse_ts("2024-03-02 02:00"),
                parse_ts("2024-03-04"),
            )
        ],
    ),
    "check_references": (
        "table_name column_name n_checked n_orphans where n_orphans > 0",
        [
            ("error_log", "ptp_id", 1, 1),
            ("method_mappings", "category_id", 6, 1),
            ("ownership", "ptp_id", 1, 1),
            ("ownership_history", "ownership_id", 5, 2),
            ("payments", "matter_id", 2, 2),
        ],
    ),
    "check_constraints": (
        "* where n_rows > 0",
        [("payments", "matter_id", "not_null", 1)],
    ),
}

EXAMPLES = [
    (PAYROLL, PAYROLL_RESULTS),
    (CLAIMS, CLAIMS_RESULTS),
    (AUDIT, AUDIT_RESULTS),
]
EXPECTED = PAYROLL_RESULTS | CLAIMS_RESULTS | AUDIT_RESULTS


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(name, data_dir):
        columns, _, condition = (EXPECTED[name][0] or "*").partition(" where ")
        return collect_sorted_values(
            QUERIES[name](spark, data_dir).filter(condition or "true"), columns
        )

    tasks = {}
    for tables, expected in EXAMPLES:
        data_dir = write_tables(tmp_path_factory.mktemp("example"), **tables)
        tasks |= {name: partial(run_query, name, data_dir) for name in expected}
    with side_by_side(tasks) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_result_matches_hand_calculated_values(results, name):
    assert results[name].result() == EXPECTED[name][1]
