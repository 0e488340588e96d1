"""Test exact queries that have no reference SQL against plain Python implementations."""

import math
from collections import Counter, defaultdict
from decimal import Decimal
from functools import cache

import pytest

from claimtally.plans.commission.review import commission_audit_sample
from claimtally.plans.matching.diagnostics import unmapped_method_suggestions
from claimtally.plans.matching.scenarios import one_to_one_matching
from tests.awkward import generate_edge_case_tables
from tests.compare import index_by_key, run_reference_query, run_sql
from tests.tables import arrangement, payment, promise, write_tables


def brute_force_one_to_one_matches(data_dir):
    claims = run_reference_query(data_dir, "ranked_claims")
    top_ptp_by_payment = {
        claim["payment_id"]: claim["ptp_id"] for claim in claims if claim["place"] == 1
    }
    matches, matched_ptp_ids = {}, set()
    for claim in sorted(
        claims,
        key=lambda claim: (claim["payment_ts"], claim["payment_id"], claim["place"]),
    ):
        if (
            claim["payment_id"] not in matches
            and claim["ptp_id"] not in matched_ptp_ids
        ):
            matched_ptp_ids.add(claim["ptp_id"])
            columns = (
                "payment_id",
                "matter_id",
                "ptp_id",
                "user_id",
                "rule_id",
                "rule_score",
            )
            is_top_ranked = top_ptp_by_payment[claim["payment_id"]] == claim["ptp_id"]
            matches[claim["payment_id"]] = (
                *(claim[column] for column in columns),
                is_top_ranked,
            )
    return matches


@pytest.mark.parametrize(
    ("session", "data", "turn_size"),
    [
        ("spark", "sample_dir", 1000),
        ("spark", "awkward_dir", 1000),
        ("strained_spark", "awkward_dir", 30),
    ],
)
def test_one_to_one_matching_equals_sequential_greedy_matching(
    request, session, data, turn_size
):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(data)
    result = one_to_one_matching(spark, data_dir, turn_size=turn_size)
    assert index_by_key(result, "payment_id") == brute_force_one_to_one_matches(
        data_dir
    )


def test_one_to_one_matching_includes_last_payment_of_skewed_matter(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        promises=[promise(1, 1), promise(2, 1), promise(3, 1, first_payment=5000)],
        payments=[
            *(payment(i, 1) for i in range(20_000)),
            payment(20_000, 1, amount=5000),
        ],
        arrangements=[arrangement(1)],
    )
    result = one_to_one_matching(spark, data_dir).collect()
    assert {row.payment_id: row.ptp_id for row in result} == {0: 1, 1: 2, 20_000: 3}


@cache
def edit_distance(left, right):
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        current = [row]
        for column, right_char in enumerate(right):
            substitution_cost = previous[column] + (left_char != right_char)
            current.append(
                min(substitution_cost, previous[column + 1] + 1, current[-1] + 1)
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize(
    ("session", "data"),
    [
        ("spark", "sample_dir"),
        ("spark", "awkward_dir"),
        ("strained_spark", "awkward_dir"),
    ],
)
def test_suggests_nearest_known_method_by_edit_distance(request, session, data):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(data)
    mappings = run_sql(data_dir, "FROM method_mappings").to_pylist()
    raw_methods = (
        run_sql(data_dir, "SELECT DISTINCT * FROM promises")["payment_method"]
        .drop_null()
        .to_pylist()
    )

    def normalize(name):
        return name.rstrip(" ").lower()

    expected = {}
    for text, count in Counter(map(normalize, raw_methods)).items():
        distance, name, category_id = min(
            (
                edit_distance(text, normalize(row["payment_method"])),
                row["payment_method"],
                row["category_id"],
            )
            for row in mappings
        )
        if distance:
            expected[text] = (
                text,
                count,
                *((name, category_id, distance) if distance <= 3 else [None] * 3),
            )
    assert (
        index_by_key(unmapped_method_suggestions(spark, data_dir), "method_text")
        == expected
    )


def test_audit_sample_draws_uniform_two_percent_per_agent(spark, larger_sample_dir):
    population = defaultdict(dict)
    for row in run_reference_query(larger_sample_dir, "commission_backfill"):
        population[row["user_id"]][row["payment_id"]] = (
            row["cycle_date"],
            row["commission"],
        )
    sample = index_by_key(
        commission_audit_sample(spark, larger_sample_dir), "payment_id"
    ).values()

    quotas = {
        user_id: math.ceil(len(rows) / 50) for user_id, rows in population.items()
    }
    assert Counter(row.user_id for row in sample) == quotas
    positions = []
    for row in sample:
        agent_rows = population[row.user_id]
        assert (row.cycle_date, row.commission, row.n_agent_rows) == (
            *agent_rows[row.payment_id],
            len(agent_rows),
        )
        positions.append(
            (sorted(agent_rows).index(row.payment_id) + 0.5) / len(agent_rows)
        )
    assert sum(positions) / len(positions) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(positions))
    )


def test_audit_sample_does_not_depend_on_row_order_or_strategy(
    spark, strained_spark, awkward_dir, tmp_path
):
    reversed_dir = write_tables(
        tmp_path,
        **{name: rows[::-1] for name, rows in generate_edge_case_tables().items()},
    )
    baseline_df = commission_audit_sample(spark, awkward_dir, Decimal("0.3"))
    reversed_df = commission_audit_sample(strained_spark, reversed_dir, Decimal("0.3"))
    assert index_by_key(baseline_df, "payment_id") == index_by_key(
        reversed_df, "payment_id"
    )
