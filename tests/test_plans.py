"""Tests for the physical plan properties needed to scale to large tables."""

import re
from datetime import date

import pytest

from claimtally.jobs.intake.feeds import load_payments
from claimtally.operators import skew
from claimtally.plans.commission.factors import first_payment_flag, rate_as_of
from claimtally.plans.inputs import payments_to_price, read_for_batch, read_timeline
from claimtally.plans.matching.claims import match_candidates, winning_claims
from claimtally.plans.matching.diagnostics import (
    match_trace,
    unmapped_method_suggestions,
)
from claimtally.plans.matching.scenarios import matching_sensitivity
from claimtally.sources.schemas import OWNERSHIP
from claimtally.sources.state import StateFolder, open_tables
from tests.tables import payment, promise, write_tables


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def unaided_spark(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.mark.parametrize(
    "query",
    [
        match_candidates,
        match_trace,
        matching_sensitivity,
        unmapped_method_suggestions,
        rate_as_of,
    ],
)
def test_range_and_similarity_joins_use_equi_join_keys(
    unaided_spark, sample_dir, plan_of, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(query(unaided_spark, sample_dir))
    )


def test_losing_claims_are_dropped_before_the_shuffle(
    unaided_spark, sample_dir, plan_of
):
    assert "row_number(), 1, Partial" in plan_of(
        winning_claims(unaided_spark, sample_dir)
    )


def test_rates_are_broadcast_when_small_and_salted_otherwise(
    unaided_spark, strained_spark, sample_dir, plan_of
):
    assert "BroadcastHashJoin" in plan_of(rate_as_of(unaided_spark, sample_dir))
    salted_plan = plan_of(rate_as_of(strained_spark, sample_dir))
    assert "Broadcast" not in salted_plan and "_shard" in salted_plan


def test_cycle_date_filter_is_pushed_down_to_payment_scan(
    unaided_spark, sample_dir, plan_of
):
    day = date(2024, 12, 31)
    plan = plan_of(payments_to_price(open_tables(unaided_spark, sample_dir), day, day))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(payment_ts,2024-12-31", plan
    )


def test_pricing_single_day_prunes_payment_partitions(
    spark, tmp_path, state_dir, plan_of
):
    payments = [payment(day, 1, payment_ts=f"2024-03-0{day}") for day in (1, 2, 3)]
    load_payments(spark, write_tables(tmp_path, payments=payments), state_dir)
    day = date(2024, 3, 2)
    payments_df = payments_to_price(open_tables(spark, state_dir), day, day)
    assert re.search(
        r"PartitionFilters: .*payment_date#\d+ >= 2024-03-02", plan_of(payments_df)
    )
    (payment_file,) = (path for path in payments_df.inputFiles() if "/payments" in path)
    assert "payment_date=2024-03-02" in payment_file


def test_small_batch_key_filter_is_pushed_down_to_base_and_patch_scans(
    spark, sample_dir, state_dir, plan_of
):
    with StateFolder(spark, state_dir, sample_dir).update() as update:
        update.upsert(OWNERSHIP, update.read(OWNERSHIP).limit(5))
    plan = plan_of(
        read_for_batch(
            update, OWNERSHIP, spark.range(7, 9).toDF("payment_id"), "payment_id"
        )
    )
    scans = re.findall("PushedFilters: .*", plan)
    assert len(scans) > 1 and all("In(payment_id, [7,8])" in scan for scan in scans)


def test_unused_columns_are_pruned(unaided_spark, sample_dir, plan_of):
    schemas = re.findall(
        "ReadSchema: .*", plan_of(first_payment_flag(unaided_spark, sample_dir))
    )
    assert schemas and not any("amount" in schema for schema in schemas)


def test_skewed_matter_is_aggregated_without_materializing_all_pairs(spark, tmp_path):
    count = 3000
    data_dir = write_tables(
        tmp_path,
        promises=[promise(ptp_id, 1) for ptp_id in range(count)],
        payments=[payment(payment_id, 1) for payment_id in range(count)],
    )
    timeline = read_timeline(open_tables(spark, data_dir))
    pairs = timeline.counted_pairs(timeline.terms()).collect()
    assert len(pairs) == count
    assert {(row.payment_id, row.n_pairs) for row in pairs} == {(0, count)}
    leading_pairs = timeline.leading_pairs(timeline.terms(), alike=[]).collect()
    assert sorted((row.payment_id, row.ptp_id) for row in leading_pairs) == [
        (n, 0) for n in range(count)
    ]


def test_handles_all_skewed_matters_when_group_size_list_is_truncated(
    strained_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "_MIN_GROUPS_LISTED", 1)
    rows = [(n, min(n // 50, 40)) for n in range(2003)]
    tables = {
        "promises": [promise(*row) for row in rows],
        "payments": [payment(*row) for row in rows],
    }
    timeline = read_timeline(
        open_tables(strained_spark, write_tables(tmp_path, **tables))
    )
    assert not timeline.payment_sizes.is_complete
    pair_counts_df = timeline.counted_pairs(timeline.terms()).groupBy("n_pairs").count()
    assert dict(pair_counts_df.collect()) == {50: 2000, 1: 9}
