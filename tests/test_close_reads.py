"""Test that period-close steps avoid redundant scans and commission recalculation."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from claimtally.jobs.commission.cycles import commission_backfill, daily_commission
from claimtally.jobs.runs import filter_new_rows
from claimtally.jobs.summaries.monthly import agent_monthly_statement
from claimtally.operators.narrowing import BatchKeys
from claimtally.plans import inputs
from claimtally.policy import STANDARD_COMMISSION
from claimtally.sources.parquet import empty_table, table_path
from claimtally.sources.schemas import MERGED_PROMISES, PAYMENTS, RATES
from claimtally.sources.state import StateFolder, open_tables
from tests.compare import collect_sorted_values
from tests.tables import ownership_row, append_file, payment, rate, write_tables

LOW_CAP = replace(STANDARD_COMMISSION, max_commission=Decimal(1))


def owned_payment(payment_id, matter_id, **changes):
    return payment(
        payment_id,
        matter_id,
        **{"owner_user_id": 7, "commissionable_amount": 100} | changes,
    )


def unexpected(*_):
    pytest.fail("the payments were scanned")


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "input",
        payments=[owned_payment(1, 1)],
        ownership=[ownership_row(1, 1)],
        rates=[rate(1)],
    )


def test_statement_aggregates_stored_commission(
    spark, tmp_path, state_dir, monkeypatch
):
    payments = [
        *[owned_payment(1, 1)] * 2,
        owned_payment(2, None),
        owned_payment(3, 1, payment_ts=None),
        owned_payment(4, 1, payment_ts="2024-03-06", client_id=None),
        owned_payment(5, 1, payment_ts="2024-04-01", commissionable_amount=None),
    ]
    ownership = [ownership_row(i, i) for i in range(6)]
    data_dir = write_tables(
        tmp_path / "input", payments=payments, ownership=ownership, rates=[rate(1)]
    )
    expected = collect_sorted_values(agent_monthly_statement(spark, data_dir))
    commission_backfill(spark, data_dir, state_dir)

    monkeypatch.setattr(inputs, "payments_to_price", unexpected)
    statements_df = agent_monthly_statement(spark, data_dir, state_dir)
    assert collect_sorted_values(statements_df) == expected
    assert collect_sorted_values(
        statements_df, "n_payments n_unpriced commission_total"
    ) == [(1, 1, 0), (4, 1, 45)]


@pytest.mark.parametrize(
    ("change", "expected"),
    [("rate", 30), ("earlier payment", 10), ("policy", 15), ("one date", 15)],
)
def test_stale_commission_is_not_reused(spark, data_dir, state_dir, change, expected):
    policy = LOW_CAP if change == "policy" else STANDARD_COMMISSION
    commission_backfill(spark, data_dir, state_dir, policy=policy)
    if change == "rate":
        append_file(data_dir, RATES, [rate(1, "0.2", from_date="2024-02-01")])
    if change == "earlier payment":
        append_file(data_dir, PAYMENTS, [payment(2, 1, payment_ts="2024-01-01")])
    if change == "one date":
        daily_commission(
            spark, data_dir, state_dir, cycle_date=date(2024, 3, 5), policy=LOW_CAP
        )
    priced_df = inputs.read_priced_payments(
        open_tables(spark, state_dir), accept_stored=True
    )
    assert collect_sorted_values(priced_df, "commission") == [(expected,)]


def test_missing_rates_fail_before_payments_are_scanned(
    spark, tmp_path, data_dir, state_dir, monkeypatch
):
    with StateFolder(spark, state_dir, data_dir).update() as txn:
        txn.pin_input(RATES, table_path(str(tmp_path), RATES))
    monkeypatch.setattr(inputs, "group_sizes", unexpected)
    with pytest.raises(AnalysisException):
        commission_backfill(spark, data_dir, state_dir)


def test_batch_count_is_cached_and_skipped_for_empty_table(spark, counted):
    batch_df = spark.range(6_000).selectExpr("id AS payment_id", "id AS matter_id")
    assert not BatchKeys(batch_df, "payment_id").is_dwarfed_by(
        empty_table(spark, PAYMENTS)
    )
    assert counted == []
    assert not BatchKeys(batch_df, "payment_id").is_dwarfed_by(spark.range(10))
    assert BatchKeys(batch_df, "matter_id").is_dwarfed_by(spark.range(1_000_000))
    assert len(counted) == 1


def test_small_key_set_is_looked_up_in_one_scan(spark, state_dir, scans_of):
    with StateFolder(spark, state_dir).update() as txn:
        txn.append(MERGED_PROMISES, spark.range(10_000).selectExpr("id * id AS ptp_id"))
    batch_df = spark.sql("VALUES (4L), (5L), (5L), (NULL) AS batch(ptp_id)")
    new_rows_df = filter_new_rows(txn, MERGED_PROMISES, batch_df)
    assert scans_of(new_rows_df, "ptp_id") == 0
    assert [row.ptp_id for row in new_rows_df.orderBy("ptp_id").collect()] == [
        None,
        5,
        5,
    ]
