"""Test how many times jobs shuffle and write the large tables."""

import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimtally.operators import ownership, skew
from claimtally.operators.commission import filter_loaded_by_scheduled_run
from claimtally.plans.inputs import payments_to_price, read_matcher
from claimtally.policy import DEFAULT_RUN_TS
from claimtally.sources.parquet import empty_table, table_path
from claimtally.sources.schemas import OWNERSHIP, PAYMENT_STAMPS, PAYMENTS, RATES
from claimtally.sources.scratch import materialize
from claimtally.sources.state import StateFolder, Transaction, open_tables
from claimtally.streaming.payments import COUNTED_PAYMENTS, stream_commission_totals
from tests.compare import collect_sorted_values
from tests.tables import (
    arrangement,
    ownership_row,
    append_file,
    payment,
    promise,
    rate,
    write_tables,
)


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large fact tables."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return no_broadcast_session


@pytest.fixture
def shuffles_of(capsys):
    def get_first_shuffle_keys(df, column):
        """Return the first partitioning key of each shuffle whose input includes the column."""
        df.explain("formatted")
        exchange_pattern = rf"\) Exchange\nInput .*\b{column}#.*\nArguments: \w+\((\w+)"
        return re.findall(exchange_pattern, capsys.readouterr().out)

    return get_first_shuffle_keys


def make_matcher(spark, folder, **rows_by_table):
    defaults = {
        "promises": [promise(1, 1)],
        "payments": [payment(1, 1)],
        "arrangements": [arrangement(1)],
    }
    return read_matcher(
        open_tables(spark, write_tables(folder, **defaults | rows_by_table)),
        DEFAULT_RUN_TS,
    )


def test_pinned_input_overrides_input_dir(spark, tmp_path, state_dir):
    state = StateFolder(
        spark, state_dir, write_tables(tmp_path / "input", rates=[rate(1)])
    )
    with state.update() as txn:
        txn.pin_input(RATES, table_path(str(tmp_path), RATES))
    append_file(tmp_path, RATES, [rate(2)])
    assert collect_sorted_values(state.read(RATES), "client_id") == [(2,)]


def test_upsert_returns_only_upserted_rows_and_writes_zstd(spark, tmp_path, state_dir):
    data_dir = write_tables(
        tmp_path,
        payments=[payment(payment_id, 1, owner_user_id=7) for payment_id in (1, 2)],
    )
    with StateFolder(spark, state_dir, data_dir).update() as txn:
        for payment_id in (1, 2):
            upserted_df = txn.upsert(
                PAYMENT_STAMPS, txn.read(PAYMENTS).filter(f"payment_id = {payment_id}")
            )
            assert collect_sorted_values(upserted_df) == [(payment_id, 7, None)]
    footers = [pq.read_metadata(path) for path in Path(state_dir).rglob("*.parquet")]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_streaming_totals_shuffle_full_payment_rows_once(
    session, tmp_path, monkeypatch, shuffles_of
):
    shuffle_keys = []
    original_upsert = Transaction.upsert

    def upsert_spy(txn, table, df):
        if table == COUNTED_PAYMENTS:
            shuffle_keys.extend(shuffles_of(df, "commissionable_amount"))
        return original_upsert(txn, table, df)

    monkeypatch.setattr(Transaction, "upsert", upsert_spy)
    payments = [
        payment(payment_id, 1, owner_user_id=7, commissionable_amount=100)
        for payment_id in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path, payments=payments, ownership=[ownership_row(1, 1)], rates=[rate(1)]
    )
    totals_df = stream_commission_totals(session, data_dir)
    assert collect_sorted_values(totals_df, "user_id n_payments commission_total") == [
        (7, 1, Decimal(15))
    ]
    assert shuffle_keys == ["payment_id"]


def test_batches_are_matched_in_one_shuffle_with_per_batch_baselines(
    session, tmp_path, shuffles_of
):
    later_batch = {"loaded_ts": "2024-03-09 02:00"}
    unassigned_promise = promise(3, 1, ptp_ts="2024-03-08", user_id=None, **later_batch)
    promises = [promise(1, 1), promise(2, 1, **later_batch), unassigned_promise]
    payments = [payment(1, 1, payment_ts="2024-02-01"), payment(2, 1, amount=500)]
    winners_df = make_matcher(
        session, tmp_path, promises=promises, payments=payments
    ).winners_per_batch()
    assert collect_sorted_values(
        winners_df, "payment_id ptp_id has_priority_credit"
    ) == [(2, 1, True), (2, 2, False)]
    assert shuffles_of(winners_df, "amount") == ["matter_id"]


def test_skewed_matters_are_isolated_when_hot_key_list_is_truncated(
    strained_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "_MIN_GROUPS_LISTED", 1)
    matcher = make_matcher(
        strained_spark,
        tmp_path,
        promises=[promise(i, i) for i in range(31)],
        payments=[payment(i, i // 30) for i in range(903)],
        arrangements=[arrangement(i) for i in range(31)],
    )
    assert not matcher.timeline.payment_sizes.is_complete
    assert (
        collect_sorted_values(matcher.timeline.small_part().payments, "matter_id")
        == [(30,)] * 3
    )
    expected = [(i, i // 30) for i in range(903)]
    assert (
        collect_sorted_values(matcher.winners_per_batch(), "payment_id ptp_id")
        == expected
    )


def test_scheduled_runs_are_replayed_in_one_shuffle(session, tmp_path, shuffles_of):
    owned_payments = [
        payment(i, matter_id, owner_user_id=7)
        for i, matter_id in enumerate([1, 1, 2, None])
    ]
    earlier_payments = [
        payment(
            4,
            1,
            payment_ts="2024-03-01",
            loaded_ts="2024-03-06 07:30:01",
            owner_user_id=7,
        ),
        payment(5, 2, payment_ts="2024-03-01", loaded_ts="2024-03-06 07:30:00"),
        payment(6, None, payment_ts="2024-03-01"),
    ]
    payments_df = open_tables(
        session, write_tables(tmp_path, payments=owned_payments + earlier_payments)
    ).read(PAYMENTS)
    loaded_df = filter_loaded_by_scheduled_run(payments_df)
    assert collect_sorted_values(loaded_df, "payment_id is_first_payment") == [
        (0, True),
        (1, True),
        (2, False),
        (3, True),
    ]
    assert shuffles_of(loaded_df, "payment_ts") == ["matter_id"]


def test_baselines_and_pairs_share_one_payments_shuffle(session, tmp_path, shuffles_of):
    payments = [
        payment(1, 1, payment_ts="2024-02-01"),
        payment(2, 1, amount=300),
        payment(3, 1, amount=299),
    ]
    winners_df = make_matcher(session, tmp_path, payments=payments).winners()
    assert collect_sorted_values(winners_df, "payment_id has_priority_credit") == [
        (2, True),
        (3, False),
    ]
    assert shuffles_of(winners_df, "amount") == ["matter_id", "payment_id"]


def test_pricing_all_dates_shuffles_full_payment_rows_once(
    session, tmp_path, shuffles_of
):
    payment_specs = [
        (1, "2024-03-01"),
        (1, "2024-03-01"),
        (1, "2024-03-02"),
        (None, "2024-03-02"),
    ]
    payments = [
        payment(i, matter_id, payment_ts=ts, owner_user_id=7)
        for i, (matter_id, ts) in enumerate(payment_specs)
    ]
    data_dir = write_tables(
        tmp_path, payments=payments, ownership=[ownership_row(i, i) for i in range(4)]
    )
    result = payments_to_price(open_tables(session, data_dir))
    assert collect_sorted_values(result, "payment_id is_first_payment") == [
        (0, True),
        (1, True),
        (2, False),
        (3, True),
    ]
    assert shuffles_of(result, "commissionable_amount") == ["payment_id"]


def test_only_updates_to_new_rows_are_rematerialized(session, tmp_path, monkeypatch):
    row_counts = []

    def materialize_spy(df):
        row_counts.append(df.count())
        return materialize(df)

    monkeypatch.setattr(ownership, "materialize", materialize_spy)
    promises = [
        promise(1, 1),
        promise(2, 1, first_payment=500, user_id=2, loaded_ts="2024-03-03 02:00"),
    ]
    payments = [payment(1, 1), payment(2, 1, amount=500), payment(3, 1)]
    winners_df = make_matcher(
        session, tmp_path, promises=promises, payments=payments
    ).winners_per_batch()
    stored_df = empty_table(session, OWNERSHIP)
    changes_df = ownership.compute_ownership_changes(
        stored_df, winners_df, 10, 20, several_batches=True
    )
    expected = [(21, 11, 1), (22, 12, 1), (23, 13, 1), (24, 12, 2)]
    assert (
        collect_sorted_values(changes_df, "history_id ownership_id user_id") == expected
    )
    assert row_counts == [1]
