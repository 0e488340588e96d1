"""Tests that pricing handles skewed matters without repeatedly scanning payments."""

import pytest

from claimtally.jobs.commission.history import commission_history
from claimtally.operators import ordering, skew
from claimtally.operators.commission import filter_loaded_by_scheduled_run
from claimtally.plans.inputs import payments_to_price
from claimtally.sources.schemas import PAYMENTS
from claimtally.sources.scratch import materialize
from claimtally.sources.state import open_tables
from tests.compare import collect_sorted_values
from tests.tables import ownership_row, payment, write_tables

# Expected first payments: two tied on the skewed matter (one duplicated), one on a small matter, one with no matter.
FIRST_IDS = [(0,), (1,), (1,), (200,), (202,)]


@pytest.fixture
def data_dir(tmp_path):
    skewed_payments = [
        payment(n, 1, payment_ts=f"2024-03-05 12:{n // 2:02d}") for n in range(120)
    ]
    other_payments = [
        payment(200, 2),
        payment(201, 2, payment_ts="2024-03-05 13:00"),
        payment(202, None),
        payment(203, 1, payment_ts=None),
    ]
    payments = [
        row | {"owner_user_id": 7}
        for row in (*skewed_payments, skewed_payments[1], *other_payments)
    ]
    return write_tables(
        tmp_path, payments=payments, ownership=[ownership_row(n, n) for n in range(204)]
    )


def test_flags_first_payments_of_skewed_matter_without_extra_scans(
    strained_spark, data_dir, scans_of
):
    payments_df = payments_to_price(open_tables(strained_spark, data_dir))
    assert scans_of(payments_df, "payment_ts") == 1
    assert (
        collect_sorted_values(payments_df.filter("is_first_payment"), "payment_id")
        == FIRST_IDS
    )
    assert payments_df.count() == 124


def test_slices_skewed_matter_without_extra_scans(
    strained_spark, data_dir, scans_of, monkeypatch
):
    scan_counts = []

    def spy_materialize(df):
        scan_counts.append(scans_of(df, "payment_ts"))
        return materialize(df)

    monkeypatch.setattr(ordering, "materialize", spy_materialize)
    loaded_df = filter_loaded_by_scheduled_run(
        open_tables(strained_spark, data_dir).read(PAYMENTS)
    )
    assert scan_counts == [1, 0]
    assert (
        collect_sorted_values(loaded_df.filter("is_first_payment"), "payment_id")
        == FIRST_IDS
    )


def test_computes_matter_sizes_once_for_both_calculations(spark, data_dir, monkeypatch):
    recorded_keys = []
    original_group_sizes = skew.group_sizes_of_each

    def spy_group_sizes(tables, keys, min_rows):
        recorded_keys.append(keys)
        return original_group_sizes(tables, keys, min_rows)

    monkeypatch.setattr(skew, "group_sizes_of_each", spy_group_sizes)
    history_df = commission_history(spark, data_dir)
    assert recorded_keys.count(("matter_id",)) == 1
    assert collect_sorted_values(
        history_df.filter("is_first_payment"), "payment_id"
    ) == sorted(FIRST_IDS * 2)
