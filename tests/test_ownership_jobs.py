"""Tests for the state persisted by ownership jobs, including after failures and reruns."""

from datetime import datetime
from decimal import Decimal

import pytest

from claimtally.jobs.ownership import assignment
from claimtally.jobs.ownership.assignment import (
    assign_ownership,
    catch_up_late_payments,
    retry_failed_promises,
)
from claimtally.jobs.ownership.upkeep import backfill_missing_history, rescore_ownership
from claimtally.plans.audit.trail import verify_history
from claimtally.plans.inputs import stamped_payments
from claimtally.sources.schemas import (
    ERROR_LOG,
    OWNERSHIP,
    OWNERSHIP_HISTORY,
    PAYMENTS,
    QUARANTINED_PROMISES,
)
from claimtally.sources.state import open_tables
from tests.compare import index_by_key
from tests.tables import (
    arrangement,
    history_row,
    ownership_row,
    append_file,
    error,
    matter,
    payment,
    promise,
    write_tables,
)


def make_claimed_matters(*matter_ids):
    """Build tables where each matter has one promise claiming one payment, both using the matter's ID."""
    return {
        "promises": [promise(matter_id, matter_id) for matter_id in matter_ids],
        "payments": [payment(matter_id, matter_id) for matter_id in matter_ids],
        "arrangements": [arrangement(matter_id) for matter_id in matter_ids],
        "matters": [matter(matter_id) for matter_id in matter_ids],
    }


@pytest.fixture(scope="module")
def merged_run(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("merge")
    tables = make_claimed_matters(1, 2, 3, 4, 6)
    tables["promises"] += [
        promise(5, 5),
        promise(7, 7),
        promise(8, 8, user_id=None),
        promise(9, 9, payment_method="Cheque"),
    ]
    tables["payments"] += [
        payment(5, 5, payment_ts="2024-03-01 11:00"),
        payment(7, 7, owner_user_id=77, commissionable_amount=7),
        payment(8, 8, amount=500),
        payment(9, 9, amount=500),
        payment(10, 10, owner_user_id=77),
    ]
    tables["arrangements"] += [arrangement(5), arrangement(7)]
    tables["matters"] += [matter(5), matter(8, 300), matter(9, 300), matter(10)]
    tables["ownership"] = [
        ownership_row(
            20,
            2,
            user_id=2,
            rule_id=5,
            rule_score=80,
            ptp_id=555,
            payment_method="Mandate",
        ),
        ownership_row(30, 3, rule_id=13, rule_score=40),
        ownership_row(40, 4),
        ownership_row(50, 5),
        ownership_row(60, 6, rule_score=55),
        ownership_row(61, 6, user_id=2, is_active=False),
        ownership_row(80, 8, ownership_ts="2024-02-03 23:59"),
        ownership_row(90, 9, ownership_ts="2024-02-04 00:00"),
        ownership_row(100, 10),
    ]
    data_dir = write_tables(
        base_dir / "input", ownership_history=[history_row(500, 40)], **tables
    )
    assign_ownership(spark, data_dir, str(base_dir / "state"))
    return data_dir, str(base_dir / "state")


@pytest.fixture(scope="module")
def merged(spark, merged_run):
    return open_tables(spark, merged_run[1])


def test_each_change_is_audited_with_its_reason(merged):
    history_df = merged.read(OWNERSHIP_HISTORY).orderBy("history_id")
    assert [
        tuple(row)
        for row in history_df.select("history_id", "ownership_id", "reason").collect()
    ] == [
        (500, 40, "Entered by hand"),
        (501, 101, "Initial ownership assignment"),
        (502, 20, "Ownership reassigned"),
        (503, 30, "Higher priority payment method"),
        (504, 50, "Priority credit (immediate or payment increase)"),
        (505, 61, "Ownership reassigned"),
        (506, 102, "Initial ownership assignment"),
    ]


def test_update_applies_lower_score_but_preserves_original_promise_and_method(merged):
    row = index_by_key(merged.read(OWNERSHIP), "ownership_id")[20]
    assert (row.user_id, row.rule_id, row.rule_score, row.process_version) == (
        1,
        11,
        50,
        2,
    )
    assert (row.ptp_id, row.payment_method) == (555, "Mandate")


def test_stamps_owned_payments_only_for_known_matters_with_a_promise(merged):
    stamps = {
        row.payment_id: (row.owner_user_id, row.commissionable_amount)
        for row in stamped_payments(merged).collect()
    }
    assert stamps[1] == (1, Decimal(100))
    assert stamps[7] == (77, Decimal(7)), "its matter is unknown"
    assert stamps[8] == (
        1,
        Decimal(300),
    ), "31 days after the credit, only the balance counts"
    assert stamps[9] == (1, Decimal(500)), "30 days after the credit, all of it does"
    assert stamps[10] == (77, None), "its matter has no promise"


def test_promises_without_an_agent_are_quarantined(merged):
    assert [
        (row.ptp_id, row.status) for row in merged.read(QUARANTINED_PROMISES).collect()
    ] == [(8, "no_agent")]


def test_rerunning_completed_assignment_is_idempotent(spark, merged_run, merged):
    assert sorted(assign_ownership(spark, *merged_run).collect()) == sorted(
        merged.read(OWNERSHIP).collect()
    )


def test_failed_run_persists_only_the_error_log(
    spark, tmp_path, state_dir, monkeypatch
):
    data_dir = write_tables(tmp_path, error_log=[error(7)], **make_claimed_matters(1))

    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(assignment, "payment_stamps", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        assign_ownership(spark, data_dir, state_dir)

    tables = open_tables(spark, state_dir)
    assert tables.read(OWNERSHIP).isEmpty()
    assert tables.read(OWNERSHIP_HISTORY).isEmpty()
    logged_error = index_by_key(tables.read(ERROR_LOG), "error_log_id")[8]
    assert (logged_error.error_procedure, logged_error.error_message) == (
        "assign_ownership",
        "disk full",
    )


def test_catch_up_processes_each_late_payment_once(spark, tmp_path, state_dir):
    data_dir = write_tables(tmp_path, **make_claimed_matters(1))
    # Priority credit would increment the version again if this payment were merged twice.
    append_file(
        data_dir,
        PAYMENTS,
        [payment(2, 1, payment_ts="2024-03-01 11:00", loaded_ts="2024-12-20")],
    )
    assert [
        row.payment_id
        for row in catch_up_late_payments(spark, data_dir, state_dir).collect()
    ] == [2]
    assert catch_up_late_payments(spark, data_dir, state_dir).isEmpty()

    append_file(data_dir, PAYMENTS, [payment(3, 1, loaded_ts="2025-01-02")])
    third_run_df = catch_up_late_payments(
        spark, data_dir, state_dir, datetime(2025, 1, 3)
    )
    assert [(row.ownership_id, row.payment_id) for row in third_run_df.collect()] == [
        (2, 3)
    ]
    stamped_rows = stamped_payments(open_tables(spark, state_dir)).collect()
    assert {row.payment_id: row.owner_user_id for row in stamped_rows} == {
        1: None,
        2: 1,
        3: 1,
    }


def test_retry_processes_each_logged_failure_once(spark, tmp_path, state_dir):
    tables = make_claimed_matters(1, 2, 3)
    tables["payments"][0]["payment_ts"] = "2024-03-01 11:00"
    data_dir = write_tables(
        tmp_path, error_log=[error(1, ptp_id=1), error(2, ptp_id=1), error(3)], **tables
    )
    assert [
        row.payment_id
        for row in retry_failed_promises(spark, data_dir, state_dir).collect()
    ] == [1]

    append_file(data_dir, ERROR_LOG, [error(4, ptp_id=3)])
    assert [
        row.payment_id
        for row in retry_failed_promises(spark, data_dir, state_dir).collect()
    ] == [3]
    assert open_tables(spark, state_dir).read(ERROR_LOG).count() == 4


def test_backfill_and_rescore_are_idempotent_and_produce_valid_audit_trail(
    spark, tmp_path, state_dir
):
    ownership = [
        ownership_row(1, 1),
        ownership_row(2, 2, rule_score=45),
        ownership_row(3, 3, payment_method="Cheque"),
    ]
    data_dir = write_tables(tmp_path, ownership=ownership)
    assert backfill_missing_history(spark, data_dir, state_dir).count() == 3
    assert backfill_missing_history(spark, data_dir, state_dir).isEmpty()

    def rescore_and_get_statuses():
        return [
            row.status
            for row in sorted(rescore_ownership(spark, data_dir, state_dir).collect())
        ]

    assert rescore_and_get_statuses() == ["unchanged", "rescored", "no_rule"]
    assert rescore_and_get_statuses() == ["unchanged", "unchanged", "no_rule"]
    assert verify_history(spark, state_dir).isEmpty()
