"""Integration tests for jobs and streams that share a state directory, as they do in daily runs."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from claimtally.catalog import QUERIES
from claimtally.jobs import close
from claimtally.jobs.close import close_books
from claimtally.jobs.commission import end_to_end
from claimtally.jobs.commission.cycles import commission_backfill, daily_commission
from claimtally.jobs.commission.history import commission_changes
from claimtally.jobs.intake.feeds import load_payments, load_promises
from claimtally.jobs.intake.rulebook import install_rulebook
from claimtally.jobs.ownership import assignment
from claimtally.jobs.ownership.assignment import (
    assign_ownership,
    catch_up_late_payments,
    record_ownership_changes,
    retry_failed_promises,
)
from claimtally.plans.audit.trail import verify_history
from claimtally.sources.schemas import (
    OWNERSHIP,
    OWNERSHIP_HISTORY,
    PAYMENTS,
    PROMISES,
    RATES,
    TRACED_ERROR_LOG,
)
from claimtally.sources.state import open_tables
from claimtally.streaming.incidents import stream_error_incidents
from claimtally.streaming.ownership import stream_current_owners, stream_ownership
from claimtally.streaming.payments import stream_commission_totals
from claimtally.streaming.runner import StreamOptions
from tests.compare import assert_matches_reference, side_by_side, collect_sorted_values
from tests.tables import (
    arrangement,
    ownership_row,
    append_file,
    error,
    matter,
    payment,
    promise,
    rate,
    write_tables,
)

AFTER_LOADS = [
    "first_payment_flag",
    "match_trace",
    "promises_to_commission",
    "stamp_payments",
]


def fail(*_):
    raise OSError("disk full")


@pytest.fixture
def data_dir(tmp_path):
    """Payment 1 earns priority credit, so merging its promise again would increment its version."""
    return write_tables(
        tmp_path,
        promises=[promise(1, 1)],
        payments=[payment(1, 1, payment_ts="2024-03-01 11:00"), payment(2, 2)],
        arrangements=[arrangement(1), arrangement(2)],
        matters=[matter(1), matter(2)],
        rates=[rate(1)],
    )


def read_versions_and_history_count(spark, state_dir):
    tables = open_tables(spark, state_dir)
    versions = dict(
        collect_sorted_values(tables.read(OWNERSHIP), "payment_id process_version")
    )
    return versions, tables.read(OWNERSHIP_HISTORY).count()


@pytest.fixture(scope="module")
def after_loads(spark, awkward_dir, larger_sample_dir, tmp_path_factory):
    def run_pipeline(data_dir, state_dir):
        load_payments(spark, data_dir, state_dir)
        load_promises(spark, data_dir, state_dir)
        reports = {name: QUERIES[name](spark, state_dir) for name in AFTER_LOADS[:2]}
        jobs = {
            name: QUERIES[name](spark, data_dir, state_dir) for name in AFTER_LOADS[2:]
        }
        streams = {
            "stream_commission_totals": stream_commission_totals(
                spark, data_dir, state_dir
            ),
            "stream_current_owners": stream_current_owners(spark, data_dir, state_dir),
            "history": open_tables(spark, state_dir).read(OWNERSHIP_HISTORY),
        }
        results = reports | jobs | streams
        return {name: df.toArrow() for name, df in results.items()}

    state_dirs = {
        path: str(tmp_path_factory.mktemp("state"))
        for path in (awkward_dir, larger_sample_dir)
    }
    with side_by_side(
        {path: partial(run_pipeline, path, state) for path, state in state_dirs.items()}
    ) as futures:
        return {path: future.result() for path, future in futures.items()}


@pytest.mark.parametrize("name", AFTER_LOADS)
def test_results_match_reference_after_loading_feeds(after_loads, name):
    for data_dir, results in after_loads.items():
        assert_matches_reference(results[name], data_dir, name)


def test_streaming_results_match_batch_results(after_loads):
    for results in after_loads.values():
        batch_totals = Counter()
        for row in results["promises_to_commission"].to_pylist():
            batch_totals[row["user_id"], row["cycle_date"]] += row["commission"] or 0
        stream_rows = results["stream_commission_totals"].to_pylist()
        stream_totals = {
            (row["user_id"], row["cycle_date"]): row["commission_total"]
            for row in stream_rows
        }
        assert stream_totals == dict(batch_totals)
        owners = results["stream_current_owners"].to_pylist()
        history_counts = Counter(results["history"]["ownership_id"].to_pylist())
        assert {
            row["ownership_id"]: row["n_changes"] for row in owners
        } == history_counts


@pytest.mark.parametrize(
    "recovery",
    [
        (retry_failed_promises, stream_ownership),
        (stream_ownership, retry_failed_promises),
    ],
)
def test_failed_batch_is_merged_once_by_retry_and_restart(
    spark, data_dir, state_dir, monkeypatch, recovery
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(assignment, "payment_stamps", fail)
        stream_ownership(spark, data_dir, state_dir)
    for job in recovery:
        job(spark, data_dir, state_dir)
    assert read_versions_and_history_count(spark, state_dir) == ({1: 1}, 1)


def test_assignment_reruns_for_new_input_but_not_for_new_run_ts(
    spark, data_dir, state_dir
):
    assign_ownership(spark, data_dir, state_dir)
    assign_ownership(spark, data_dir, state_dir, datetime(2025, 2, 1))
    assert read_versions_and_history_count(spark, state_dir) == ({1: 1}, 1)
    append_file(data_dir, PROMISES, [promise(2, 2)])
    assign_ownership(spark, data_dir, state_dir)
    assert read_versions_and_history_count(spark, state_dir) == ({1: 2, 2: 1}, 3)


def test_loads_are_idempotent_and_quarantined_rows_count_as_new_input(
    spark, data_dir, state_dir
):
    def load_and_assign():
        for job in (load_payments, load_promises, assign_ownership):
            job(spark, data_dir, state_dir)
        return open_tables(spark, state_dir).version

    assert load_and_assign() == load_and_assign() == 3
    append_file(data_dir, PAYMENTS, [payment(3, 1, client_id=None)])
    load_and_assign()
    assert read_versions_and_history_count(spark, state_dir) == ({1: 2, 3: 1}, 3)


def test_streaming_totals_count_corrected_payment_once(spark, data_dir, state_dir):
    append_file(data_dir, OWNERSHIP, [ownership_row(1, 3)])
    for client_id, expected in [(None, (1, 1, 0)), (1, (1, 0, 15))]:
        owner_fields = {"owner_user_id": 1, "commissionable_amount": 100}
        append_file(
            data_dir, PAYMENTS, [payment(3, 3, client_id=client_id, **owner_fields)]
        )
        totals_df = stream_commission_totals(spark, data_dir, state_dir)
        assert collect_sorted_values(
            totals_df, "n_payments n_unpriced commission_total"
        ) == [expected]


def test_failed_job_resumes_and_picks_up_new_input(
    spark, data_dir, state_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(end_to_end, "store_commission", fail)
        end_to_end.promises_to_commission(spark, data_dir, state_dir)
    append_file(data_dir, PROMISES, [promise(2, 2)])
    commission_df = end_to_end.promises_to_commission(
        spark, data_dir, state_dir, datetime(2025, 1, 1, 9)
    )
    assert collect_sorted_values(commission_df, "payment_id commission") == [
        (1, 15),
        (2, 15),
    ]
    assert read_versions_and_history_count(spark, state_dir) == ({1: 1, 2: 1}, 2)


def test_record_ownership_changes_returns_only_current_run_changes(
    spark, data_dir, state_dir
):
    append_file(data_dir, TRACED_ERROR_LOG, [error(1, ptp_id=1)])
    retry_failed_promises(spark, data_dir, state_dir)
    changes_df = record_ownership_changes(spark, data_dir, state_dir)
    assert collect_sorted_values(changes_df, "history_id action_type") == [
        (2, "UPDATE")
    ]


def test_failure_creates_incident_and_uncommitted_writes_are_not_streamed(
    spark, data_dir, state_dir, monkeypatch
):
    monkeypatch.setattr(assignment, "payment_stamps", fail)
    for n_errors in (1, 2):
        with pytest.raises(OSError, match="disk full"):
            assign_ownership(spark, data_dir, state_dir)
        incidents_df = stream_error_incidents(
            spark, data_dir, state_dir, StreamOptions(feed_dir=state_dir)
        )
        assert collect_sorted_values(incidents_df, "error_procedure n_errors") == [
            ("assign_ownership", n_errors)
        ]
    assert stream_current_owners(spark, data_dir, state_dir).isEmpty()
    assert (
        open_tables(spark, state_dir).read(TRACED_ERROR_LOG).first().error_stage
        == "merge"
    )


def test_end_to_end_pipeline_over_three_days(spark, tmp_path, state_dir):
    data_dir = write_tables(
        tmp_path, arrangements=[arrangement(1)], matters=[matter(1)], rates=[rate(1)]
    )
    install_rulebook(spark, data_dir, state_dir)

    def run_daily_jobs(day, payments, promises):
        run_ts = datetime(2024, 3, day, 7, 30)
        load_metadata = {"loaded_ts": datetime(2024, 3, day, 2)}
        append_file(data_dir, PAYMENTS, [row | load_metadata for row in payments])
        append_file(data_dir, PROMISES, [row | load_metadata for row in promises])
        load_payments(spark, data_dir, state_dir, run_ts)
        load_promises(spark, data_dir, state_dir, run_ts)
        stream_ownership(spark, data_dir, state_dir, StreamOptions(run_ts=run_ts))
        catch_up_late_payments(
            spark, data_dir, state_dir, run_ts, start_after=datetime(2024, 3, 1)
        )
        daily_df = daily_commission(
            spark, data_dir, state_dir, run_ts, keep_history=True
        )
        totals_df = stream_commission_totals(
            spark, data_dir, state_dir, StreamOptions(run_ts=run_ts)
        )
        return collect_sorted_values(
            daily_df, "payment_id commission"
        ), collect_sorted_values(totals_df, "user_id commission_total")

    first_payment = payment(1, 1, amount=1000, payment_ts="2024-03-02 12:00")
    assert run_daily_jobs(3, [first_payment], [promise(1, 1)]) == (
        [(1, 150)],
        [(1, 150)],
    )

    # Payment 2 has no new promise to trigger it. Payment 3 is quarantined but still revokes payment 1's bonus.
    second_payment = payment(2, 1, amount=400, payment_ts="2024-03-03 12:00")
    quarantined_payment = payment(3, 1, amount=None, payment_ts="2024-02-01")
    assert run_daily_jobs(4, [second_payment, quarantined_payment], []) == (
        [(2, 40)],
        [(1, 40), (1, 100)],
    )

    competing_promise = promise(
        2, 1, user_id=2, payment_method="Mandate", ptp_ts="2024-03-03 09:00"
    )
    assert run_daily_jobs(5, [], [competing_promise]) == ([], [(1, 100), (2, 40)])

    commission_backfill(
        spark, data_dir, state_dir, datetime(2024, 3, 5, 9), date(2024, 3, 1)
    )
    changes_df = commission_changes(spark, state_dir)
    assert collect_sorted_values(
        changes_df, "payment_id round_no commission change_reason"
    ) == [
        (1, 1, 150, "new"),
        (1, 4, 100, "first_payment"),
        (2, 2, 40, "new"),
        (2, 4, 40, "owner"),
    ]
    assert read_versions_and_history_count(spark, state_dir) == ({1: 1, 2: 2}, 3)
    assert verify_history(spark, state_dir).isEmpty()


def test_close_books_resumes_from_failed_step(spark, data_dir, state_dir, monkeypatch):
    append_file(data_dir, RATES, [rate(1, "9", from_date="2024-02-01")])
    with pytest.raises(Exception, match="the final rate does not fit"):
        close_books(spark, data_dir, state_dir)
    append_file(data_dir, RATES, [rate(1, "0.2", from_date="2024-02-02")])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(close, "verify_history", fail)
        close_books(spark, data_dir, state_dir)

    assert collect_sorted_values(close_books(spark, data_dir, state_dir)) == [
        (1, 1, "install_rulebook", "done", 12, None, None, None),
        (1, 2, "load_payments", "done", 2, Decimal(200), None, None),
        (1, 3, "load_promises", "done", 1, None, None, None),
        (1, 4, "assign_ownership", "done", 1, Decimal(100), None, None),
        (
            1,
            5,
            "commission_backfill",
            "failed",
            None,
            None,
            1,
            "price > write commission_results",
        ),
        (2, 5, "commission_backfill", "done", 1, Decimal(30), None, None),
        (2, 6, "agent_monthly_statement", "done", 1, Decimal(30), None, None),
        (2, 7, "stream_commission_totals", "done", 1, Decimal(30), None, None),
        (2, 8, "stream_current_owners", "done", 1, None, None, None),
        (2, 9, "fail", "failed", None, None, 2, "run"),
        (3, 9, "verify_history", "done", 0, None, None, None),
    ]
    assert read_versions_and_history_count(spark, state_dir) == ({1: 1}, 1)
