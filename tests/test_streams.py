"""Streams that run incrementally and restart must produce the same results as an uninterrupted run."""

import random
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from claimtally.catalog import QUERIES
from claimtally.jobs.ownership import assignment
from claimtally.plans.inputs import stamped_payments
from claimtally.sources.schemas import (
    ERROR_LOG,
    FAILED_PROMISES,
    METHOD_MAPPINGS,
    OWNERSHIP,
    OWNERSHIP_HISTORY,
    PAYMENTS,
    PROMISES,
    TRACED_HISTORY,
)
from claimtally.sources.state import open_tables
from claimtally.streaming.ownership import stream_ownership, stream_payment_claims
from claimtally.streaming.payments import stream_first_payments
from claimtally.streaming.promises import stream_promise_outcomes
from claimtally.streaming.runner import StreamOptions
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_reference, side_by_side
from tests.tables import (
    arrangement,
    append_file,
    mapping,
    matter,
    payment,
    promise,
    write_tables,
)

FEEDS = {
    "stream_payment_claims": [PAYMENTS],
    "stream_promise_outcomes": [PROMISES, PAYMENTS],
    "stream_commission_totals": [PAYMENTS],
    "stream_first_payments": [PAYMENTS],
    "stream_promise_intake": [PROMISES],
    "stream_current_owners": [OWNERSHIP_HISTORY],
    "stream_error_incidents": [ERROR_LOG],
}
SESSIONS = ["spark", "strained_spark"]


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_in_pieces(spark, name, data_dir, folder):
    options = StreamOptions(
        feed_dir=str(folder / "feed"), progress_dir=str(folder / "progress")
    )
    tables = generate_edge_case_tables()
    for table in FEEDS[name]:
        random.Random(5).shuffle(tables[table.name])
    for batch_index in range(3):
        for table in FEEDS[name]:
            append_file(options.feed_dir, table, tables[table.name][batch_index::3])
        if batch_index == 2:
            delete_last_commit(options.progress_dir)
        result_df = QUERIES[name](spark, data_dir, str(folder / "state"), options)
    return result_df.toArrow()


def merge_in_pieces(spark, data_dir, folder):
    options = StreamOptions(
        feed_dir=str(folder / "feed"), progress_dir=str(folder / "progress")
    )
    promises = generate_edge_case_tables()["promises"]
    for days in (range(1, 4), range(3, 9), range(9, 10)):
        append_file(
            options.feed_dir,
            PROMISES,
            [row for row in promises if row["loaded_ts"].day in days],
        )
        stream_ownership(spark, data_dir, str(folder / "state"), options)
        delete_last_commit(options.progress_dir)
    return open_tables(spark, str(folder / "state"))


@pytest.fixture(scope="module")
def broken_runs(request, awkward_dir, tmp_path_factory):
    tasks = {}
    for session in SESSIONS:
        spark = request.getfixturevalue(session)
        tasks[session] = partial(
            merge_in_pieces, spark, awkward_dir, tmp_path_factory.mktemp("merge")
        )
        for name in FEEDS:
            folder = tmp_path_factory.mktemp(name)
            tasks[f"{session} {name}"] = partial(
                run_in_pieces, spark, name, awkward_dir, folder
            )
    with side_by_side(tasks) as futures:
        for future in futures.values():
            future.exception()
    return futures


@pytest.mark.parametrize("session", SESSIONS)
@pytest.mark.parametrize("name", FEEDS)
def test_results_are_independent_of_ordering_batching_and_replays(
    broken_runs, awkward_dir, name, session
):
    assert_matches_reference(
        broken_runs[f"{session} {name}"].result(), awkward_dir, name
    )


@pytest.mark.parametrize("session", SESSIONS)
def test_restarted_ownership_stream_applies_changes_exactly_once(
    broken_runs, awkward_dir, session
):
    tables = broken_runs[session].result()
    assert_matches_reference(
        tables.read(OWNERSHIP).toArrow(), awkward_dir, "stream_ownership"
    )
    appended_df = tables.read(TRACED_HISTORY).filter("batch_ts IS NOT NULL")
    assert_matches_reference(appended_df.toArrow(), awkward_dir, "batch_history")


@pytest.fixture
def one_matter(tmp_path):
    return write_tables(
        tmp_path,
        payments=[payment(1, 1, amount=700)],
        arrangements=[arrangement(1)],
        matters=[matter(1)],
    )


def test_later_batch_reassigns_payment_using_updated_rulebook(
    spark, one_matter, state_dir
):
    append_file(one_matter, PROMISES, [promise(1, 1, payment_method="Mandate")])
    stream_ownership(spark, one_matter, state_dir)
    append_file(one_matter, METHOD_MAPPINGS, [mapping("Cheque", 5)])
    append_file(
        one_matter,
        PROMISES,
        [promise(2, 1, payment_method="Cheque", user_id=2, loaded_ts="2024-03-03")],
    )

    (owner,) = stream_ownership(spark, one_matter, state_dir).collect()
    assert (owner.user_id, owner.rule_score, owner.process_version) == (2, 40, 2)
    assert (owner.ptp_id, owner.payment_method) == (1, "Mandate")
    assert stamped_payments(open_tables(spark, state_dir)).first().owner_user_id == 2


def test_remaining_rows_of_partially_delivered_batch_are_processed(
    spark, one_matter, state_dir
):
    first_promise = promise(1, 1)
    second_promise = promise(2, 1, payment_method="Mandate", user_id=2)
    for rows in ([first_promise], [first_promise, second_promise]):
        append_file(one_matter, PROMISES, rows)
        (owner,) = stream_ownership(spark, one_matter, state_dir).collect()
    assert (owner.user_id, owner.process_version) == (2, 2)


def test_corrupt_input_file_is_logged_and_fails_stream(spark, one_matter, state_dir):
    # Simulate a corrupt Parquet file.
    (Path(one_matter) / "payments.parquet" / "torn.parquet").write_bytes(
        b"not a Parquet file"
    )
    with pytest.raises(StreamingQueryException):
        stream_first_payments(spark, one_matter, state_dir)
    assert (
        open_tables(spark, state_dir).read(ERROR_LOG).first().error_procedure
        == "stream_first_payments"
    )


def test_empty_batch_is_noop(spark, one_matter, state_dir):
    assert stream_ownership(spark, one_matter, state_dir).isEmpty()
    assert [path.name for path in Path(state_dir).iterdir()] == ["progress"]


def test_partially_written_batch_is_logged_and_retried(
    spark, one_matter, state_dir, monkeypatch
):
    def fail(*_):
        raise OSError("disk full")

    append_file(one_matter, PROMISES, [promise(1, 1), promise(1, 1)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(assignment, "payment_stamps", fail)
        stream_ownership(spark, one_matter, state_dir)

    tables = open_tables(spark, state_dir)
    assert tables.read(OWNERSHIP).isEmpty()
    assert [row.ptp_id for row in sorted(tables.read(ERROR_LOG).collect())] == [None, 1]
    assert [row.ptp_id for row in tables.read(FAILED_PROMISES).collect()] == [1]

    (owner,) = stream_ownership(spark, one_matter, state_dir).collect()
    assert (owner.ownership_id, owner.process_version) == (1, 1)


def test_late_payment_revokes_priority_credit_for_increase(
    spark, one_matter, state_dir
):
    append_file(one_matter, PROMISES, [promise(1, 1)])
    for payment_id, amount, has_credit in [(2, 100, True), (3, 650, False)]:
        append_file(
            one_matter,
            PAYMENTS,
            [payment(payment_id, 1, amount=amount, payment_ts="2024-01-01")],
        )
        (winning_claim,) = stream_payment_claims(spark, one_matter, state_dir).collect()
        assert winning_claim.has_priority_credit == has_credit


def test_open_promise_is_marked_broken_on_expiry_then_kept_on_late_payment(
    spark, tmp_path, state_dir
):
    data_dir = write_tables(tmp_path, promises=[promise(1, 1)])
    steps = [
        (payment(1, 1, amount=5, loaded_ts="2024-03-20"), "open"),
        (payment(2, 2, loaded_ts="2024-04-20"), "broken"),
        (payment(3, 1, loaded_ts="2024-04-21"), "kept"),
    ]
    for payment_row, expected_status in steps:
        append_file(data_dir, PAYMENTS, [payment_row])
        options = StreamOptions(run_ts=datetime.fromisoformat(payment_row["loaded_ts"]))
        (outcome,) = stream_promise_outcomes(
            spark, data_dir, state_dir, options
        ).collect()
        assert outcome.status == expected_status


def test_existing_state_rejects_different_checkpoint(
    spark, one_matter, state_dir, tmp_path
):
    stream_first_payments(spark, one_matter, state_dir)
    with pytest.raises(StreamingQueryException, match="from other saved progress"):
        stream_first_payments(
            spark,
            one_matter,
            state_dir,
            StreamOptions(progress_dir=str(tmp_path / "new")),
        )
