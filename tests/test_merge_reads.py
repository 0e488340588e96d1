"""Tests that merging a batch of promises avoids redundant scans and computation."""

from claimtally.plans.inputs import read_matcher
from claimtally.policy import DEFAULT_RUN_TS
from claimtally.sources.state import open_tables
from claimtally.streaming.ownership import stream_ownership
from tests.compare import collect_sorted_values
from tests.tables import arrangement, ownership_row, payment, promise, write_tables


def test_matches_large_matters_without_extra_scans(strained_spark, tmp_path, scans_of):
    incomplete_promises = [
        promise(3, None),
        promise(4, 1, ptp_ts=None),
        promise(5, 1, payment_method=None),
    ]
    incomplete_payments = [
        payment(61, None),
        payment(62, 1, payment_ts=None),
        payment(63, 1, amount=None),
    ]
    data_dir = write_tables(
        tmp_path,
        promises=[promise(1, 1), promise(1, 1), promise(2, 2), *incomplete_promises],
        payments=[
            *(payment(n, 1) for n in (0, *range(60))),
            payment(60, 2),
            *incomplete_payments,
        ],
        arrangements=[arrangement(1), arrangement(2)],
    )
    matcher = read_matcher(open_tables(strained_spark, data_dir), DEFAULT_RUN_TS)
    assert matcher.timeline.has_large
    for winners_df in (matcher.winners(), matcher.winners_per_batch()):
        assert (scans_of(winners_df, "payment_ts"), scans_of(winners_df, "ptp_ts")) == (
            1,
            1,
        )
        assert collect_sorted_values(winners_df, "payment_id ptp_id") == [
            *((n, 1) for n in range(60)),
            (60, 2),
        ]


def test_merges_large_batch_without_counting_payments(
    strained_spark, tmp_path, counted
):
    data_dir = write_tables(
        tmp_path,
        promises=[promise(ptp_id, 1) for ptp_id in range(20)],
        payments=[payment(1, 1), payment(2, 1)],
        arrangements=[arrangement(1)],
        ownership=[ownership_row(1, 1, user_id=9)],
    )
    merged_df = stream_ownership(strained_spark, data_dir)
    assert ["payment_id"] not in counted
    assert collect_sorted_values(merged_df, "payment_id user_id process_version") == [
        (1, 1, 2),
        (2, 1, 1),
    ]
