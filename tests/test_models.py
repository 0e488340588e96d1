"""Tests for the models on holdout data, edge cases and empty inputs."""

import math
import random
from datetime import datetime, timedelta
from functools import partial

import numpy as np
import pytest

from claimtally.catalog import QUERIES
from claimtally.definitions import definition_files
from claimtally.models.forecast import collections_forecast
from claimtally.models.gaming import agent_gaming_scores
from claimtally.models.kept_promises import promise_kept_model
from claimtally.models.segments import matter_segments
from tests.awkward import generate_edge_case_tables
from tests.compare import index_by_key, run_reference_query, run_sql, side_by_side
from tests.tables import arrangement, payment, promise, write_tables


@pytest.fixture(scope="module")
def model_run(spark, larger_sample_dir, tmp_path_factory):
    state_dir = str(tmp_path_factory.mktemp("model"))
    return state_dir, promise_kept_model(spark, larger_sample_dir, state_dir).toPandas()


def test_promise_kept_model_meets_auc_and_calibration_targets_on_holdout(model_run):
    predictions_pdf = model_run[1].dropna()
    was_kept = predictions_pdf.was_kept.astype(bool)
    mean_rank = predictions_pdf.kept_probability.rank()[was_kept].mean()
    roc_auc = (mean_rank - (was_kept.sum() + 1) / 2) / (~was_kept).sum()
    assert roc_auc >= 0.7
    assert predictions_pdf.kept_probability.mean() == pytest.approx(
        was_kept.mean(), abs=0.05
    )


def test_promise_kept_model_returns_every_holdout_promise_with_its_label(
    model_run, larger_sample_dir
):
    expected = {
        row["ptp_id"]: row["kept_ts"] is not None if row["has_expired"] else None
        for row in run_reference_query(larger_sample_dir, "promise_outcomes")
        if row["ptp_ts"] >= datetime(2024, 10, 1)
    }
    assert len(model_run[1]) == len(expected)
    assert dict(zip(model_run[1].ptp_id, model_run[1].was_kept)) == expected


def test_saved_model_uses_only_data_before_promise_timestamp(
    spark, model_run, tmp_path
):
    promise_ts = "2024-10-10 10:00"
    earlier_ts = "2024-10-01"
    later_ts = "2024-10-12"
    data_dir = write_tables(
        tmp_path,
        promises=[
            *(
                promise(matter_id, matter_id, ptp_ts=promise_ts)
                for matter_id in (1, 2, 3)
            ),
            *[promise(0, 2, ptp_ts=promise_ts), promise(4, 2, ptp_ts=later_ts)],
        ],
        payments=[
            payment(1, 2, payment_ts=promise_ts),
            payment(2, 2, payment_ts=later_ts),
            payment(3, 3, payment_ts=earlier_ts),
        ],
    )
    scores = index_by_key(
        promise_kept_model(spark, data_dir, model_run[0], reuse_model=True), "ptp_id"
    )
    assert (
        scores[1].kept_probability
        == scores[2].kept_probability
        < scores[3].kept_probability
    )


def test_forecast_outperforms_daily_mean_baseline(spark, larger_sample_dir):
    forecast_pdf = collections_forecast(spark, larger_sample_dir).toPandas()
    (training_stats,) = run_sql(
        larger_sample_dir,
        """SELECT count(*) AS payments, sum(amount)::DOUBLE AS amount, count(DISTINCT client_id) AS clients,
                  DATE '2024-12-01' - min(payment_ts)::DATE AS days
           FROM payments WHERE client_id IS NOT NULL AND payment_ts < '2024-12-01'""",
    ).to_pylist()
    assert len(forecast_pdf) == 31 * training_stats["clients"]

    daily_pdf = (
        forecast_pdf.astype({"actual_amount": float}).groupby("forecast_date").sum()
    )
    for measure, max_error_ratio in [("payments", 0.5), ("amount", 0.8)]:
        actual = daily_pdf[f"actual_{measure}"]
        baseline_error = (
            (actual - training_stats[measure] / training_stats["days"]).abs().sum()
        )
        assert (
            actual - daily_pdf[f"expected_{measure}"]
        ).abs().sum() <= max_error_ratio * baseline_error


def test_forecast_has_no_data_leakage_from_target_month(spark, awkward_dir, tmp_path):
    training_rows = [
        row
        for row in generate_edge_case_tables()["payments"]
        if (row["payment_ts"] or "") < "2024-12-01"
    ]
    with_december = sorted(collections_forecast(spark, awkward_dir).collect())
    without_december = sorted(
        collections_forecast(
            spark, write_tables(tmp_path, payments=training_rows)
        ).collect()
    )
    assert any(row.actual_payments for row in with_december)
    for column in ("expected_payments", "expected_amount"):
        assert [row[column] for row in with_december] == pytest.approx(
            [row[column] for row in without_december]
        )


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    matters_pdf = matter_segments(spark, sample_dir).toPandas()
    features = np.log(matters_pdf[["n_payments", "mean_amount"]]).assign(
        recency=matters_pdf.days_since_last
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(matters_pdf.segment).transform("mean")
    assert set(matters_pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.45 * (features**2).to_numpy().sum()
    assert (
        features.n_payments.groupby(matters_pdf.segment).mean().is_monotonic_decreasing
    )


def test_matters_with_identical_features_share_one_segment(spark, tmp_path):
    data_dir = write_tables(tmp_path, payments=[payment(n, n) for n in range(3)])
    assert [row.segment for row in matter_segments(spark, data_dir).collect()] == [
        0,
        0,
        0,
    ]


def test_gaming_score_flags_agent_with_low_value_promises_just_before_payday(
    spark, tmp_path
):
    rng = random.Random(2)
    gaming_agent_id, new_agent_id = 100, 101
    promises = [
        promise(0, 1, user_id=new_agent_id, first_payment=5, payment_method="Mandate")
    ]
    payments = []
    for matter_id in range(1, 121):
        for month in (3, 4, 5):
            payday = datetime(2024, month, 25)
            record_id = 10 * matter_id + month
            payments.append(
                payment(record_id, matter_id, payment_ts=payday, amount=400)
            )
            normal_fields = {
                "ptp_ts": payday - timedelta(days=rng.randrange(1, 25)),
                "user_id": rng.randrange(12),
                "payment_method": rng.choice(
                    ["Mandate", "Transfer", "Card", "Voucher"]
                ),
            }
            promises.append(
                promise(record_id, matter_id, first_payment=400, **normal_fields)
            )
        gaming_fields = {
            "ptp_ts": "2024-05-24",
            "user_id": gaming_agent_id,
            "payment_method": "Mandate",
        }
        promises.append(
            promise(-matter_id, matter_id, first_payment=5, **gaming_fields)
        )
    arrangements = [arrangement(matter_id) for matter_id in range(1, 121)]
    data_dir = write_tables(
        tmp_path, promises=promises, payments=payments, arrangements=arrangements
    )

    scores = index_by_key(agent_gaming_scores(spark, data_dir), "user_id")
    assert [user_id for user_id, row in scores.items() if row.needs_review] == [
        gaming_agent_id
    ]


@pytest.mark.parametrize(
    ("session", "has_rows"), [("strained_spark", True), ("spark", False)]
)
def test_queries_without_reference_sql_handle_edge_cases_and_empty_tables(
    request, session, has_rows, awkward_dir, tmp_path
):
    spark = request.getfixturevalue(session)
    data_dir = awkward_dir if has_rows else write_tables(tmp_path)

    def run_query(name):
        return QUERIES[name](spark, data_dir).collect()

    tasks = {
        name: partial(run_query, name)
        for name in QUERIES.keys() - definition_files().keys()
    }
    with side_by_side(tasks) as futures:
        for name, future in futures.items():
            rows = future.result()
            # close_books always logs its steps, and an input directory has no stored calculations to compare.
            has_rows_overrides = {"close_books": True, "commission_changes": False}
            assert bool(rows) == has_rows_overrides.get(name, has_rows), name
            float_values = [
                value for row in rows for value in row if isinstance(value, float)
            ]
            assert all(map(math.isfinite, float_values)), name
