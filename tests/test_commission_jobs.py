"""Test commission against hand-calculated values, and stored results after reruns and failures."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from claimtally.jobs.commission import end_to_end
from claimtally.jobs.commission.cycles import commission_backfill, daily_commission
from claimtally.plans.commission.review import reversal_clawbacks
from claimtally.policy import DEFAULT_RUN_TS, CommissionPolicy
from claimtally.sources.schemas import COMMISSION_RESULTS, ERROR_LOG, OWNERSHIP
from claimtally.sources.state import open_tables
from tests.compare import index_by_key
from tests.tables import (
    arrangement,
    ownership_row,
    matter,
    payment,
    promise,
    rate,
    write_tables,
)

CYCLE_DATE = date(2024, 3, 5)


def owned(payment_id, matter_id=None, amount=1000, **changes):
    defaults = {"owner_user_id": 1, "amount": amount, "commissionable_amount": amount}
    return payment(payment_id, matter_id or payment_id, **defaults | changes)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    payments = [
        payment(99, 50, payment_ts="2020-01-01", amount=None),
        *[
            owned(1, 50),
            owned(2),
            owned(3, 50),
            owned(4),
            owned(5, amount=10_000),
            owned(6, client_id=2),
        ],
        *[
            owned(7, client_id=3),
            owned(8, 50, client_id=4),
            owned(9, 60),
            owned(10, 60),
        ],
        *[
            owned(11, 50, amount=-50_000),
            owned(12, commissionable_amount=None),
            owned(13),
            owned(14),
        ],
    ]
    methods = {3: "Mandate", 4: "Mandate", 5: "Mandate", 6: "MANDATE ", 13: "Cheque"}
    ownership = [
        ownership_row(i, i, payment_method=methods.get(i, "Transfer"))
        for i in range(1, 14)
    ]
    rates = [
        rate(1, "0.1"),
        rate(2, "0.0525", CYCLE_DATE, CYCLE_DATE),
        rate(3, "0.1", to_date=None),
        *[
            rate(4, "0.3"),
            rate(4, "0.2", from_date="2024-03-01"),
            rate(4, None, from_date="2024-03-01"),
        ],
    ]
    folder = tmp_path_factory.mktemp("priced")
    return write_tables(folder, payments=payments, ownership=ownership, rates=rates)


@pytest.fixture(scope="module")
def priced(spark, data_dir):
    return index_by_key(
        daily_commission(spark, data_dir, run_ts=datetime(2024, 3, 6, 7, 30)),
        "payment_id",
    )


@pytest.mark.parametrize(
    ("payment_id", "final_rate", "commission"),
    [
        pytest.param(1, "0.1", "100", id="after an unowned payment"),
        pytest.param(2, "0.15", "150", id="first payment"),
        pytest.param(3, "0.15", "150", id="debit order"),
        pytest.param(4, "0.225", "225", id="both bonuses multiply"),
        pytest.param(5, "0.225", "2000", id="capped"),
        pytest.param(6, "0.1181", "118.13", id="from the unrounded rate"),
        pytest.param(8, "0.2", "200", id="the later rate prevails"),
        pytest.param(9, "0.15", "150", id="tied for first"),
        pytest.param(10, "0.15", "150", id="also tied for first"),
        pytest.param(11, "0.1", "-5000", id="a reversal has no floor"),
    ],
)
def test_commission(priced, payment_id, final_rate, commission):
    row = priced[payment_id]
    assert (row.final_rate, row.commission) == (
        Decimal(final_rate),
        Decimal(commission),
    )


def test_missing_input_yields_null_commission_instead_of_cap(priced):
    assert (
        priced[7].base_rate,
        priced[7].activation_multiplier,
        priced[7].commission,
    ) == (None, None, None)
    assert (priced[12].activation_multiplier, priced[12].commission) == (
        Decimal("1.5"),
        None,
    )


def test_excludes_payments_without_known_credited_method(priced):
    assert set(priced) == set(range(1, 13))


def test_additive_stacking_sums_bonuses(spark, data_dir):
    result = daily_commission(
        spark, data_dir, cycle_date=CYCLE_DATE, policy=CommissionPolicy(stacking="add")
    )
    assert index_by_key(result, "payment_id")[4].commission == 200


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_reversal_matches_latest_unreversed_payment(request, session, tmp_path):
    signs = "-++-+---" + "+" * 40 + "-"
    payments = [
        (owned if sign == "+" or i == 5 else payment)(
            i, 1, amount=int(f"{sign}1000"), payment_ts=datetime(2024, 3, 5, 12, i)
        )
        for i, sign in enumerate(signs)
    ]
    ownership = [ownership_row(i, i) for i in range(len(signs))]
    data_dir = write_tables(
        tmp_path, payments=payments, ownership=ownership, rates=[rate(1)]
    )

    clawbacks = reversal_clawbacks(request.getfixturevalue(session), data_dir).collect()
    assert sorted(
        (row.payment_id, row.reversal_id, row.clawback) for row in clawbacks
    ) == [
        (1, 6, 100),
        (2, 3, 100),
        (4, 5, 0),
        (47, 48, 100),
    ]


def test_rerun_overwrites_date_range_and_clears_empty_dates(spark, tmp_path, state_dir):
    def write_inputs(name, amounts_by_day):
        payments = [
            owned(day, 1, amount, payment_ts=f"2024-03-0{day}")
            for day, amount in amounts_by_day.items()
        ]
        ownership = [ownership_row(day, day) for day in amounts_by_day]
        return write_tables(
            tmp_path / name, payments=payments, ownership=ownership, rates=[rate(1)]
        )

    rerun_ts = datetime(2025, 1, 5)
    commission_backfill(
        spark, write_inputs("before", {1: 100, 2: 100, 3: 100, 4: 100}), state_dir
    )
    corrected_dir = write_inputs("after", {1: 900, 2: 900, 4: 900})
    commission_backfill(
        spark, corrected_dir, state_dir, rerun_ts, date(2024, 3, 2), date(2024, 3, 3)
    )

    stored = index_by_key(
        open_tables(spark, state_dir).read(COMMISSION_RESULTS), "payment_id"
    )
    assert {
        day: (row.commission, row.calculated_ts) for day, row in stored.items()
    } == {
        1: (15, DEFAULT_RUN_TS),
        2: (90, rerun_ts),
        4: (10, DEFAULT_RUN_TS),
    }


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_final_rate_overflow_fails_the_run(request, session, tmp_path, state_dir):
    spark = request.getfixturevalue(session)
    data_dir = write_tables(
        tmp_path,
        payments=[owned(1)],
        ownership=[ownership_row(1, 1)],
        rates=[rate(1, "7")],
    )
    with pytest.raises(PySparkException, match="the final rate does not fit"):
        daily_commission(spark, data_dir, state_dir, cycle_date=CYCLE_DATE)

    tables = open_tables(spark, state_dir)
    assert not tables.stores(COMMISSION_RESULTS)
    (error_row,) = tables.read(ERROR_LOG).collect()
    assert (error_row.error_procedure, error_row.error_condition) == (
        "daily_commission",
        "USER_RAISED_EXCEPTION",
    )


def test_pipeline_interrupted_between_jobs_resumes_without_merging_twice(
    spark, tmp_path, state_dir, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        promises=[promise(1, 1)],
        payments=[payment(1, 1, payment_ts="2024-03-01 11:00")],
        arrangements=[arrangement(1)],
        matters=[matter(1)],
        rates=[rate(1)],
    )

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "store_commission", interrupt)
        end_to_end.promises_to_commission(spark, data_dir, state_dir)

    (result,) = end_to_end.promises_to_commission(spark, data_dir, state_dir).collect()
    assert (result.user_id, result.commission) == (1, 15)
    assert open_tables(spark, state_dir).read(OWNERSHIP).first().process_version == 1
