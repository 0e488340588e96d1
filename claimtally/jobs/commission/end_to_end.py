"""End-to-end ownership and commission pipelines, and commission adjustments caused by ownership changes."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.money import MONEY_TOTAL, total
from claimtally.functions.times import month_of
from claimtally.jobs.commission.cycles import store_commission
from claimtally.jobs.ownership.assignment import merge_all_promises
from claimtally.jobs.runs import job_run
from claimtally.plans.inputs import read_priced_payments
from claimtally.policy import DEFAULT_RUN_TS, STANDARD_OWNERSHIP
from claimtally.sources.schemas import COMMISSION_RESULTS
from claimtally.sources.state import Snapshot, StateFolder, Transaction

_PRICING_PENDING_KEY = "assign_ownership.awaits_pricing"


def promises_to_commission(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Assign ownership, then calculate commission for all cycle dates from the stored assignments.

    If the pipeline is interrupted between the two jobs, the next call resumes regardless of `run_ts` and
    merges only newly arrived data. Returns the commission table.
    """
    state = StateFolder(spark, state_dir, data_dir)
    with after_ownership_run(state, "commission_backfill", run_ts) as update:
        return store_commission(update, run_ts)


def rerun_commission_cycles(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
    recalculated_ts: datetime | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
    keep_history: bool = False,
) -> DataFrame:
    """Assign ownership, then recalculate commission for a date range, leaving other dates unchanged.

    If no commission is stored yet, all dates are first calculated from the existing ownership. The range
    defaults to the month before `run_ts`, and `recalculated_ts` defaults to the next scheduled run, one
    day after `run_ts`. Returns the full commission table.
    """
    last_date = last_date or run_ts.date().replace(day=1) - timedelta(days=1)
    first_date = first_date or last_date.replace(day=1)
    recalculated_ts = recalculated_ts or run_ts + timedelta(days=1)

    state = StateFolder(spark, state_dir, data_dir)
    if not state.snapshot().stores(COMMISSION_RESULTS):
        with job_run(state, "commission_backfill", run_ts) as update:
            store_commission(update, run_ts)
    with after_ownership_run(state, "rerun_commission_cycles", run_ts) as update:
        store_commission(
            update, recalculated_ts, first_date, last_date, keep_history=keep_history
        )
    return update.read(COMMISSION_RESULTS)


def commission_adjustments(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Assign ownership and return the resulting commission top-up or clawback per agent and month."""
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, "assign_ownership", run_ts) as update:
        version_before, version_after = merge_all_promises(
            update, run_ts, STANDARD_OWNERSHIP
        ).versions

    is_after = F.col("is_after")
    commission = F.col("commission")
    per_payment = (
        _get_commission_snapshot(state.snapshot(version_before), is_after=False)
        .unionByName(
            _get_commission_snapshot(state.snapshot(version_after), is_after=True)
        )
        .groupBy("user_id", "month_start", "payment_id")
        .agg(
            F.max(F.when(~is_after, commission)).alias("before"),
            F.max(F.when(is_after, commission)).alias("after"),
            F.bool_and(is_after).alias("is_gained"),
            F.bool_and(~is_after).alias("is_lost"),
        )
    )
    return per_payment.groupBy("user_id", "month_start").agg(
        total("before").alias("commission_before"),
        total("after").alias("commission_after"),
        (total("after") - total("before")).cast(MONEY_TOTAL).alias("adjustment"),
        F.count_if("is_gained").alias("n_gained"),
        F.count_if("is_lost").alias("n_lost"),
    )


@contextmanager
def after_ownership_run(
    state: StateFolder, job: str, run_ts: datetime
) -> Iterator[Transaction]:
    """Assign ownership, then yield the pricing job's transaction. Pricing stays pending until it succeeds."""
    with job_run(state, "assign_ownership", run_ts) as update:
        merge_all_promises(
            update,
            run_ts,
            STANDARD_OWNERSHIP,
            resume=update.mark(_PRICING_PENDING_KEY) == "yes",
        )
        update.set_mark(_PRICING_PENDING_KEY, "yes")
    with job_run(state, job, run_ts) as update:
        yield update
        update.set_mark(_PRICING_PENDING_KEY, "no")


def _get_commission_snapshot(tables: Snapshot, is_after: bool) -> DataFrame:
    return read_priced_payments(tables).select(
        "user_id",
        month_of("cycle_date").alias("month_start"),
        "payment_id",
        "commission",
        F.lit(is_after).alias("is_after"),
    )
