"""Orchestrate the financial close, from raw feeds to payroll statements and audit, journaling each step."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.money import MONEY_TOTAL, total
from claimtally.jobs.commission.cycles import commission_backfill
from claimtally.jobs.intake.feeds import load_payments, load_promises
from claimtally.jobs.intake.rulebook import install_rulebook
from claimtally.jobs.ownership.assignment import assign_ownership
from claimtally.jobs.runs import Failure, best_effort, record_failure
from claimtally.jobs.summaries.monthly import agent_monthly_statement
from claimtally.plans.audit.trail import verify_history
from claimtally.policy import DEFAULT_RUN_TS
from claimtally.sources.parquet import create_local_table
from claimtally.sources.schemas import (
    BIGINT,
    INT,
    STRING,
    TRACED_ERROR_LOG,
    Field,
    Table,
)
from claimtally.sources.state import StateFolder
from claimtally.streaming.ownership import stream_current_owners
from claimtally.streaming.payments import stream_commission_totals
from claimtally.streaming.runner import StreamOptions

DONE, FAILED = "done", "failed"

CLOSE_JOURNAL = Table(
    "close_journal",
    (
        Field("close_no", INT),
        Field("attempt", INT),
        Field("step_no", INT),
        Field("step_name", STRING),
        Field("status", STRING),
        Field("n_rows", BIGINT),
        Field("total_amount", MONEY_TOTAL),
        Field("error_log_id", BIGINT),
        Field("error_stage", STRING),
    ),
    key=("close_no", "attempt", "step_no"),
    is_ledger=True,
)


def close_books(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Run all steps from rulebook installation to history verification and return this close's journal.

    The journal records the row count and control total of each step's result. If a step fails, its entry
    references the error log row and the exception is re-raised. The next call resumes from that step as
    a new `attempt`. If the previous close completed, the call starts a new close.
    """
    state = StateFolder(spark, state_dir, data_dir)
    steps = _build_steps(spark, data_dir, state.path, run_ts)
    latest = state.read(CLOSE_JOURNAL).orderBy(*map(F.desc, CLOSE_JOURNAL.key)).first()
    if latest is None or (latest.step_no, latest.status) == (len(steps), DONE):
        close_no = latest.close_no + 1 if latest else 1
        attempt = 1
        n_done = 0
    else:
        close_no = latest.close_no
        attempt = latest.attempt + 1
        n_done = latest.step_no - (latest.status == FAILED)

    for step_no, (run_step, amount_col) in enumerate(steps[n_done:], start=n_done + 1):
        step_name = run_step.func.__name__
        version = state.snapshot().version
        try:
            metrics = (
                run_step()
                .agg(F.count("*"), total(amount_col) if amount_col else F.lit(None))
                .first()
            )
        except Exception as error:
            with best_effort(f"enter the failure of {step_name} in the journal"):
                error_ref = _ensure_error_logged(
                    state, version, Failure.of(step_name, error), run_ts
                )
                _append_journal_entry(
                    state,
                    close_no,
                    attempt,
                    step_no,
                    step_name,
                    FAILED,
                    None,
                    None,
                    *error_ref,
                )
            raise
        _append_journal_entry(
            state, close_no, attempt, step_no, step_name, DONE, *metrics, None, None
        )
    return (
        state.read(CLOSE_JOURNAL).filter(F.col("close_no") == close_no).drop("close_no")
    )


def _build_steps(
    spark: SparkSession, data_dir: str, state_dir: str, run_ts: datetime
) -> list[tuple[partial[DataFrame], str | None]]:
    """Return each step with the result column to sum for its control total. Every step is safe to retry."""

    def bind_job(function: Callable[..., DataFrame]) -> partial[DataFrame]:
        return partial(function, spark, data_dir, state_dir, run_ts)

    def bind_stream(function: Callable[..., DataFrame]) -> partial[DataFrame]:
        return partial(
            function, spark, data_dir, state_dir, StreamOptions(run_ts=run_ts)
        )

    return [
        (bind_job(install_rulebook), None),
        (bind_job(load_payments), "total_amount"),
        (bind_job(load_promises), None),
        (bind_job(assign_ownership), "payment_amount"),
        (bind_job(commission_backfill), "commission"),
        (bind_job(agent_monthly_statement), "commission_total"),
        (bind_stream(stream_commission_totals), "commission_total"),
        (bind_stream(stream_current_owners), None),
        (partial(verify_history, spark, state_dir), None),
    ]


def _ensure_error_logged(
    state: StateFolder, version: int, failure: Failure, run_ts: datetime
) -> tuple[int, str]:
    """Return the ID and stage of a step's error, logging it first if needed (reports don't log errors)."""
    if not state.snapshot().changed_after(TRACED_ERROR_LOG, version):
        record_failure(state, failure, run_ts)
    errors = state.snapshot().written_after(TRACED_ERROR_LOG, version)
    return (
        errors.select("error_log_id", "error_stage")
        .orderBy(F.desc("error_log_id"))
        .first()
    )


def _append_journal_entry(state: StateFolder, *entry: object) -> None:
    with state.update() as update:
        update.append(
            CLOSE_JOURNAL, create_local_table(state.spark, CLOSE_JOURNAL, [entry])
        )
