"""Shared job utilities for committing writes atomically and recording failures in the error log."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.operators.constraints import with_defaults
from claimtally.operators.narrowing import BatchKeys
from claimtally.operators.ordering import IdSequence, with_consecutive_ids
from claimtally.operators.skew import fits_broadcast
from claimtally.plans.inputs import read_and_materialize
from claimtally.sources.schemas import (
    FAILED_PROMISES,
    MAX_MESSAGE_LENGTH,
    MAX_PROCEDURE_LENGTH,
    TRACED_ERROR_LOG,
    Table,
)
from claimtally.sources.state import Snapshot, StateFolder, Transaction
from claimtally.steps import get_failed_step_path
from claimtally.tuning import BROADCAST_KEYS

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Failure:
    """Details of a failed run, as recorded in the error log."""

    job: str
    stage: str
    message: str
    condition: str | None = None
    sql_state: str | None = None

    @classmethod
    def of(cls, job: str, error: Exception) -> "Failure":
        if isinstance(error, PySparkException):
            return cls(
                job,
                get_failed_step_path(error),
                str(error),
                error.getCondition(),
                error.getSqlState(),
            )
        return cls(
            job,
            get_failed_step_path(error),
            str(error) or repr(error),
            type(error).__name__,
        )


@contextmanager
def job_run(
    state: StateFolder, job: str, run_ts: datetime, promises: DataFrame | None = None
) -> Iterator[Transaction]:
    """Run a job in a transaction. On failure, nothing is committed and the error is logged and re-raised."""
    with failures_logged(state, job, run_ts, promises), state.update() as update:
        yield update
    logger.info("%s finished in %s", job, state.path)


@contextmanager
def failures_logged(
    state: StateFolder, job: str, run_ts: datetime, promises: DataFrame | None = None
) -> Iterator[None]:
    """Log and re-raise any error. The affected `promises` are logged individually and saved for a retry."""
    try:
        yield
    except Exception as error:
        record_failure(state, Failure.of(job, error), run_ts, promises)
        raise


def filter_new_rows(snapshot: Snapshot, table: Table, df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the table yet."""
    if not snapshot.stores(table):
        return df
    (key,) = table.key
    existing_keys = read_and_materialize(snapshot, table, BatchKeys(df, key), [key])
    # Consecutive ids compress to a tiny file however many there are, so broadcast by row count, not size.
    existing_keys = (
        existing_keys
        if fits_broadcast(existing_keys, BROADCAST_KEYS)
        else existing_keys.hint("merge")
    )
    return df.join(existing_keys, key, "left_anti")


def append_new_rows(update: Transaction, table: Table, df: DataFrame) -> DataFrame:
    """Append the rows whose key is not in the table yet and return them. `df` must be deduplicated."""
    return update.append(table, filter_new_rows(update, table, df))


def log_failed_promises(
    update: Transaction, failure: Failure, run_ts: datetime, promises: DataFrame
) -> DataFrame:
    """Log and return one run-level row per batch, then one row per promise. `promises` must be distinct."""
    entries = promises.select(
        F.col("loaded_ts").alias("batch_ts"), "ptp_id", "matter_id", "payment_method"
    )
    entries = entries.unionByName(
        entries.select("batch_ts").distinct(), allowMissingColumns=True
    )
    ids = IdSequence("error_log_id", after=update.highest_id(TRACED_ERROR_LOG))
    return _append_error_log(
        update,
        failure,
        run_ts,
        with_consecutive_ids(entries, ["batch_ts", "ptp_id"], ids),
    )


def record_failure(
    state: StateFolder,
    failure: Failure,
    run_ts: datetime,
    promises: DataFrame | None = None,
) -> None:
    """Log a failure on a best-effort basis. Falls back to one run-level row if `promises` is unreadable."""
    if promises is not None:
        with best_effort(f"log the promises of {failure.job}"):
            if not promises.isEmpty():
                with state.update() as update:
                    append_new_rows(update, FAILED_PROMISES, promises.distinct())
                    log_failed_promises(update, failure, run_ts, promises.distinct())
                return
    with best_effort(f"log the failure of {failure.job}"), state.update() as update:
        next_id = update.highest_id(TRACED_ERROR_LOG) + 1
        _append_error_log(
            update,
            failure,
            run_ts,
            state.spark.range(next_id, next_id + 1, 1, 1).toDF("error_log_id"),
        )


@contextmanager
def best_effort(action: str) -> Iterator[None]:
    """Log and suppress errors raised while handling a failure, so they do not mask the original error."""
    try:
        yield
    except Exception:
        logger.exception("could not %s", action)


def _append_error_log(
    update: Transaction, failure: Failure, run_ts: datetime, entries: DataFrame
) -> DataFrame:
    error_rows = entries.withColumns(
        {
            "error_message": F.lit(failure.message[:MAX_MESSAGE_LENGTH]),
            "error_procedure": F.lit(failure.job[:MAX_PROCEDURE_LENGTH]),
            "error_stage": F.lit(failure.stage),
            "error_condition": F.lit(failure.condition),
            "sql_state": F.lit(failure.sql_state),
        }
    )
    return update.append(
        TRACED_ERROR_LOG, with_defaults(TRACED_ERROR_LOG, error_rows, run_ts)
    )
