"""Incremental ingestion of the raw feeds.

Once a feed is ingested, downstream jobs on that state folder read both accepted and quarantined rows: a payment
with a null amount still disqualifies later payments on its matter from the first-payment bonus. Each load reads
only unprocessed files, and each ID appears in exactly one of the accepted and quarantine tables.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.money import total
from claimtally.functions.times import is_late
from claimtally.jobs.runs import (
    Failure,
    append_new_rows,
    job_run,
    log_failed_promises,
    filter_new_rows,
)
from claimtally.operators.commission import get_first_payment_updates
from claimtally.operators.screening import ACCEPTED, screen_payments, screen_promises
from claimtally.operators.skew import join_lookup
from claimtally.plans.inputs import read_for_batch
from claimtally.policy import DEFAULT_RUN_TS
from claimtally.sources import files
from claimtally.sources.parquet import (
    empty_table,
    create_local_table,
    read_with_schema_check,
    table_path,
)
from claimtally.sources.schemas import (
    ACCEPTED_PAYMENTS,
    ACCEPTED_PROMISES,
    BIGINT,
    FAILED_PROMISES,
    FIRST_PAYMENTS,
    PAYMENTS,
    PROMISES,
    QUARANTINED_PAYMENTS,
    QUARANTINED_PROMISES,
    STRING,
    TRACED_ERROR_LOG,
    Field,
    Table,
)
from claimtally.sources.scratch import materialize
from claimtally.sources.state import StateFolder, Transaction

LOADED_FILES = Table(
    "loaded_files",
    (
        Field("job", STRING),
        Field("path", STRING),
        Field("size", BIGINT),
        Field("modified_ms", BIGINT),
    ),
    is_ledger=True,
)

_MISSING_AGENT_FAILURE = Failure(
    job="log_failed_batches",
    stage="validate batch",
    message="Batch rejected: it has a promise without a user_id.",
    condition="NOT_NULL_CONSTRAINT_VIOLATION",
    sql_state="23502",
)


def load_promises(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Ingest and deduplicate the promise feed, quarantining promises that can never be credited.

    Previously ingested promises are skipped. Returns all accepted and quarantined promises.
    """
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, "load_promises", run_ts) as update:
        if (
            promises := _read_new_files(update, "load_promises", PROMISES, data_dir)
        ) is not None:
            ingest_promise_batch(update, promises)
    return update.read(ACCEPTED_PROMISES).unionByName(update.read(QUARANTINED_PROMISES))


def load_payments(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Ingest the payment feed, partitioned by payment date, and quarantine incomplete payments.

    Late-arriving payments are appended to their date partition, and previously accepted ones are skipped.
    A quarantined payment is released when a complete version arrives. Returns control totals of the stored
    rows by date and status.
    """
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, "load_payments", run_ts) as update:
        if (
            payments := _read_new_files(update, "load_payments", PAYMENTS, data_dir)
        ) is not None:
            _ingest_payment_batch(update, payments)
    return (
        update.read(ACCEPTED_PAYMENTS)
        .unionByName(update.read(QUARANTINED_PAYMENTS))
        .groupBy("payment_date", "status")
        .agg(
            F.count("*").alias("n_payments"),
            total("amount").alias("total_amount"),
            F.count_if(is_late("payment_ts", "loaded_ts")).alias("n_late"),
            F.max("loaded_ts").alias("last_loaded_ts"),
        )
    )


def log_failed_batches(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Ingest the promise feed in strict mode, rejecting an entire batch if any promise has a null `user_id`.

    Promises in rejected batches are logged and excluded until a retry or `load_promises` ingests them.
    Other batches are ingested immediately. Returns the rows this run appended to the error log.
    """
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, _MISSING_AGENT_FAILURE.job, run_ts) as update:
        promises = _read_new_files(
            update, _MISSING_AGENT_FAILURE.job, PROMISES, data_dir
        )
        logged_errors = empty_table(spark, TRACED_ERROR_LOG)
        if promises is not None:
            logged_errors = _ingest_promises_strict(update, promises, run_ts)
    return logged_errors.select(
        "error_log_id",
        "error_ts",
        "batch_ts",
        "ptp_id",
        "matter_id",
        "payment_method",
        "error_message",
        "error_procedure",
    )


def ingest_promise_batch(update: Transaction, promises: DataFrame) -> None:
    screened = screen_promises(promises)
    if update.stores(PROMISES):
        # Materialize because checking for existing IDs requires additional passes over the rows.
        screened = materialize(screened)
    _append_by_status(update, screened, ACCEPTED_PROMISES, QUARANTINED_PROMISES)


def _ingest_promises_strict(
    update: Transaction, promises: DataFrame, run_ts: datetime
) -> DataFrame:
    rejected_batches = (
        promises.filter(F.isnull("user_id")).select("loaded_ts").distinct()
    )
    rejected_batches = materialize(
        rejected_batches.withColumn("is_rejected", F.lit(True))
    )
    flagged_promises = join_lookup(
        promises, rejected_batches, "loaded_ts", "left", spread_by="ptp_id"
    )
    ingest_promise_batch(update, flagged_promises.filter(F.isnull("is_rejected")))
    failed_promises = append_new_rows(
        update, FAILED_PROMISES, flagged_promises.filter("is_rejected").distinct()
    )
    return log_failed_promises(update, _MISSING_AGENT_FAILURE, run_ts, failed_promises)


def _ingest_payment_batch(update: Transaction, payments: DataFrame) -> None:
    new_payments = _append_by_status(
        update, screen_payments(payments), ACCEPTED_PAYMENTS, QUARANTINED_PAYMENTS
    )
    candidates = (
        new_payments if update.stores(FIRST_PAYMENTS) else update.read(PAYMENTS)
    )
    existing_first_payments = read_for_batch(update, FIRST_PAYMENTS, candidates)
    update.upsert(
        FIRST_PAYMENTS, get_first_payment_updates(candidates, existing_first_payments)
    )


def _append_by_status(
    update: Transaction, screened: DataFrame, target: Table, quarantine: Table
) -> DataFrame:
    """Append rows to `target` or `quarantine` by status, skipping existing IDs. Returns the appended rows."""
    (key,), is_valid = target.key, F.col("status") == ACCEPTED
    valid_rows = append_new_rows(update, target, screened.filter(is_valid))
    quarantined_rows = update.read(quarantine)
    if not quarantined_rows.join(valid_rows, key, "left_semi").isEmpty():
        update.replace(quarantine, quarantined_rows.join(valid_rows, key, "left_anti"))
    invalid_rows = filter_new_rows(
        update, target, materialize(screened.filter(~is_valid))
    )
    return valid_rows.unionByName(append_new_rows(update, quarantine, invalid_rows))


def _read_new_files(
    update: Transaction, job: str, table: Table, data_dir: str
) -> DataFrame | None:
    """Read files added or modified since this job's last load. Returns None if there is nothing to process."""
    path = table_path(data_dir, table)
    new_files = set(files.list_data_files(update.spark, path))
    new_files.difference_update(
        update.read(LOADED_FILES)
        .filter(F.col("job") == job)
        .drop("job")
        .toLocalIterator()
    )
    if not new_files and update.stores(table):
        return None
    df = read_with_schema_check(update.spark, table, path, only=sorted(new_files))
    update.append(
        LOADED_FILES,
        create_local_table(
            update.spark, LOADED_FILES, [(job, *file) for file in new_files]
        ),
    )
    return df
