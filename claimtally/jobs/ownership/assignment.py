"""Ownership job: match, merge, audit and stamp payments, as a full or an incremental run."""

import json
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.times import timestamp_ntz_lit
from claimtally.jobs.intake.feeds import ingest_promise_batch
from claimtally.jobs.runs import append_new_rows, job_run, filter_new_rows
from claimtally.operators.narrowing import BatchKeys
from claimtally.operators.ownership import (
    build_audit_rows,
    compute_ownership_changes,
    payment_stamps,
)
from claimtally.operators.screening import screen_promises
from claimtally.operators.skew import broadcast_if_small
from claimtally.operators.timeline import PAYMENT_COLUMNS, Timeline
from claimtally.plans.inputs import (
    build_batch_matcher,
    read_ownership_for_payments,
    read_payments_for_batch,
    read_promises_for_batch,
    read_for_batch,
    read_matcher,
    stamped_payments,
)
from claimtally.policy import DEFAULT_RUN_TS, STANDARD_OWNERSHIP, OwnershipPolicy
from claimtally.sources.schemas import (
    ARRANGEMENTS,
    ERROR_LOG,
    FAILED_PROMISES,
    MATTERS,
    MERGED_PROMISES,
    METHOD_CATEGORIES,
    METHOD_MAPPINGS,
    OWNERSHIP,
    OWNERSHIP_HISTORY,
    PAYMENT_STAMPS,
    PAYMENTS,
    PROMISES,
    QUARANTINED_PAYMENTS,
    QUARANTINED_PROMISES,
    SCORING_RULES,
    TRACED_HISTORY,
)
from claimtally.sources.scratch import materialize
from claimtally.sources.state import StateFolder, Transaction, upsert_rows
from claimtally.steps import step
from claimtally.tuning import BROADCAST_KEYS

# A full copy of the payments with their stamps, for systems that read the files directly.
STAMPED_PAYMENTS = PAYMENTS.extended(name="stamped_payments")

# Initial watermark for a state folder's first catch-up run, unless the caller provides one.
DEFAULT_CATCH_UP_WATERMARK = datetime(2024, 12, 1, 7, 30)

_RULEBOOK_TABLES = (METHOD_CATEGORIES, METHOD_MAPPINGS, SCORING_RULES)
_INPUT_TABLES = (
    PROMISES,
    PAYMENTS,
    QUARANTINED_PAYMENTS,
    ARRANGEMENTS,
    MATTERS,
    *_RULEBOOK_TABLES,
)

_LAST_FULL_RUN_KEY = "assign_ownership.last_run"
_CATCH_UP_WATERMARK_KEY = "catch_up_late_payments.loaded_ts"
_RETRY_WATERMARK_KEY = "retry_failed_promises.error_log_id"

_CHANGE_COLUMNS = [
    "ownership_id",
    "payment_id",
    "action_type",
    "winning_ptp_id",
    "previous_user_id",
    "user_id",
    "rule_id",
    "rule_score",
    "process_version",
]


@dataclass(frozen=True)
class FullRun:
    """Metadata about the inputs and outputs of a run that merged all promises.

    Attributes:
        consumed: a fingerprint of the input tables, plus the policy.
        ownership: a fingerprint of the ownership table after the run.
        versions: the state folder version before and after the run.
        history_ids: the maximum history id before and after the run.
    """

    run_ts: str
    consumed: str
    ownership: str
    versions: list[int]
    history_ids: list[int]


def assign_ownership(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
    policy: OwnershipPolicy = STANDARD_OWNERSHIP,
) -> DataFrame:
    """Credit payments to agents, processing all promises as one batch. Returns the ownership table.

    The merged ownership, its history rows and the payment stamps are committed atomically.
    The job is idempotent: runs are identified by their inputs, so a rerun is a no-op until new data arrives.
    """
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, "assign_ownership", run_ts) as update:
        merge_all_promises(update, run_ts, policy)
    return update.read(OWNERSHIP)


def record_ownership_changes(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
    policy: OwnershipPolicy = STANDARD_OWNERSHIP,
) -> DataFrame:
    """Run `assign_ownership` and return the rows that it appended to the audit trail."""
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, "record_ownership_changes", run_ts) as update:
        max_id_before, max_id_after = merge_all_promises(
            update, run_ts, policy
        ).history_ids
    return update.read(OWNERSHIP_HISTORY).filter(
        F.col("history_id").between(max_id_before + 1, max_id_after)
    )


def stamp_payments(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
    policy: OwnershipPolicy = STANDARD_OWNERSHIP,
) -> DataFrame:
    """Run `assign_ownership`, write the full stamped payments table in the same transaction and return it."""
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, "stamp_payments", run_ts) as update:
        merge_all_promises(update, run_ts, policy)
        update.replace(STAMPED_PAYMENTS, stamped_payments(update))
    return update.read(STAMPED_PAYMENTS)


def retry_failed_promises(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
    policy: OwnershipPolicy = STANDARD_OWNERSHIP,
) -> DataFrame:
    """Run the ownership job for the promises recorded in the error log since the last retry.

    Promises merged in the meantime, e.g. by a restarted stream, are skipped. The error log itself
    is not modified. Returns the ownership rows that were inserted or updated.
    """
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, "retry_failed_promises", run_ts) as update:
        last_error_id = update.highest_id(ERROR_LOG)
        errors = update.read(ERROR_LOG)
        watermark = update.mark(_RETRY_WATERMARK_KEY)
        pending = (
            errors
            if watermark is None
            else errors.filter(F.col("error_log_id") > int(watermark))
        )
        all_promises = update.read(PROMISES).unionByName(update.read(FAILED_PROMISES))
        failed_ids = broadcast_if_small(
            pending.select("ptp_id").distinct(), pending, BROADCAST_KEYS
        )
        failed_promises = materialize(
            all_promises.distinct().join(failed_ids, "ptp_id", "left_semi")
        )
        if update.stores(PROMISES):
            ingest_promise_batch(update, failed_promises)

        batch = filter_unmerged_promises(update, failed_promises)
        matcher = build_batch_matcher(
            update, run_ts, batch, read_payments_for_batch(update, batch), policy
        )
        changes = store_winners(update, matcher.timeline, matcher.winners(), run_ts)
        update.append(MERGED_PROMISES, batch)
        update.set_mark(_RETRY_WATERMARK_KEY, str(last_error_id))
    return changes.select(_CHANGE_COLUMNS)


def catch_up_late_payments(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
    start_after: datetime = DEFAULT_CATCH_UP_WATERMARK,
    policy: OwnershipPolicy = STANDARD_OWNERSHIP,
) -> DataFrame:
    """Credit the payments loaded since the last catch-up, as a new promise may never arrive to trigger it.

    All promises are candidates. The first run processes the payments loaded after `start_after`, and
    each run saves its watermark. Returns the ownership rows that were inserted or updated.
    """
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, "catch_up_late_payments", run_ts) as update:
        saved_watermark = update.mark(_CATCH_UP_WATERMARK_KEY)
        watermark = (
            start_after
            if saved_watermark is None
            else datetime.fromisoformat(saved_watermark)
        )
        batch = update.read(PAYMENTS).filter(
            F.col("loaded_ts") > timestamp_ntz_lit(watermark)
        )
        new_payments = batch.select(PAYMENT_COLUMNS)

        promises = read_promises_for_batch(update, batch)
        payment_history = read_payments_for_batch(update, batch)
        matcher = build_batch_matcher(update, run_ts, promises, payment_history, policy)
        changes = store_winners(
            update,
            matcher.timeline,
            matcher.winners(new_payments),
            run_ts,
            new_payments,
        )
        max_loaded_ts = batch.agg(F.max("loaded_ts")).first()[0]
        update.set_mark(
            _CATCH_UP_WATERMARK_KEY, (max_loaded_ts or watermark).isoformat()
        )
    return changes.select(_CHANGE_COLUMNS)


def merge_all_promises(
    update: Transaction, run_ts: datetime, policy: OwnershipPolicy, resume: bool = False
) -> FullRun:
    """Run the steps of `assign_ownership`, unless the last run had the same inputs and is still valid.

    A later run timestamp alone does not trigger a new merge, since matters can only lose eligibility over
    time. With `resume`, new data is treated as a continuation of the last run: its credits are not rewritten.
    """
    last_run_json = update.mark(_LAST_FULL_RUN_KEY)
    last_run = last_run_json and FullRun(**json.loads(last_run_json))
    input_fingerprint = f"{update.fingerprint(*_INPUT_TABLES)} {policy}"
    fingerprints = input_fingerprint, update.fingerprint(OWNERSHIP)
    if (
        last_run
        and (last_run.consumed, last_run.ownership) == fingerprints
        and last_run.run_ts <= run_ts.isoformat()
    ):
        return last_run

    with step("match"):
        matcher = read_matcher(update, run_ts, policy)
        winners = matcher.winners()
    base_version = update.version - 1
    base_history_id = update.highest_id(OWNERSHIP_HISTORY)
    if resume:
        base_version = last_run.versions[0]
        base_history_id = last_run.history_ids[0]
        join_keys = ["payment_id", "user_id", "rule_id", "rule_score"]
        winners = winners.join(
            update.read(OWNERSHIP).select(join_keys).distinct(), join_keys, "left_anti"
        )
    store_winners(update, matcher.timeline, winners, run_ts, rewrite=True)
    append_new_rows(
        update, MERGED_PROMISES, matcher.timeline.promises.select("ptp_id").distinct()
    )

    history_ids = [base_history_id, update.highest_id(OWNERSHIP_HISTORY)]
    versions = [base_version, update.version]
    run = FullRun(
        run_ts.isoformat(),
        input_fingerprint,
        update.fingerprint(OWNERSHIP),
        versions,
        history_ids,
    )
    update.set_mark(_LAST_FULL_RUN_KEY, json.dumps(asdict(run)))
    return run


def filter_unmerged_promises(update: Transaction, promises: DataFrame) -> DataFrame:
    """Return the promises not merged yet. A caller that merges them must add them to MERGED_PROMISES."""
    if not update.stores(MERGED_PROMISES):
        return promises
    return materialize(filter_new_rows(update, MERGED_PROMISES, promises).distinct())


@step("merge")
def store_winners(
    update: Transaction,
    timeline: Timeline,
    winners: DataFrame,
    run_ts: datetime,
    payments: DataFrame | None = None,
    rewrite: bool = False,
) -> DataFrame:
    """Upsert winners into ownership, append history rows and restamp the payments. Returns the changes.

    Args:
        update: the transaction for all writes, including quarantining promises without an agent.
        timeline: the promises that the winners were selected from.
        winners: winning matches from multiple batches if they have a `batch_ts`, else one batch at `run_ts`.
        run_ts: the timestamp recorded in the history rows.
        payments: the payments eligible for restamping; defaults to all.
        rewrite: whether to rewrite the whole ownership table, which is cheaper when most rows change.
    """
    promises_without_agent = timeline.promises.filter(F.isnull("user_id"))
    append_new_rows(
        update, QUARANTINED_PROMISES, screen_promises(promises_without_agent)
    )

    batch_keys = BatchKeys(timeline.promises, "matter_id") if payments is None else None
    payments = timeline.payments if payments is None else payments
    ownership = (
        update.read(OWNERSHIP)
        if rewrite
        else read_ownership_for_payments(update, payments, batch_keys)
    )
    several_batches = "batch_ts" in winners.columns
    changes = compute_ownership_changes(
        ownership,
        (
            winners
            if several_batches
            else winners.withColumn("batch_ts", timestamp_ntz_lit(run_ts))
        ),
        last_ownership_id=update.highest_id(OWNERSHIP),
        last_history_id=update.highest_id(OWNERSHIP_HISTORY),
        several_batches=several_batches,
    )
    changed_rows = changes.filter("is_latest")
    update.upsert(OWNERSHIP, changed_rows, rewrite)
    update.append(TRACED_HISTORY, build_audit_rows(changes, run_ts))

    # Every promise triggers a restamp of all owned payments of its matter, even if it claims none of them.
    merged = (
        update.read(OWNERSHIP)
        if rewrite
        else upsert_rows(ownership, changed_rows, OWNERSHIP)
    )
    matters = (
        update.read(MATTERS)
        if rewrite
        else read_for_batch(update, MATTERS, timeline.promises)
    )
    affected_matters = matters.join(
        timeline.promises.select("matter_id").distinct(), "matter_id"
    )
    stamps = payment_stamps(
        payments, merged, affected_matters, timeline.payment_sizes, timeline.policy
    )
    update.upsert(PAYMENT_STAMPS, stamps, rewrite)
    return changes
