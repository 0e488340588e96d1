"""Streaming jobs that update ownership from promises, payments and audit log changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.money import MONEY
from claimtally.jobs.ownership.assignment import store_winners, filter_unmerged_promises
from claimtally.operators.history import get_current_owners
from claimtally.operators.matching import WINNING_CLAIMS, is_increase
from claimtally.operators.skew import join_lookup
from claimtally.operators.timeline import PAYMENT_COLUMNS, Timeline
from claimtally.plans.inputs import (
    build_batch_matcher,
    read_payments_for_batch,
    read_promises_for_batch,
    read_for_batch,
)
from claimtally.policy import STANDARD_OWNERSHIP, OwnershipPolicy
from claimtally.sources.schemas import (
    BIGINT,
    INT,
    MERGED_PROMISES,
    OWNERSHIP,
    OWNERSHIP_HISTORY,
    PAYMENTS,
    PROMISES,
    TIMESTAMP,
    Field,
    Table,
)
from claimtally.sources.scratch import materialize
from claimtally.sources.state import Transaction
from claimtally.streaming.runner import RUN_ONCE, Stream, StreamOptions

PAYMENT_BASELINES = Table(
    "payment_baselines",
    (Field("matter_id", BIGINT), Field("previous_amount", MONEY)),
    key=("matter_id",),
    is_ledger=True,
    lookup="matter_id",
)

CURRENT_OWNERS = Table(
    "current_owners",
    (
        Field("ownership_id", BIGINT),
        Field("user_id", BIGINT),
        Field("rule_score", INT),
        Field("history_id", BIGINT),
        Field("modified_ts", TIMESTAMP),
        Field("n_changes", BIGINT),
    ),
    key=("ownership_id",),
    is_ledger=True,
    lookup="ownership_id",
)


def stream_ownership(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    options: StreamOptions = RUN_ONCE,
    policy: OwnershipPolicy = STANDARD_OWNERSHIP,
) -> DataFrame:
    """Run the ownership job on each incoming batch of promises and return the ownership table.

    A batch is the set of promises with the same `loaded_ts`. Batches that arrive together are merged in
    order, and promises already merged by any job are skipped. If a batch arrives in parts, each part
    is merged as a separate batch. The rule tables and all other tables are reloaded for each micro-batch.
    """

    def merge_promises(txn: Transaction, promises: DataFrame, run_ts: datetime) -> None:
        promises = filter_unmerged_promises(txn, promises)
        if promises.isEmpty():
            return
        matcher = build_batch_matcher(
            txn, run_ts, promises, read_payments_for_batch(txn, promises), policy
        )
        store_winners(txn, matcher.timeline, matcher.winners_per_batch(), run_ts)
        txn.append(MERGED_PROMISES, promises.select("ptp_id").distinct())

    stream = Stream(spark, "stream_ownership", data_dir, state_dir, options)
    stream.run(stream.feed(PROMISES), merge_promises, keep_failed_promises=True)
    return stream.state.read(OWNERSHIP)


def stream_payment_claims(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    options: StreamOptions = RUN_ONCE,
    policy: OwnershipPolicy = STANDARD_OWNERSHIP,
) -> DataFrame:
    """Find the winning claim for each incoming payment and return the winning claims table.

    A late-arriving payment can raise its matter's baseline. Earlier payments are re-ranked only if
    the new baseline changes their eligibility for the increase credit.
    """

    def upsert_winning_claims(
        txn: Transaction, payments: DataFrame, run_ts: datetime
    ) -> None:
        promises = read_promises_for_batch(txn, payments)
        stored_baselines = read_for_batch(txn, PAYMENT_BASELINES, payments)
        baseline_updates = materialize(
            Timeline(promises, payments, policy)
            .baselines()
            .join(
                stored_baselines.withColumnRenamed("previous_amount", "old_amount"),
                "matter_id",
                "left",
            )
            .filter(
                F.isnull("old_amount")
                | (F.col("previous_amount") > F.col("old_amount"))
            )
        )
        txn.upsert(PAYMENT_BASELINES, baseline_updates)
        baselines = read_for_batch(txn, PAYMENT_BASELINES, payments)

        if txn.stores(WINNING_CLAIMS):
            stored_claims = read_for_batch(txn, WINNING_CLAIMS, baseline_updates)
            payments = payments.unionByName(
                _find_reclassified_payments(stored_claims, baseline_updates, policy)
            )
        matcher = build_batch_matcher(txn, run_ts, promises, payments, policy)
        txn.upsert(WINNING_CLAIMS, matcher.winners(baselines=baselines))

    stream = Stream(spark, "stream_payment_claims", data_dir, state_dir, options)
    stream.run(stream.feed(PAYMENTS).select(PAYMENT_COLUMNS), upsert_winning_claims)
    return stream.state.read(WINNING_CLAIMS)


def _find_reclassified_payments(
    winners: DataFrame, baseline_updates: DataFrame, policy: OwnershipPolicy
) -> DataFrame:
    """Return the claimed payments whose `is_increase` result changes under the new baseline."""
    claimed_payments = winners.withColumnsRenamed(
        {"ownership_ts": "payment_ts", "payment_amount": "amount"}
    )
    was_increase = is_increase(F.col("amount"), F.col("old_amount"), policy)
    return materialize(
        join_lookup(
            claimed_payments, baseline_updates, "matter_id", spread_by="payment_id"
        )
        .filter(
            is_increase(F.col("amount"), F.col("previous_amount"), policy)
            != was_increase
        )
        .select(PAYMENT_COLUMNS)
    )


def stream_current_owners(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    options: StreamOptions = RUN_ONCE,
) -> DataFrame:
    """Maintain and return a table of each ownership record's current owner, derived from the audit log.

    Consumes both the feed and the rows that jobs append in the state directory. A late-arriving change
    is counted but never overwrites a newer one.
    """

    def apply_changes(txn: Transaction, changes: DataFrame) -> None:
        stored_owners = read_for_batch(txn, CURRENT_OWNERS, changes, "ownership_id")
        affected_owners = stored_owners.join(
            changes.select("ownership_id").distinct(), "ownership_id"
        )
        prior_changes = affected_owners.withColumnsRenamed(
            {"user_id": "new_user_id", "rule_score": "new_rule_score"}
        )
        history = changes.withColumn("n_changes", F.lit(1)).unionByName(
            prior_changes, allowMissingColumns=True
        )
        txn.upsert(CURRENT_OWNERS, get_current_owners(history, F.sum("n_changes")))

    stream = Stream(spark, "stream_current_owners", data_dir, state_dir, options)
    stream.follow_log(OWNERSHIP_HISTORY, apply_changes)
    return stream.state.read(CURRENT_OWNERS)
