"""Upsert winning claims into ownership, build the audit trail and update payment owners."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimtally.functions.labels import first_matching_label
from claimtally.functions.times import calendar_days
from claimtally.operators.constraints import with_defaults
from claimtally.operators.ordering import IdSequence, with_consecutive_ids
from claimtally.operators.skew import GroupSizes, copy, group_sizes, add_salt
from claimtally.policy import OwnershipPolicy
from claimtally.sources.parquet import prevent_broadcast_if_large
from claimtally.sources.schemas import TRACED_HISTORY
from claimtally.sources.scratch import materialize

# Action types and reasons recorded in the audit trail.
INSERT = "INSERT"
UPDATE = "UPDATE"
REASON_INITIAL = "Initial ownership assignment"
REASON_PRIORITY = "Priority credit (immediate or payment increase)"
REASON_HIGHER_SCORE = "Higher priority payment method"
REASON_REASSIGNED = "Ownership reassigned"
REASON_RESCORED = "Rescored under the current rulebook"

# Columns compared to determine whether a winning claim updates a stored row.
_CREDIT_COLUMNS = ("user_id", "rule_id", "rule_score")

# Columns set when a payment is first credited and never updated.
_IMMUTABLE_COLUMNS = (
    "matter_id",
    "ptp_id",
    "payment_amount",
    "payment_method",
    "is_settlement",
)


def get_latest_ownership(ownership: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the row with the highest `ownership_id` per payment, active or not."""
    latest_values = [F.max_by(name, "ownership_id").alias(name) for name in columns]
    return ownership.groupBy("payment_id").agg(
        *latest_values, F.count("*").alias("n_ownership_rows")
    )


def compute_ownership_changes(
    ownership: DataFrame,
    winning_claims: DataFrame,
    last_ownership_id: int,
    last_history_id: int,
    several_batches: bool = False,
) -> DataFrame:
    """Compute the inserts and updates from upserting winning claims into ownership in batch order.

    Args:
        ownership: Stored ownership rows. Each is compared with its payment's winning claim.
        winning_claims: At most one claim per `batch_ts` and payment.
        last_ownership_id: Inserts get IDs after this value, ordered by batch and payment.
        last_history_id: Changes get IDs after this value, ordered by batch, payment and ownership row.
        several_batches: Whether `winning_claims` can contain more than one `batch_ts`.

    Returns:
        One checkpointed row per change: the resulting ownership row plus `history_id`, `batch_ts`,
        `action_type`, `reason`, `winning_ptp_id`, `previous_user_id` and `previous_rule_score`.
        `is_latest` marks the last change to each ownership row.
    """
    joined = _join_stored_ownership(
        winning_claims.withColumn("winning_ptp_id", F.col("ptp_id")), ownership
    )
    changed = (
        _compute_multi_batch_changes(joined)
        if several_batches
        else _compute_single_batch_changes(joined)
    )
    changes = changed.select(
        "stored_ownership_id",
        "payment_id",
        *(
            F.coalesce(f"stored_{name}", name).alias(name)
            for name in _IMMUTABLE_COLUMNS
        ),
        *_CREDIT_COLUMNS,
        "ownership_ts",
        (F.zeroifnull("stored_process_version") + F.col("change_no")).alias(
            "process_version"
        ),
        F.coalesce("stored_is_active", F.lit(True)).alias("is_active"),
        "is_latest",
        "batch_ts",
        "winning_ptp_id",
        "has_priority_credit",
        "previous_user_id",
        "previous_rule_score",
    )

    changes_with_ids = with_consecutive_ids(
        changes,
        ["batch_ts", "payment_id", "stored_ownership_id"],
        IdSequence("new_id", last_ownership_id, where=_is_insert()),
        IdSequence("history_id", last_history_id),
    )
    if several_batches:
        changes_with_ids = _with_inserted_ids(changes_with_ids)
    audit_columns = {
        "ownership_id": F.coalesce("stored_ownership_id", "new_id"),
        "action_type": F.when(_is_insert(), INSERT).otherwise(UPDATE),
        "reason": _change_reason(),
    }
    return changes_with_ids.withColumns(audit_columns).drop(
        "stored_ownership_id", "new_id"
    )


def build_audit_rows(changes: DataFrame, run_ts: datetime) -> DataFrame:
    """Build one history row per change, with `modified_by` set to the agent receiving the credit."""
    audit_rows = changes.withColumn("modified_by", F.col("user_id")).withColumnsRenamed(
        {"user_id": "new_user_id", "rule_score": "new_rule_score"}
    )
    return with_defaults(TRACED_HISTORY, audit_rows, run_ts)


def is_balance_capped(policy: OwnershipPolicy) -> Column:
    """Flag overpayments on old credits, whose commissionable amount is capped at the matter balance."""
    return _is_old_credit(policy) & _is_overpayment()


def payment_stamps(
    payments: DataFrame,
    ownership: DataFrame,
    matters: DataFrame,
    matter_sizes: GroupSizes,
    policy: OwnershipPolicy,
) -> DataFrame:
    """Return the owner and commissionable amount of each owned payment on the given matters.

    Only owned payments are joined to matter balances. Timestamps are compared by date only.
    """
    credits = ownership.withColumn("ownership_ts", F.to_date("ownership_ts"))
    owned_payments = (
        payments.withColumn("payment_ts", F.to_date("payment_ts"))
        .join(
            prevent_broadcast_if_large(
                get_latest_ownership(credits, "user_id", "ownership_ts")
            ),
            "payment_id",
        )
        .withColumn("is_old", _is_old_credit(policy))
    )
    commissionable = F.when(
        F.col("is_old") & _is_overpayment(), F.col("current_balance")
    ).otherwise(F.col("amount"))
    return matter_sizes.join(owned_payments, matters, spread_by="payment_id").select(
        "payment_id",
        F.col("user_id").alias("owner_user_id"),
        commissionable.alias("commissionable_amount"),
    )


def with_stamps(payments: DataFrame, updates: DataFrame) -> DataFrame:
    """Update each payment's owner and commissionable amount, leaving unmatched payments unchanged."""
    update_columns = ("owner_user_id", "commissionable_amount")
    packed_updates = updates.select(
        "payment_id", F.struct(*update_columns).alias("stamp")
    )
    update = F.col("stamp")
    merged_values = {
        name: F.when(update.isNull(), F.col(name)).otherwise(update[name])
        for name in update_columns
    }
    joined = payments.join(
        prevent_broadcast_if_large(packed_updates), "payment_id", "left"
    )
    return joined.withColumns(merged_values).select(payments.columns)


def _is_old_credit(policy: OwnershipPolicy) -> Column:
    return calendar_days("ownership_ts", "payment_ts") > policy.balance_cap_days


def _is_overpayment() -> Column:
    return F.col("amount") > F.col("current_balance")


def _join_stored_ownership(
    winning_claims: DataFrame, ownership: DataFrame
) -> DataFrame:
    """Left join winning claims to ownership on `payment_id`, prefixing ownership columns with `stored_`."""
    stored = ownership.withColumnsRenamed(
        {name: f"stored_{name}" for name in ownership.columns if name != "payment_id"}
    )
    sizes = group_sizes(ownership, "payment_id")
    if not sizes.shards:
        return winning_claims.join(stored, "payment_id", "left")
    n_shards = sizes.shard_count(sizes.shards)
    joined = copy(winning_claims, "_shard", n_shards).join(
        add_salt(stored, "_shard", n_shards, "stored_ownership_id"),
        ["payment_id", "_shard"],
        "left",
    )
    # A hot key always has stored rows, so an unmatched shard must not be treated as an insert.
    return joined.filter(
        (n_shards == 1) | F.col("stored_ownership_id").isNotNull()
    ).drop("_shard")


def _compute_single_batch_changes(joined: DataFrame) -> DataFrame:
    previous_values = {
        f"previous_{name}": F.col(f"stored_{name}") for name in _CREDIT_COLUMNS
    }
    changed = joined.withColumns(previous_values).filter(_is_insert() | _supersedes())
    return changed.withColumns({"change_no": F.lit(1), "is_latest": F.lit(True)})


def _compute_multi_batch_changes(joined: DataFrame) -> DataFrame:
    """Merge multiple batches in one pass, deriving each batch's prior state from earlier winning claims.

    After each batch, a row has that batch's agent and rule, whether or not it was updated. Only a stored
    score higher than the rule's score carries over, and only while the agent and rule match the stored row.
    """
    batch_window = _ownership_batch_window()
    preceding_window = batch_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_values = {
        f"previous_{name}": F.coalesce(F.lag(name).over(batch_window), f"stored_{name}")
        for name in _CREDIT_COLUMNS
    }
    retained_score = F.when(
        F.bool_and(_is_same_credit("stored")).over(preceding_window),
        F.col("stored_rule_score"),
    )
    previous_values["previous_rule_score"] = F.greatest(
        previous_values["previous_rule_score"], retained_score
    )
    initial_values = {
        name: F.first(name).over(batch_window) for name in _IMMUTABLE_COLUMNS
    }
    return (
        joined.withColumns(previous_values | initial_values)
        .filter(_is_insert() | _supersedes())
        .withColumn("change_no", F.row_number().over(batch_window))
        .withColumn("is_latest", F.lead("batch_ts").over(batch_window).isNull())
    )


def _with_inserted_ids(changes: DataFrame) -> DataFrame:
    """Propagate each inserted row's `new_id` to its later updates without shuffling other changes."""
    is_missing_id = F.isnull("stored_ownership_id") & ~_is_insert()
    inserted_ids = changes.filter(_is_insert() & ~F.col("is_latest")).select(
        "payment_id", "new_id"
    )
    updates = materialize(
        changes.filter(is_missing_id).drop("new_id").join(inserted_ids, "payment_id")
    )
    return changes.filter(~is_missing_id).unionByName(updates)


def _ownership_batch_window() -> WindowSpec:
    return Window.partitionBy("payment_id", "stored_ownership_id").orderBy("batch_ts")


def _is_insert() -> Column:
    return F.col("previous_user_id").isNull()


def _is_same_credit(prefix: str) -> Column:
    same_agent = F.col("user_id") == F.col(f"{prefix}_user_id")
    return same_agent & (F.col("rule_id") == F.col(f"{prefix}_rule_id"))


def _supersedes() -> Column:
    """Flag claims that replace the previous credit. A new agent or rule wins even with a lower score."""
    score = F.col("rule_score")
    previous_score = F.col("previous_rule_score")
    is_renewal = F.col("has_priority_credit") & (score == previous_score)
    return ~_is_same_credit("previous") | (score > previous_score) | is_renewal


def _change_reason() -> Column:
    reasons = {
        REASON_INITIAL: _is_insert(),
        REASON_PRIORITY: F.col("has_priority_credit"),
        REASON_HIGHER_SCORE: F.col("rule_score") > F.col("previous_rule_score"),
    }
    return first_matching_label(reasons, otherwise=REASON_REASSIGNED)
