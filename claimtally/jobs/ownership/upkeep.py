"""Maintenance jobs that keep stored ownership in sync with the rulebook and its audit trail complete."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.labels import first_matching_label
from claimtally.jobs.runs import job_run
from claimtally.operators.history import build_holding_periods
from claimtally.operators.ordering import (
    IdSequence,
    first_in_group,
    with_consecutive_ids,
)
from claimtally.operators.ownership import (
    INSERT,
    REASON_INITIAL,
    REASON_RESCORED,
    UPDATE,
    build_audit_rows,
)
from claimtally.operators.rulebook import Rulebook
from claimtally.plans.inputs import read_rulebook
from claimtally.policy import DEFAULT_RUN_TS
from claimtally.sources.schemas import (
    BIGINT,
    INT,
    OWNERSHIP,
    OWNERSHIP_HISTORY,
    TIMESTAMP,
    TRACED_HISTORY,
    Field,
    Table,
)
from claimtally.sources.scratch import materialize
from claimtally.sources.state import StateFolder, Transaction

OWNERSHIP_PERIODS = Table(
    "ownership_periods",
    (
        Field("ownership_id", BIGINT),
        Field("period_no", BIGINT),
        Field("user_id", BIGINT),
        Field("valid_from", TIMESTAMP),
        Field("valid_to", TIMESTAMP),
        Field("n_changes", BIGINT),
        Field("rule_score", INT),
    ),
    key=("ownership_id", "period_no"),
)


def rescore_ownership(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Rescore every stored credit after a rule change, without reassigning owners.

    A credit whose best rule or score has changed gets a new version and a history row. Returns every
    credit with its `status`: rescored, unchanged or no_rule.
    """
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, "rescore_ownership", run_ts) as update:
        scored = materialize(
            _compute_new_scores(update.read(OWNERSHIP), read_rulebook(update))
        )
        update.replace(OWNERSHIP, scored)
        changes = scored.filter(F.col("status") == "rescored").withColumns(
            {
                "action_type": F.lit(UPDATE),
                "reason": F.lit(REASON_RESCORED),
                "previous_user_id": F.col("user_id"),
            }
        )
        _append_history(update, changes, run_ts)
    return scored.select(
        "ownership_id",
        "payment_id",
        "user_id",
        "previous_rule_id",
        "previous_rule_score",
        "rule_id",
        "rule_score",
        "process_version",
        "status",
    )


def _compute_new_scores(ownership: DataFrame, rulebook: Rulebook) -> DataFrame:
    existing = ownership.withColumnsRenamed(
        {"rule_id": "previous_rule_id", "rule_score": "previous_rule_score"}
    )
    categorised = rulebook.methods.with_category(existing, "left")
    matches = rulebook.with_rules(categorised, amount="payment_amount", how="left")
    best_matches = first_in_group(
        matches, ["ownership_id"], [F.desc_nulls_last("rule_score"), "rule_id"]
    )
    has_changed = (F.col("rule_id") != F.col("previous_rule_id")) | (
        F.col("rule_score") != F.col("previous_rule_score")
    )
    return best_matches.select(*existing.columns, "rule_id", "rule_score").withColumns(
        {
            "status": first_matching_label(
                {"rescored": has_changed, "unchanged": ~has_changed},
                otherwise="no_rule",
            ),
            "process_version": F.col("process_version")
            + F.when(has_changed, 1).otherwise(0),
            "rule_id": F.coalesce("rule_id", "previous_rule_id"),
            "rule_score": F.coalesce("rule_score", "previous_rule_score"),
        }
    )


def backfill_missing_history(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Add an initial history row for each ownership row that has no audit trail. Returns the new rows."""
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, "backfill_missing_history", run_ts) as update:
        ids_with_history = (
            update.read(OWNERSHIP_HISTORY).select("ownership_id").distinct()
        )
        initial_rows = (
            update.read(OWNERSHIP)
            .select(
                "ownership_id", "payment_id", "user_id", "rule_score", "process_version"
            )
            .join(ids_with_history, "ownership_id", "left_anti")
            .withColumns(
                {"action_type": F.lit(INSERT), "reason": F.lit(REASON_INITIAL)}
            )
        )
        appended = _append_history(update, initial_rows, run_ts)
    return appended.select(OWNERSHIP_HISTORY.columns)


def _append_history(
    update: Transaction, changes: DataFrame, run_ts: datetime
) -> DataFrame:
    ids = IdSequence("history_id", after=update.highest_id(OWNERSHIP_HISTORY))
    changes_with_ids = with_consecutive_ids(changes, ["ownership_id"], ids)
    return update.append(TRACED_HISTORY, build_audit_rows(changes_with_ids, run_ts))


def ownership_periods(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Write and return the periods during which one agent held a credit, derived from the audit trail."""
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, "ownership_periods", run_ts) as update:
        update.replace(
            OWNERSHIP_PERIODS, build_holding_periods(update.read(OWNERSHIP_HISTORY))
        )
    return update.read(OWNERSHIP_PERIODS)
