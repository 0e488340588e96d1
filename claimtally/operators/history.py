"""Queries over the audit trail. Each credit's changes are ordered by timestamp, then by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.operators.ordering import OrderedGroups, running_count

_HISTORY_ORDER = ("modified_ts", "history_id")


def order_history(history: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(
        history.drop("reason", "modified_by"), ["ownership_id"], _HISTORY_ORDER
    )


def latest_change() -> Column:
    """Return an aggregate expression for the latest change's timestamp, id, new agent and new score."""
    return F.max(F.struct(*_HISTORY_ORDER, "new_user_id", "new_rule_score"))


def get_current_owners(
    history: DataFrame, n_changes: Column | None = None
) -> DataFrame:
    """Return each credit's current owner. `n_changes` overrides the count aggregate for pre-aggregated rows."""
    n_changes = F.count("*") if n_changes is None else n_changes
    return (
        history.groupBy("ownership_id")
        .agg(latest_change().alias("last"), n_changes.alias("n_changes"))
        .select(
            "ownership_id",
            F.col("last.new_user_id").alias("user_id"),
            F.col("last.new_rule_score").alias("rule_score"),
            "last.history_id",
            "last.modified_ts",
            "n_changes",
        )
    )


def get_transfers(history: DataFrame) -> DataFrame:
    """Return the changes that transferred a credit between agents, with `from_user_id` and `to_user_id`."""
    transfers = history.filter(F.col("previous_user_id") != F.col("new_user_id"))
    return transfers.withColumnsRenamed(
        {"previous_user_id": "from_user_id", "new_user_id": "to_user_id"}
    )


def build_holding_periods(history: DataFrame) -> DataFrame:
    """Collapse a credit's consecutive changes with the same agent into one period (gaps and islands)."""
    is_period_start = ~F.equal_null("new_user_id", "before.new_user_id")
    numbered = (
        order_history(history)
        .with_previous("before", "new_user_id")
        .with_running(own_period=running_count(is_period_start))
    )
    # Copy each period's first change into the previous period to supply that period's `valid_to`.
    current_period = F.col("own_period")
    previous_period = F.when(is_period_start & (current_period > 1), current_period - 1)
    is_in_period = F.col("period_no") == current_period
    last_change = F.max(
        F.when(is_in_period, F.struct(*_HISTORY_ORDER, "new_user_id", "new_rule_score"))
    )
    return (
        numbered.rows.withColumn(
            "period_no",
            F.explode(F.array_compact(F.array(current_period, previous_period))),
        )
        .groupBy("ownership_id", "period_no")
        .agg(
            last_change["new_user_id"].alias("user_id"),
            F.min("modified_ts").alias("valid_from"),
            F.max(F.when(~is_in_period, F.col("modified_ts"))).alias("valid_to"),
            F.count_if(is_in_period).alias("n_changes"),
            last_change["new_rule_score"].alias("rule_score"),
        )
    )
