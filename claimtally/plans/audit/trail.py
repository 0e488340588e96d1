"""Audit trail reports: completeness checks, point-in-time ownership and transfers between agents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimtally.functions.labels import explode_matching_labels, is_true
from claimtally.functions.money import total
from claimtally.functions.times import timestamp_ntz_lit
from claimtally.operators.components import connected_components
from claimtally.operators.history import (
    get_current_owners,
    order_history,
    latest_change,
    get_transfers,
)
from claimtally.operators.ownership import INSERT
from claimtally.operators.skew import group_sizes
from claimtally.sources.schemas import OWNERSHIP, OWNERSHIP_HISTORY
from claimtally.sources.scratch import materialize
from claimtally.sources.state import open_tables

DEFAULT_AUDIT_TS = datetime(2024, 10, 1)


def verify_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per issue where an audit trail is incomplete or disagrees with its ownership row."""
    tables = open_tables(spark, data_dir)
    previous = F.col("before")
    matches_previous = is_true(
        (F.col("previous_user_id") == previous["new_user_id"])
        & (F.col("previous_rule_score") == previous["new_rule_score"])
    )
    history_summary = (
        order_history(tables.read(OWNERSHIP_HISTORY))
        .with_previous("before", "new_user_id", "new_rule_score")
        .rows.groupBy("ownership_id")
        .agg(
            F.count("*").alias("n_changes"),
            F.bool_or(previous.isNull() & (F.col("action_type") != INSERT)).alias(
                "bad_start"
            ),
            F.bool_or(previous.isNotNull() & ~matches_previous).alias("broken_chain"),
            latest_change().alias("last"),
        )
    )
    issues = {
        "no_history": F.isnull("n_changes"),
        "unknown_ownership": F.isnull("process_version"),
        "bad_start": F.col("bad_start"),
        "broken_chain": F.col("broken_chain"),
        "version_differs": F.col("process_version") != F.col("n_changes"),
        "state_differs": (F.col("last.new_user_id") != F.col("user_id"))
        | (F.col("last.new_rule_score") != F.col("rule_score")),
    }
    return history_summary.join(tables.read(OWNERSHIP), "ownership_id", "full").select(
        "ownership_id",
        explode_matching_labels(issues).alias("issue"),
        F.zeroifnull("n_changes").alias("n_changes"),
        "process_version",
    )


def ownership_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AUDIT_TS
) -> DataFrame:
    """Return each credit's owner at `as_of` according to the audit trail, along with its current owner."""
    tables = open_tables(spark, data_dir)
    past_owners = get_current_owners(
        tables.read(OWNERSHIP_HISTORY).filter(
            F.col("modified_ts") <= timestamp_ntz_lit(as_of)
        )
    )
    current_owners = tables.read(OWNERSHIP).select(
        "ownership_id", "payment_id", F.col("user_id").alias("current_user_id")
    )
    return (
        past_owners.drop("history_id")
        .withColumnRenamed("modified_ts", "changed_ts")
        .join(current_owners, "ownership_id", "left")
    )


def ownership_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and amount of credit transfers per agent pair, and the count of reverse transfers."""
    tables = open_tables(spark, data_dir)
    transfers = get_transfers(tables.read(OWNERSHIP_HISTORY))
    amounts = tables.read(OWNERSHIP).select("ownership_id", "payment_amount")
    per_credit = (
        transfers.drop("history_id")
        .distinct()
        .withColumn("pair", F.struct("from_user_id", "to_user_id"))
        .groupBy("ownership_id", "pair")
        .agg(
            F.count("*").alias("n_transfers"),
            F.count_if(F.col("new_rule_score") < F.col("previous_rule_score")).alias(
                "n_score_drops"
            ),
        )
    )
    agent_pair_window = Window.partitionBy(
        F.least("from_user_id", "to_user_id"), F.greatest("from_user_id", "to_user_id")
    )
    return (
        group_sizes(transfers, "ownership_id")
        .join(per_credit, amounts, "left", spread_by="pair")
        .groupBy("pair.from_user_id", "pair.to_user_id")
        .agg(
            F.sum("n_transfers").alias("n_transfers"),
            F.sum("n_score_drops").alias("n_score_drops"),
            total(F.col("payment_amount") * F.col("n_transfers")).alias("amount_moved"),
        )
        .withColumn(
            "n_reverse",
            F.sum("n_transfers").over(agent_pair_window) - F.col("n_transfers"),
        )
    )


def agent_dispute_groups(
    spark: SparkSession, data_dir: str, min_credits: int = 2
) -> DataFrame:
    """Find groups of agents whose disputes should be reviewed together.

    Two agents share an edge if each has taken at least `min_credits` credits from the other. Each group
    is a connected component, identified by its lowest user ID.
    """
    from_user = F.col("from_user_id")
    to_user = F.col("to_user_id")
    edges = materialize(
        get_transfers(open_tables(spark, data_dir).read(OWNERSHIP_HISTORY))
        .select(from_user, to_user, "ownership_id")
        .distinct()
        .groupBy(
            F.greatest(from_user, to_user).alias("high"),
            F.least(from_user, to_user).alias("low"),
        )
        .agg(
            F.least(
                F.count_if(from_user < to_user), F.count_if(from_user > to_user)
            ).alias("each_way")
        )
        .filter(F.col("each_way") >= min_credits)
    )
    degrees = (
        edges.select(F.explode(F.array("high", "low")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("n_links"))
    )
    members = connected_components(edges)
    component_sizes = members.groupBy("component").agg(F.count("*").alias("group_size"))
    return (
        group_sizes(members, "component")
        .join(members, component_sizes, spread_by="node")
        .join(degrees, "node")
        .select(
            F.col("node").alias("user_id"),
            F.col("component").alias("group_id"),
            "group_size",
            "n_links",
        )
    )
