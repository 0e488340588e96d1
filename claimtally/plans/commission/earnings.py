"""Reports on agent earnings, collections and commission cost per client."""

from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimtally.functions.labels import first_matching_label
from claimtally.functions.money import MONEY_TOTAL, zero_if_null, total
from claimtally.functions.times import month_of
from claimtally.operators.commission import commission, uncapped_commission
from claimtally.operators.ordering import OrderedGroups, running_count, running_min
from claimtally.plans.inputs import (
    read_priced_payments,
    stamped_payments,
    read_commission_policies,
)
from claimtally.policy import CommissionPolicy
from claimtally.sources.parquet import empty_table
from claimtally.sources.schemas import BIGINT, Field, Table
from claimtally.sources.scratch import materialize
from claimtally.sources.state import open_tables

# Maximum number of commission policies evaluated in a single pass over the payments.
_POLICIES_PER_PASS = 20

_WHAT_IF = Table(
    "commission_what_if",
    (
        Field("rule_set_id", BIGINT),
        Field("user_id", BIGINT),
        Field("commission_total", MONEY_TOTAL),
        Field("standard_total", MONEY_TOTAL),
        Field("difference", MONEY_TOTAL),
        Field("n_capped", BIGINT),
    ),
)


def client_commission_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate commission by client and month, with subtotals and the effective rate.

    `grain` distinguishes subtotal rows from rows for payments with a null client.
    """
    by_client = F.grouping("client_id") == 0
    by_month = F.grouping("month_start") == 0
    grains = {
        "client_month": by_client & by_month,
        "client": by_client,
        "month": by_month,
    }
    return (
        read_priced_payments(open_tables(spark, data_dir))
        .groupBy("client_id", month_of("cycle_date").alias("month_start"), "user_id")
        .agg(
            F.count("*").alias("n_payments"),
            F.sum("payment_amount").alias("collected"),
            F.sum("commission").alias("commission"),
        )
        .cube("client_id", "month_start")
        .agg(
            first_matching_label(grains, otherwise="total").alias("grain"),
            F.sum("n_payments").alias("n_payments"),
            F.count_distinct("user_id").alias("n_agents"),
            total("collected").alias("collected"),
            total("commission").alias("commission_total"),
        )
        .select(
            "grain",
            "client_id",
            "month_start",
            "n_payments",
            "n_agents",
            "collected",
            "commission_total",
            F.try_divide(F.col("commission_total").cast("double"), "collected").alias(
                "effective_rate"
            ),
        )
    )


def agent_leaderboard(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each month's top-earning agents with their previous month's rank. Ties share a rank."""
    earnings = materialize(
        read_priced_payments(open_tables(spark, data_dir))
        .groupBy(month_of("cycle_date").alias("month_start"), "user_id")
        .agg(total("commission").alias("commission_total"))
    )
    # Sorted descending, the running min of (total, position) gives the first position among tied rows.
    ranked = (
        OrderedGroups.of(
            earnings, ["month_start"], [F.desc("commission_total"), "user_id"]
        )
        .with_running(position=running_count(F.lit(True)))
        .with_running(tie=running_min(F.struct("commission_total", "position")))
        .rows.withColumn("month_rank", F.col("tie.position"))
    )
    agent_window = Window.partitionBy("user_id").orderBy("month_start")
    earned_last_month = F.lag("month_start").over(agent_window) == F.add_months(
        "month_start", -1
    )
    return (
        ranked.withColumn(
            "previous_rank",
            F.when(earned_last_month, F.lag("month_rank").over(agent_window)),
        )
        .filter(F.col("month_rank") <= top)
        .select(
            "month_start", "user_id", "commission_total", "month_rank", "previous_rank"
        )
    )


def commission_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agent's commission under every stored policy against the standard policy."""
    tables = open_tables(spark, data_dir)
    priced = read_priced_payments(tables)
    policies = read_commission_policies(tables)
    comparisons = [empty_table(spark, _WHAT_IF)]
    while policy_batch := dict(islice(policies, _POLICIES_PER_PASS)):
        comparisons.append(_compare_policies(priced, policy_batch))
    return reduce(DataFrame.unionByName, comparisons)


def _compare_policies(
    priced: DataFrame, policies: dict[int, CommissionPolicy]
) -> DataFrame:
    """Evaluate all policies as columns of a single aggregation to avoid duplicating payment rows."""
    policy_aggs = [
        F.struct(
            F.lit(rule_set_id).cast("long").alias("rule_set_id"),
            total(commission(policy)).alias("commission_total"),
            F.count_if(uncapped_commission(policy) > policy.max_commission).alias(
                "n_capped"
            ),
        )
        for rule_set_id, policy in policies.items()
    ]
    difference = F.col("commission_total") - F.col("standard_total")
    return (
        priced.groupBy("user_id")
        .agg(
            total("commission").alias("standard_total"),
            F.array(*policy_aggs).alias("outcomes"),
        )
        .select("user_id", "standard_total", F.inline("outcomes"))
        .withColumn("difference", difference.cast(MONEY_TOTAL))
    )


def agent_rolling_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's daily credited collections, with rolling 30-day amount and distinct matters.

    A matter counts from a payment date until its next payment date, for at most 30 days. These intervals
    don't overlap, so the distinct count is a running sum of +1 at each start and -1 at each end. Every
    window partition has at most one row per calendar day.
    """
    window_days = 30
    per_matter = (
        stamped_payments(open_tables(spark, data_dir))
        .filter(F.col("owner_user_id").isNotNull() & F.col("payment_ts").isNotNull())
        .groupBy(
            F.col("owner_user_id").alias("user_id"),
            "matter_id",
            F.to_date("payment_ts").alias("day"),
        )
        .agg(F.count("*").alias("n_payments"), F.sum("amount").alias("amount"))
    )
    next_payment_date = F.lead("day").over(
        Window.partitionBy("user_id", "matter_id").orderBy("day")
    )
    boundaries = F.stack(F.lit(2), "day", F.lit(1), "spell_end", F.lit(-1))
    is_start = F.col("step") > 0
    per_day = (
        per_matter.withColumn(
            "spell_end", F.least(next_payment_date, F.date_add("day", window_days))
        )
        .select("*", boundaries.alias("payment_date", "step"))
        .groupBy("user_id", "payment_date")
        .agg(
            F.sum(F.when(is_start, F.col("n_payments"))).alias("n_payments"),
            total(F.when(is_start, F.col("amount"))).alias("day_amount"),
            F.sum(
                F.when(F.col("matter_id").isNotNull(), F.col("step")).otherwise(0)
            ).alias("step"),
        )
    )
    agent_window = Window.partitionBy("user_id").orderBy(F.unix_date("payment_date"))
    return per_day.select(
        "user_id",
        "payment_date",
        "n_payments",
        "day_amount",
        zero_if_null(
            F.sum("day_amount").over(agent_window.rangeBetween(1 - window_days, 0))
        ).alias("amount_30d"),
        F.sum("step").over(agent_window).alias("matters_30d"),
    ).filter(F.col("n_payments").isNotNull())
