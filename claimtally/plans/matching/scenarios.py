"""What-if analysis of payment ownership under alternative matching rules."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.labels import first_matching_label
from claimtally.functions.money import share_rounded_up, total
from claimtally.operators.assignment import ROUND_SIZE, assign_exclusive_claims
from claimtally.operators.matching import claim_sort_key, unpack_claim_sort_key
from claimtally.plans.inputs import read_matcher
from claimtally.policy import DEFAULT_RUN_TS, STANDARD_OWNERSHIP
from claimtally.sources.state import open_tables


def dated_rule_impact(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Return payments whose winning claim would change if rule dates and mapping active flags were enforced."""
    matcher = read_matcher(open_tables(spark, data_dir), run_ts)
    paid_at = F.col("payment_ts")
    is_rule_effective = paid_at.between(
        F.col("start_ts"), F.coalesce("end_ts", paid_at)
    )
    sort_key = claim_sort_key("user_id")
    winner = F.col("winner")
    strict_winner = F.col("strict")
    effects = {
        "unowned": strict_winner.isNull(),
        "other_agent": winner["user_id"] != strict_winner["user_id"],
    }
    return (
        matcher.leading_claims("mapping_active")
        .groupBy("payment_id", F.col("amount").alias("payment_amount"))
        .agg(
            F.min(sort_key).alias("winner"),
            F.min(F.when(F.col("mapping_active") & is_rule_effective, sort_key)).alias(
                "strict"
            ),
        )
        .filter(~winner.eqNullSafe(strict_winner))
        .select(
            "payment_id",
            "payment_amount",
            winner["user_id"].alias("user_id"),
            winner["promise_id"].alias("ptp_id"),
            winner["rule_id"].alias("rule_id"),
            strict_winner["user_id"].alias("strict_user_id"),
            strict_winner["promise_id"].alias("strict_ptp_id"),
            strict_winner["rule_id"].alias("strict_rule_id"),
            first_matching_label(effects, otherwise="same_agent").alias("effect"),
        )
    )


def batch_order_drift(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Return payments that nightly batches assign to an agent other than the one with the best claim.

    The last batch to claim a payment overwrites its owner, even if an earlier batch had a better claim.
    """
    matcher = read_matcher(open_tables(spark, data_dir), run_ts)
    claim_columns = ["user_id", "ptp_id", "rule_score"]
    last_claims = (
        matcher.winners_per_batch()
        .groupBy("payment_id")
        .agg(
            F.count("*").alias("n_batches"),
            F.max("batch_ts").alias("last_batch_ts"),
            *(
                F.max_by(name, "batch_ts").alias(f"last_{name}")
                for name in claim_columns
            ),
        )
    )
    best_claims = matcher.winners().select(
        "payment_id", *(F.col(name).alias(f"best_{name}") for name in claim_columns)
    )
    return last_claims.join(best_claims, "payment_id").filter(
        F.col("last_user_id") != F.col("best_user_id")
    )


def matching_sensitivity(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = DEFAULT_RUN_TS,
    window_days: Sequence[int] = (7, 14, 30, 45, 60),
    min_percents: Sequence[int] = (50, 80, 100),
) -> DataFrame:
    """Return the count and value of credited payments for each combination of window and amount tolerance.

    Claims are computed once under the most lenient policy, then evaluated against every scenario.
    """
    min_shares = {percent: Decimal(percent) / 100 for percent in min_percents}
    lenient_policy = replace(
        STANDARD_OWNERSHIP,
        window_days=max(window_days),
        min_paid_share=min(min_shares.values()),
    )
    claims = read_matcher(
        open_tables(spark, data_dir), run_ts, lenient_policy
    ).closest_claims()

    def is_valid_claim(window: int, percent: int) -> Column:
        in_window = F.col("payment_ts") <= F.col("ptp_ts") + timedelta(days=window)
        return in_window & (
            F.col("amount") >= share_rounded_up(F.col("promised"), min_shares[percent])
        )

    def summarize_scenario(window: int, percent: int) -> Column:
        is_claimed = F.col(f"claimed_{window}_{percent}")
        is_payment = F.col("payment_id").isNotNull()
        return F.struct(
            F.lit(window).alias("window_days"),
            F.lit(percent).alias("min_percent"),
            F.count_if(is_claimed & is_payment).alias("n_payments"),
            F.count_if(is_claimed & ~is_payment).alias("n_promises"),
            total(F.when(is_claimed & is_payment, F.col("paid"))).alias(
                "claimed_amount"
            ),
        )

    scenarios = list(product(window_days, min_percents))
    claim_flags = claims.groupingSets(
        [["payment_id"], ["ptp_id"]], "payment_id", "ptp_id"
    ).agg(
        F.max("amount").alias("paid"),
        *(
            F.bool_or(is_valid_claim(window, percent)).alias(
                f"claimed_{window}_{percent}"
            )
            for window, percent in scenarios
        ),
    )
    outcomes = F.array(
        *(summarize_scenario(window, percent) for window, percent in scenarios)
    )
    return claim_flags.agg(outcomes.alias("outcomes")).select(F.inline("outcomes"))


def one_to_one_matching(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = DEFAULT_RUN_TS,
    turn_size: int = ROUND_SIZE,
) -> DataFrame:
    """Return each payment's owner if a promise could be credited with at most one payment.

    Payments are matched greedily in time order within each matter. `same_promise` indicates whether
    the assigned promise is also the winner under the current rules.
    """
    matcher = read_matcher(open_tables(spark, data_dir), run_ts)
    assignments = assign_exclusive_claims(matcher, turn_size).withColumns(
        unpack_claim_sort_key(F.col("standing"))
    )
    same_promise = (F.col("ptp_id") == F.col("favourite_ptp_id")).alias("same_promise")
    return assignments.select(
        "payment_id",
        "matter_id",
        "ptp_id",
        "user_id",
        "rule_id",
        "rule_score",
        same_promise,
    )
