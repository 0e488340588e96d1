"""Anomaly scores for agents who may be logging promises just to game the credit rules."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.money import zero_if_null
from claimtally.functions.times import days
from claimtally.models.track_record import with_matter_history_features
from claimtally.operators.history import get_transfers
from claimtally.operators.matching import Matcher
from claimtally.plans.inputs import read_matcher
from claimtally.policy import DEFAULT_RUN_TS
from claimtally.sources.schemas import OWNERSHIP_HISTORY
from claimtally.sources.scratch import materialize
from claimtally.sources.state import open_tables

# Signal name -> (flagged count column, total count column, weight in the score).
_SIGNALS = {
    "token_share": ("n_token", "n_promises", 0.4),
    "top_method_share": ("n_top_method", "n_promises", 0.25),
    "last_minute_share": ("n_last_minute", "n_promises", 0.25),
    "takeover_share": ("n_taken", "n_transfers", 0.1),
}

# A promise is for a token amount if the matter pays at least this multiple of the amount needed to keep it.
_TOKEN_MULTIPLE = 8

# A promise is last-minute if the matter paid within _REGULAR_PAYER_DAYS before it and keeps it within
# _LAST_MINUTE_DAYS. Such a matter would probably have paid anyway.
_REGULAR_PAYER_DAYS = 35
_LAST_MINUTE_DAYS = 3

# Pseudo-count that smooths each share towards the global mean, so a few unusual cases don't flag an agent.
_PRIOR_CASES = 30

# Floor on the interquartile range, so small differences aren't amplified when agents are very similar.
_MIN_SPREAD = 0.05


def agent_gaming_scores(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = DEFAULT_RUN_TS,
    threshold: float = 2.0,
) -> DataFrame:
    """Score each agent for signs of gaming the credit rules. A high score warrants review but is not proof.

    The signals are the shares of promises that are for a token amount, that use the top-scoring method
    category, and that come just before a regular payer's next payment; and the share of the agent's
    transfers in which the agent gained the credit. `gaming_score` is the weighted mean of their robust
    z-scores (interquartile ranges from the median), and `needs_review` flags scores of at least `threshold`.
    """
    tables = open_tables(spark, data_dir)
    matcher = read_matcher(tables, run_ts)
    wins = (
        matcher.winners()
        .groupBy("user_id")
        .agg(F.count("*").alias("n_wins"), F.sum("payment_amount").alias("won_amount"))
    )
    agent_stats = materialize(
        _aggregate_promise_signals(matcher)
        .join(wins, "user_id", "left")
        .join(
            _aggregate_transfer_signals(tables.read(OWNERSHIP_HISTORY)),
            "user_id",
            "left",
        )
        .fillna(0)
    )

    global_shares = agent_stats.agg(
        *(
            F.try_divide(F.sum(flagged), F.sum(total)).alias(name)
            for name, (flagged, total, _) in _SIGNALS.items()
        )
    ).first()
    smoothed_shares = agent_stats.withColumns(
        {
            name: (F.col(flagged) + _PRIOR_CASES * (global_shares[name] or 0.0))
            / (F.col(total) + _PRIOR_CASES)
            for name, (flagged, total, _) in _SIGNALS.items()
        }
    )
    quartiles = smoothed_shares.approxQuantile(
        list(_SIGNALS), [0.25, 0.5, 0.75], relativeError=1e-4
    )
    score = sum(
        weight * _robust_z_score(F.col(name), *(signal_quartiles or [0.0] * 3))
        for (name, (_, _, weight)), signal_quartiles in zip(_SIGNALS.items(), quartiles)
    )
    return smoothed_shares.select(
        "user_id",
        "n_promises",
        "n_wins",
        zero_if_null("won_amount").alias("won_amount"),
        *_SIGNALS,
        score.alias("gaming_score"),
        (score >= threshold).alias("needs_review"),
    )


def _robust_z_score(share: Column, q1: float, median: float, q3: float) -> Column:
    """Standardize by median and interquartile range, since outliers would inflate a standard deviation."""
    return (share - median) / max(q3 - q1, _MIN_SPREAD)


def _aggregate_promise_signals(matcher: Matcher) -> DataFrame:
    timeline = matcher.timeline
    rulebook = matcher.rulebook
    promises = timeline.terms("user_id", "payment_method").filter(
        F.col("user_id").isNotNull()
    )
    promise_features = with_matter_history_features(
        timeline, rulebook.methods.with_preferred_category(promises)
    )
    fulfillments = timeline.keeping_payments(timeline.terms(allow_copies=True))
    top_category = rulebook.rules.filter("is_active").agg(
        F.max_by("category_id", F.struct("rule_score", -F.col("rule_id")))
    )

    is_token_amount = (
        F.coalesce("kept_amount", "last_paid")
        >= F.col("amount_needed") * _TOKEN_MULTIPLE
    )
    is_regular_payer = F.col("last_paid_ts") >= F.col("ptp_ts") - days(
        _REGULAR_PAYER_DAYS
    )
    is_kept_quickly = F.col("kept_ts") <= F.col("ptp_ts") + days(_LAST_MINUTE_DAYS)
    return (
        promise_features.join(
            fulfillments.select("ptp_id", "kept_ts", "kept_amount"), "ptp_id", "left"
        )
        .withColumn("has_top_method", F.col("category_id") == top_category.scalar())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_promises"),
            F.count_if(is_token_amount).alias("n_token"),
            F.count_if("has_top_method").alias("n_top_method"),
            F.count_if(is_regular_payer & is_kept_quickly).alias("n_last_minute"),
        )
    )


def _aggregate_transfer_signals(history: DataFrame) -> DataFrame:
    parties = F.stack(F.lit(2), "to_user_id", F.lit(True), "from_user_id", F.lit(False))
    return (
        get_transfers(history)
        .select("ownership_id", "from_user_id", "to_user_id")
        .distinct()
        .select(parties.alias("user_id", "has_gained"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_transfers"), F.count_if("has_gained").alias("n_taken")
        )
    )
