"""One report for each stage of matching, from promise to winning claim."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.labels import is_true
from claimtally.functions.times import calendar_days, days
from claimtally.operators.matching import arrangement_qualifies, unpack_claim_sort_key
from claimtally.plans.inputs import read_matcher, read_methods, read_timeline
from claimtally.policy import DEFAULT_RUN_TS, STANDARD_OWNERSHIP
from claimtally.sources.schemas import ARRANGEMENTS, PROMISES
from claimtally.sources.state import open_tables


def eligible_matters(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Return matters eligible for payment ownership: those with an active or recently ended fixed arrangement.

    `eligible_until` is the end of the grace period, or null while an arrangement is active.
    """
    has_active = is_true(F.bool_or("is_active"))
    grace_end = F.max("end_ts") + days(STANDARD_OWNERSHIP.grace_days)
    return (
        open_tables(spark, data_dir)
        .read(ARRANGEMENTS)
        .filter(arrangement_qualifies(run_ts, STANDARD_OWNERSHIP))
        .groupBy("matter_id")
        .agg(
            has_active.alias("has_active"),
            F.when(~has_active, grace_end).alias("eligible_until"),
        )
    )


def promise_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the category, priority and flags for each promise's free-text method. Drops unmapped methods."""
    tables = open_tables(spark, data_dir)
    promises = tables.read(PROMISES).select("ptp_id", "payment_method").distinct()
    categorised = read_methods(tables).with_category(promises)
    return categorised.select(
        "ptp_id",
        "category_id",
        "payment_method",
        "category_name",
        "priority",
        "is_debit_order",
        "immediate_credit",
    )


def promise_payment_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each promise to its matter's payments in the next 30 days, flagging those that pay enough."""
    timeline = read_timeline(open_tables(spark, data_dir))
    return timeline.pairs(timeline.terms()).select(
        "ptp_id",
        "payment_id",
        "matter_id",
        "amount",
        calendar_days("ptp_ts", "payment_ts").alias("days_after"),
        "amount_ok",
    )


def payment_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and matter, the earlier payment level that a payment must beat to be an increase."""
    return read_timeline(open_tables(spark, data_dir)).baselines_per_batch()


def match_candidates(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Return every candidate claim (promise, payment, rule) with its score and priority credit flag."""
    claims = read_matcher(open_tables(spark, data_dir), run_ts).claims()
    return claims.select(
        "ptp_id",
        "payment_id",
        "rule_id",
        "matter_id",
        "user_id",
        "ptp_ts",
        "payment_ts",
        "amount",
        "payment_method",
        "is_settlement",
        "category_id",
        "priority",
        "immediate_credit",
        "rule_score",
        "previous_amount",
        "has_priority_credit",
    )


def rank_candidates(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Rank the claims on each payment and return them with their sort key fields. Rank 1 wins."""
    ranked = read_matcher(open_tables(spark, data_dir), run_ts).ranked_claims()
    sort_columns = (
        column.alias(name)
        for name, column in unpack_claim_sort_key(F.col("standing")).items()
    )
    return ranked.select("payment_id", "claim_rank", *sort_columns)


def winning_claims(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Return the top-ranked claim and its agent for each payment, ignoring stored ownership.

    Claims are ranked by priority credit, then rule score, category priority and earliest promise.
    """
    return read_matcher(open_tables(spark, data_dir), run_ts).winners()
