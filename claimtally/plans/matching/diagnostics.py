"""Matching diagnostics for uncredited promises, unclaimed payments and competing claims."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimtally.functions.labels import first_matching_label, is_true
from claimtally.functions.money import zero_if_null, total
from claimtally.functions.text import normalize_method
from claimtally.operators.contests import summarize_contests
from claimtally.operators.matching import Matcher, claim_ranking_criteria
from claimtally.operators.skew import join_lookup
from claimtally.operators.tallies import aggregate_promise_counts, aggregate_rule_counts
from claimtally.plans.inputs import read_matcher
from claimtally.policy import DEFAULT_RUN_TS
from claimtally.sources.schemas import METHOD_MAPPINGS, PROMISES
from claimtally.sources.state import open_tables


def match_trace(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """For each promise, count the payments passing each matching condition and report the first failure."""
    traced = _trace_promises(read_matcher(open_tables(spark, data_dir), run_ts))
    return traced.select(
        "ptp_id",
        "arrangement_ok",
        "n_in_window",
        "n_amount_ok",
        "method_mapped",
        "n_rule_matched",
        "n_won",
        "outcome",
    )


def match_failures(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Count promises by their first failed matching condition, to show where credit is lost."""
    outcomes = (
        _trace_promises(read_matcher(open_tables(spark, data_dir), run_ts))
        .groupBy("outcome")
        .agg(
            F.count("*").alias("n_promises"),
            F.count_distinct("matter_id").alias("n_matters"),
            F.count_distinct("user_id").alias("n_agents"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per outcome.
    total_promises = F.sum("n_promises").over(Window.partitionBy())
    return outcomes.withColumn("share", F.col("n_promises") / total_promises)


def _trace_promises(matcher: Matcher) -> DataFrame:
    promises = matcher.judged_promises()
    match_counts = aggregate_promise_counts(matcher, promises).withColumnRenamed(
        "n_wins", "n_won"
    )
    failure_conditions = {
        "no_arrangement": ~F.col("arrangement_ok"),
        "no_payment_in_window": F.col("n_in_window") == 0,
        "below_tolerance": F.col("n_amount_ok") == 0,
        "unmapped_method": ~F.col("method_mapped"),
        "no_rule": F.col("n_rule_matched") == 0,
        "no_agent": F.col("user_id").isNull(),
        "outranked": F.col("n_won") == 0,
    }
    return (
        promises.join(match_counts, "ptp_id", "left")
        .fillna(0, ["n_in_window", "n_amount_ok", "n_rule_matched", "n_won"])
        .withColumn(
            "outcome", first_matching_label(failure_conditions, otherwise="won")
        )
    )


def unclaimed_payments(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Return each payment that no promise can claim, with the condition its closest candidate failed."""
    matcher = read_matcher(open_tables(spark, data_dir), run_ts)
    timeline = matcher.timeline
    rulebook = matcher.rulebook
    has_agent = F.col("user_id").isNotNull().alias("has_agent")
    promises = timeline.terms(
        "payment_method", "is_settlement", has_agent, allow_copies=True
    )
    promises = rulebook.methods.with_category(promises, "left").select(
        *promises.columns, "category_id"
    )

    pairs = timeline.leading_pairs(
        promises, ["category_id", "is_settlement", "has_agent"]
    )
    is_scored = F.col("amount_ok") & F.col("rule_id").isNotNull()
    match_flags = (
        rulebook.with_rules(pairs, how="left")
        .groupBy("payment_id")
        .agg(
            F.bool_or("amount_ok").alias("any_kept"),
            F.bool_or(F.col("amount_ok") & F.col("category_id").isNotNull()).alias(
                "any_mapped"
            ),
            F.bool_or(is_scored).alias("any_scored"),
            F.bool_or(is_scored & F.col("has_agent")).alias("any_claim"),
        )
    )
    eligible = matcher.eligible_matters().withColumn("arrangement_ok", F.lit(True))

    reasons = {
        "incomplete": F.isnull("matter_id")
        | F.isnull("payment_ts")
        | F.isnull("amount"),
        "no_arrangement": F.isnull("arrangement_ok"),
        "no_promise_in_window": F.isnull("any_kept"),
        "below_tolerance": ~F.col("any_kept"),
        "unmapped_method": ~F.col("any_mapped"),
        "no_rule": ~F.col("any_scored"),
        "no_agent": ~F.col("any_claim"),
    }
    return (
        timeline.payment_sizes.join(
            timeline.payments, eligible, "left", spread_by="payment_id"
        )
        .join(match_flags, "payment_id", "left")
        .select(
            "payment_id",
            "matter_id",
            "amount",
            first_matching_label(reasons).alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


def contested_payments(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """For disputes, list payments claimed by multiple agents with the winner, runner-up and deciding criterion."""
    winner, rival = F.col("winner"), F.col("rival")
    differences = {
        criterion: winner[criterion] != rival[criterion]
        for criterion in claim_ranking_criteria()
    }
    return summarize_contests(
        read_matcher(open_tables(spark, data_dir), run_ts)
    ).select(
        "payment_id",
        "n_claims",
        "n_agents",
        winner["user_id"].alias("winner_user_id"),
        winner["promise_id"].alias("winner_ptp_id"),
        rival["user_id"].alias("rival_user_id"),
        rival["promise_id"].alias("rival_ptp_id"),
        "rival_rank",
        first_matching_label(differences).alias("decided_by"),
    )


def rule_usage(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Count matches and wins per scoring rule, to identify unused and overlapping rules."""
    matcher = read_matcher(open_tables(spark, data_dir), run_ts)
    return (
        matcher.rulebook.rules.select("rule_id", "rule_name", "is_active")
        .join(aggregate_rule_counts(matcher), "rule_id", "left")
        .fillna(0, ["n_claims", "n_overlapping", "n_wins"])
        .withColumn("won_amount", zero_if_null("won_amount"))
    )


def rule_band_gaps(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Find gaps in rule coverage: amount ranges where a kept promise matches no scoring rule.

    `above_amount` and `below_amount` are exclusive bounds. A null means that side is unbounded.
    """
    gap_columns = ["category_id", "is_settlement", "above_amount", "below_amount"]
    return (
        read_matcher(open_tables(spark, data_dir), run_ts)
        .unscored_pairs()
        .select(*gap_columns, "payment_id", "amount")
        .distinct()
        .groupBy(gap_columns)
        .agg(F.count("*").alias("n_payments"), total("amount").alias("total_amount"))
    )


def unmapped_method_suggestions(
    spark: SparkSession, data_dir: str, max_distance: int = 3
) -> DataFrame:
    """Suggest the closest known name for each free-text method that loses credit because it is unmapped.

    Only names within an edit distance of `max_distance` are suggested. This also bounds the difference
    in length, so length is used as a blocking key to limit comparisons.
    """
    tables = open_tables(spark, data_dir)
    known_methods = tables.read(METHOD_MAPPINGS).withColumn(
        "known_text", normalize_method("payment_method")
    )
    length = F.length("known_text")
    known_by_length = known_methods.withColumn(
        "length", F.explode(F.sequence(length - max_distance, length + max_distance))
    )
    promise_methods = (
        tables.read(PROMISES)
        .filter(F.col("payment_method").isNotNull())
        .groupBy(normalize_method("payment_method").alias("method_text"))
        .agg(F.count_distinct("ptp_id").alias("n_promises"))
        .withColumn("length", F.length("method_text"))
    )
    # levenshtein returns -1 when the distance exceeds the threshold.
    distance = F.levenshtein("method_text", "known_text", max_distance)
    candidate = F.when(
        F.col("distance") >= 0, F.struct("distance", "payment_method", "category_id")
    )
    return (
        join_lookup(
            promise_methods, known_by_length, "length", "left", spread_by="method_text"
        )
        .withColumn("distance", distance)
        .groupBy("method_text", "n_promises")
        .agg(F.min(candidate).alias("nearest"))
        .filter(~is_true(F.col("nearest.distance") == 0))
        .select(
            "method_text",
            "n_promises",
            F.col("nearest.payment_method").alias("suggestion"),
            "nearest.category_id",
            "nearest.distance",
        )
    )
