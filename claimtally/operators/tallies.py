"""Aggregate match and win counts from a single join of promises to payments."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.operators.matching import Matcher, claim_sort_key


def aggregate_promise_counts(matcher: Matcher, promises: DataFrame) -> DataFrame:
    """Aggregate `n_in_window`, `n_amount_ok`, `n_rule_matched` and wins per promise.

    Only promises with a payment in their window are returned. `promises` must come from
    `Matcher.judged_promises`.
    """
    distinct_pair_count = F.when(F.col("is_first_rule"), F.col("n_pairs"))
    return _aggregate_counts(
        matcher,
        _evaluate_pairs(matcher, promises, with_short=True),
        "ptp_id",
        n_in_window=distinct_pair_count,
        n_amount_ok=F.when(F.col("amount_ok"), distinct_pair_count),
        n_rule_matched=F.when(
            F.col("amount_ok") & (F.col("n_rules") > 0), distinct_pair_count
        ),
    )


def aggregate_rule_counts(matcher: Matcher) -> DataFrame:
    """Aggregate `n_claims`, `n_overlapping` and wins for each rule with at least one claim.

    `n_overlapping` counts claims whose promise-payment pair also matches another rule.
    """
    claims = _evaluate_pairs(
        matcher, matcher.judged_promises(), with_short=False
    ).filter(_is_claim())
    overlap_count = F.when(F.col("n_rules") > 1, F.col("n_pairs"))
    return _aggregate_counts(
        matcher,
        claims,
        "rule_id",
        n_claims=F.col("n_pairs"),
        n_overlapping=overlap_count,
    )


def _evaluate_pairs(
    matcher: Matcher, promises: DataFrame, with_short: bool
) -> DataFrame:
    payments = matcher.rulebook.with_amount_band(matcher.timeline.payments)
    pairs = matcher.timeline.counted_pairs(
        promises, ["amount_band"], payments, with_short
    )
    return matcher.with_priority_credit(matcher.rulebook.with_method_rules(pairs))


def _is_claim() -> Column:
    return (
        F.col("arrangement_ok")
        & F.col("amount_ok")
        & F.isnotnull("user_id")
        & F.isnotnull("rule_id")
    )


def _aggregate_counts(
    matcher: Matcher, pairs: DataFrame, key: str, **counts: Column
) -> DataFrame:
    """Sum `counts` by `key` and add `n_wins` and `won_amount`.

    Map-side aggregation computes the sums per key and the best claim per payment, so pairs are not shuffled.
    """
    sort_key = claim_sort_key("amount").withField("key", F.col(key))
    df = pairs.withColumns({**counts, "standing": F.when(_is_claim(), sort_key)})
    df = df.select(key, "payment_id", "standing", *counts)
    if matcher.timeline.has_crowded:
        # Pairs on high-volume matters are counted rather than enumerated, so winning claims may be missing.
        top_claims = replace(
            matcher, timeline=matcher.timeline.crowded_part()
        ).leading_claims()
        top_claims = top_claims.select(key, "payment_id", sort_key.alias("standing"))
        df = df.unionByName(top_claims, allowMissingColumns=True)

    is_payment = F.isnotnull("payment_id")
    return (
        df.groupingSets([[key], ["payment_id"]], key, "payment_id")
        .agg(
            F.min("standing").alias("best"),
            *(F.sum(name).alias(name) for name in counts),
        )
        .filter(~is_payment | F.isnotnull("best"))
        .groupBy(F.coalesce(key, "best.key").alias(key))
        .agg(
            *(F.sum(F.when(~is_payment, F.col(name))).alias(name) for name in counts),
            F.count("payment_id").alias("n_wins"),
            F.sum(F.when(is_payment, F.col("best.amount"))).alias("won_amount"),
        )
    )
