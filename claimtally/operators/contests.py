"""Summarize payments claimed by multiple agents: claim counts, the winner and the best rival claim."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.operators.matching import Matcher, claim_sort_key
from claimtally.operators.ordering import OrderedGroups, running_count
from claimtally.operators.timeline import PAYMENT_COLUMNS
from claimtally.sources.scratch import materialize


def summarize_contests(matcher: Matcher) -> DataFrame:
    """Return n_claims, n_agents, the `winner` and `rival` sort keys, and rival_rank per contested payment."""
    timeline = matcher.timeline
    has_multiple_agents = (F.min("user_id") < F.max("user_id")).alias("several")
    matter_flags = timeline.promises.groupBy("matter_id").agg(has_multiple_agents)
    multi_agent_matters = matter_flags.filter("several").select("matter_id")
    matcher = replace(
        matcher,
        arrangements=matcher.arrangements.distinct().join(
            multi_agent_matters, "matter_id"
        ),
    )

    summary = _summarize_from_all_claims(
        replace(matcher, timeline=timeline.ordinary_part())
    )
    if timeline.has_crowded:
        summary = summary.unionByName(
            _summarize_from_best_claims(
                replace(matcher, timeline=timeline.crowded_part())
            )
        )
    return summary


def _summarize_from_all_claims(matcher: Matcher) -> DataFrame:
    is_rival = F.col("standing.user_id") != F.col("best.user_id")
    return (
        matcher.ranked_claims()
        .groupBy("payment_id")
        .agg(
            F.count("*").alias("n_claims"),
            F.count_distinct("standing.user_id").alias("n_agents"),
            F.min("standing").alias("winner"),
            F.min(F.when(is_rival, F.col("standing"))).alias("rival"),
            F.min(F.when(is_rival, F.col("claim_rank"))).alias("rival_rank"),
        )
        .filter("n_agents > 1")
    )


def _summarize_from_best_claims(matcher: Matcher) -> DataFrame:
    """Select the winner and rival from each agent's best claim. All other claims are only counted."""
    best_per_agent = (
        matcher.leading_claims("user_id")
        .groupBy(*PAYMENT_COLUMNS, "user_id")
        .agg(F.min(claim_sort_key("user_id")).alias("rival"))
    )
    contested = materialize(
        OrderedGroups.of(materialize(best_per_agent), ["payment_id"], ["rival"])
        .with_running(place=running_count(F.lit(True)))
        .with_totals(n_agents=F.count("*"), winner=F.min("rival"))
        .rows.filter("place = 2")
        .drop("place", "user_id")
    )
    rival_promise = F.struct("rival.promise_time", "rival.promise_id").alias("split")
    claims = matcher.tallied_claims(
        contested.select(*PAYMENT_COLUMNS, "rival", rival_promise)
    )
    n_better_claims = F.sum(
        F.when(
            claim_sort_key() < F.col("rival").dropFields("user_id"), F.col("n_pairs")
        )
    )
    counts = claims.groupBy("payment_id").agg(
        F.sum("n_pairs").alias("n_claims"), (n_better_claims + 1).alias("rival_rank")
    )
    return contested.select("payment_id", "n_agents", "winner", "rival").join(
        counts, "payment_id"
    )
