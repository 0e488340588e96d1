"""Greedy one-to-one matching: in time order, each payment is assigned its best available promise."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtally.operators.matching import Matcher, claim_sort_key
from claimtally.operators.timeline import PAYMENT_COLUMNS
from claimtally.sources.scratch import materialize

# Keep this under 1,000: beyond that, Spark no longer applies the window group limit before the shuffle.
ROUND_SIZE = 500

_TIME_ORDER = ["payment_ts", "payment_id"]


def assign_exclusive_claims(
    matcher: Matcher, round_size: int = ROUND_SIZE
) -> DataFrame:
    """Assign each payment its best available claim, using each promise at most once.

    Assignments within a matter depend on one another, so each matter is processed in rounds that assign its
    next `round_size` payments in one task. Claims are generated only for those payments, and only the
    available promises and pending payments carry over between rounds. Nearly every matter needs one round,
    and no task holds more than `round_size` squared claims per matter.

    Returns:
        `matter_id`, `payment_id`, the assigned claim's sort key (`standing`) including its `user_id`, and
        the `favourite_ptp_id` that the payment would have been assigned had all promises been available.
    """
    timeline, round_results = matcher.timeline, []
    available = materialize(matcher.eligible_claimants())
    pending = timeline.payments.dropna()
    while True:
        batch = materialize(
            _top_n_per_group(pending, "matter_id", _TIME_ORDER, round_size)
        )
        assignments = materialize(
            _assign_round(
                matcher.claims_between(available, batch.drop("position")), round_size
            )
        )
        round_results.append(assignments)

        full_batch_ends = batch.filter(F.col("position") == round_size)
        cursors = full_batch_ends.select(
            "matter_id", F.struct(*_TIME_ORDER).alias("last")
        )
        assigned_ids = assignments.select(F.col("standing.promise_id").alias("ptp_id"))
        available = materialize(
            timeline.promise_sizes.join(available, cursors, spread_by="ptp_id")
            .filter(F.col("expires_ts") >= F.col("last.payment_ts"))
            .drop("last")
            .join(assigned_ids, "ptp_id", "left_anti")
        )
        if available.isEmpty():
            best_matches = matcher.winners().select(
                "payment_id", F.col("ptp_id").alias("favourite_ptp_id")
            )
            return reduce(DataFrame.unionByName, round_results).join(
                best_matches, "payment_id"
            )
        pending = timeline.payment_sizes.join(pending, cursors, spread_by="payment_id")
        pending = pending.filter(F.struct(*_TIME_ORDER) > F.col("last")).drop("last")
        pending = materialize(
            _prune_unmatchable_payments(matcher, available, pending, round_size)
        )


def _top_n_per_group(df: DataFrame, key: str, order_by: list[str], n: int) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("position", row_number).filter(F.col("position") <= n)


def _assign_round(claims: DataFrame, round_size: int) -> DataFrame:
    """Assign promises to one round of payments, in time order within each matter."""
    candidates = claims.groupBy("matter_id", "payment_ts", "payment_id", "ptp_id").agg(
        F.min(claim_sort_key("user_id")).alias("standing")
    )
    # Fewer than `round_size` payments precede any payment in a round, so its top `round_size` candidates suffice.
    payments = (
        _top_n_per_group(candidates, "payment_id", ["standing"], round_size)
        .groupBy("matter_id", "payment_ts", "payment_id")
        .agg(F.sort_array(F.collect_list("standing")).alias("options"))
    )
    queue = F.sort_array(F.collect_list(F.struct(*_TIME_ORDER, "options")))
    queues = payments.groupBy("matter_id").agg(queue.alias("queue"))

    def assign_next(acc: Column, payment: Column) -> Column:
        available_ids = F.array_except(payment["options"]["promise_id"], acc)
        return F.concat(acc, F.array(F.get(available_ids, 0)))

    def build_assignment(payment: Column, ptp_id: Column) -> Column:
        matches = F.filter(
            payment["options"], lambda candidate: candidate["promise_id"] == ptp_id
        )
        return F.struct(
            payment["payment_id"].alias("payment_id"),
            F.get(matches, 0).alias("standing"),
        )

    assigned_ids = F.aggregate("queue", F.array().cast("array<bigint>"), assign_next)
    assignments = queues.select(
        "matter_id", F.inline(F.zip_with("queue", assigned_ids, build_assignment))
    )
    return assignments.filter(F.col("standing").isNotNull())


def _prune_unmatchable_payments(
    matcher: Matcher, available: DataFrame, pending: DataFrame, round_size: int
) -> DataFrame:
    """Drop payments that can never be assigned a promise, which is most payments on a pooled matter.

    While a promise is available, every payment that claims it is assigned some promise. In a matter with
    n available promises, each one is therefore assigned within its first n candidate payments.
    """
    promise_counts = available.groupBy("matter_id").agg(
        F.count_distinct("ptp_id").alias("n_promises")
    )
    with_counts = matcher.timeline.payment_sizes.join(
        pending, promise_counts, spread_by="payment_id"
    )
    can_prune = F.col("n_promises") <= round_size
    payment_rank = F.dense_rank().over(
        Window.partitionBy("ptp_id").orderBy(*_TIME_ORDER)
    )
    viable_claims = (
        matcher.claims_between(available, with_counts.filter(can_prune))
        .withColumn("claimant", payment_rank)
        .filter(
            (F.col("claimant") <= round_size)
            & (F.col("claimant") <= F.col("n_promises"))
        )
    )
    return (
        viable_claims.select(PAYMENT_COLUMNS)
        .distinct()
        .union(with_counts.filter(~can_prune).select(PAYMENT_COLUMNS))
    )
