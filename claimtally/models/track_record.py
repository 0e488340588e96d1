"""Point-in-time features of a matter's history as of each promise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.operators.ordering import running_count, running_max, running_min
from claimtally.operators.timeline import Timeline


def with_matter_history_features(timeline: Timeline, promises: DataFrame) -> DataFrame:
    """Add features computed from the matter's promises and payments strictly before each promise.

    Adds `n_earlier_promises`, `n_earlier_payments`, `known_since`, `largest_paid`, `last_paid` and
    `last_paid_ts`. Reversals are excluded, and promises with a null matter or timestamp are dropped.
    """
    payments = timeline.payments.filter(F.col("amount") > 0)
    events = (
        promises.unionByName(payments, allowMissingColumns=True)
        .withColumn("time", F.coalesce("ptp_ts", "payment_ts"))
        .dropna(subset=["matter_id", "time"])
    )
    is_promise = F.col("ptp_id").isNotNull()
    running_stats = timeline.in_matter_order(
        events, "time", "payment_id", "ptp_id"
    ).with_running(
        promise_no=running_count(is_promise),
        n_earlier_payments=running_count(~is_promise),
        known_since=running_min("time"),
        largest_paid=running_max("amount"),
        last_payment=running_max(F.struct("payment_ts", "amount")),
    )
    # Promises with the same timestamp share their lowest sequence number, as with rank().
    first_tied_promise = running_max(
        F.struct("time", (-F.col("promise_no")).alias("negated_no"))
    )
    return (
        running_stats.with_running(tie=first_tied_promise)
        .rows.filter(is_promise)
        .select(
            *promises.columns,
            (-F.col("tie.negated_no") - 1).alias("n_earlier_promises"),
            "n_earlier_payments",
            "known_since",
            "largest_paid",
            F.col("last_payment.amount").alias("last_paid"),
            F.col("last_payment.payment_ts").alias("last_paid_ts"),
        )
    )
