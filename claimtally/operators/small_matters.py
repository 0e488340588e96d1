"""Match promises to payments for matters small enough to collect their payments into one array."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtally.policy import OwnershipPolicy


def join_fulfilling_payments(
    promises: DataFrame,
    payments: DataFrame,
    matters: DataFrame,
    batch_keys: Sequence[str],
    policy: OwnershipPolicy,
) -> DataFrame:
    """Join each promise on the given matters to every payment that fulfills it, adding `previous_amount`.

    `previous_amount` is the largest payment before the matter's latest promise with the same `batch_keys`,
    so `promises` must include those ineligible to claim. Each table is shuffled once, by `matter_id`.
    """
    latest_ptp_ts = F.max("ptp_ts").over(Window.partitionBy("matter_id", *batch_keys))
    payment_array = F.collect_list(
        F.struct("payment_id", "payment_ts", "amount")
    ).alias("paid")
    payments_by_matter = (
        payments.repartition("matter_id").groupBy("matter_id").agg(payment_array)
    )
    prior_payments = F.filter(
        "paid", lambda payment: payment.payment_ts < F.col("latest_ptp_ts")
    )

    def fulfills_promise(payment: Column) -> Column:
        in_window = payment.payment_ts.between(
            F.col("ptp_ts"), F.col("ptp_ts") + policy.window
        )
        return in_window & (payment.amount >= F.col("amount_needed"))

    return (
        promises.repartition("matter_id")
        .withColumn("latest_ptp_ts", latest_ptp_ts)
        .join(matters.hint("merge"), "matter_id")
        .join(payments_by_matter.hint("merge"), "matter_id")
        .withColumn("previous_amount", F.array_max(prior_payments["amount"]))
        .select(
            *promises.columns,
            "previous_amount",
            F.inline(F.filter("paid", fulfills_promise))
        )
        .withColumn("amount_ok", F.lit(True))
    )
