"""Match each reversal to its original payment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.operators.ordering import OrderedGroups, running_sum
from claimtally.operators.skew import group_sizes

_KEYS = ["matter_id", "client_id", "size"]
_ORDER = ["payment_ts", "is_reversal", "payment_id"]


def find_reversed_payments(payments: DataFrame) -> DataFrame:
    """Return `payment_id`, `reversal_id` and `reversed_ts` for each reversed payment.

    A negative payment reverses the latest unreversed payment with the same matter, client and absolute
    amount. Matching is LIFO, so each reversal pairs with the previous row at the same stack depth.
    """
    transactions = (
        payments.dropna(subset=["matter_id", "client_id", "payment_ts"])
        .filter(F.col("amount") != 0)
        .withColumns({"size": F.abs("amount"), "is_reversal": F.col("amount") < 0})
        .select(*_KEYS, *_ORDER)
    )
    sizes = group_sizes(transactions, *_KEYS)
    reversal_keys = transactions.filter("is_reversal").select(_KEYS).distinct()
    transactions = sizes.join(
        transactions, reversal_keys, "left_semi", spread_by="payment_id"
    )

    depth_delta = F.when(F.col("is_reversal"), -1).otherwise(1)
    counted = OrderedGroups.of(transactions, _KEYS, _ORDER, [sizes]).with_running(
        n_standing=running_sum(depth_delta)
    )
    with_depth = counted.rows.withColumn(
        "depth", F.col("n_standing") + F.col("is_reversal").cast("int")
    )
    return (
        OrderedGroups.of(with_depth, [*_KEYS, "depth"], _ORDER, [sizes])
        .with_previous("undone")
        .rows.filter(F.col("is_reversal") & F.col("undone").isNotNull())
        .select(
            "undone.payment_id",
            F.col("payment_id").alias("reversal_id"),
            F.col("payment_ts").alias("reversed_ts"),
        )
    )
