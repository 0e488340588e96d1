"""Commission calculation for owned payments: the client's rate, the two bonuses and the cap.

Intermediate products are exact, and each result is rounded only once, at the end.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtally.functions.labels import is_true
from claimtally.functions.money import (
    MONEY,
    MULTIPLIER,
    RATE,
    cap_amount,
    round_or_fail,
)
from claimtally.functions.times import within_dates
from claimtally.operators.ordering import OrderedGroups, running_min
from claimtally.operators.ownership import get_latest_ownership
from claimtally.operators.rates import with_rate
from claimtally.operators.rulebook import PaymentMethods
from claimtally.operators.skew import GroupSizes, group_sizes, add_salt
from claimtally.policy import CYCLE_RUN_DELAY, STANDARD_COMMISSION, CommissionPolicy
from claimtally.sources.parquet import prevent_broadcast_if_large
from claimtally.sources.schemas import COMMISSION_RESULTS
from claimtally.sources.scratch import materialize

# An integer 1 would widen the products' decimal precision until Spark rounds them.
_ONE = Decimal(1)


def exact_rate(policy: CommissionPolicy) -> Column:
    """Apply the `is_first_payment` and `is_debit_order` bonuses to `base_rate`, without rounding."""
    activation = F.when(
        F.col("is_first_payment"), policy.activation_multiplier
    ).otherwise(_ONE)
    debit_order = F.when(
        F.col("is_debit_order"), policy.debit_order_multiplier
    ).otherwise(_ONE)
    multiplier = (
        activation + debit_order - _ONE
        if policy.stacking == "add"
        else activation * debit_order
    )
    return F.col("base_rate") * multiplier


def uncapped_commission(policy: CommissionPolicy) -> Column:
    return F.col("commissionable_amount") * exact_rate(policy)


def commission(policy: CommissionPolicy = STANDARD_COMMISSION) -> Column:
    """Return a payment's capped commission: negative for a reversal, and null if an input is missing."""
    return cap_amount(uncapped_commission(policy), F.lit(policy.max_commission)).cast(
        MONEY
    )


def get_first_payment_times(payments: DataFrame) -> DataFrame:
    """Return each matter's earliest payment timestamp, regardless of amount or owner."""
    valid_payments = payments.filter(
        F.col("matter_id").isNotNull() & F.col("payment_ts").isNotNull()
    )
    return valid_payments.groupBy("matter_id").agg(
        F.min("payment_ts").alias("first_payment_ts")
    )


def get_first_payments(payments: DataFrame, matter_sizes: GroupSizes) -> DataFrame:
    """Return each matter's earliest payments, including ties. Each task shuffles only its own earliest rows."""
    key_columns = ["matter_id", "payment_ts"]
    valid_payments = payments.select("payment_id", *key_columns).dropna(
        subset=key_columns
    )
    if not matter_sizes.shards:
        return _get_earliest_payments(valid_payments, "matter_id")
    # Ties are unbounded, so salt hot matters, rank within each shard, then compare across shards.
    salted = add_salt(
        valid_payments,
        "_shard",
        matter_sizes.shard_count(matter_sizes.shards),
        "payment_id",
    )
    candidates = materialize(
        _get_earliest_payments(salted, "matter_id", "_shard").drop("_shard")
    )
    hot_matter_times = get_first_payment_times(
        candidates.filter(matter_sizes.is_in(matter_sizes.shards))
    )
    joined = candidates.join(F.broadcast(hot_matter_times), "matter_id", "left")
    return joined.filter(~_has_earlier_payment()).select(valid_payments.columns)


def get_first_payment_updates(
    payments: DataFrame, existing_times: DataFrame
) -> DataFrame:
    """Return first payment times that are new or precede the existing value, included as `superseded_ts`."""
    return (
        get_first_payment_times(payments)
        .join(
            existing_times.withColumnRenamed("first_payment_ts", "superseded_ts"),
            "matter_id",
            "left",
        )
        .filter(
            F.isnull("superseded_ts")
            | (F.col("first_payment_ts") < F.col("superseded_ts"))
        )
    )


def with_first_payment_flag(
    payments: DataFrame, first_payment_times: DataFrame, matter_sizes: GroupSizes
) -> DataFrame:
    """Add `is_first_payment`, true unless the matter is known to have a strictly earlier payment."""
    joined = matter_sizes.join(
        payments, first_payment_times, "left", spread_by="payment_id"
    )
    return joined.withColumn("is_first_payment", ~_has_earlier_payment())


def mark_first_payments(payments: DataFrame, first_payments: DataFrame) -> DataFrame:
    """Add `is_first_payment`, true for rows in `first_payments` and for payments without a matter.

    Owner stamps and ownership also join on `payment_id`, so all three joins share one shuffle of the payments.
    """
    key = F.struct("matter_id", "payment_ts")
    lookup = (
        first_payments.repartition("payment_id")
        .groupBy("payment_id")
        .agg(F.collect_set(key).alias("_firsts"))
    )
    is_first = F.isnull("matter_id") | is_true(F.array_contains("_firsts", key))
    joined = payments.join(prevent_broadcast_if_large(lookup), "payment_id", "left")
    return joined.withColumn("is_first_payment", is_first).drop("_firsts")


def filter_cycle_payments(
    payments: DataFrame, first_date: date | None = None, last_date: date | None = None
) -> DataFrame:
    """Filter payments to an inclusive date range and add `cycle_date`."""
    payment_date = F.to_date("payment_ts")
    return payments.filter(
        within_dates(payment_date, first_date, last_date)
    ).withColumn("cycle_date", payment_date)


def filter_loaded_by_scheduled_run(
    payments: DataFrame, matter_sizes: GroupSizes | None = None
) -> DataFrame:
    """Return the owned cycle payments loaded by their `scheduled_ts`, with `is_first_payment` as of that time.

    A payment becomes visible at its own date's scheduled run, or at its load time if that is later.
    In that order, the running minimum of `payment_ts` is the matter's first payment as seen by each run.
    """
    scheduled_ts = F.to_date("payment_ts").cast("timestamp_ntz") + CYCLE_RUN_DELAY
    is_eligible = F.isnotnull("owner_user_id") & (F.col("loaded_ts") <= scheduled_ts)
    key_columns = ["matter_id", "payment_ts", "loaded_ts"]
    payload = [
        F.when(is_eligible, F.col(name)).alias(name)
        for name in payments.columns
        if name not in key_columns
    ]
    projected = payments.dropna(subset=["payment_ts", "loaded_ts"]).select(
        *key_columns, *payload
    )
    order_by = [F.greatest("loaded_ts", scheduled_ts), "payment_ts", "payment_id"]
    sizes = matter_sizes or group_sizes(payments, "matter_id")
    ordered = OrderedGroups.of(
        projected, ["matter_id"], order_by, [sizes], set_hot_aside=True
    )
    eligible = ordered.with_running(
        first_payment_ts=running_min("payment_ts")
    ).rows.filter(is_eligible)
    is_first = F.isnull("matter_id") | (
        F.col("first_payment_ts") == F.col("payment_ts")
    )
    return filter_cycle_payments(eligible).withColumns(
        {"scheduled_ts": scheduled_ts, "is_first_payment": is_first}
    )


def build_commission_inputs(
    payments: DataFrame,
    ownership: DataFrame,
    methods: PaymentMethods,
    rates: DataFrame,
    keep_all: bool = False,
) -> DataFrame:
    """Return the owned cycle payments whose credited method is known, with their debit order flag and rate.

    The agent comes from the payment's `owner_user_id`, while the method comes from its ownership row.
    Payments without a rate are retained so that they can be found and repaired. If `keep_all` is set,
    ineligible payments are retained too, with `earns` set to false.
    """
    latest_ownership = get_latest_ownership(
        methods.with_debit_order_flag(ownership), "is_debit_order"
    )
    earns_commission = F.isnotnull("owner_user_id") & F.isnotnull("is_debit_order")
    # Recomputing `cycle_date` is cheaper than shuffling it.
    flagged = payments.join(
        prevent_broadcast_if_large(latest_ownership), "payment_id", "left"
    ).withColumns({"earns": earns_commission, "cycle_date": F.to_date("payment_ts")})
    return with_rate(
        flagged if keep_all else flagged.filter("earns"), rates
    ).withColumnsRenamed(
        {"owner_user_id": "user_id", "amount": "payment_amount", "rate": "base_rate"}
    )


def build_commission_results(
    inputs: DataFrame,
    calculated_ts: Column,
    policy: CommissionPolicy = STANDARD_COMMISSION,
) -> DataFrame:
    """Build the `COMMISSION_RESULTS` rows. Rows with a rate record both multipliers, whether applied or not."""
    has_rate = F.col("n_valid_rates").isNotNull()
    results = inputs.withColumns(
        {
            "activation_multiplier": F.when(
                has_rate, policy.activation_multiplier
            ).cast(MULTIPLIER),
            "debit_order_multiplier": F.when(
                has_rate, policy.debit_order_multiplier
            ).cast(MULTIPLIER),
            "final_rate": round_or_fail(exact_rate(policy), RATE, "the final rate"),
            "commission": commission(policy),
            "calculated_ts": calculated_ts,
        }
    )
    return results.select(COMMISSION_RESULTS.columns)


def _get_earliest_payments(payments: DataFrame, *keys: str) -> DataFrame:
    rank = F.rank().over(Window.partitionBy(*keys).orderBy("payment_ts"))
    return payments.withColumn("rank", rank).filter("rank = 1").drop("rank")


def _has_earlier_payment() -> Column:
    return is_true(F.col("first_payment_ts") < F.col("payment_ts"))
