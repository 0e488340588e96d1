"""Streaming jobs on the payment feed: payment summaries per matter and daily commission per agent."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.money import MONEY, MONEY_TOTAL
from claimtally.operators.commission import (
    commission,
    build_commission_inputs,
    filter_cycle_payments,
    get_first_payment_updates,
    mark_first_payments,
    with_first_payment_flag,
)
from claimtally.operators.ownership import with_stamps
from claimtally.operators.skew import group_sizes, join_lookup
from claimtally.plans.inputs import read_for_batch, read_methods
from claimtally.policy import STANDARD_COMMISSION, CommissionPolicy
from claimtally.sources.parquet import empty_table
from claimtally.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    FIRST_PAYMENTS,
    OWNERSHIP,
    PAYMENT_STAMPS,
    PAYMENTS,
    RATES,
    TIMESTAMP,
    Field,
    Table,
)
from claimtally.sources.scratch import materialize
from claimtally.sources.state import Transaction
from claimtally.streaming.runner import RUN_ONCE, Stream, StreamOptions
from claimtally.streaming.totals import add_to_totals

PAYMENT_RECORDS = Table(
    "payment_records",
    (
        Field("matter_id", BIGINT),
        Field("first_payment_id", BIGINT),
        Field("first_payment_ts", TIMESTAMP),
        Field("n_first", BIGINT),
        Field("last_payment_ts", TIMESTAMP),
        Field("n_payments", BIGINT),
        Field("largest_amount", MONEY),
    ),
    key=("matter_id",),
    is_ledger=True,
    lookup="matter_id",
)

COMMISSION_TOTALS = Table(
    "commission_totals",
    (
        Field("user_id", BIGINT),
        Field("cycle_date", DATE),
        Field("n_payments", BIGINT),
        Field("n_first", BIGINT),
        Field("n_unpriced", BIGINT),
        Field("commission_total", MONEY_TOTAL),
    ),
    key=("user_id", "cycle_date"),
    is_ledger=True,
    lookup="cycle_date",
)

ACTIVATIONS = FIRST_PAYMENTS.extended(name="activations")

# Each processed payment and its contribution to the totals. `user_id` is null if it contributes nothing.
COUNTED_PAYMENTS = PAYMENTS.extended(
    Field("user_id", BIGINT),
    Field("is_first_payment", BOOLEAN),
    Field("commission", MONEY),
    name="counted_payments",
    is_ledger=True,
    lookup="payment_id",
)


def stream_first_payments(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    options: StreamOptions = RUN_ONCE,
) -> DataFrame:
    """Track each matter's first, latest and largest payment, with no cutoff for late-arriving data."""

    def upsert_records(txn: Transaction, new_records: DataFrame, _: datetime) -> None:
        matter_ids = new_records.select("matter_id").distinct()
        stored_records = read_for_batch(txn, PAYMENT_RECORDS, new_records).join(
            matter_ids, "matter_id"
        )
        txn.upsert(
            PAYMENT_RECORDS,
            _merge_matter_records(new_records.unionByName(stored_records)),
        )

    stream = Stream(spark, "stream_first_payments", data_dir, state_dir, options)
    per_payment_records = (
        stream.feed(PAYMENTS)
        .dropna(subset=["matter_id", "payment_ts"])
        .select(
            "matter_id",
            F.col("payment_id").alias("first_payment_id"),
            F.col("payment_ts").alias("first_payment_ts"),
            F.lit(1).alias("n_first"),
            F.col("payment_ts").alias("last_payment_ts"),
            F.lit(1).alias("n_payments"),
            F.col("amount").alias("largest_amount"),
        )
    )
    stream.run(per_payment_records, upsert_records)
    return stream.state.read(PAYMENT_RECORDS)


def _merge_matter_records(records: DataFrame) -> DataFrame:
    """Aggregate to one record per matter, grouping by `first_payment_ts` first to handle ties."""
    common_aggs = [
        F.max("last_payment_ts").alias("last_payment_ts"),
        F.sum("n_payments").alias("n_payments"),
        F.max("largest_amount").alias("largest_amount"),
    ]
    return (
        records.groupBy("matter_id", "first_payment_ts")
        .agg(
            F.min("first_payment_id").alias("first_payment_id"),
            F.sum("n_first").alias("n_first"),
            *common_aggs,
        )
        .groupBy("matter_id")
        .agg(
            F.min_by("first_payment_id", "first_payment_ts").alias("first_payment_id"),
            F.min_by("n_first", "first_payment_ts").alias("n_first"),
            F.min("first_payment_ts").alias("first_payment_ts"),
            *common_aggs,
        )
    )


def stream_commission_totals(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    options: StreamOptions = RUN_ONCE,
    policy: CommissionPolicy = STANDARD_COMMISSION,
) -> DataFrame:
    """Incrementally update each agent's daily commission as stamped payments arrive.

    A late-arriving payment is counted on its payment date. If it predates the matter's recorded first
    payment, that payment's bonus is reversed. When an ownership run in the state directory credits or
    restamps an already counted payment, its commission is reassigned accordingly.
    """

    def update_totals(txn: Transaction, incoming: DataFrame, _: datetime) -> None:
        activation_updates = materialize(
            get_first_payment_updates(
                incoming, read_for_batch(txn, ACTIVATIONS, incoming)
            )
        )
        txn.upsert(ACTIVATIONS, activation_updates)
        to_process = incoming
        stale = empty_table(spark, COUNTED_PAYMENTS)
        if txn.stores(COUNTED_PAYMENTS):
            credited_ids, stamped_ids = (
                stream.news(txn, table).select("payment_id") for table in watched_tables
            )
            changed_ids = credited_ids.union(stamped_ids).union(
                incoming.select("payment_id")
            )
            stale = _find_stale_payments(
                txn, changed_ids, activation_updates.dropna(subset="superseded_ts")
            )
            to_process = incoming.union(
                stale.join(incoming, "payment_id", "left_anti").select(incoming.columns)
            )

        counted = txn.upsert(
            COUNTED_PAYMENTS, _compute_payment_commissions(txn, to_process, policy)
        )
        add_to_totals(
            txn,
            COMMISSION_TOTALS,
            _compute_commission_deltas(counted, 1).union(
                _compute_commission_deltas(stale, -1)
            ),
        )

    watched_tables = [OWNERSHIP, PAYMENT_STAMPS]
    stream = Stream(spark, "stream_commission_totals", data_dir, state_dir, options)
    stream.run(
        stream.feed(PAYMENTS).dropna(subset="payment_ts"),
        update_totals,
        watching=watched_tables,
    )
    return stream.state.read(COMMISSION_TOTALS).filter("n_payments > 0")


def _find_stale_payments(
    txn: Transaction, changed_ids: DataFrame, superseded: DataFrame
) -> DataFrame:
    """Return counted payments that were re-credited, redelivered or superseded as their matter's first payment."""
    changed_payments = read_for_batch(txn, COUNTED_PAYMENTS, changed_ids, "payment_id")
    changed_payments = changed_payments.join(changed_ids.distinct(), "payment_id")
    first_payments = read_for_batch(txn, COUNTED_PAYMENTS, superseded).filter(
        "is_first_payment"
    )
    superseded_payments = join_lookup(
        first_payments, superseded, "matter_id", "left_semi", spread_by="payment_id"
    )
    return materialize(changed_payments.unionByName(superseded_payments).distinct())


def _compute_payment_commissions(
    txn: Transaction, payments: DataFrame, policy: CommissionPolicy
) -> DataFrame:
    """Return the original payment rows with their commission under the current stamps and ownership."""
    first_payment_times = read_for_batch(txn, ACTIVATIONS, payments)
    flagged = with_first_payment_flag(
        payments, first_payment_times, group_sizes(payments, "matter_id")
    )
    cycle_payments = mark_first_payments(
        filter_cycle_payments(payments), flagged.filter("is_first_payment")
    )
    stamped = cycle_payments.withColumn("delivered", F.struct(*payments.columns))
    if txn.stores(PAYMENT_STAMPS):
        stamped = with_stamps(
            stamped, read_for_batch(txn, PAYMENT_STAMPS, payments, "payment_id")
        )
    ownership = read_for_batch(txn, OWNERSHIP, payments, "payment_id")
    inputs = build_commission_inputs(
        stamped, ownership, read_methods(txn), txn.read(RATES), keep_all=True
    )
    earning = F.struct(
        "user_id", "is_first_payment", commission(policy).alias("commission")
    )
    return inputs.withColumn("earning", F.when(F.col("earns"), earning)).select(
        "delivered.*", "earning.*"
    )


def _compute_commission_deltas(counted_payments: DataFrame, sign: int) -> DataFrame:
    return counted_payments.filter(F.col("user_id").isNotNull()).select(
        "user_id",
        F.to_date("payment_ts").alias("cycle_date"),
        F.lit(sign).alias("n_payments"),
        (sign * F.col("is_first_payment").cast("int")).alias("n_first"),
        (sign * F.isnull("commission").cast("int")).alias("n_unpriced"),
        (sign * F.col("commission")).alias("commission_total"),
    )
