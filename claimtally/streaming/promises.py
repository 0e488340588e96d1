"""Streaming jobs on the promise feed: daily intake per agent and promise outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.labels import first_matching_label
from claimtally.functions.money import MONEY, MONEY_TOTAL
from claimtally.functions.times import is_late, timestamp_ntz_lit
from claimtally.operators.ordering import first_in_group
from claimtally.operators.timeline import Timeline
from claimtally.plans.inputs import read_for_batch
from claimtally.policy import STANDARD_OWNERSHIP, OwnershipPolicy
from claimtally.sources.schemas import (
    BIGINT,
    DATE,
    PAYMENTS,
    PROMISES,
    STRING,
    TIMESTAMP,
    Field,
    Table,
)
from claimtally.sources.state import Transaction
from claimtally.streaming.runner import RUN_ONCE, Stream, StreamOptions
from claimtally.streaming.totals import add_to_totals

PROMISE_INTAKE = Table(
    "promise_intake",
    (
        Field("ptp_date", DATE),
        Field("user_id", BIGINT),
        Field("n_promises", BIGINT),
        Field("n_settlements", BIGINT),
        Field("n_late", BIGINT),
        Field("promised_amount", MONEY_TOTAL),
    ),
    key=("ptp_date", "user_id"),
    is_ledger=True,
    lookup="ptp_date",
)

_PROMISE_TERMS = [
    "ptp_id",
    "matter_id",
    "user_id",
    "ptp_ts",
    "first_payment",
    "monthly_amount",
]

PROMISE_OUTCOMES = Table(
    "promise_outcomes",
    (
        *(field for field in PROMISES.fields if field.name in _PROMISE_TERMS),
        Field("status", STRING),
        Field("payment_id", BIGINT),
        Field("kept_ts", TIMESTAMP),
    ),
    key=("ptp_id",),
    is_ledger=True,
    lookup="matter_id",
)

# Payments received so far, retained for matching against late-arriving promises.
SEEN_PAYMENTS = Table(
    "seen_payments",
    (
        Field("payment_id", BIGINT),
        Field("matter_id", BIGINT),
        Field("payment_ts", TIMESTAMP),
        Field("amount", MONEY),
    ),
    key=("payment_id",),
    is_ledger=True,
    lookup="matter_id",
)

_OPEN_SINCE = "stream_promise_outcomes.open_since"


def stream_promise_intake(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    options: StreamOptions = RUN_ONCE,
) -> DataFrame:
    """Count promises per agent per day, ignoring duplicate deliveries."""
    stream = Stream(spark, "stream_promise_intake", data_dir, state_dir, options)
    deliveries = (
        stream.feed(PROMISES)
        .filter(F.col("ptp_ts").isNotNull())
        .select(
            "ptp_id",
            F.to_date("ptp_ts").alias("ptp_date"),
            "user_id",
            F.col("is_settlement").cast("int").alias("n_settlements"),
            is_late("ptp_ts", "loaded_ts").cast("int").alias("n_late"),
            F.coalesce("first_payment", "monthly_amount").alias("promised_amount"),
        )
    )
    stream.run(
        _deduplicate_deliveries(deliveries).withColumn("n_promises", F.lit(1)),
        lambda txn, promises, _: add_to_totals(txn, PROMISE_INTAKE, promises),
    )
    return stream.state.read(PROMISE_INTAKE)


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle. In a streaming query,
    `current_timestamp` is the checkpointed micro-batch timestamp, so it is deterministic on replay.
    """
    return (
        deliveries.withColumn("arrival", F.current_timestamp())
        .groupBy(deliveries.columns)
        .agg((F.min("arrival") == F.max("arrival")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def stream_promise_outcomes(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    options: StreamOptions = RUN_ONCE,
    policy: OwnershipPolicy = STANDARD_OWNERSHIP,
) -> DataFrame:
    """Track each promise's status (open, kept or broken) from the promise and payment feeds.

    Promises and payments can arrive in any order and arbitrarily late, so a broken promise can still
    change to kept.
    """

    def upsert_outcomes(txn: Transaction, batch: DataFrame, run_ts: datetime) -> None:
        promises = batch.filter(F.col("ptp_id").isNotNull()).select(_PROMISE_TERMS)
        payments = txn.append(SEEN_PAYMENTS, batch.filter(F.col("ptp_id").isNull()))
        is_expired = F.col("ptp_ts") < timestamp_ntz_lit(run_ts - policy.window)
        open_since = datetime.fromisoformat(
            txn.mark(_OPEN_SINCE) or datetime.min.isoformat()
        )
        txn.set_mark(_OPEN_SINCE, (run_ts - policy.window).isoformat())

        candidates = _find_kept_promises(
            promises, read_for_batch(txn, SEEN_PAYMENTS, promises), policy
        )
        candidates = candidates.unionByName(promises, allowMissingColumns=True)
        if txn.stores(PROMISE_OUTCOMES):
            stored = read_for_batch(txn, PROMISE_OUTCOMES, batch)
            candidates = _filter_new_or_earlier_outcomes(
                candidates.unionByName(_find_kept_promises(stored, payments, policy)),
                stored,
            )
            # Both bounds are pushed down to the scan, so it reads only newly expired promises.
            was_open = (F.col("status") == "open") & (
                F.col("ptp_ts") >= timestamp_ntz_lit(open_since)
            )
            newly_expired = txn.read(PROMISE_OUTCOMES).filter(was_open & is_expired)
            candidates = candidates.unionByName(newly_expired.drop("status"))

        status = first_matching_label(
            {"kept": F.col("kept_ts").isNotNull(), "broken": is_expired},
            otherwise="open",
        )
        earliest = first_in_group(
            candidates, ["ptp_id"], [F.asc_nulls_last("kept_ts"), "payment_id"]
        )
        txn.upsert(PROMISE_OUTCOMES, earliest.withColumn("status", status))

    stream = Stream(spark, "stream_promise_outcomes", data_dir, state_dir, options)
    promise_feed = (
        stream.feed(PROMISES)
        .select(_PROMISE_TERMS)
        .dropna(subset=["matter_id", "ptp_ts"])
    )
    payment_feed = stream.feed(PAYMENTS).select(SEEN_PAYMENTS.columns).dropna()
    stream.run(
        promise_feed.unionByName(payment_feed, allowMissingColumns=True),
        upsert_outcomes,
    )
    outcomes = stream.state.read(PROMISE_OUTCOMES)
    return outcomes.select(
        "ptp_id", "matter_id", "user_id", "status", "payment_id", "kept_ts"
    )


def _find_kept_promises(
    promises: DataFrame, payments: DataFrame, policy: OwnershipPolicy
) -> DataFrame:
    timeline = Timeline(promises, payments, policy)
    terms = timeline.terms(
        "user_id", "first_payment", "monthly_amount", allow_copies=True
    )
    return timeline.keeping_payments(terms).select(
        *_PROMISE_TERMS, "payment_id", "kept_ts"
    )


def _filter_new_or_earlier_outcomes(
    candidates: DataFrame, stored: DataFrame
) -> DataFrame:
    """Drop candidate outcomes for promises already recorded as kept by the same or an earlier payment."""
    earliest_kept = stored.filter(F.col("kept_ts").isNotNull()).select(
        "ptp_id", F.struct("kept_ts", "payment_id").alias("best")
    )
    is_earlier = F.col("kept_ts").isNotNull() & (
        F.struct("kept_ts", "payment_id") < F.col("best")
    )
    return (
        candidates.distinct()
        .join(earliest_kept, "ptp_id", "left")
        .filter(F.isnull("best") | is_earlier)
        .drop("best")
    )
