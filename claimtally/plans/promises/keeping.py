"""Reports on kept, open and broken promises.

A promise is kept if a single payment on its matter within 30 days covers at least 80% of a promised amount.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.money import total
from claimtally.functions.times import timestamp_ntz_lit, month_of
from claimtally.operators.matching import get_eligible_matter_ids
from claimtally.operators.ordering import running_count, running_max, running_sum
from claimtally.operators.skew import join_lookup
from claimtally.operators.timeline import Timeline
from claimtally.plans.inputs import read_methods, read_timeline
from claimtally.policy import DEFAULT_RUN_TS
from claimtally.sources.schemas import ARRANGEMENTS, MATTERS
from claimtally.sources.scratch import materialize
from claimtally.sources.state import open_tables


def _get_expired_promises(
    timeline: Timeline, run_ts: datetime, *columns: str
) -> DataFrame:
    """Return promises that expired before `run_ts`, with `kept_ts` set for those that were kept."""
    is_expired = F.col("matter_id").isNotNull() & (
        F.col("expires_ts") < timestamp_ntz_lit(run_ts)
    )
    return timeline.with_kept_ts(timeline.terms(*columns).filter(is_expired))


def promise_kept_rates(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Return the kept rate of expired promises per agent and month, alongside the overall monthly rate."""
    per_agent = materialize(
        _get_expired_promises(
            read_timeline(open_tables(spark, data_dir)), run_ts, "user_id"
        )
        .groupBy("user_id", month_of("ptp_ts").alias("month_start"))
        .agg(
            F.count("*").alias("n_promises"),
            F.count("kept_ts").alias("n_kept"),
            F.count_if(F.to_date("kept_ts") == F.to_date("ptp_ts")).alias("n_same_day"),
            (F.count("kept_ts") / F.count("*")).alias("kept_rate"),
        )
    )
    per_month = per_agent.groupBy("month_start").agg(
        (F.sum("n_kept") / F.sum("n_promises")).alias("month_kept_rate")
    )
    joined = join_lookup(per_agent, per_month, "month_start", spread_by="user_id")
    return joined.select(*per_agent.columns, "month_kept_rate")


def open_promises(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Return promises to follow up: those not yet kept that can still earn credit."""
    tables = open_tables(spark, data_dir)
    timeline = read_timeline(tables)
    now = timestamp_ntz_lit(run_ts)
    window = timeline.policy.window
    payments = timeline.payments.filter(
        F.col("payment_ts").between(now - window, now + window)
    )
    active_promises = timeline.terms("user_id").filter(
        F.col("ptp_ts").between(now - window, now) & F.col("amount_needed").isNotNull()
    )
    eligible = get_eligible_matter_ids(
        tables.read(ARRANGEMENTS), run_ts, timeline.policy
    )
    eligible = eligible.join(tables.read(MATTERS), "matter_id", "left")
    unkept_promises = timeline.with_kept_ts(active_promises, payments).filter(
        F.isnull("kept_ts")
    )
    follow_ups = timeline.promise_sizes.join(
        unkept_promises, eligible, spread_by="ptp_id"
    )
    return _with_amount_paid_in_window(timeline, follow_ups, payments).select(
        "ptp_id",
        "matter_id",
        "user_id",
        "expires_ts",
        "amount_needed",
        "paid_so_far",
        "current_balance",
    )


def _with_amount_paid_in_window(
    timeline: Timeline, promises: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add `paid_so_far`: the matter's running total at the end of the promise window minus that at the start."""
    window_bounds = F.stack(F.lit(2), "ptp_ts", F.lit(-1), "expires_ts", F.lit(1))
    events = promises.select("*", window_bounds.alias("time", "sign")).unionByName(
        payments.withColumns({"time": F.col("payment_ts"), "sign": F.lit(0)}),
        allowMissingColumns=True,
    )
    signed_total = F.when(F.col("sign") > 0, F.col("paid")).otherwise(-F.col("paid"))
    return (
        timeline.in_matter_order(events, "time", "sign", "ptp_id", "payment_id")
        .with_running(paid=running_sum("amount"))
        .rows.filter(F.col("sign") != 0)
        .groupBy(promises.columns)
        .agg(total(signed_total).alias("paid_so_far"))
    )


def broken_promise_streaks(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Return the longest and current streak of broken promises for each matter that has any."""
    timeline = read_timeline(open_tables(spark, data_dir))
    is_broken = F.isnull("kept_ts")
    # Gaps and islands: broken promises with the same running count of kept promises form one streak.
    streaks = (
        timeline.in_matter_order(
            _get_expired_promises(timeline, run_ts), "ptp_ts", "ptp_id"
        )
        .with_running(run=running_count(~is_broken))
        .rows.groupBy("matter_id", "run")
        .agg(
            F.count("*").alias("n_promises"),
            F.count_if(is_broken).alias("length"),
            F.max(F.when(is_broken, F.col("ptp_ts"))).alias("last_broken_ts"),
        )
    )
    return (
        streaks.groupBy("matter_id")
        .agg(
            F.sum("n_promises").alias("n_promises"),
            F.sum("length").alias("n_broken"),
            F.max("length").alias("longest_streak"),
            F.max_by("length", "run").alias("current_streak"),
            F.max("last_broken_ts").alias("last_broken_ts"),
        )
        .filter(F.col("n_broken") > 0)
    )


def promise_renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each matter's promises into renewal chains, with the time span and amount paid for each.

    A chain continues, keeping a claim open, as long as each promise is made before the previous one expires.
    """
    timeline = read_timeline(open_tables(spark, data_dir))
    events = (
        timeline.terms("user_id")
        .drop("amount_needed")
        .withColumnRenamed("ptp_ts", "time")
        .unionByName(
            timeline.payments.withColumnRenamed("payment_ts", "time"),
            allowMissingColumns=True,
        )
        .dropna(subset=["matter_id", "time"])
    )
    is_promise = F.col("ptp_id").isNotNull()
    in_open_window = F.col("open_until").isNotNull() & (
        F.col("time") <= F.col("open_until")
    )
    return (
        timeline.in_matter_order(events, "time", "payment_id", "ptp_id")
        .with_running(open_until=running_max("expires_ts").before())
        .with_running(
            chain_start=running_max(F.when(is_promise & ~in_open_window, F.col("time")))
        )
        .rows.filter(is_promise | in_open_window)
        .groupBy("matter_id", "chain_start")
        .agg(
            F.max("expires_ts").alias("chain_end"),
            F.count("ptp_id").alias("n_promises"),
            F.count_distinct("user_id").alias("n_agents"),
            F.count("payment_id").alias("n_payments"),
            total("amount").alias("paid_amount"),
        )
    )


def approx_time_to_pay(
    spark: SparkSession, data_dir: str, accuracy: int = 1_000
) -> DataFrame:
    """Estimate time-to-pay percentiles for kept promises by method category, to evaluate the 30-day window.

    Each percentile is an observed duration, with a rank error of at most 1 / `accuracy`.
    """
    tables = open_tables(spark, data_dir)
    timeline = read_timeline(tables)
    kept_promises = timeline.keeping_payments(
        timeline.terms("payment_method", allow_copies=True)
    )
    seconds_to_pay = (F.col("kept_ts") - F.col("ptp_ts")).cast("long")
    percents = (50, 90, 99)
    percentiles = F.percentile_approx(
        seconds_to_pay, [percent / 100 for percent in percents], accuracy
    )
    return (
        read_methods(tables)
        .with_category(kept_promises)
        .groupBy("category_id")
        .agg(
            F.count("*").alias("n_promises"),
            *(
                percentiles[index].alias(f"p{percent}_seconds")
                for index, percent in enumerate(percents)
            ),
        )
    )
