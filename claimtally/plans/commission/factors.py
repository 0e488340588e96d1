"""Reports on the inputs to a payment's commission: bonus, rate and commissionable amount."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimtally.functions.money import MONEY_TOTAL, total
from claimtally.functions.times import calendar_days
from claimtally.operators.commission import (
    get_first_payment_times,
    with_first_payment_flag,
)
from claimtally.operators.ownership import is_balance_capped, get_latest_ownership
from claimtally.operators.rates import get_valid_rates, with_rate
from claimtally.operators.skew import group_sizes
from claimtally.plans.inputs import stamped_payments
from claimtally.policy import STANDARD_OWNERSHIP
from claimtally.sources.schemas import MATTERS, OWNERSHIP, PAYMENTS, RATES
from claimtally.sources.scratch import materialize
from claimtally.sources.state import open_tables


def first_payment_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments, flagging each matter's first payment, which earns the activation bonus.

    Payments tied for the earliest timestamp are all flagged, as are those with a null matter or timestamp.
    """
    payments = open_tables(spark, data_dir).read(PAYMENTS)
    flagged = with_first_payment_flag(
        payments, get_first_payment_times(payments), group_sizes(payments, "matter_id")
    )
    return flagged.select(
        "payment_id", "matter_id", "payment_ts", "is_first_payment", "first_payment_ts"
    )


def rate_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client rate in effect on each payment's date and the number of rates valid on that date."""
    tables = open_tables(spark, data_dir)
    payments = tables.read(PAYMENTS).withColumn("cycle_date", F.to_date("payment_ts"))
    return (
        with_rate(payments, tables.read(RATES))
        .fillna(0, ["n_valid_rates"])
        .select(
            "payment_id",
            "client_id",
            "cycle_date",
            "n_valid_rates",
            "rate",
            "from_date",
        )
    )


def balance_capped_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overpayments on old credits, where the commissionable amount is capped at the matter's balance."""
    tables = open_tables(spark, data_dir)
    payments = tables.read(PAYMENTS)
    latest_ownership = get_latest_ownership(
        tables.read(OWNERSHIP), "user_id", "ownership_ts"
    )
    return (
        group_sizes(payments, "matter_id")
        .join(
            payments.join(latest_ownership, "payment_id"),
            tables.read(MATTERS),
            spread_by="payment_id",
        )
        .filter(is_balance_capped(STANDARD_OWNERSHIP))
        .select(
            "payment_id",
            "matter_id",
            "user_id",
            calendar_days("ownership_ts", "payment_ts").alias("days_after"),
            "amount",
            F.col("current_balance").alias("commissionable_amount"),
            (F.col("amount") - F.col("current_balance"))
            .cast(MONEY_TOTAL)
            .alias("excess_amount"),
        )
    )


def rate_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a paying client has no rate, with payment totals for each gap."""
    tables = open_tables(spark, data_dir)
    daily_totals = materialize(
        stamped_payments(tables)
        .filter(F.col("client_id").isNotNull() & F.col("payment_ts").isNotNull())
        .groupBy("client_id", F.to_date("payment_ts").alias("day"))
        .agg(
            F.count("*").alias("n_payments"),
            F.count("owner_user_id").alias("n_stamped"),
            F.sum("amount").alias("amount"),
        )
    )
    calendar = _build_client_calendars(daily_totals, tables.read(RATES))
    client_window = Window.partitionBy("client_id").orderBy("day")
    in_gap = (F.sum("paying").over(client_window) > 0) & (
        F.sum("rates").over(client_window) == 0
    )
    return (
        calendar.withColumns(
            {
                "in_gap": in_gap,
                "until": F.date_sub(F.lead("day").over(client_window), 1),
            }
        )
        .withColumn("gap", F.count_if(~F.col("in_gap")).over(client_window))
        .filter("in_gap")
        .groupBy("client_id", "gap")
        .agg(
            F.min("day").alias("gap_start"),
            F.max("until").alias("gap_end"),
            (F.datediff(F.max("until"), F.min("day")) + 1).alias("n_days"),
            F.sum("n_payments").alias("n_payments"),
            F.sum("n_stamped").alias("n_stamped"),
            total("amount").alias("total_amount"),
        )
        .drop("gap")
    )


def _build_client_calendars(daily_totals: DataFrame, rates: DataFrame) -> DataFrame:
    """Return one row per client and day with a payment or a change in the `rates` or `paying` counter."""

    def to_deltas(periods: DataFrame, counter_col: str) -> DataFrame:
        boundaries = F.stack(
            F.lit(2), "from_date", F.lit(1), F.date_add("to_date", 1), F.lit(-1)
        )
        return periods.select("client_id", boundaries.alias("day", counter_col))

    payment_periods = daily_totals.groupBy("client_id").agg(
        F.min("day").alias("from_date"), F.max("day").alias("to_date")
    )
    measures = ["n_payments", "n_stamped", "amount", "rates", "paying"]
    return (
        daily_totals.unionByName(
            to_deltas(payment_periods, "paying"), allowMissingColumns=True
        )
        .unionByName(
            to_deltas(get_valid_rates(rates), "rates"), allowMissingColumns=True
        )
        .groupBy("client_id", "day")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in measures))
    )
