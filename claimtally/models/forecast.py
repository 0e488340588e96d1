"""Daily payment forecasts per client, used to budget for commission."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.money import zero_if_null
from claimtally.sources.schemas import PAYMENTS
from claimtally.sources.scratch import materialize
from claimtally.sources.state import open_tables

DEFAULT_FORECAST_START = date(2024, 12, 1)

# Half-life of the exponential decay used to weight historical days.
_HALF_LIFE_DAYS = 180

# Amounts beyond this multiple of the mean absolute payment carry no signal about their day or client.
_OUTLIER_MULTIPLE = 8


def collections_forecast(
    spark: SparkSession,
    data_dir: str,
    first_date: date = DEFAULT_FORECAST_START,
    n_days: int = 31,
) -> DataFrame:
    """Forecast each client's daily payment count and amount from the payments before `first_date`.

    Payments follow paydays, which all clients share, so day-of-month seasonality is estimated across the
    portfolio and scaled by each client's share. Outliers are redistributed over all days and clients.
    Actuals are returned alongside the forecast, and are 0 for days without payments.
    """
    last_date = first_date + timedelta(days=n_days - 1)
    daily = materialize(
        _aggregate_daily_totals(
            open_tables(spark, data_dir).read(PAYMENTS), first_date, last_date
        )
    )
    history = daily.filter(F.col("day") < first_date)

    dates = F.explode(F.sequence(F.lit(first_date), F.lit(last_date)))
    grid = (
        _compute_client_shares(history, first_date)
        .withColumn("day", dates)
        .select("*", _normalized_day_of_month())
    )
    # Safe to broadcast: at most 31 rows, one per day of the month.
    forecast = grid.join(
        F.broadcast(_compute_portfolio_means(history, first_date)), "place", "left"
    )
    return forecast.join(
        daily.filter(F.col("day") >= first_date), ["client_id", "day"], "left"
    ).select(
        "client_id",
        F.col("day").alias("forecast_date"),
        F.greatest(F.col("count_share") * F.col("count_level"), F.lit(0.0)).alias(
            "expected_payments"
        ),
        F.greatest(F.col("amount_share") * F.col("amount_level"), F.lit(0.0)).alias(
            "expected_amount"
        ),
        F.zeroifnull("count").alias("actual_payments"),
        zero_if_null("amount").alias("actual_amount"),
    )


def _aggregate_daily_totals(
    payments: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Aggregate `count`, `amount` and the outlier-clipped `usual_amount` per client and day."""
    dated_payments = payments.select(
        "client_id",
        F.to_date("payment_ts").alias("day"),
        F.zeroifnull("amount").alias("amount"),
    ).filter(F.col("client_id").isNotNull() & (F.col("day") <= last_date))
    mean_abs_amount = (
        dated_payments.filter(F.col("day") < first_date)
        .agg(F.avg(F.abs("amount")))
        .first()[0]
    )
    clip_limit = F.lit((mean_abs_amount or 0) * _OUTLIER_MULTIPLE)
    return dated_payments.groupBy("client_id", "day").agg(
        F.count("*").alias("count"),
        F.sum("amount").alias("amount"),
        F.sum(F.greatest(F.least("amount", clip_limit), -clip_limit)).alias(
            "usual_amount"
        ),
    )


def _compute_client_shares(history: DataFrame, first_date: date) -> DataFrame:
    """Compute each client's portfolio share. Amount shares are scaled uniformly to add back clipped outliers."""
    portfolio_totals = history.agg(*_weighted_sums(first_date)).first()

    def share(measure: str) -> Column:
        return F.try_divide(measure, F.lit(portfolio_totals[measure]))

    outlier_factor = F.try_divide(
        F.lit(portfolio_totals["amount"]), F.lit(portfolio_totals["usual_amount"])
    )
    return (
        history.groupBy("client_id")
        .agg(*_weighted_sums(first_date))
        .select(
            "client_id",
            share("count").alias("count_share"),
            (share("usual_amount") * outlier_factor).alias("amount_share"),
        )
    )


def _compute_portfolio_means(history: DataFrame, first_date: date) -> DataFrame:
    """Compute the weighted mean count and clipped amount per day of the month, including days without payments."""
    start_date = history.agg(F.min("day")).first()[0] or first_date
    calendar = history.sparkSession.range((first_date - start_date).days).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("day")
    )
    exposure = calendar.groupBy(_normalized_day_of_month()).agg(
        F.sum(_decay_weight(first_date)).alias("n_days")
    )
    return (
        history.groupBy(_normalized_day_of_month())
        .agg(*_weighted_sums(first_date))
        .join(exposure, "place")
        .select(
            "place",
            F.try_divide("count", "n_days").alias("count_level"),
            F.try_divide("usual_amount", "n_days").alias("amount_level"),
        )
    )


def _decay_weight(first_date: date) -> Column:
    return F.pow(0.5, F.datediff(F.lit(first_date), "day") / _HALF_LIFE_DAYS)


def _weighted_sums(first_date: date) -> list[Column]:
    weight = _decay_weight(first_date)
    return [
        F.sum(weight * F.col(name)).alias(name)
        for name in ("count", "amount", "usual_amount")
    ]


def _normalized_day_of_month() -> Column:
    """Return the day of the month, mapping the last day to 31 so that month-end paydays line up."""
    return (
        F.when(F.col("day") == F.last_day("day"), 31)
        .otherwise(F.dayofmonth("day"))
        .alias("place")
    )
