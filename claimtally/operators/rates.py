"""Look up the effective commission rate for a client and date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtally.operators.skew import join_lookup


def get_valid_rates(rates: DataFrame) -> DataFrame:
    """Deduplicate rates and drop those with null or reversed date bounds."""
    return rates.filter(F.col("from_date") <= F.col("to_date")).distinct()


def build_rate_periods(rates: DataFrame) -> DataFrame:
    """Split each client's overlapping rates into disjoint periods, at most two per input rate.

    Each period has `n_valid_rates`, plus the `from_date` and `rate` of the effective rate. The latest
    `from_date` takes precedence, with ties broken by the highest rate.
    """
    valid_rates = get_valid_rates(rates)
    boundaries = F.explode(F.array("from_date", F.date_add("to_date", 1))).alias(
        "period_start"
    )
    next_boundary = F.lead("period_start").over(
        Window.partitionBy("client_id").orderBy("period_start")
    )
    periods = (
        valid_rates.select("client_id", boundaries)
        .distinct()
        .withColumn("period_end", F.date_sub(next_boundary, 1))
    )
    return (
        periods.join(valid_rates, "client_id")
        .filter(F.col("period_start").between(F.col("from_date"), F.col("to_date")))
        .groupBy("client_id", "period_start", "period_end")
        .agg(
            F.count("*").alias("n_valid_rates"),
            F.max(F.struct("from_date", "rate")).alias("best"),
        )
        .select("client_id", "period_start", "period_end", "n_valid_rates", "best.*")
    )


def with_rate(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `rate`, `from_date` and `n_valid_rates` as of `cycle_date`, or nulls if no rate applies.

    Overlapping rates are resolved first, so the join does not duplicate payments or require reaggregation.
    """
    periods = build_rate_periods(rates)
    in_period = F.col("cycle_date").between(F.col("period_start"), F.col("period_end"))
    joined = join_lookup(
        payments,
        periods,
        "client_id",
        "left",
        spread_by="payment_id",
        condition=in_period,
        bounded_by=rates,
    )
    return joined.drop("period_start", "period_end")
