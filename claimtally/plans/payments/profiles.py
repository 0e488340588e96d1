"""Payment profiling: cohort retention, amount quantiles and high-volume matters."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimtally.functions.money import CENT, MONEY, total
from claimtally.functions.times import month_of
from claimtally.sources.schemas import PAYMENTS
from claimtally.sources.state import open_tables

_SKETCH_MERGE_BUCKETS = 256


def activation_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether matters keep paying after the first payment, for which agents get a bonus.

    Matters are grouped by the month of that payment. Both windows see one row per month.
    """
    monthly = (
        open_tables(spark, data_dir)
        .read(PAYMENTS)
        .filter(F.col("matter_id").isNotNull() & F.col("payment_ts").isNotNull())
        .groupBy("matter_id", month_of("payment_ts").alias("month"))
        .agg(
            F.bool_or(F.col("amount") > 0).alias("is_paying"),
            F.sum("amount").alias("amount"),
        )
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("matter_id"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every matter appears in its cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("n_matters").over(Window.partitionBy("cohort_month"))
    return (
        monthly.groupBy("cohort_month", months_since)
        .agg(
            F.count("*").alias("n_matters"),
            F.count_if("is_paying").alias("n_paying"),
            total("amount").alias("net_amount"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "n_paying",
            (F.col("n_paying") / cohort_size).alias("paying_share"),
            "net_amount",
        )
    )


def approx_payment_quantiles(
    spark: SparkSession, data_dir: str, sketch_size: int = 2_000
) -> DataFrame:
    """Estimate quantiles of positive payments per client, for setting amount bands and the commission cap.

    Each percentile is an observed amount, with a rank error below 0.2% at the default sketch size.
    Uses a KLL sketch over integer cents, since `percentile_approx` would round amounts to doubles.
    """
    cents = (F.col("amount") * 100).cast("long")

    def estimate_percentile(percent: int) -> Column:
        estimate = F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100))
        return (estimate * CENT).cast(MONEY).alias(f"p{percent}")

    return (
        open_tables(spark, data_dir)
        .read(PAYMENTS)
        .filter(F.col("amount") > 0)
        # Every task builds a sketch per client, so merge the sketches in two stages.
        .withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_BUCKETS)
        .groupBy("client_id", "merger")
        .agg(
            F.count("*").alias("n_payments"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.kll_sketch_agg_bigint(cents, sketch_size).alias("sketch"),
        )
        .groupBy("client_id")
        .agg(
            F.sum("n_payments").alias("n_payments"),
            F.min("min_amount").alias("min_amount"),
            F.max("max_amount").alias("max_amount"),
            F.kll_merge_agg_bigint("sketch", sketch_size).alias("sketch"),
        )
        .select(
            "client_id",
            "n_payments",
            "min_amount",
            *map(estimate_percentile, (25, 50, 75, 90, 99)),
            "max_amount",
        )
    )


def heavy_matters(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find suspense and pooled matters, where a single promise would win thousands of payments.

    Returns matters with more than `min_share` of all payments. With map-side aggregation, each task
    shuffles only one small row per matter, and `approx_payments` is exact despite its name.
    """
    payments = (
        open_tables(spark, data_dir)
        .read(PAYMENTS)
        .filter(F.col("matter_id").isNotNull())
    )
    threshold = payments.agg(F.count("*") * min_share).scalar()
    counts = payments.groupBy("matter_id").agg(F.count("*").alias("approx_payments"))
    return counts.filter(F.col("approx_payments") > threshold)
