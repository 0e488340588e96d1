"""Monthly agent commission statements and HyperLogLog sketches of each client's paying matters."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from claimtally.functions.labels import first_matching_label
from claimtally.functions.money import MONEY_TOTAL, total
from claimtally.functions.times import month_of
from claimtally.jobs.runs import job_run
from claimtally.plans.inputs import read_priced_payments
from claimtally.policy import DEFAULT_RUN_TS, STANDARD_COMMISSION
from claimtally.sources.schemas import BIGINT, DATE, PAYMENTS, Field, Table
from claimtally.sources.state import StateFolder

AGENT_STATEMENTS = Table(
    "agent_statements",
    (
        Field("user_id", BIGINT),
        Field("month_start", DATE),
        Field("n_payments", BIGINT),
        Field("n_unpriced", BIGINT),
        Field("n_first", BIGINT),
        Field("n_debit_order", BIGINT),
        Field("n_at_cap", BIGINT),
        Field("commissionable_total", MONEY_TOTAL),
        Field("commission_total", MONEY_TOTAL),
        Field("year_to_date", MONEY_TOTAL),
    ),
    key=("user_id", "month_start"),
    partition_by="month_start",
)

PAYING_MATTER_SKETCHES = Table(
    "paying_matter_sketches",
    (
        Field("client_id", BIGINT),
        Field("month_start", DATE),
        Field("n_payments", BIGINT),
        Field("matters", BinaryType()),
    ),
    key=("client_id", "month_start"),
)

# A HyperLogLog sketch with 2**13 registers takes 8 KiB at most and has a standard error near 1%.
_SKETCH_PRECISION = 13


def agent_monthly_statement(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Write and return each agent's monthly commission statement, including the year-to-date total."""
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, "agent_monthly_statement", run_ts) as update:
        ytd_window = Window.partitionBy("user_id", F.year("month_start")).orderBy(
            "month_start"
        )
        statements = (
            read_priced_payments(update, accept_stored=True)
            .groupBy("user_id", month_of("cycle_date").alias("month_start"))
            .agg(
                F.count("*").alias("n_payments"),
                F.count_if(F.isnull("commission")).alias("n_unpriced"),
                F.count_if("is_first_payment").alias("n_first"),
                F.count_if("is_debit_order").alias("n_debit_order"),
                F.count_if(
                    F.col("commission") == STANDARD_COMMISSION.max_commission
                ).alias("n_at_cap"),
                total("commissionable_amount").alias("commissionable_total"),
                total("commission").alias("commission_total"),
            )
            .withColumn("year_to_date", F.sum("commission_total").over(ytd_window))
        )
        update.replace(AGENT_STATEMENTS, statements)
    return update.read(AGENT_STATEMENTS)


def approx_paying_matters(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Estimate the number of distinct paying matters for each client, per month and overall.

    One small sketch is stored per client and month. The per-client and per-month rollups are computed by
    merging the stored sketches, without rescanning the payments.
    """
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, "approx_paying_matters", run_ts) as update:
        sketches = (
            update.read(PAYMENTS)
            .dropna(subset=["matter_id", "client_id", "payment_ts"])
            .filter(F.col("amount") > 0)
            .groupBy("client_id", month_of("payment_ts").alias("month_start"))
            .agg(
                F.count("*").alias("n_payments"),
                F.hll_sketch_agg("matter_id", _SKETCH_PRECISION).alias("matters"),
            )
        )
        update.replace(PAYING_MATTER_SKETCHES, sketches)

    keys = ["client_id", "month_start"]
    grains = {"client": F.isnull("month_start"), "month": F.isnull("client_id")}
    return (
        update.read(PAYING_MATTER_SKETCHES)
        .groupingSets([keys, ["client_id"], ["month_start"]], *keys)
        .agg(
            F.sum("n_payments").alias("n_payments"),
            F.hll_sketch_estimate(F.hll_union_agg("matters")).alias("approx_matters"),
        )
        .select(
            first_matching_label(grains, otherwise="client_month").alias("grain"), "*"
        )
    )
