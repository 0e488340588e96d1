"""Commission review reports: exceptions, late-arriving payments, clawbacks and audit samples."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.labels import first_matching_label
from claimtally.functions.money import MONEY_TOTAL, total
from claimtally.operators.ordering import OrderedGroups, running_count
from claimtally.operators.ownership import get_latest_ownership
from claimtally.operators.rates import with_rate
from claimtally.operators.reversals import find_reversed_payments
from claimtally.operators.skew import group_sizes
from claimtally.plans.inputs import read_priced_payments, read_methods, stamped_payments
from claimtally.policy import CYCLE_RUN_DELAY
from claimtally.sources.schemas import OWNERSHIP, PAYMENTS, RATES
from claimtally.sources.scratch import materialize
from claimtally.sources.state import open_tables


def commission_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credited payments that earn no commission due to a missing input, with the first reason."""
    tables = open_tables(spark, data_dir)
    ownership = read_methods(tables).with_mapped_flag(tables.read(OWNERSHIP))
    credited = (
        stamped_payments(tables)
        .join(
            get_latest_ownership(ownership, "user_id", "method_mapped"),
            "payment_id",
            "left",
        )
        .filter(F.col("owner_user_id").isNotNull() | F.col("user_id").isNotNull())
        .withColumn("cycle_date", F.to_date("payment_ts"))
    )
    reasons = {
        "no_time": F.isnull("payment_ts"),
        "not_stamped": F.isnull("owner_user_id"),
        "no_ownership": F.isnull("user_id"),
        "unmapped_method": ~F.col("method_mapped"),
        "no_rate": F.isnull("rate"),
        "no_amount": F.isnull("commissionable_amount"),
    }
    return (
        with_rate(credited, tables.read(RATES))
        .select(
            "payment_id",
            F.coalesce("owner_user_id", "user_id").alias("user_id"),
            "client_id",
            "amount",
            first_matching_label(reasons).alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


def missed_cycle_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycle dates that need a rerun because payments were loaded after the scheduled run."""
    scheduled_run = F.col("cycle_date").cast("timestamp_ntz") + F.lit(CYCLE_RUN_DELAY)
    is_late = F.col("loaded_ts") > scheduled_run
    return (
        read_priced_payments(open_tables(spark, data_dir))
        .groupBy("cycle_date")
        .agg(
            F.count("*").alias("n_payments"),
            F.count_if(is_late).alias("n_missed"),
            F.count_distinct(F.when(is_late, F.col("user_id"))).alias("n_agents"),
            total(F.when(is_late, F.col("commission"))).alias("missed_commission"),
            F.max("loaded_ts").alias("complete_ts"),
        )
        .filter(F.col("n_missed") > 0)
    )


def reversal_clawbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that earned commission and were later reversed, with the amount the agent still owes.

    Reversals rarely have an owner, so the commission usually stays paid. If the reversal was priced
    for the same agent, `clawback` is net of its negative commission.
    """
    tables = open_tables(spark, data_dir)
    priced = read_priced_payments(tables).select(
        "payment_id", "user_id", "cycle_date", "commission"
    )
    priced = materialize(priced.dropna(subset=["commission"]))
    offsets = priced.select(
        F.col("payment_id").alias("reversal_id"),
        "user_id",
        F.col("commission").alias("offset"),
    )
    clawback = (
        (F.col("commission") + F.zeroifnull("offset"))
        .cast(MONEY_TOTAL)
        .alias("clawback")
    )
    return (
        priced.join(find_reversed_payments(tables.read(PAYMENTS)), "payment_id")
        .join(offsets, ["reversal_id", "user_id"], "left")
        .select(
            "payment_id",
            "user_id",
            "cycle_date",
            "reversal_id",
            "reversed_ts",
            "commission",
            clawback,
        )
    )


def commission_audit_sample(
    spark: SparkSession, data_dir: str, share: Decimal = Decimal("0.02"), seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of exactly `share` of each agent's commission rows, rounded up.

    Payments are ranked per agent by a hash of the payment ID and seed, and the lowest hashes are selected.
    """
    commissions = materialize(
        read_priced_payments(open_tables(spark, data_dir)).select(
            "payment_id", "user_id", "cycle_date", "commission"
        )
    )
    sizes = group_sizes(commissions, "user_id")
    sample_hash = F.xxhash64("payment_id", F.lit(seed))
    ranked = OrderedGroups.of(
        commissions, ["user_id"], [sample_hash, "payment_id"], [sizes]
    )
    ranked = ranked.with_running(draw=running_count(F.lit(True)))
    agent_counts = commissions.groupBy("user_id").agg(
        F.count("*").alias("n_agent_rows")
    )
    return (
        sizes.join(ranked.rows, agent_counts, spread_by="payment_id")
        .filter(F.col("draw") <= F.ceil(F.col("n_agent_rows") * share))
        .select(*commissions.columns, "n_agent_rows")
    )
