"""Commission audit trail: the full calculation history and the reason for each change."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimtally.functions.labels import first_matching_label
from claimtally.jobs.commission.cycles import (
    append_calculation_history,
    store_commission,
)
from claimtally.jobs.commission.end_to_end import after_ownership_run
from claimtally.jobs.runs import job_run
from claimtally.operators.commission import (
    build_commission_inputs,
    build_commission_results,
    filter_loaded_by_scheduled_run,
)
from claimtally.operators.skew import group_sizes
from claimtally.plans.inputs import read_methods, stamped_payments
from claimtally.policy import DEFAULT_RUN_TS
from claimtally.sources.schemas import (
    COMMISSION_CALCULATIONS,
    COMMISSION_RESULTS,
    OWNERSHIP,
    RATES,
)
from claimtally.sources.state import StateFolder, rebalance_by_date, open_tables


def commission_history(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Assign ownership and recalculate all commission, retaining previous calculations for audit.

    If no commission is stored yet, the history is seeded with point-in-time results for each date's
    scheduled run, using only the payments loaded by then. The recalculation is timestamped at the next
    scheduled run, one day after `run_ts`. Returns the `commission_changes` report.
    """
    state = StateFolder(spark, state_dir, data_dir)
    matter_sizes = None
    with job_run(state, "commission_history", run_ts) as update:
        if not (
            update.stores(COMMISSION_RESULTS) or update.stores(COMMISSION_CALCULATIONS)
        ):
            payments = stamped_payments(update)
            matter_sizes = group_sizes(payments, "matter_id")
            on_time = filter_loaded_by_scheduled_run(payments, matter_sizes)
            inputs = build_commission_inputs(
                on_time,
                update.read(OWNERSHIP),
                read_methods(update),
                update.read(RATES),
            )
            inputs = rebalance_by_date(inputs, COMMISSION_CALCULATIONS)
            append_calculation_history(
                update, build_commission_results(inputs, F.col("scheduled_ts"))
            )
    with after_ownership_run(state, "commission_history", run_ts) as update:
        store_commission(
            update,
            run_ts + timedelta(days=1),
            keep_history=True,
            matter_sizes=matter_sizes,
        )
    return commission_changes(spark, state.path)


def commission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each commission calculation in a state folder with the previous one for the same payment.

    `change_reason` is the first match among: new, owner, first_payment, amount, terms (rate, bonus
    or cap) and unchanged.
    """
    payment_window = Window.partitionBy("payment_id").orderBy("round_no")

    def previous_value(column: str) -> Column:
        return F.lag(column).over(payment_window)

    def has_changed(column: str) -> Column:
        return ~previous_value(column).eqNullSafe(F.col(column))

    reasons = {
        "new": previous_value("round_no").isNull(),
        "owner": has_changed("user_id"),
        "first_payment": has_changed("is_first_payment"),
        "amount": has_changed("commissionable_amount"),
        "terms": has_changed("commission"),
    }
    calculations = open_tables(spark, data_dir).read(COMMISSION_CALCULATIONS)
    return calculations.select(
        "payment_id",
        "round_no",
        "cycle_date",
        "calculated_ts",
        "user_id",
        "commissionable_amount",
        "is_first_payment",
        "final_rate",
        "commission",
        previous_value("user_id").alias("previous_user_id"),
        previous_value("commission").alias("previous_commission"),
        first_matching_label(reasons, otherwise="unchanged").alias("change_reason"),
    )
