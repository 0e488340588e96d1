"""Commission jobs for a single cycle date or a date range."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from claimtally.functions.money import MONEY, RATE
from claimtally.functions.times import timestamp_ntz_lit
from claimtally.jobs.runs import job_run
from claimtally.operators.commission import (
    commission,
    build_commission_results,
    exact_rate,
)
from claimtally.operators.skew import GroupSizes
from claimtally.plans.inputs import (
    mark_all_dates_priced,
    payments_to_price,
    compute_pricing_fingerprint,
    read_commission_policies,
)
from claimtally.policy import DEFAULT_RUN_TS, STANDARD_COMMISSION, CommissionPolicy
from claimtally.sources.parquet import empty_table
from claimtally.sources.schemas import (
    BIGINT,
    BOOLEAN,
    COMMISSION_CALCULATIONS,
    COMMISSION_RESULTS,
    DATE,
    Field,
    Table,
)
from claimtally.sources.state import StateFolder, Transaction, rebalance_by_date
from claimtally.steps import step

_CALCULATION_COUNT_KEY = "commission_calculations.count"

CONFIGURED_COMMISSION = Table(
    "configured_commission",
    (
        Field("payment_id", BIGINT),
        Field("user_id", BIGINT),
        Field("cycle_date", DATE),
        Field("rule_set_id", BIGINT),
        Field("commissionable_amount", MONEY),
        Field("base_rate", RATE),
        Field("is_first_payment", BOOLEAN),
        Field("is_debit_order", BOOLEAN),
        Field("final_rate", DecimalType(12, 4)),
        Field("commission", MONEY),
    ),
    key=("payment_id",),
    partition_by="cycle_date",
)


def daily_commission(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
    cycle_date: date | None = None,
    policy: CommissionPolicy = STANDARD_COMMISSION,
    keep_history: bool = False,
) -> DataFrame:
    """Calculate and store commission on one day's owned payments, defaulting to the day before the run.

    Rerunning a date overwrites its partition, so nothing is paid twice. `keep_history` enables calculation
    history for the state folder from this run onward; see `commission_changes`. Returns that date's rows.
    """
    cycle_date = cycle_date or run_ts.date() - timedelta(days=1)
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, "daily_commission", run_ts) as update:
        return store_commission(
            update, run_ts, cycle_date, cycle_date, policy, keep_history
        )


def commission_backfill(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
    first_date: date | None = None,
    last_date: date | None = None,
    policy: CommissionPolicy = STANDARD_COMMISSION,
    keep_history: bool = False,
) -> DataFrame:
    """Backfill commission for a date range in a single run, defaulting to all dates.

    Equivalent to running `daily_commission` for each date. Returns the stored rows for the range.
    """
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, "commission_backfill", run_ts) as update:
        return store_commission(
            update, run_ts, first_date, last_date, policy, keep_history
        )


def configured_commission(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Calculate and store commission for a date range using the latest rule set in commission_rules.

    Results are written to a separate table along with their `rule_set_id`. If there is no rule set,
    no commission is calculated. Returns the stored rows for the range.
    """
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, "configured_commission", run_ts) as update:
        results = empty_table(spark, CONFIGURED_COMMISSION)
        if latest_rule_set := next(read_commission_policies(update), None):
            rule_set_id, policy = latest_rule_set
            results = payments_to_price(update, first_date, last_date).withColumns(
                {
                    "rule_set_id": F.lit(rule_set_id),
                    "final_rate": exact_rate(policy),
                    "commission": commission(policy),
                }
            )
        update.replace_dates(CONFIGURED_COMMISSION, results, first_date, last_date)
    return update.read_dates(CONFIGURED_COMMISSION, first_date, last_date)


@step("price")
def store_commission(
    update: Transaction,
    run_ts: datetime,
    first_date: date | None = None,
    last_date: date | None = None,
    policy: CommissionPolicy = STANDARD_COMMISSION,
    keep_history: bool = False,
    matter_sizes: GroupSizes | None = None,
) -> DataFrame:
    """Overwrite and return commission results for a date range, clearing dates that no longer have any.

    When calculation history is first enabled, it is seeded with the existing results. Every later run
    appends to it regardless of `keep_history`, so it has no gaps.
    """
    has_history = update.stores(COMMISSION_CALCULATIONS)
    if keep_history and not has_history and update.stores(COMMISSION_RESULTS):
        append_calculation_history(update, update.read(COMMISSION_RESULTS))
    fingerprint = (
        None if first_date or last_date else compute_pricing_fingerprint(update, policy)
    )
    inputs = rebalance_by_date(
        payments_to_price(update, first_date, last_date, matter_sizes),
        COMMISSION_RESULTS,
    )
    results = build_commission_results(inputs, timestamp_ntz_lit(run_ts), policy)
    update.replace_dates(
        COMMISSION_RESULTS, results, first_date, last_date, gathered=True
    )
    if fingerprint:
        mark_all_dates_priced(update, fingerprint)
    stored_results = update.read_dates(COMMISSION_RESULTS, first_date, last_date)
    if keep_history or has_history:
        append_calculation_history(update, stored_results)
    return stored_results


def append_calculation_history(update: Transaction, results: DataFrame) -> None:
    """Append results to the calculation history with the next `round_no`.

    `results` must be read from storage or already partitioned by `rebalance_by_date`.
    """
    round_no = int(update.mark(_CALCULATION_COUNT_KEY) or 0) + 1
    update.append(
        COMMISSION_CALCULATIONS,
        results.withColumn("round_no", F.lit(round_no)),
        gathered=True,
    )
    update.set_mark(_CALCULATION_COUNT_KEY, str(round_no))
