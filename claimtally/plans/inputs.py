"""Builds operators from stored tables. Shared entry point for reports, batch jobs and streams."""

from collections.abc import Iterator
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.operators.commission import (
    commission,
    build_commission_inputs,
    filter_cycle_payments,
    get_first_payment_times,
    get_first_payments,
    mark_first_payments,
    with_first_payment_flag,
)
from claimtally.operators.matching import Matcher
from claimtally.operators.narrowing import BatchKeys
from claimtally.operators.ownership import with_stamps
from claimtally.operators.rulebook import PaymentMethods, Rulebook
from claimtally.operators.skew import GroupSizes, group_sizes
from claimtally.operators.timeline import PAYMENT_COLUMNS, Timeline
from claimtally.policy import (
    STANDARD_COMMISSION,
    STANDARD_OWNERSHIP,
    CommissionPolicy,
    OwnershipPolicy,
)
from claimtally.sources.schemas import (
    ACCEPTED_PAYMENTS,
    ARRANGEMENTS,
    COMMISSION_RESULTS,
    COMMISSION_RULES,
    FIRST_PAYMENTS,
    METHOD_CATEGORIES,
    METHOD_MAPPINGS,
    OWNERSHIP,
    PAYMENT_STAMPS,
    PAYMENTS,
    PROMISES,
    QUARANTINED_PAYMENTS,
    RATES,
    SCORING_RULES,
    Table,
)
from claimtally.sources.scratch import materialize
from claimtally.sources.state import Snapshot, Transaction

_PRICING_TABLES = (
    PAYMENTS,
    QUARANTINED_PAYMENTS,
    PAYMENT_STAMPS,
    OWNERSHIP,
    METHOD_MAPPINGS,
    METHOD_CATEGORIES,
    RATES,
)
_ALL_DATES_PRICED = "commission_results.all_dates"


def read_methods(tables: Snapshot) -> PaymentMethods:
    return PaymentMethods(tables.read(METHOD_MAPPINGS), tables.read(METHOD_CATEGORIES))


def read_rulebook(tables: Snapshot) -> Rulebook:
    return Rulebook(read_methods(tables), tables.read(SCORING_RULES))


def read_timeline(
    tables: Snapshot, policy: OwnershipPolicy = STANDARD_OWNERSHIP
) -> Timeline:
    return Timeline(tables.read(PROMISES), tables.read(PAYMENTS), policy)


def read_matcher(
    tables: Snapshot, run_ts: datetime, policy: OwnershipPolicy = STANDARD_OWNERSHIP
) -> Matcher:
    """Build a matcher for all promises and payments, using the current rulebook."""
    return Matcher(
        read_timeline(tables, policy),
        tables.read(ARRANGEMENTS),
        read_rulebook(tables),
        run_ts,
    )


def build_batch_matcher(
    tables: Snapshot,
    run_ts: datetime,
    promises: DataFrame,
    payments: DataFrame,
    policy: OwnershipPolicy,
) -> Matcher:
    """Build a matcher for the given promises and payments, using the current rulebook."""
    arrangements = _filter_to_batch_matters(
        tables.read(ARRANGEMENTS), promises, spread_by="end_ts"
    )
    return Matcher(
        Timeline(promises, payments, policy),
        arrangements,
        read_rulebook(tables),
        run_ts,
    )


def read_for_batch(
    tables: Snapshot, table: Table, batch: DataFrame, key: str = "matter_id"
) -> DataFrame:
    """Read the rows of a keyed table that match the batch on `key`. May return a superset."""
    return _read_by_keys(tables, table, BatchKeys(batch, key))


def read_and_materialize(
    tables: Snapshot, table: Table, keys: BatchKeys, columns: list[str]
) -> DataFrame:
    """Read `columns` for a superset of the rows matching `keys`, materializing small results for reuse."""
    df = _read_by_keys(tables, table, keys).select(columns)
    return materialize(df) if keys.is_dwarfed_by(df) else df


def read_ownership_for_payments(
    tables: Snapshot, payments: DataFrame, source_keys: BatchKeys | None = None
) -> DataFrame:
    """Read a superset of the ownership rows for `payments`, materializing small results for reuse."""
    return read_and_materialize(
        tables,
        OWNERSHIP,
        BatchKeys(payments, "payment_id", source_keys),
        OWNERSHIP.columns,
    )


def read_payments_for_batch(tables: Snapshot, batch: DataFrame) -> DataFrame:
    """Read the payments for the batch's matters. May return a superset."""
    return _filter_to_batch_matters(
        tables.read(PAYMENTS).select(PAYMENT_COLUMNS), batch, spread_by="payment_id"
    )


def read_promises_for_batch(tables: Snapshot, batch: DataFrame) -> DataFrame:
    """Read the promises for the batch's matters. May return a superset."""
    return _filter_to_batch_matters(tables.read(PROMISES), batch, spread_by="ptp_id")


def stamped_payments(tables: Snapshot) -> DataFrame:
    """Return payments with the latest owner and commissionable amount assigned by ownership runs."""
    payments = tables.read(PAYMENTS)
    if not tables.stores(PAYMENT_STAMPS):
        return payments
    return with_stamps(payments, tables.read(PAYMENT_STAMPS))


def payments_to_price(
    tables: Snapshot,
    first_date: date | None = None,
    last_date: date | None = None,
    matter_sizes: GroupSizes | None = None,
) -> DataFrame:
    """Return commissionable payments in a cycle date range, enriched with all pricing inputs.

    Pass precomputed `matter_sizes` for the payments to skip the scan that estimates them.
    """
    cycle_payments = _read_payments_in_date_range(tables, first_date, last_date)
    # Fail fast on a missing lookup table, before scanning any payments.
    methods = read_methods(tables)
    rates = tables.read(RATES)
    sizes = matter_sizes or group_sizes(cycle_payments, "matter_id")
    if first_date or last_date:
        payment_keys = BatchKeys(cycle_payments, "payment_id")
        flagged = with_first_payment_flag(
            cycle_payments, _read_first_payment_times(tables, cycle_payments), sizes
        )
    else:
        payment_keys = None
        flagged = mark_first_payments(
            cycle_payments, get_first_payments(cycle_payments, sizes)
        )
    if tables.stores(PAYMENT_STAMPS):
        flagged = with_stamps(
            flagged, _read_by_keys(tables, PAYMENT_STAMPS, payment_keys)
        )
    ownership = _read_by_keys(tables, OWNERSHIP, payment_keys)
    return build_commission_inputs(flagged, ownership, methods, rates)


def read_priced_payments(tables: Snapshot, accept_stored: bool = False) -> DataFrame:
    """Return `payments_to_price` for all dates, with `commission` computed under the standard policy.

    Callers that only need the COMMISSION_RESULTS columns can set `accept_stored`. Stored results are then reused
    if a single run priced all dates under that policy and neither its inputs nor its results have changed since.
    """
    if accept_stored and (stored_fingerprint := tables.mark(_ALL_DATES_PRICED)):
        if stored_fingerprint == _append_results_fingerprint(
            tables, compute_pricing_fingerprint(tables, STANDARD_COMMISSION)
        ):
            return tables.read(COMMISSION_RESULTS)
    return payments_to_price(tables).withColumn("commission", commission())


def compute_pricing_fingerprint(tables: Snapshot, policy: CommissionPolicy) -> str:
    """Return a fingerprint that changes whenever a pricing input table or the policy changes."""
    return f"{tables.fingerprint(*_PRICING_TABLES)} {policy}"


def mark_all_dates_priced(transaction: Transaction, pricing_fingerprint: str) -> None:
    """Mark the stored commission as complete for the `pricing_fingerprint` taken at the start of the run."""
    transaction.set_mark(
        _ALL_DATES_PRICED, _append_results_fingerprint(transaction, pricing_fingerprint)
    )


def read_commission_policies(
    tables: Snapshot,
) -> Iterator[tuple[int, CommissionPolicy]]:
    """Yield the ID and policy of each stored commission rule set, newest first."""
    for row in (
        tables.read(COMMISSION_RULES).orderBy(F.desc("rule_set_id")).toLocalIterator()
    ):
        settings = row.asDict()
        yield settings.pop("rule_set_id"), CommissionPolicy(**settings)


def _append_results_fingerprint(tables: Snapshot, pricing_fingerprint: str) -> str:
    return f"{pricing_fingerprint} {tables.fingerprint(COMMISSION_RESULTS)}"


def _read_by_keys(tables: Snapshot, table: Table, keys: BatchKeys | None) -> DataFrame:
    return (
        tables.read(table, partial(keys.narrowed, spread_by=table.key[0]))
        if keys
        else tables.read(table)
    )


def _read_first_payment_times(tables: Snapshot, payments: DataFrame) -> DataFrame:
    if tables.stores(FIRST_PAYMENTS):
        return read_for_batch(tables, FIRST_PAYMENTS, payments)
    return get_first_payment_times(read_for_batch(tables, PAYMENTS, payments))


def _filter_to_batch_matters(
    df: DataFrame, batch: DataFrame, spread_by: str
) -> DataFrame:
    """Filter a much larger table to the batch's matters and materialize it, since matching reads it repeatedly."""
    matter_keys = BatchKeys(batch, "matter_id")
    return (
        materialize(*matter_keys.narrowed([df], spread_by))
        if matter_keys.is_dwarfed_by(df)
        else df
    )


def _read_payments_in_date_range(
    tables: Snapshot, first_date: date | None, last_date: date | None
) -> DataFrame:
    if not tables.stores(PAYMENTS):
        return filter_cycle_payments(tables.read(PAYMENTS), first_date, last_date)
    accepted = tables.read_dates(ACCEPTED_PAYMENTS, first_date, last_date)
    payments = accepted.unionByName(tables.read(QUARANTINED_PAYMENTS)).select(
        PAYMENTS.columns
    )
    return filter_cycle_payments(payments, first_date, last_date)
