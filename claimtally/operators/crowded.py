"""Exact matching for skewed matters with too many promises and payments to enumerate every pair.

Promises must have the columns of `Timeline.terms`. Promise and payment timestamps must be non-null.
A group is the set of rows that share a `matter_id` and the same values in the `alike` columns.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.functions.money import AMOUNT_UPPER_BOUND, CENT
from claimtally.operators.intervals import join_points_to_intervals
from claimtally.operators.ordering import (
    IdSequence,
    OrderedGroups,
    running_sum,
    with_consecutive_ids,
)
from claimtally.operators.range_search import search_ranges
from claimtally.operators.skew import group_sizes, join_lookup
from claimtally.sources.scratch import materialize
from claimtally.tuning import DENSE_GROUP_ROWS

_ONE_MICROSECOND = timedelta(microseconds=1)


def leading_pairs(
    promises: DataFrame, payments: DataFrame, alike: Sequence[str], window: timedelta
) -> DataFrame:
    """Return candidate pairs whose promise may be the earliest in its group that the payment fulfills.

    A promise is dominated by an earlier one in its group with an equal or lower required amount. It is a
    candidate only after the dominator expires, or on its own day if the dominator is from an earlier day.
    This typically leaves about log n of a group's n active promises to compare with each payment.
    Steadily decreasing amounts prevent pruning, so those groups fall back to a sort-based range search,
    which costs more per row but generates no extra pairs.
    """
    promise_date = F.to_date("ptp_ts")
    end_of_day = F.date_add(promise_date, 1).cast("timestamp_ntz") - _ONE_MICROSECOND
    dominator_expiry = F.col("shadow.expires_ts")
    intervals = F.stack(
        F.lit(2),
        F.greatest("ptp_ts", dominator_expiry + _ONE_MICROSECOND),
        F.col("expires_ts"),
        F.when(F.to_date("shadow.ptp_ts") < promise_date, F.col("ptp_ts")),
        F.least(end_of_day, dominator_expiry),
    )
    with_dominator = _with_preceding_dominator(
        promises,
        alike,
        ["ptp_ts", "ptp_id"],
        _required_amount(),
        ["ptp_ts", "expires_ts"],
    )
    candidates = with_dominator.select(
        *promises.columns, intervals.alias("since", "until")
    )
    group_key = F.struct("matter_id", *alike)
    candidates = materialize(
        candidates.filter("since <= until").withColumn("kind", group_key)
    )

    def join_payments(intervals: DataFrame) -> DataFrame:
        intervals = intervals.drop("kind")
        return join_points_to_intervals(
            payments,
            intervals,
            "matter_id",
            "payment_ts",
            window,
            spread_by="payment_id",
        )

    dense_groups = materialize(_find_high_overlap_kinds(candidates))
    if dense_groups.isEmpty():
        return join_payments(candidates)
    sparse = join_lookup(
        candidates, dense_groups, "kind", "left_anti", spread_by="ptp_id"
    )
    dense = join_lookup(
        promises.withColumn("kind", group_key),
        dense_groups,
        "kind",
        "left_semi",
        spread_by="ptp_id",
    )
    return join_payments(sparse).unionByName(
        _find_earliest_pairs(dense.drop("kind"), payments, alike, window)
    )


def closest_pairs(
    promises: DataFrame,
    payments: DataFrame,
    promise_group_cols: Sequence[str],
    payment_group_cols: Sequence[str],
    window: timedelta,
) -> DataFrame:
    """Return pairs with no dominating row between them, from either the payment or the promise side.

    A promise is dominated by a later one in its group with an equal or lower `promised` amount, and a
    payment by an earlier one in its group with an equal or higher amount. Any window and tolerance that
    accept a dominated pair also accept the pair that dominates it.
    """
    newest_first = [F.desc("ptp_ts"), "ptp_id"]
    with_dominator = _with_preceding_dominator(
        promises, promise_group_cols, newest_first, F.col("promised"), ["ptp_ts"]
    )
    until = F.least("expires_ts", F.col("shadow.ptp_ts") - _ONE_MICROSECOND)
    intervals = with_dominator.select(
        *promises.columns, F.col("ptp_ts").alias("since"), until.alias("until")
    )
    payment_pairs = join_points_to_intervals(
        payments, intervals, "matter_id", "payment_ts", window, spread_by="payment_id"
    )

    with_dominator = _with_preceding_dominator(
        payments,
        payment_group_cols,
        ["payment_ts", "payment_id"],
        -_paid_amount(),
        ["payment_ts"],
    )
    since = F.greatest(
        F.col("payment_ts") - window, F.col("shadow.payment_ts") + _ONE_MICROSECOND
    )
    intervals = with_dominator.select(
        *payments.columns, since.alias("since"), F.col("payment_ts").alias("until")
    )
    promise_pairs = join_points_to_intervals(
        promises, intervals, "matter_id", "ptp_ts", window, spread_by="ptp_id"
    )
    return payment_pairs.unionByName(promise_pairs)


def counted_pairs(
    promises: DataFrame, payments: DataFrame, alike: Sequence[str], amount_ok: bool
) -> DataFrame:
    """Return the earliest pair matching `amount_ok`, with the count `n_pairs`, per promise and payment group."""
    keys = ["matter_id", *alike]
    level, bound = (
        (-_paid_amount(), -_required_amount())
        if amount_ok
        else (_paid_amount(), _required_amount() - CENT)
    )
    payment_groups = payments.select(keys).distinct()
    queries = join_lookup(
        promises, payment_groups, "matter_id", spread_by="ptp_id"
    ).select(
        *keys,
        F.col("ptp_ts").alias("since"),
        F.col("expires_ts").alias("until"),
        bound.alias("bound"),
        F.struct(*promises.columns).alias("search"),
    )
    payload_cols = [
        name
        for name in payments.columns
        if name not in ("payment_ts", "payment_id", "matter_id")
    ]
    events = payments.select(
        *keys,
        F.col("payment_ts").alias("time"),
        level.alias("level"),
        F.struct("payment_ts", "payment_id", *payload_cols).alias("event"),
    )
    matches = search_ranges(queries, events, keys)
    return matches.select("search.*", "event.*", F.col("n_events").alias("n_pairs"))


def aggregate_pairs(
    promises: DataFrame, payments: DataFrame, alike: Sequence[str], window: timedelta
) -> DataFrame:
    """Return the earliest fulfilled promise and `n_pairs` per payment, promise group and window segment.

    The window is divided at the start of the payment's day and just before its `split` (timestamp, id).
    """
    window_start, day_start, window_end = _window_bounds(window)
    split_key = _sort_key(F.col("split.promise_time"), F.col("split.promise_id"))
    boundaries = F.sort_array(F.array(window_start, day_start, split_key, window_end))
    ranges = [
        (boundaries[index], boundaries[index + 1], _paid_amount()) for index in range(3)
    ]
    return _search_promises(promises, payments, alike, ranges)


def _find_high_overlap_kinds(intervals: DataFrame) -> DataFrame:
    """Return each `kind` whose peak number of overlapping intervals exceeds `DENSE_GROUP_ROWS`."""
    endpoints = F.stack(
        F.lit(2), F.col("since"), F.lit(1), F.col("until") + _ONE_MICROSECOND, F.lit(-1)
    )
    deltas = intervals.select("kind", endpoints.alias("time", "step"))
    deltas = deltas.groupBy("kind", "time").agg(F.sum("step").alias("step"))
    ordered = OrderedGroups.of(
        deltas, ["kind"], ["time"], [group_sizes(intervals, "kind")]
    )
    overlaps = ordered.with_running(n_spans=running_sum("step")).rows
    return (
        overlaps.filter(F.col("n_spans") > DENSE_GROUP_ROWS.of(intervals.sparkSession))
        .select("kind")
        .distinct()
    )


def _find_earliest_pairs(
    promises: DataFrame, payments: DataFrame, alike: Sequence[str], window: timedelta
) -> DataFrame:
    """Find the earliest, earliest fulfilled and earliest same-day fulfilled promise per payment and group."""
    window_start, day_start, window_end = _window_bounds(window)
    criteria = [
        (window_start, F.lit(AMOUNT_UPPER_BOUND)),
        (window_start, _paid_amount()),
        (day_start, _paid_amount()),
    ]
    matches = _search_promises(
        promises,
        payments,
        alike,
        [(since, window_end, bound) for since, bound in criteria],
    )
    return matches.drop("n_pairs").distinct()


def _search_promises(
    promises: DataFrame,
    payments: DataFrame,
    alike: Sequence[str],
    ranges: Sequence[tuple[Column, ...]],
) -> DataFrame:
    """Return the earliest matching promise and the match count `n_pairs` per payment, group and range.

    Each range is a tuple of (start sort key, end sort key, maximum required amount).
    """
    keys = ["matter_id", *alike]
    range_structs = [
        F.struct(
            F.lit(index).alias("part"),
            since.alias("since"),
            until.alias("until"),
            bound.alias("bound"),
        )
        for index, (since, until, bound) in enumerate(ranges)
    ]
    queries = (
        join_lookup(
            payments,
            promises.select(keys).distinct(),
            "matter_id",
            spread_by="payment_id",
        )
        .select("*", F.inline(F.array(*range_structs)))
        .select(
            *keys,
            "since",
            "until",
            "bound",
            F.struct(*payments.columns, "part").alias("search"),
        )
    )
    payload_cols = [
        name
        for name in promises.columns
        if name not in ("ptp_ts", "ptp_id", "matter_id")
    ]
    events = promises.select(
        *keys,
        _sort_key(F.col("ptp_ts"), F.col("ptp_id"), is_promise=True).alias("time"),
        _required_amount().alias("level"),
        F.struct("ptp_ts", "ptp_id", *payload_cols).alias("event"),
    )
    matches = search_ranges(queries, events, keys)
    return matches.select(
        "search.*", "event.*", F.col("n_events").alias("n_pairs")
    ).drop("part")


def _sort_key(
    timestamp: Column, ptp_id: Column | None = None, is_promise: bool = False
) -> Column:
    """Build a promise sort key. A key without an id sorts before all promises with the same timestamp."""
    fields = {
        "time": timestamp,
        "id": F.lit(ptp_id).cast("long"),
        "is_promise": F.lit(is_promise),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _window_bounds(window: timedelta) -> tuple[Column, Column, Column]:
    """Return sort keys for a payment's lookback window: its start, the start of its same-day part, and its end."""
    payment_ts = F.col("payment_ts")
    day_start = F.greatest(
        payment_ts - window, F.to_date(payment_ts).cast("timestamp_ntz")
    )
    return (
        _sort_key(payment_ts - window),
        _sort_key(day_start),
        _sort_key(payment_ts + _ONE_MICROSECOND),
    )


def _with_preceding_dominator(
    df: DataFrame,
    alike: Sequence[str],
    order: Sequence[Column | str],
    level: Column,
    columns: list[str],
) -> DataFrame:
    """Add a `shadow` struct with `columns` from the group's nearest preceding row of equal or lower `level`."""
    keys = ["matter_id", *alike]
    numbered = with_consecutive_ids(df, [*keys, *order], IdSequence("position"))
    reverse_position = -F.col("position")
    queries = numbered.select(
        *keys,
        (reverse_position + 1).alias("since"),
        F.lit(0).alias("until"),
        level.alias("bound"),
        F.struct("position").alias("search"),
    )
    events = numbered.select(
        *keys,
        reverse_position.alias("time"),
        level.alias("level"),
        F.struct(reverse_position, *columns).alias("event"),
    )
    dominators = search_ranges(queries, events, keys).select(
        "search.position", F.col("event").alias("shadow")
    )
    return numbered.join(dominators, "position", "left")


def _paid_amount() -> Column:
    """Return the paid amount, replacing null with a sentinel too low to fulfill any promise."""
    return F.coalesce("amount", F.lit(-AMOUNT_UPPER_BOUND))


def _required_amount() -> Column:
    """Return the required amount, replacing null with a sentinel too high for any payment to meet."""
    return F.coalesce("amount_needed", F.lit(AMOUNT_UPPER_BOUND))
