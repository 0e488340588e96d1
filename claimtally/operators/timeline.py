"""Time-range joins between each matter's promises and payments."""

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.functions.labels import is_true
from claimtally.functions.money import share_rounded_up
from claimtally.functions.times import period_number
from claimtally.operators import crowded
from claimtally.operators.ordering import (
    OrderedGroups,
    first_in_group,
    running_count,
    running_max,
)
from claimtally.operators.skew import (
    Grid,
    GroupSizes,
    broadcast_if_small,
    group_sizes_of_each,
)
from claimtally.policy import STANDARD_OWNERSHIP, OwnershipPolicy
from claimtally.sources.scratch import materialize
from claimtally.tuning import BROADCAST_KEYS, DENSE_GROUP_ROWS, HOT_KEY_ROWS

PAYMENT_COLUMNS = ["payment_id", "matter_id", "payment_ts", "amount"]

_IS_SKEWED_COLUMN = "_is_crowded"


def promised_amount() -> Column:
    """Return the smaller of the first and monthly amounts, since paying a share of either is enough."""
    return F.least("first_payment", "monthly_amount")


class Timeline:
    """Promises and payments for all matters, with skew-aware joins based on each matter's size.

    A hot matter, such as a suspense account, is salted across a grid of tasks. If one side has few
    rows, each row on the other side is compared with only those few. A matter with many rows on both
    sides is called "crowded": `pairs` also buckets it by time, and all other methods avoid generating
    its full set of pairs.

    A `promises` argument must contain rows from `terms`, and a `payments` argument can be any subset
    of this timeline's payments. Both may have extra columns.
    """

    def __init__(
        self,
        promises: DataFrame,
        payments: DataFrame,
        policy: OwnershipPolicy = STANDARD_OWNERSHIP,
    ):
        self.promises = promises
        self.payments = payments.select(PAYMENT_COLUMNS)
        self.policy = policy

    @cached_property
    def _sizes(self) -> list[GroupSizes]:
        return group_sizes_of_each(
            [self.promises, self.payments], ["matter_id"], self._small_rows
        )

    @property
    def _small_rows(self) -> int:
        spark = self.promises.sparkSession
        return min(HOT_KEY_ROWS.of(spark), DENSE_GROUP_ROWS.of(spark))

    @property
    def promise_sizes(self) -> GroupSizes:
        return self._sizes[0]

    @property
    def payment_sizes(self) -> GroupSizes:
        return self._sizes[1]

    @cached_property
    def has_crowded(self) -> bool:
        if self.payment_sizes.is_complete:
            return bool(self._listed_crowded)
        return not self._all_crowded.isEmpty()

    def ordinary_part(self) -> "Timeline":
        """Return a timeline that excludes crowded matters."""
        if not self.has_crowded:
            return self
        return Timeline(*self._of_ordinary(self.promises, self.payments), self.policy)

    def crowded_part(self) -> "Timeline":
        return Timeline(*self._of_crowded(self.promises, self.payments), self.policy)

    @property
    def has_large(self) -> bool:
        return bool(self.payment_sizes.largest.keys() - {None})

    def small_part(self) -> "Timeline":
        """Return the matters whose combined promise and payment count is too low to be hot or crowded."""
        subset = self._by_size(large=False)
        subset._sizes = [
            replace(sizes, largest={}, is_complete=True) for sizes in self._sizes
        ]
        return subset

    def large_part(self) -> "Timeline":
        """Return the matters not in `small_part`, materialized because matching reads them repeatedly."""
        large = self._by_size(large=True)
        subset = Timeline(
            materialize(large.promises), materialize(large.payments), self.policy
        )
        subset._sizes = self._sizes
        return subset

    def terms(self, *columns: Column | str, allow_copies: bool = False) -> DataFrame:
        """Return deduplicated promises with the given columns, `expires_ts` and `amount_needed`.

        `allow_copies` skips deduplication to avoid a shuffle, unless a matter has so many promises
        that it could contain a large number of duplicates.
        """
        amount_needed = share_rounded_up(
            promised_amount(), self.policy.min_paid_share
        ).alias("amount_needed")
        terms = self.promises.select(
            "ptp_id", "matter_id", "ptp_ts", amount_needed, *columns
        )
        if not allow_copies or self._with_many(self.promise_sizes):
            terms = terms.distinct()
        return terms.withColumn("expires_ts", F.col("ptp_ts") + self.policy.window)

    def in_matter_order(self, df: DataFrame, *order_by: Column | str) -> OrderedGroups:
        """Order rows within each matter. `df` must derive from this timeline's promises and payments."""
        return OrderedGroups.of(df, ["matter_id"], order_by, self._sizes)

    def pairs(
        self,
        promises: DataFrame,
        payments: DataFrame | None = None,
        matters: DataFrame | None = None,
    ) -> DataFrame:
        """Join each promise to its matter's payments within the promise window, and add `amount_ok`.

        `matters` (one row per matter) filters the pairs and adds its columns without an extra shuffle.
        """
        payments = self._or_all(payments)
        join_keys = ["matter_id"]
        if self.has_crowded:
            promises, payments = self._flagged(promises, payments)
            periods = F.sequence(self._period("ptp_ts"), self._period("expires_ts"))
            promises = promises.withColumn("_period", F.explode(periods)).drop(
                _IS_SKEWED_COLUMN
            )
            payments = payments.withColumn("_period", self._period("payment_ts")).drop(
                _IS_SKEWED_COLUMN
            )
            join_keys.append("_period")

        grid = Grid.of(*self._sizes)
        promises = grid.left(promises, "ptp_id")
        payments = grid.right(payments, "payment_id")
        if matters is not None:
            promises = promises.join(
                grid.everywhere(matters), ["matter_id", *grid.axes]
            )
        # Broadcasting either side would defeat the salting and run the join in the few scan tasks.
        joined = payments.join(promises.hint("merge"), [*join_keys, *grid.axes]).drop(
            *grid.axes, "_period"
        )
        in_window = F.col("payment_ts").between(F.col("ptp_ts"), F.col("expires_ts"))
        return _with_amount_flag(joined.filter(in_window))

    def leading_pairs(
        self,
        promises: DataFrame,
        alike: Sequence[str],
        payments: DataFrame | None = None,
        matters: DataFrame | None = None,
    ) -> DataFrame:
        """Return each payment's candidate rows from `pairs`; other rows may be omitted.

        Within each group of promises with the same `alike` values, the candidates are the payment's
        earliest promise, the earliest it keeps, and the earliest same-day promise it keeps.
        """
        payments = self._or_all(payments)
        ordinary_pairs = self.pairs(*self._of_ordinary(promises, payments), matters)
        if not self.has_crowded:
            return ordinary_pairs

        promises, payments = self._of_crowded(promises, payments)
        if matters is not None:
            promises = materialize(
                self.promise_sizes.join(promises, matters, spread_by="ptp_id")
            )
        skewed_pairs = crowded.leading_pairs(
            promises, payments, alike, self.policy.window
        )
        return ordinary_pairs.unionByName(_with_amount_flag(skewed_pairs))

    def closest_pairs(
        self,
        promises: DataFrame,
        payments: DataFrame,
        promise_group_cols: Sequence[str],
        payment_group_cols: Sequence[str],
    ) -> DataFrame:
        """Return enough of `pairs` to tell which rows still match each group under any stricter policy.

        `promises` must include `promised`, the smaller of its two amounts. Pairs may be duplicated.
        """
        ordinary_pairs = self.pairs(*self._of_ordinary(promises, payments))
        if not self.has_crowded:
            return ordinary_pairs
        skewed_dfs = self._of_crowded(promises, payments)
        skewed_pairs = crowded.closest_pairs(
            *skewed_dfs, promise_group_cols, payment_group_cols, self.policy.window
        )
        return ordinary_pairs.unionByName(_with_amount_flag(skewed_pairs))

    def counted_pairs(
        self,
        promises: DataFrame,
        alike: Sequence[str] = (),
        payments: DataFrame | None = None,
        include_underpayments: bool = False,
    ) -> DataFrame:
        """Return `pairs` rows with `amount_ok` (all if `include_underpayments`), weighted by `n_pairs`.

        A promise's earliest qualifying payment may represent later ones with the same `alike` values,
        and its earliest underpayment may represent all of its underpayments.
        """
        payments = self._or_all(payments)
        ordinary_pairs = self.pairs(*self._of_ordinary(promises, payments)).withColumn(
            "n_pairs", F.lit(1)
        )
        if not include_underpayments:
            ordinary_pairs = ordinary_pairs.filter("amount_ok")
        if not self.has_crowded:
            return ordinary_pairs

        promises, payments = self._of_crowded(promises, payments)
        skewed_pairs = crowded.counted_pairs(promises, payments, alike, amount_ok=True)
        if include_underpayments:
            skewed_pairs = skewed_pairs.unionByName(
                crowded.counted_pairs(promises, payments, (), amount_ok=False)
            )
        return ordinary_pairs.unionByName(_with_amount_flag(skewed_pairs))

    def keeping_payments(
        self, promises: DataFrame, payments: DataFrame | None = None
    ) -> DataFrame:
        """Return kept promises with their first qualifying payment: `payment_id`, `kept_ts`, `kept_amount`."""
        pairs = self.counted_pairs(promises, payments=payments)
        earliest = first_in_group(pairs, ["ptp_id"], ["payment_ts", "payment_id"])
        earliest = earliest.withColumnsRenamed(
            {"payment_ts": "kept_ts", "amount": "kept_amount"}
        )
        return earliest.select(
            *promises.columns, "payment_id", "kept_ts", "kept_amount"
        )

    def with_kept_ts(
        self, promises: DataFrame, payments: DataFrame | None = None
    ) -> DataFrame:
        """Add `kept_ts`, the time each promise was kept, or null if it was not."""
        pairs = self.counted_pairs(promises, payments=payments)
        kept_times = pairs.groupBy("ptp_id").agg(F.min("payment_ts").alias("kept_ts"))
        return promises.join(kept_times, "ptp_id", "left")

    def baselines(self) -> DataFrame:
        """Return each matter's largest payment strictly before its latest promise as `previous_amount`."""
        latest_promises = self.promises.groupBy("matter_id").agg(
            F.max("ptp_ts").alias("latest_ptp_ts")
        )
        return (
            self.payment_sizes.join(
                self.payments, latest_promises, spread_by="payment_id"
            )
            .filter(F.col("payment_ts") < F.col("latest_ptp_ts"))
            .groupBy("matter_id")
            .agg(F.max("amount").alias("previous_amount"))
        )

    def baselines_per_batch(self) -> DataFrame:
        """Compute `baselines` separately for each batch of promises, with `n_prior` and `previous_ts`.

        A join would duplicate each payment for every later batch, so batches and payments are unioned
        and sorted by time, and the baselines come from running aggregates.
        """
        batches = (
            self.promises.groupBy("matter_id", F.col("loaded_ts").alias("batch_ts"))
            .agg(F.max("ptp_ts").alias("time"))
            .dropna()
        )
        payments = self.payments.dropna(subset=["matter_id", "payment_ts"])
        events = batches.unionByName(
            payments.withColumnRenamed("payment_ts", "time"), allowMissingColumns=True
        )
        is_payment = F.col("payment_id").isNotNull()
        cumulative = self.in_matter_order(
            events, "time", "payment_id", "batch_ts"
        ).with_running(
            n_prior=running_count(is_payment),
            previous_amount=running_max("amount"),
            previous_ts=running_max(F.when(is_payment, F.col("time"))),
        )
        return cumulative.rows.filter(~is_payment & (F.col("n_prior") > 0)).select(
            "batch_ts",
            "matter_id",
            F.col("time").alias("latest_ptp_ts"),
            "n_prior",
            "previous_amount",
            "previous_ts",
        )

    def _by_size(self, large: bool) -> "Timeline":
        promises, payments = (
            df.dropna(subset="matter_id") for df in (self.promises, self.payments)
        )
        if self.payment_sizes.is_complete:
            size_filter = self.payment_sizes.is_in(self.payment_sizes.largest) == large
            return Timeline(
                promises.filter(size_filter), payments.filter(size_filter), self.policy
            )
        join_type = "left_semi" if large else "left_anti"
        promises = self.promise_sizes.join(
            promises, self._all_large, join_type, spread_by="ptp_id"
        )
        payments = self.payment_sizes.join(
            payments, self._all_large, join_type, spread_by="payment_id"
        )
        return Timeline(promises, payments, self.policy)

    @cached_property
    def _all_large(self) -> DataFrame:
        """Large matter IDs as a DataFrame, used when there are too many to collect to the driver."""
        matter_ids = self.promises.select("matter_id").union(
            self.payments.select("matter_id")
        )
        large_matters = (
            matter_ids.groupBy("matter_id")
            .count()
            .filter(F.col("count") > self._small_rows)
        )
        return broadcast_if_small(
            materialize(large_matters.select("matter_id")), limit=BROADCAST_KEYS
        )

    def _with_many(self, sizes: GroupSizes) -> set[int]:
        threshold = DENSE_GROUP_ROWS.of(self.promises.sparkSession)
        return {
            matter_id for matter_id, count in sizes.largest.items() if count > threshold
        } - {None}

    @cached_property
    def _listed_crowded(self) -> set[int]:
        return self._with_many(self.promise_sizes) & self._with_many(self.payment_sizes)

    @cached_property
    def _all_crowded(self) -> DataFrame:
        """Crowded matter IDs as a DataFrame, used when there are too many large matters to collect."""
        threshold = DENSE_GROUP_ROWS.of(self.promises.sparkSession)
        promise_keys, payment_keys = (
            df.groupBy("matter_id")
            .count()
            .filter(F.col("count") > threshold)
            .select("matter_id")
            for df in (self.promises, self.payments)
        )
        skewed_keys = materialize(
            promise_keys.join(payment_keys, "matter_id").withColumn(
                _IS_SKEWED_COLUMN, F.lit(True)
            )
        )
        return broadcast_if_small(skewed_keys, limit=BROADCAST_KEYS)

    def _flagged(
        self, promises: DataFrame, payments: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        if self.payment_sizes.is_complete:
            is_skewed = self.payment_sizes.is_in(self._listed_crowded)
        else:
            promises = self.promise_sizes.join(
                promises, self._all_crowded, "left", spread_by="ptp_id"
            )
            payments = self.payment_sizes.join(
                payments, self._all_crowded, "left", spread_by="payment_id"
            )
            is_skewed = is_true(_IS_SKEWED_COLUMN)
        return promises.withColumn(_IS_SKEWED_COLUMN, is_skewed), payments.withColumn(
            _IS_SKEWED_COLUMN, is_skewed
        )

    def _period(self, ts_col: str) -> Column:
        """Return the time bucket to join on: window-length periods for crowded matters, otherwise 0."""
        return F.when(
            F.col(_IS_SKEWED_COLUMN),
            period_number(ts_col, max(self.policy.window_days, 1)),
        ).otherwise(0)

    def _or_all(self, payments: DataFrame | None) -> DataFrame:
        return self.payments if payments is None else payments

    def _of_crowded(
        self, promises: DataFrame, payments: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        flagged = self._flagged(promises, payments)
        promises, payments = (
            df.filter(_IS_SKEWED_COLUMN).drop(_IS_SKEWED_COLUMN) for df in flagged
        )
        return promises.dropna(subset="ptp_ts"), payments.dropna(subset="payment_ts")

    def _of_ordinary(
        self, promises: DataFrame, payments: DataFrame
    ) -> tuple[DataFrame, ...]:
        flagged = self._flagged(promises, payments)
        return tuple(
            df.filter(~F.col(_IS_SKEWED_COLUMN)).drop(_IS_SKEWED_COLUMN)
            for df in flagged
        )


def _with_amount_flag(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "amount_ok", is_true(F.col("amount") >= F.col("amount_needed"))
    )
