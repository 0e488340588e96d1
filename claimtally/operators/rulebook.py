"""Look up payment method categories and claim scoring rules."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.functions.text import normalize_method
from claimtally.operators.skew import fits_broadcast, join_using


class PaymentMethods:
    """Lookup from payment methods to their categories.

    Both active and inactive mappings apply. Names that differ only in case or trailing spaces
    normalize to the same method, so a method can have multiple categories.
    """

    def __init__(self, mappings: DataFrame, categories: DataFrame):
        self._mappings = mappings
        self.by_name = (
            mappings.groupBy(
                normalize_method("payment_method").alias("method_key"), "category_id"
            )
            .agg(F.bool_or("is_active").alias("mapping_active"))
            .join(categories, "category_id")
        )

    @cached_property
    def are_few(self) -> bool:
        return fits_broadcast(self._mappings)

    def with_category(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the category columns for `payment_method`, producing one row per matching category."""
        return self._look_up(df, self.by_name, how)

    def with_preferred_category(self, df: DataFrame) -> DataFrame:
        """Add the `category_id` with the lowest `priority` value for `payment_method`, or null if unmapped."""
        preferred = self.by_name.groupBy("method_key").agg(
            F.min_by("category_id", F.struct("priority", "category_id")).alias(
                "category_id"
            )
        )
        return self._look_up(df, preferred, "left")

    def with_debit_order_flag(self, df: DataFrame) -> DataFrame:
        """Add `is_debit_order`: true if any category of the method is a debit order, null if unmapped."""
        flags = self.by_name.groupBy("method_key").agg(
            F.bool_or("is_debit_order").alias("is_debit_order")
        )
        return self._look_up(df, flags, "left")

    def with_mapped_flag(self, df: DataFrame) -> DataFrame:
        """Add `method_mapped`, indicating whether `payment_method` has a category."""
        is_mapped = F.col("is_debit_order").isNotNull()
        flagged = self.with_debit_order_flag(df).withColumn("method_mapped", is_mapped)
        return flagged.drop("is_debit_order")

    def _look_up(self, df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        keyed = df.withColumn("method_key", normalize_method("payment_method"))
        return keyed.join(_maybe_broadcast(lookup, self.are_few), "method_key", how)


class Rulebook:
    """Payment methods and their scoring rules. Active rules apply regardless of their effective dates."""

    def __init__(self, methods: PaymentMethods, rules: DataFrame):
        self.methods = methods
        self.rules = rules
        self._active_rules = rules.filter("is_active").drop("is_active", "rule_name")

    @cached_property
    def _has_few_rules(self) -> bool:
        return fits_broadcast(self._active_rules)

    def with_rules(
        self, df: DataFrame, amount: str = "amount", how: str = "inner"
    ) -> DataFrame:
        """Join active rules on category, settlement flag and amount range, producing one row per match."""
        rules = _maybe_broadcast(self._active_rules, self._has_few_rules)
        in_band = _is_within_band(
            F.col(amount), F.col("min_amount"), F.col("max_amount")
        )
        return join_using(df, rules, ["category_id", "is_settlement"], how, in_band)

    def with_method_rules(self, df: DataFrame) -> DataFrame:
        """Join each row to the active rules matching its `method_key`, `is_settlement` and `amount`.

        `n_rules` is the match count. Unmatched rows are kept with null rule columns. `is_first_rule`
        is true for exactly one output row per input row.
        """
        rules = self.methods.by_name.join(self._active_rules, "category_id")
        scoring_columns = ["rule_id", "rule_score", "priority", "immediate_credit"]
        return (
            _with_bands(df, rules, "method_key", *scoring_columns)
            .select(
                *df.columns,
                "n_rules",
                F.posexplode_outer("_covering").alias("_number", "_rule")
            )
            .withColumn("is_first_rule", F.zeroifnull("_number") == 0)
            .select(*df.columns, "n_rules", "is_first_rule", "_rule.*")
        )

    def in_band_gaps(self, df: DataFrame) -> DataFrame:
        """Return rows that match no rule in their category, with the nearest band bound on each side."""
        amount = F.col("amount")
        bounds = {
            "above_amount": F.array_max(
                F.filter("_bands.max_amount", lambda upper: upper < amount)
            ),
            "below_amount": F.array_min(
                F.filter("_bands.min_amount", lambda lower: lower > amount)
            ),
        }
        unmatched = _with_bands(df, self._active_rules, "category_id").filter(
            "n_rules = 0"
        )
        return unmatched.withColumns(bounds).drop("_bands", "_covering", "n_rules")

    def with_amount_band(self, payments: DataFrame) -> DataFrame:
        """Add `amount_band`, a bucket index. Amounts in the same bucket fall within the same rule bands."""
        bounds = self._active_rules.agg(
            F.struct(
                F.collect_set("min_amount").alias("low"),
                F.collect_set("max_amount").alias("high"),
            )
        )
        lower_bounds_met = F.filter(
            "_bounds.low", lambda lower: F.col("amount") >= lower
        )
        upper_bounds_exceeded = F.filter(
            "_bounds.high", lambda upper: F.col("amount") > upper
        )
        return (
            payments.withColumn("_bounds", bounds.scalar())
            .withColumn(
                "amount_band", F.size(lower_bounds_met) + F.size(upper_bounds_exceeded)
            )
            .drop("_bounds")
        )


def _with_bands(
    df: DataFrame, rules: DataFrame, key: str, *extra_columns: str
) -> DataFrame:
    """Add `_bands`, an array of rule bounds and `extra_columns` for each row's key and settlement flag.

    Also add `_covering`, the bands that contain the row's amount, and `n_rules`, their count.
    """
    join_keys = [key, "is_settlement"]
    bands = F.collect_list(F.struct("min_amount", "max_amount", *extra_columns)).alias(
        "_bands"
    )
    matching_bands = F.filter(
        "_bands",
        lambda band: _is_within_band(F.col("amount"), band.min_amount, band.max_amount),
    )
    return (
        df.join(
            _maybe_broadcast(
                rules.groupBy(join_keys).agg(bands), fits_broadcast(rules)
            ),
            join_keys,
            "left",
        )
        .withColumn("_covering", matching_bands)
        .withColumn("n_rules", F.zeroifnull(F.array_size("_covering")))
    )


def _maybe_broadcast(lookup: DataFrame, is_small: bool) -> DataFrame:
    return F.broadcast(lookup) if is_small else lookup


def _is_within_band(amount: Column, lower: Column, upper: Column) -> Column:
    """Check whether `amount` is within the inclusive bounds, treating a null bound as unbounded."""
    return (lower.isNull() | (amount >= lower)) & (upper.isNull() | (amount <= upper))
