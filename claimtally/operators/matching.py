"""Match promises to payments and select the winning claim for each payment."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.functions.labels import is_true
from claimtally.functions.times import days, timestamp_ntz_lit
from claimtally.operators import crowded, small_matters
from claimtally.operators.ordering import (
    OrderedGroups,
    first_in_group,
    running_count,
    running_min,
)
from claimtally.operators.rulebook import Rulebook
from claimtally.operators.timeline import Timeline, promised_amount
from claimtally.policy import OwnershipPolicy
from claimtally.sources.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    MONEY,
    STRING,
    TIMESTAMP,
    Field,
    Table,
)
from claimtally.sources.scratch import materialize

WINNING_CLAIMS = Table(
    "winning_claims",
    (
        Field("payment_id", BIGINT),
        Field("matter_id", BIGINT),
        Field("ptp_id", BIGINT),
        Field("user_id", BIGINT),
        Field("rule_id", BIGINT),
        Field("rule_score", INT),
        Field("ownership_ts", TIMESTAMP),
        Field("payment_amount", MONEY),
        Field("payment_method", STRING),
        Field("is_settlement", BOOLEAN),
        Field("has_priority_credit", BOOLEAN),
    ),
    key=("payment_id",),
    is_ledger=True,
    lookup="matter_id",
)

# Promises with the same values in these columns get the same score for a given payment.
_PROMISE_KIND_COLUMNS = ("category_id", "is_settlement")

_CLAIM_TERM_COLUMNS = ("user_id", "payment_method", "is_settlement")


def claim_ranking_criteria() -> dict[str, Column]:
    """Return the criteria that rank a payment's claims, in order of precedence. Lower values are better."""
    return {
        "priority_credit": ~F.col("has_priority_credit"),
        "rule_score": -F.col("rule_score").cast("long"),
        "category_priority": F.col("priority"),
        "promise_time": F.col("ptp_ts"),
        "promise_id": F.col("ptp_id"),
        "rule_id": F.col("rule_id"),
    }


def claim_sort_key(*payload_cols: str) -> Column:
    """Build a struct that sorts better claims first, with `payload_cols` as trailing fields."""
    return F.struct(
        *(value.alias(name) for name, value in claim_ranking_criteria().items()),
        *payload_cols
    )


def unpack_claim_sort_key(sort_key: Column) -> dict[str, Column]:
    """Recover the original claim columns from a `claim_sort_key` struct that includes `user_id`."""
    return {
        "ptp_id": sort_key["promise_id"],
        "user_id": sort_key["user_id"],
        "rule_id": sort_key["rule_id"],
        "rule_score": (-sort_key["rule_score"]).cast("int"),
        "has_priority_credit": ~sort_key["priority_credit"],
        "priority": sort_key["category_priority"],
        "ptp_ts": sort_key["promise_time"],
    }


def select_best_claims(claims: DataFrame, *group_cols: str) -> DataFrame:
    """Return the best claim for each combination of payment and `group_cols`."""
    return first_in_group(
        claims, ["payment_id", *group_cols], list(claim_ranking_criteria().values())
    )


def arrangement_qualifies(run_ts: datetime, policy: OwnershipPolicy) -> Column:
    """Check whether an arrangement is active, has not yet ended, or ended within the grace period."""
    return F.col("is_active") | (
        F.col("end_ts") >= timestamp_ntz_lit(run_ts) - days(policy.grace_days)
    )


def get_eligible_matter_ids(
    arrangements: DataFrame, run_ts: datetime, policy: OwnershipPolicy
) -> DataFrame:
    """Return the distinct ids of matters whose payments are eligible for ownership."""
    return (
        arrangements.filter(arrangement_qualifies(run_ts, policy))
        .select("matter_id")
        .distinct()
    )


def is_increase(
    amount: Column, previous_amount: Column, policy: OwnershipPolicy
) -> Column:
    """Check whether a payment exceeds the matter's baseline by at least the policy's ratio and margin."""
    meets_ratio = amount >= previous_amount * F.lit(policy.increase_ratio)
    meets_margin = amount >= previous_amount + F.lit(policy.increase_margin)
    return is_true(meets_margin & meets_ratio)


def is_immediate() -> Column:
    """Check whether the payment and promise share a date and the method qualifies for immediate credit."""
    return F.col("immediate_credit") & (F.to_date("payment_ts") == F.to_date("ptp_ts"))


@dataclass(frozen=True)
class Matcher:
    """Matches a timeline's promises to its payments and scores the resulting claims as of `run_ts`."""

    timeline: Timeline
    arrangements: DataFrame
    rulebook: Rulebook
    run_ts: datetime

    def eligible_matters(self) -> DataFrame:
        return get_eligible_matter_ids(
            self.arrangements, self.run_ts, self.timeline.policy
        )

    def claims(self) -> DataFrame:
        """Return all claims. A claim is a promise, a payment that fulfills it and a rule that scores the pair."""
        matters = self._matters(self.timeline.baselines())
        return self._scored(self.timeline.pairs(self._claimants(), matters=matters))

    def eligible_claimants(self) -> DataFrame:
        """Return the promises eligible to claim, with the promise and matter columns needed for scoring."""
        matters = self._matters(self.timeline.baselines())
        return self.timeline.promise_sizes.join(
            self._claimants(), matters, spread_by="ptp_id"
        )

    def claims_between(self, claimants: DataFrame, payments: DataFrame) -> DataFrame:
        """Return the `claims` of a subset of `eligible_claimants` on the given payments."""
        return self._scored(self.timeline.pairs(claimants, payments))

    def tallied_claims(self, payments: DataFrame) -> DataFrame:
        """Return aggregated rows, each representing `n_pairs` claims on a payment that differ only by promise.

        The promises in a row are either all before the payment's `split` or all at or after it.
        """
        claimants = materialize(self.eligible_claimants().dropna(subset="ptp_ts"))
        pairs = crowded.aggregate_pairs(
            claimants, payments, _PROMISE_KIND_COLUMNS, self.timeline.policy.window
        )
        return self._scored(pairs.withColumn("amount_ok", F.lit(True)))

    def ranked_claims(self) -> DataFrame:
        """Return each claim's sort key (`standing`) and `claim_rank`, with its payment's `best` sort key."""
        claims = self.claims().select(
            "matter_id", "payment_id", claim_sort_key("user_id").alias("standing")
        )
        # Promise counts reveal the skew: a payment can only have many claims if its matter has many promises.
        ordered = OrderedGroups.of(
            claims, ["payment_id"], ["standing"], [self.timeline.promise_sizes]
        )
        return ordered.with_running(
            claim_rank=running_count(F.lit(True)), best=running_min("standing")
        ).rows

    def judged_promises(self) -> DataFrame:
        """Return every promise, eligible or not, with `method_mapped`, `arrangement_ok` and its baseline."""
        terms = self.timeline.terms("user_id", "payment_method", "is_settlement")
        promises = self.rulebook.methods.with_mapped_flag(terms)
        matters = self._matters(self.timeline.baselines()).withColumn(
            "arrangement_ok", F.lit(True)
        )
        joined = self.timeline.promise_sizes.join(
            promises, matters, "left", spread_by="ptp_id"
        )
        return joined.withColumn("arrangement_ok", F.isnotnull("arrangement_ok"))

    def with_priority_credit(self, pairs: DataFrame) -> DataFrame:
        has_increase = is_increase(
            F.col("amount"), F.col("previous_amount"), self.timeline.policy
        )
        return pairs.withColumn("has_priority_credit", is_immediate() | has_increase)

    def closest_claims(self) -> DataFrame:
        """Return enough claims, with `promised`, to find which payments and promises match under a stricter policy."""
        claimants = self._if_eligible(
            self._claimants(promised_amount().alias("promised"), allow_copies=True)
        )
        payments = self.rulebook.with_amount_band(self.timeline.payments)
        pairs = self.timeline.closest_pairs(
            claimants, payments, _PROMISE_KIND_COLUMNS, ["amount_band"]
        )
        return self.rulebook.with_rules(pairs.filter("amount_ok"))

    def leading_claims(
        self,
        *group_cols: str,
        payments: DataFrame | None = None,
        baselines: DataFrame | None = None
    ) -> DataFrame:
        """Return a superset of the claims that can win, overall or among promises grouped by `group_cols`.

        `payments` restricts which payments are matched, and `baselines` overrides the timeline's baselines.
        """
        claimants = self._claimants(allow_copies=True)
        matters = self._matters(
            self.timeline.baselines() if baselines is None else baselines
        )
        return self._scored(
            self.timeline.leading_pairs(
                claimants, [*_PROMISE_KIND_COLUMNS, *group_cols], payments, matters
            )
        )

    def winners(
        self, payments: DataFrame | None = None, baselines: DataFrame | None = None
    ) -> DataFrame:
        """Return the winning claim for each payment across all promises, regardless of batch."""
        if payments is not None or baselines is not None:
            return _claims_to_credits(
                select_best_claims(
                    self.leading_claims(payments=payments, baselines=baselines)
                )
            )
        claims = self._claims_on_small_matters()
        if self.timeline.has_large:
            claims = claims.unionByName(self._of_large_matters().leading_claims())
        return _claims_to_credits(select_best_claims(claims))

    def winners_per_batch(self) -> DataFrame:
        """Return the winning claim for each payment within each promise batch, with its `batch_ts`."""
        claims = self._claims_on_small_matters(batch_ts=F.col("loaded_ts"))
        # The claims are already partitioned by matter, so ranking within each matter avoids a shuffle.
        winners = _claims_to_credits(
            select_best_claims(claims, "matter_id", "batch_ts"), "batch_ts"
        )
        if not self.timeline.has_large:
            return winners
        return winners.unionByName(self._of_large_matters()._spread_winners_per_batch())

    def _spread_winners_per_batch(self) -> DataFrame:
        """Compute `winners_per_batch` with skew-aware joins that distribute a matter of any size across tasks."""
        claimants = self._claimants(
            F.col("loaded_ts").alias("batch_ts"), allow_copies=True
        )
        baselines = self.timeline.baselines_per_batch().select(
            "matter_id", F.col("batch_ts").alias("baseline_batch_ts"), "previous_amount"
        )
        same_batch = F.col("batch_ts") == F.col("baseline_batch_ts")
        claimants = self.timeline.promise_sizes.join(
            claimants, baselines, "left", spread_by="ptp_id", condition=same_batch
        )
        pairs = self.timeline.leading_pairs(
            claimants.drop("baseline_batch_ts"),
            [*_PROMISE_KIND_COLUMNS, "batch_ts"],
            matters=self.eligible_matters(),
        )
        return _claims_to_credits(
            select_best_claims(self._scored(pairs), "batch_ts"), "batch_ts"
        )

    def unscored_pairs(self) -> DataFrame:
        """Return otherwise valid pairs that no rule covers, at least one per payment and promise kind."""
        claimants = self._claimants(allow_copies=True).filter(
            F.col("is_settlement").isNotNull()
        )
        pairs = self.timeline.leading_pairs(
            claimants, _PROMISE_KIND_COLUMNS, matters=self.eligible_matters()
        )
        return self.rulebook.in_band_gaps(pairs.filter("amount_ok"))

    def _if_eligible(self, promises: DataFrame) -> DataFrame:
        return self.timeline.promise_sizes.join(
            promises, self.eligible_matters(), spread_by="ptp_id"
        )

    def _matters(self, baselines: DataFrame) -> DataFrame:
        return self.eligible_matters().join(baselines, "matter_id", "left")

    def _of_large_matters(self) -> "Matcher":
        return replace(self, timeline=self.timeline.large_part())

    def _claims_on_small_matters(self, **batch_cols: Column) -> DataFrame:
        """Return the `claims` for small matters, with a separate baseline for each value of `batch_cols`."""
        timeline = self.timeline.small_part()
        columns = [value.alias(name) for name, value in batch_cols.items()]
        terms = timeline.terms(*_CLAIM_TERM_COLUMNS, *columns, allow_copies=True)
        matters = self.eligible_matters()
        pairs = small_matters.join_fulfilling_payments(
            terms, timeline.payments, matters, list(batch_cols), timeline.policy
        )
        return self._scored(self._if_claiming(pairs))

    def _claimants(self, *columns: Column, allow_copies: bool = False) -> DataFrame:
        return self._if_claiming(
            self.timeline.terms(
                *_CLAIM_TERM_COLUMNS, *columns, allow_copies=allow_copies
            )
        )

    def _if_claiming(self, terms: DataFrame) -> DataFrame:
        """Filter to promises that have an agent, a required amount and a mapped payment method."""
        complete_terms = terms.filter(
            F.col("user_id").isNotNull() & F.col("amount_needed").isNotNull()
        )
        return self.rulebook.methods.with_category(complete_terms).drop(
            "category_name", "is_debit_order"
        )

    def _scored(self, pairs: DataFrame) -> DataFrame:
        return self.rulebook.with_rules(
            self.with_priority_credit(pairs.filter("amount_ok"))
        )


def _claims_to_credits(claims: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert claims to credits, using the payment timestamp as the start of ownership."""
    credits = claims.withColumnsRenamed(
        {"payment_ts": "ownership_ts", "amount": "payment_amount"}
    )
    return credits.select(*WINNING_CLAIMS.columns, *extra_cols)
