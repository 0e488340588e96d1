"""Mix sources to target weights, filling each source's word budget with whole documents.

A source is repeated in full as many times as its budget allows. Filling the remainder is a subset-sum problem,
which is solved on the source's length histogram, so its cost does not depend on the number of documents.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.llm.tables import (
    doc_key,
    find_hot_groups,
    repeat_rows,
    materialize,
    workspace,
)
from claimtally.llm.words import WORD_PATTERN
from claimtally.operators.ordering import (
    IdSequence,
    OrderedGroups,
    running_count,
    with_consecutive_ids,
)

# The portion of a budget, in words, that is filled by the exact knapsack solver.
KNAPSACK_WORD_BUDGET = 1 << 15


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with nulls last."""
    sources = docs.select("source").distinct()
    numbered = with_consecutive_ids(
        sources, [F.asc_nulls_last("source")], IdSequence("number", after=-1)
    )
    weight = F.lit([float(value) for value in cycle])[F.col("number") % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's doc_id, source, copies, and word counts: size, source_size, target and taken.

    The total budget is `share` of all words, allocated to sources by `weights` (source, weight). Targets
    are capped at `max_repeats` times the source's size, and the excess is redistributed by weight. Sources
    without a positive weight get no copies, and duplicate weights for a source are summed.

    A null source is treated as a regular source. A text without words has size 0 and no copies. Duplicate
    rows count as separate documents. Sampling depends on the seed and the rows, not on their partitioning.
    """
    plan = _build_mix_plan(docs, weights, share, max_repeats, seed).withColumn(
        "taken", F.col("size") * F.col("copies")
    )
    return plan.select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "origin.source",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat or drop each row according to `plan_mix`, preserving its id and all other columns."""
    changes = (
        _build_mix_plan(docs, weights, share, max_repeats, seed)
        .groupBy("doc")
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("given"))
        .filter("copies != given")
    )
    return repeat_rows(docs, doc_key("source"), changes)


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each positive length to select to get closest to the word budget.

    All but the last `KNAPSACK_WORD_BUDGET` words are allocated proportionally across lengths, which preserves
    the source's length distribution. Rounding remainders carry over to the next shorter length.
    """
    proportional_budget = max(budget - KNAPSACK_WORD_BUDGET, 0)
    total_words = int(lengths @ counts)
    selected = np.zeros_like(counts)
    cumulative_words = 0
    selected_words = 0
    for index in np.argsort(-lengths):
        length = int(lengths[index])
        count = int(counts[index])
        cumulative_words += length * count
        selected[index] = min(
            (cumulative_words * proportional_budget // total_words - selected_words)
            // length,
            count,
        )
        selected_words += length * int(selected[index])
    return selected + _bounded_knapsack(
        lengths, counts - selected, budget - selected_words, seed
    )


def _bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Find the counts per length whose total is closest to the budget, using dynamic programming.

    Only sums up to twice the budget are considered, since any larger sum is further from it than zero.
    Documents of each length are split into items of 1, 2, 4, ... (binary splitting), which can form any count.
    `backpointers` holds the item that first reached each sum, and is used to reconstruct the solution.
    """
    items = []
    for index in np.random.default_rng(seed % 2**64).permutation(len(lengths)):
        remaining = min(counts[index], 2 * budget // lengths[index])
        n_docs = 1
        while remaining > 0:
            items.append((index, min(n_docs, remaining)))
            remaining, n_docs = remaining - n_docs, 2 * n_docs

    reachable = np.arange(2 * budget + 1) == 0
    backpointers = np.zeros(2 * budget + 1, np.int32)
    for item_id, (index, n_docs) in enumerate(items):
        if reachable[budget]:
            break
        n_words = lengths[index] * n_docs
        new_sums = np.flatnonzero(reachable[:-n_words] & ~reachable[n_words:]) + n_words
        reachable[new_sums], backpointers[new_sums] = True, item_id

    sums = np.flatnonzero(reachable)
    selected = np.zeros_like(counts)
    best_sum = sums[np.abs(sums - budget).argmin()]
    while best_sum:
        index, n_docs = items[backpointers[best_sum]]
        selected[index] += n_docs
        best_sum -= lengths[index] * n_docs
    return selected


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, share: float, max_repeats: int, seed: int
) -> DataFrame:
    if share < 0 or max_repeats < 1:
        raise ValueError(
            "share must not be negative, and max_repeats must be at least 1"
        )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
        "origin"
    )
    word_count = (
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy(source_key)
        .agg(F.sum("weight").cast("double").alias("weight"))
    )

    def compute_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        lengths = histogram["size"].to_numpy()
        counts = histogram["count"].to_numpy()
        passes, budget = divmod(
            round(histogram["target"][0].as_py()), int(lengths @ counts) or 1
        )
        has_words = lengths > 0
        extra = np.zeros_like(counts)
        extra[has_words] = fit_budget(
            lengths[has_words], counts[has_words], budget, seed
        )
        return histogram.append_column("passes", [passes * has_words]).append_column(
            "extra", [extra]
        )

    with workspace(docs.sparkSession) as store:
        doc_sizes = store(
            docs.select(doc_key("source").alias("doc"), source_key, word_count)
        )
        histograms = store(doc_sizes.groupBy("origin", "size").count())
        sources = histograms.groupBy("origin").agg(
            F.sum(F.col("size") * F.col("count")).alias("source_size")
        )
        targets = _compute_source_targets(
            store(sources.join(weights, "origin", "left")), share, max_repeats
        )
        histograms = histograms.join(targets, "origin")
        schema = histograms.withColumns(
            dict.fromkeys(["passes", "extra"], F.col("count"))
        ).schema
        quotas = store(
            histograms.groupBy("origin").applyInArrow(compute_quotas, schema)
        )

        length_groups = find_hot_groups(doc_sizes, "origin", "size")
        candidates = length_groups.join(doc_sizes, quotas, spread_by="doc")
        candidates = candidates.withColumn("draw", F.xxhash64(F.lit(seed), "doc"))
        ranked = OrderedGroups.of(
            candidates, length_groups.keys, ["draw", "doc"], [length_groups]
        )
        ranked = ranked.with_running(rank=running_count(F.lit(True))).rows
        copies = F.col("passes") + (F.col("rank") <= F.col("extra")).cast("long")
        return materialize(
            ranked.select(
                "doc", "origin", "size", "source_size", "target", copies.alias("copies")
            )
        )


def _compute_source_targets(
    sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weight = F.col("weight")
    cap = F.col("source_size") * max_repeats
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            uncapped_weight is None
            or (
                next_level := (total_words * share - (capped_words or 0))
                / uncapped_weight
            )
            <= level
        ):
            target = F.least(F.coalesce(weight * level, F.lit(0.0)), cap)
            return sources.select("origin", "source_size", target.alias("target"))
        level = next_level
