"""Tests for source mixing against hand-computed targets and a brute-force subset search."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from claimtally.llm.mixing import (
    assign_cyclic_weights,
    fit_budget,
    mix_sources,
    plan_mix,
)
from claimtally.llm.queries import source_mix
from tests.compare import index_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    words_of,
)


def make_source_weights(spark, weights):
    return spark.createDataFrame(list(weights), "source string, weight double")


def test_fit_budget_matches_brute_force_optimum():
    rng = random.Random(1)
    for _ in range(300):
        lengths = np.array(rng.sample(range(1, 90), rng.randint(1, 4)))
        counts = np.array([rng.randint(1, 5) for _ in lengths])
        budget = rng.randrange(lengths @ counts)
        selected = fit_budget(lengths, counts, budget)
        min_error = min(
            abs(lengths @ candidate - budget)
            for candidate in product(*map(range, counts + 1))
        )
        assert (
            abs(lengths @ selected - budget) == min_error
            and (0 <= selected).all()
            and (selected <= counts).all()
        )


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(20, 20_000)
    counts = np.where(lengths < 500, 10**9, 1)
    budget = int(lengths @ counts) * 3 // 10
    selected = fit_budget(lengths, counts, budget)
    assert lengths @ selected == budget
    assert selected[lengths >= 500].mean() == pytest.approx(0.3, abs=0.01)


def test_redistributes_excess_budget_until_no_source_exceeds_cap(session):
    sizes = {"a": 10, "b": 80, "c": 410, None: 400, "unweighted": 100}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    docs = make_documents(
        session,
        [generate_text(seed, 10) for seed in range(100)],
        sources=sources,
        clashing=True,
    )
    weights = make_source_weights(
        session,
        zip(["a", "b", "c", "c", None, "absent"], [5.0, 2.0, 2.0, 1.0, 1.0, 9.0]),
    )

    plan = plan_mix(docs, weights).collect()
    targets = {row.source: row.target for row in plan}
    assert targets == {"a": 30, "b": 240, "c": 547.5, None: 182.5, "unweighted": 0}
    sampled_words = {
        source: sum(row.taken for row in plan if row.source == source)
        for source in sizes
    }
    assert sampled_words == {"a": 30, "b": 240, "c": 550, None: 180, "unweighted": 0}

    mixed = mix_sources(docs, weights)
    assert mixed.columns == docs.columns
    copies = Counter(row.doc_id for row in mixed.collect())
    assert copies == {row.doc_id: row.copies for row in plan if row.copies}


def test_sampling_depends_on_seed_but_not_partitioning(spark, cramped_spark):
    def sample_doc_ids(session, seed):
        docs = make_documents(session, [generate_text(i, 5 + i % 3) for i in range(90)])
        plan = plan_mix(docs, assign_cyclic_weights(docs, [1]), share=0.5, seed=seed)
        return {row.doc_id for row in plan.filter("taken > 0").collect()}

    assert (
        sample_doc_ids(spark, 1)
        == sample_doc_ids(cramped_spark, 1)
        != sample_doc_ids(spark, 2)
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = [None, "😀", "～", "b", "B", "", "b"]
    weights = assign_cyclic_weights(
        make_documents(spark, ["x"] * 7, sources=sources), [5, 2, 1]
    )
    assert dict(weights.collect()) == {"": 5, "B": 2, "b": 1, "～": 5, "😀": 2, None: 1}


def test_handles_edge_case_texts_duplicate_rows_and_null_ids(spark):
    texts = EDGE_CASE_TEXTS * 2
    docs = make_documents(spark, texts, ids=[None] * len(texts))
    mixed = mix_sources(docs, assign_cyclic_weights(docs, [1]), share=9).collect()
    assert Counter(row.text for row in mixed) == {
        text: 6 for text in texts if words_of(text)
    }


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    docs = make_documents(spark, texts)
    plan = plan_mix(docs, assign_cyclic_weights(docs, [1])).collect()
    assert [tuple(row[1:5]) for row in plan] == [(0, 0, 0, 0)] * len(texts)


def test_query_meets_all_source_targets_on_sample(spark, larger_sample_dir):
    plan = index_by_key(source_mix(spark, larger_sample_dir), "doc_id")
    rows_by_source = defaultdict(list)
    for doc in read_table_rows(larger_sample_dir):
        row = plan[doc["doc_id"]]
        assert row.size == len(words_of(doc["text"])) and row.taken <= 3 * row.size
        rows_by_source[doc["source"]].append(row)
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert sum(row.taken for row in rows) == pytest.approx(
            rows[0].target, rel=0.002
        )
    total_words = sum(row.size for row in plan.values())
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        total_words
    )
