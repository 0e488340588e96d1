"""Tests for unigram counts (against plain Python) and the neural model's normalisation, gradients and held-out scores."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimtally.llm.language_model import ModelSettings, score_texts
from claimtally.llm.log_bilinear import LogBilinear
from claimtally.llm.queries import language_model_scores
from tests.compare import index_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, read_table_rows, words_of


def assert_scores_match_reference(scored, texts, is_held_out):
    tokens_by_doc = {
        doc_id: [*words_of(text, lower=True), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not is_held_out(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert scored.keys() == texts.keys()
    for doc_id, tokens in tokens_by_doc.items():
        row = scored[doc_id]
        num_in_vocab = sum(token in counts for token in tokens)
        assert row[1:5] == (
            is_held_out(doc_id),
            len(tokens),
            num_in_vocab,
            counts.total(),
        )
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        assert row.base_score == pytest.approx(base_score)
        assert -math.inf < row.score < 0


def test_model_beats_unigram_baseline_on_held_out_sample(spark, larger_sample_dir):
    scored = index_by_key(language_model_scores(spark, larger_sample_dir), "doc_id")
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(larger_sample_dir)}
    assert_scores_match_reference(
        scored, texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    held_out = [row for row in scored.values() if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.85


@pytest.mark.parametrize("listed_words", [2, 100_000])
def test_counts_are_exact_whether_vocabulary_is_broadcast_or_joined(
    cramped_spark, listed_words
):
    texts = EDGE_CASE_TEXTS * 2 + ["only held out"]
    docs = make_documents(cramped_spark, texts, clashing=True)
    scored = score_texts(
        docs, F.col("doc_id") > 15, ModelSettings(listed_words=listed_words)
    )
    assert_scores_match_reference(
        index_by_key(scored, "doc_id"),
        dict(enumerate(texts)),
        lambda doc_id: doc_id > 15,
    )


def test_model_learns_word_order(spark):
    rng = random.Random(1)
    texts = [
        " ".join(f"{prefix}{rng.randrange(5)}" for prefix in "abcd" * 50)
        for _ in range(300)
    ]
    texts.append(" ".join(rng.sample(texts[-1].split(), 200)))
    scored = index_by_key(
        score_texts(make_documents(spark, texts), F.col("doc_id") >= 299), "doc_id"
    )
    ordered, shuffled = scored[299], scored[300]
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score == pytest.approx(200 * math.log10(1 / 5), rel=0.1)
    assert shuffled.score < shuffled.base_score


def test_handles_duplicate_rows_null_ids_empty_training_set_and_empty_input(spark):
    docs = make_documents(spark, ["a b"] * 3, ids=[1, 1, None])
    assert [row[1:5] for row in score_texts(docs, F.col("doc_id") > 1).collect()] == [
        (False, 3, 3, 9)
    ] * 3
    untrained_scores = score_texts(make_documents(spark, ["a b", None]), F.lit(True))
    assert_scores_match_reference(
        index_by_key(untrained_scores, "doc_id"), {0: "a b", 1: None}, lambda _: True
    )
    assert score_texts(make_documents(spark, []), F.lit(False)).isEmpty()


@pytest.fixture
def model():
    untrained = LogBilinear.untrained(
        np.array([0.4, 0.3, 0.2, 0.1]), context=2, width=3, seed=0
    )
    return untrained.with_parameters(
        np.random.default_rng(1).normal(size=len(untrained.parameters))
    )


@pytest.mark.parametrize("scale", [1, 12])
def test_conditional_probabilities_sum_to_one(model, scale):
    model = model.with_parameters(model.parameters * scale)
    for context in ([0, 0], [3, 1], [2, 3]):
        context_ids = np.repeat(np.array(context)[:, None], 4, axis=1)
        probabilities = 10 ** model.log10_probabilities(context_ids, np.arange(4))
        assert probabilities.sum() == pytest.approx(1, abs=1e-5 * scale)


def test_gradient_matches_finite_differences_of_contrastive_likelihood(model):
    context_ids = np.array([[0, 1, 1], [2, 3, 1]])
    target_ids = np.array([1, 1, 2])
    noise_ids = np.array([0, 0, 3])

    def log_likelihood(params):
        inputs, outputs, weights = np.split(params[:-4].reshape(-1, 3), [4, 8])
        odds = np.exp(
            (inputs[context_ids] * weights[:, None]).sum(axis=0) @ outputs.T
            + params[-4:]
        ) / len(noise_ids)
        return (
            -np.log1p(1 / odds[np.arange(3), target_ids]).sum()
            - np.log1p(odds[:, noise_ids]).sum()
        )

    steps = np.eye(len(model.parameters)) * 1e-5
    params = model.parameters
    numerical_gradient = [
        (log_likelihood(params + step) - log_likelihood(params - step)) / 2e-5
        for step in steps
    ]
    assert model.gradient(context_ids, target_ids, noise_ids) == pytest.approx(
        numerical_gradient, abs=1e-4
    )
