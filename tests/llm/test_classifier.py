"""Tests for the quality classifier's held-out accuracy and solver optimality."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimtally.llm.classifier import (
    TrainingConfig,
    dual_coordinate_descent,
    train_classifier,
)
from claimtally.llm.queries import quality_scores
from tests.compare import index_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
)


def make_labels(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, label int")


def make_spam_text(seed):
    # Synthetic spam, for testing only.
    return f"{generate_text(seed, 30)} click here to win {generate_text(-seed, 30)}"


@pytest.fixture(scope="module")
def scores(spark, larger_sample_dir):
    return index_by_key(quality_scores(spark, larger_sample_dir), "doc_id")


def test_classifies_held_out_sample_documents_accurately(scores, larger_sample_dir):
    assert len(scores) == len(read_table_rows(larger_sample_dir))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = [
        row
        for row in read_table_rows(larger_sample_dir, "labels")
        if scores[row["doc_id"]].held_out
    ]
    for quality in (0, 1):
        predictions = [
            scores[row["doc_id"]].predicted
            for row in labels
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0


def test_scores_ignore_held_out_labels_and_metadata_columns(
    spark, scores, larger_sample_dir, tmp_path
):
    labels = [
        row | {"quality": row["quality"] ^ scores[row["doc_id"]].held_out}
        for row in read_table_rows(larger_sample_dir, "labels")
    ]
    docs = [
        row | {"lang": "xx", "source": "other"}
        for row in read_table_rows(larger_sample_dir)[::-1]
    ]
    for name, rows in {"labels": labels, "documents": docs}.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert index_by_key(quality_scores(spark, str(tmp_path)), "doc_id") == scores


def test_learns_spam_phrase_from_capped_sample_and_detects_it_at_any_position(session):
    texts = [
        make_spam_text(seed) if seed % 2 else generate_text(seed, 64)
        for seed in range(1, 301)
    ]
    labels = make_labels(session, ((doc_id, doc_id % 2) for doc_id in range(300)))
    model = train_classifier(
        make_documents(session, texts, clashing=True),
        labels,
        TrainingConfig(max_rows=120),
    )

    unseen_texts = [
        generate_text(1000, 64),
        make_spam_text(1001),
        f"{'lorem ' * 50_000} click here to win",
        *EDGE_CASE_TEXTS,
    ]
    scored = index_by_key(
        model.score(make_documents(session, unseen_texts, clashing=True)), "doc_id"
    )
    assert scored[0].score > 0.7 and scored[1].score < 0.3 and scored[2].score < 0.3
    assert all(0 <= row.score <= 1 for row in scored.values())
    assert scored[3].score == scored[4].score == scored[5].score


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 1 / 2),
        ([(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 0), (99, 0)], 3 / 4),
        ([(3, 0)], 1 / 3),
    ],
)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark, labels, score):
    docs = make_documents(spark, ["a b", "a b", "c", None, "d"], ids=[1, 1, 2, 3, None])
    scored = train_classifier(docs, make_labels(spark, labels)).score(docs).collect()
    assert [row.score for row in scored] == pytest.approx([score] * 5)


def test_handles_blank_labelled_texts_and_empty_input(spark):
    labels = make_labels(spark, [(0, 0), (1, 1)])
    blank_docs = make_documents(spark, [None, ""])
    empty_docs = make_documents(spark, [])
    assert train_classifier(blank_docs, labels).score(
        blank_docs
    ).first().score == pytest.approx(0.5, abs=0.1)
    assert train_classifier(empty_docs, labels).score(empty_docs).isEmpty()


def test_solver_converges_to_minimum_loss():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(60, 4))
    labels = np.sign(features @ [1, -2, 0, 1] + rng.normal(size=60))
    config = TrainingConfig(max_epochs=5000, tolerance=1e-7)
    weights = dual_coordinate_descent(
        [(np.arange(4), vector) for vector in features], labels, 4, config
    )

    def loss(candidate):
        return (
            candidate @ candidate / 2
            + np.maximum(1 - labels * (features @ candidate), 0).sum()
        )

    assert all(
        loss(weights) <= loss(weights + step) + 1e-6
        for step in rng.normal(0, 0.01, (500, 4))
    )
