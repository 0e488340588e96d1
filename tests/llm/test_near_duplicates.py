"""Tests for MinHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from claimtally.llm.minhash import MinHash
from claimtally.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from claimtally.llm.queries import near_duplicate_components
from tests.compare import assert_same_rows, index_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    run_reference_query,
    make_documents,
    generate_text,
    write_documents,
)


def test_query_matches_reference_on_sample(spark, larger_sample_dir):
    result = near_duplicate_components(spark, larger_sample_dir).toArrow()
    assert_same_rows(
        result, run_reference_query(larger_sample_dir, "near_duplicate_components")
    )


def test_no_false_negatives_near_similarity_threshold(session, tmp_path):
    rng = random.Random(1)
    base_text = generate_text(1, 150)
    variants = [
        replace_words(
            base_text, rng.sample(range(150), rng.randint(1, 6)), rng.randint(0, 1)
        )
        for _ in range(120)
    ]
    paired_variants = [
        replace_words(replace_words(base_text, range(n, 150, 20)), [75], prefix)
        for n in range(6)
        for prefix in "ab"
    ]
    chain = [
        replace_words(generate_text(2, 200), range(0, 15 * step, 5))
        for step in range(12)
    ]
    texts = [
        *variants,
        *paired_variants,
        *chain,
        *EDGE_CASE_TEXTS[:-1] * 2,
        *[generate_text(3, 40)] * 60,
    ]
    rng.shuffle(texts)
    data_dir = write_documents(make_documents(session, texts), tmp_path)
    expected = run_reference_query(data_dir, "near_duplicate_components")
    assert_same_rows(near_duplicate_components(session, data_dir).toArrow(), expected)


def test_links_similar_bucket_members_that_match_no_early_centre(spark, tmp_path):
    """With one row per band, all these texts share LSH buckets and none can be pruned without a comparison."""
    rng = random.Random(2)
    blocks = [generate_text(seed, 80) for seed in range(12)]
    texts = [
        " ".join([generate_text("shared", 300), *sorted(rng.sample(blocks, 5))])
        for _ in range(70)
    ]
    data_dir = write_documents(make_documents(spark, texts), tmp_path)
    result = cluster_near_duplicates(
        make_documents(spark, texts), MinHash(4, bands=10, band_rows=1)
    )
    assert_same_rows(
        result.toArrow(), run_reference_query(data_dir, "near_duplicate_components")
    )


def test_links_centres_within_same_bucket(spark):
    """Each synthetic text matches only its near-duplicate, and no shared shingle is unique to the pair."""
    blocks = [generate_text(seed, 80) for seed in range(8)]
    texts = [
        " ".join([generate_text("shared", 200), *subset])
        for subset in combinations(blocks, 4)
    ]
    docs = make_documents(
        spark, [*texts, *(replace_words(text, [0]) for text in texts)]
    )
    clusters = cluster_near_duplicates(docs, MinHash(4, bands=4, band_rows=1))
    assert [row.component_id for row in sorted(clusters.collect())] == [
        *range(70),
        *range(70),
    ]


def test_threshold_is_inclusive(spark):
    texts = [
        generate_text(1, 104),
        generate_text(1, 84),
        generate_text(2, 104),
        generate_text(2, 83),
    ]
    clusters = index_by_key(
        cluster_near_duplicates(make_documents(spark, texts)), "doc_id"
    )
    assert [clusters[doc_id][1:3] for doc_id in range(4)] == [
        (100, 0),
        (80, 0),
        (100, 2),
        (79, 3),
    ]


def test_compares_long_texts_without_truncation(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    texts = [
        long_text,
        replace_words(long_text, range(0, 60_000, 100)),
        replace_words(long_text, range(40_000, 60_000)),
    ]
    clusters = sorted(cluster_near_duplicates(make_documents(spark, texts)).collect())
    assert [row[1:3] for row in clusters] == [(59_996, 0), (59_996, 0), (59_996, 2)]


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(session):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    texts = [
        text,
        text,
        text.replace(" ", "\n"),
        replace_words(text, [99]),
        other_text,
        generate_text(3, 100),
        None,
        "",
    ]
    docs = make_documents(
        session, texts, ids=[5, 5, None, 9, None, 9, 1, 2], clashing=True
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (5, text),
        (None, other_text),
        (9, generate_text(3, 100)),
        (1, None),
        (2, ""),
    ]
    assert sorted(
        ((row.doc_id, row.text) for row in deduplicated.collect()), key=str
    ) == sorted(expected, key=str)


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(size):
    minhash, estimates = MinHash(shingle_words=1), []
    for trial in range(30):
        words = [f"{trial}-{i}" for i in range(size)]
        texts = pa.array(
            [" ".join(words[: size * 3 // 4]), " ".join(words[size // 4 :])]
        )
        left, right = minhash.signatures(minhash.shingle_sets(texts))
        assert left.all()
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.03)
