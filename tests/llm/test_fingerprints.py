"""Tests for threshold-scaled hash sketches."""

import pytest
from pyspark.sql import functions as F

from claimtally.llm.fingerprints import (
    downsample_sketch,
    containment,
    fingerprint_documents,
    merge,
    merge_sketches_by_group,
    resemblance,
    sketch,
)
from tests.compare import index_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, words_of

LEFT, RIGHT = "left", "right"


def compare_sketches(spark, left, right, sketch_op):
    pair = spark.createDataFrame([(left, right)], "left string, right string")
    sketches = pair.select(*(sketch(F.col(side)).alias(side) for side in (LEFT, RIGHT)))
    return sketches.select(sketch_op(F.col(LEFT), F.col(RIGHT))).first()[0]


def test_scale_one_keeps_every_distinct_shingle(spark):
    fingerprints = index_by_key(
        fingerprint_documents(
            make_documents(spark, EDGE_CASE_TEXTS, clashing=True), scale=1
        ),
        "doc_id",
    )
    for doc_id, words in enumerate(map(words_of, EDGE_CASE_TEXTS)):
        shingles = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}
        assert len(fingerprints[doc_id].sketch) == len(shingles)
        assert fingerprints[doc_id].row == "mine"


def test_sketch_equals_hashes_below_threshold(spark):
    text = F.col("text")
    sketches = [
        sketch(text, scale=1),
        sketch(text),
        downsample_sketch(sketch(text, scale=2), 8),
    ]
    all_hashes, scaled, downsampled = (
        make_documents(spark, [generate_text(1, 8000)]).select(sketches).first()
    )
    assert scaled == downsampled == [value for value in all_hashes if value < 2**60]
    assert len(scaled) == pytest.approx(1000, rel=0.1)


def test_short_excerpt_has_full_containment_and_low_resemblance(spark):
    excerpt = generate_text(1, 200)
    long_text = f"{generate_text(2, 20_000)}\n{excerpt}\t{generate_text(3, 20_000)}"
    assert compare_sketches(spark, excerpt, long_text, containment) == 1
    assert compare_sketches(spark, excerpt, long_text, resemblance) < 0.01
    assert compare_sketches(spark, generate_text(4, 200), long_text, containment) == 0


def test_estimates_approximate_true_containment_and_resemblance(spark):
    left, right = (
        f"{generate_text(1, 4000)} {generate_text(seed, 4000)}" for seed in (2, 3)
    )
    assert compare_sketches(spark, left, right, containment) == pytest.approx(
        1 / 2, abs=0.05
    )
    assert compare_sketches(spark, left, right, resemblance) == pytest.approx(
        1 / 3, abs=0.05
    )


def test_merged_sketches_equal_full_text_sketch(spark):
    words = generate_text(1, 900).split()
    parts = [" ".join(words[:504]), " ".join(words[500:])]
    full_sketch = (
        fingerprint_documents(make_documents(spark, [" ".join(words)])).first().sketch
    )
    assert compare_sketches(spark, *parts, merge) == full_sketch
    merged = merge_sketches_by_group(
        fingerprint_documents(make_documents(spark, parts * 2)), "source"
    )
    assert sorted(row.sketch_hash for row in merged.collect()) == full_sketch


def test_handles_empty_sketches(spark):
    assert compare_sketches(spark, None, " ", resemblance) == 1
    assert compare_sketches(spark, None, generate_text(1, 100), resemblance) == 0
    assert compare_sketches(spark, None, generate_text(1, 100), containment) is None


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = fingerprint_documents(
        make_documents(spark, [generate_text(1, 99)] * 3, ids=[1, 1, None])
    ).collect()
    assert len(rows) == 3 and len({tuple(row.sketch) for row in rows}) == 1
    assert fingerprint_documents(make_documents(spark, [])).isEmpty()


def test_plan_tokenizes_once_without_python_udfs_or_shuffles(spark, sample_dir, capsys):
    fingerprint_documents(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("regexp_extract_all") == 1
    )
