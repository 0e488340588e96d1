"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from claimtally.llm.packing import resolve_tokenizer_path
from claimtally.llm.tokenizing import TOKEN_ID_DTYPE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_documents,
    generate_text,
    write_documents,
)

FOOTER = generate_text("footer", 8)
PASSAGE = generate_text("passage", 60)


def with_all_columns(docs):
    return docs.withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    texts = [
        *(f"{generate_text(seed, 200)}\n{FOOTER}" for seed in range(8)),
        replace_words(generate_text(0, 200), [100]),
        *(f"{generate_text(seed, 140)} {PASSAGE}" for seed in (9, 10)),
        PASSAGE,
        *EDGE_CASE_TEXTS[:-1],
    ]
    sources = ["b"] * 9 + ["a", "a"] + [None] * (len(texts) - 11)
    docs = with_all_columns(
        make_documents(spark, texts, sources=sources, clashing=True)
    )
    return write_documents(docs, tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="module")
def after(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {}
    schema = docs.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        stage_outputs[name] = docs.collect()
    return stage_outputs


def test_each_stage_consumes_previous_stage_output(after):
    filtered, near_deduped, substring_deduped = (
        {row.doc_id: row.text for row in after[name]}
        for name in ("quality_rules", "near_dedup", "substring_dedup")
    )
    assert filtered.keys() == set(range(12)) and filtered[3] == generate_text(3, 200)
    assert near_deduped == {
        doc_id: text for doc_id, text in filtered.items() if doc_id != 8
    }
    assert substring_deduped == {
        doc_id: near_deduped[doc_id] for doc_id in (*range(8), 9)
    } | {10: f"{generate_text(10, 140)} "}

    copies = Counter(row.doc_id for row in after["mixing"])
    assert (copies[9], copies[10], copies.total()) == (3, 3, 6 + 5)
    assert all(
        row.text == substring_deduped[row.doc_id] and row.n_chars == len(row.text)
        for row in after["mixing"]
    )


def test_packed_token_counts_match_mixing_output(after):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    mixed_counts = Counter(
        token
        for row in after["mixing"]
        for token in [*tokenizer.encode(row.text).ids, 0]
    )
    packed_counts = Counter(
        token
        for row in after["packing"]
        for token in np.frombuffer(row.token_ids, TOKEN_ID_DTYPE)
    )
    assert packed_counts == mixed_counts


def test_run_matches_stage_by_stage_execution(spark, data_dir, after):
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(
        after["packing"]
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_documents(with_all_columns(make_documents(spark, [])), tmp_path)
    ).isEmpty()
