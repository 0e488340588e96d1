"""Tests for joining attributes to documents and for replicating or dropping rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimtally.llm.tables import (
    MAX_BROADCAST_DOCS,
    join_doc_attributes,
    doc_key,
    select_keyed_text,
    repeat_rows,
    split_by_bloom_filter,
)
from tests.llm.corpus import make_documents, write_documents


def make_join_inputs(spark, broadcast_limit):
    """Return 10,000 texts and attributes for every tenth, in a session that broadcasts up to `broadcast_limit` rows."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_DOCS.name, broadcast_limit)
    docs = session.range(10_000).selectExpr(
        "nullif(id, 0) AS doc_id", "string(nullif(id, 10)) AS text"
    )
    keyed_texts = select_keyed_text(docs)
    return keyed_texts, keyed_texts.filter("zeroifnull(doc.doc_id) % 10 = 0").select(
        "doc", F.lit("known").alias("fact")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limit", [0, 31, 32, 999, 1000])
def test_all_join_strategies_match_plain_join(spark, limit, how):
    keyed_texts, attributes = make_join_inputs(spark, limit)
    assert Counter(
        join_doc_attributes(keyed_texts, attributes, how).collect()
    ) == Counter(keyed_texts.join(attributes, "doc", how).collect())


@pytest.mark.parametrize(("limit", "share"), [(200, 0.04), (32, 0.45)])
def test_bloom_filter_false_positive_rate_is_bounded(spark, limit, share):
    num_candidates, num_unmatched = (
        df.count() for df in split_by_bloom_filter(*make_join_inputs(spark, limit))
    )
    assert (
        num_candidates + num_unmatched == 10_000
        and 1000 <= num_candidates < 1000 + share * 9000
    )


def with_copies(docs, copies):
    input_counts = docs.groupBy(doc_key().alias("doc")).agg(F.count("*").alias("given"))
    target_counts = input_counts.withColumn(
        "copies", F.get(F.lit(copies), F.col("doc.doc_id").cast("int"))
    )
    return repeat_rows(docs, doc_key(), target_counts.dropna())


def test_distributes_copy_count_across_duplicate_rows(session):
    doc_ids = [0, 1, 1, 2, 2, 3, 3, 3, 4, 4, 5, 6, 6, None]
    docs = make_documents(session, [None] * len(doc_ids), doc_ids, clashing=True)
    result = with_copies(docs, [3, 5, 4, 1, 0, 0])
    assert result.columns == docs.columns
    assert Counter(row.doc_id for row in result.collect()) == {
        0: 3,
        1: 5,
        2: 4,
        3: 1,
        6: 2,
        None: 1,
    }


def test_distinct_rows_are_scanned_once_without_shuffle(spark, tmp_path, capsys):
    docs = spark.read.parquet(
        f"{write_documents(make_documents(spark, ['a', 'b', 'c']), tmp_path)}/documents.parquet"
    )
    result = with_copies(docs, [2, 0])
    result.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan and "Union" not in plan
    assert sorted(row.text for row in result.collect()) == ["a", "a", "c"]
