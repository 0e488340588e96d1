"""Tests for text quality metrics and boilerplate removal by cross-document line frequency."""

import pytest

from claimtally.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    evaluate_quality,
)
from claimtally.llm.queries import quality_verdicts
from tests.compare import assert_same_rows, index_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_query,
    make_documents,
    generate_text,
    read_table_rows,
    write_documents,
)

MENU = generate_text("menu", 40)


@pytest.fixture(scope="module")
def docs(session):
    rows = [
        *(
            (f"{MENU}\n\n{generate_text(i, 60)}\nPage  {i} of 9\r", "shop")
            for i in range(6)
        ),
        (f"{generate_text(6, 43)}\n{MENU}\nPAGE 7 OF 9", "shop"),
        (f"{generate_text(7, 40)}\n{MENU}", "shop"),
        *((f"{MENU}\n{generate_text(i, 60)}", "blog") for i in range(8, 13)),
        *((f"{MENU}\n{generate_text(i, 60)}", None) for i in range(13, 19)),
        *[(generate_text("copied", 80), "shop")] * 30,
        *((text, "odd") for text in EDGE_CASE_TEXTS),
    ]
    texts, sources = zip(*rows)
    return make_documents(session, texts, sources=sources, clashing=True)


def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(docs):
    cleaned = apply_quality_rules(docs)
    cleaned_by_id = index_by_key(cleaned, "doc_id")
    assert (
        cleaned.columns == docs.columns
        and cleaned_by_id[0].lines == cleaned_by_id[0].kept == "mine"
    )
    assert cleaned_by_id[0].text == f"\n{generate_text(0, 60)}"
    assert 6 not in cleaned_by_id, "43 of its 87 words are left"
    assert cleaned_by_id[7].text == generate_text(7, 40), "exactly half is enough"
    assert cleaned_by_id[8].text.startswith(
        MENU
    ), "five documents of its host are not too many"
    assert cleaned_by_id[13].text == generate_text(13, 60), "null is a host"
    assert cleaned_by_id[19].text == generate_text("copied", 80), "copies count once"
    assert cleaned_by_id[max(cleaned_by_id)].text == EDGE_CASE_TEXTS[-1]
    assert set(cleaned_by_id) == {
        row.doc_id for row in evaluate_quality(docs).filter("kept").collect()
    }


def test_removes_line_only_above_max_line_percent_for_host(docs):
    verdicts = index_by_key(
        evaluate_quality(docs, QualityRules(max_line_percent=80)), "doc_id"
    )
    assert (verdicts[0].removed_lines, verdicts[0].removed_words) == ([0], 40)


def test_query_matches_reference_on_edge_case_texts(docs, tmp_path):
    data_dir = write_documents(
        docs.selectExpr("doc_id", "left(text, 9000) AS text", "source"), tmp_path
    )
    result = quality_verdicts(docs.sparkSession, data_dir)
    assert_same_rows(
        result.toArrow(), run_reference_query(data_dir, "quality_verdicts")
    )


def test_query_matches_reference_and_keeps_high_quality_sample_documents(
    spark, larger_sample_dir
):
    result = quality_verdicts(spark, larger_sample_dir).toArrow()
    assert_same_rows(result, run_reference_query(larger_sample_dir, "quality_verdicts"))
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(larger_sample_dir, "labels")
        if row["quality"]
    }
    kept_flags = [
        row["kept"]
        for row in result.to_pylist()
        if row["doc_id"] in high_quality_ids and not row["base_failed"]
    ]
    assert sum(kept_flags) > 0.99 * len(kept_flags)


def test_metrics_match_hand_computed_values_with_duplicate_rows_and_null_ids(spark):
    text = "a b c\na b c\n\n\né#| A b c "
    rows = evaluate_quality(
        make_documents(spark, [text] * 3, ids=[1, 1, None])
    ).collect()
    assert [tuple(row[1:]) for row in rows] == [
        (10, 12, 2, 1, 6, True, False, [], 0)
    ] * 3


def test_handles_empty_input(spark):
    assert evaluate_quality(make_documents(spark, [])).isEmpty()
    assert apply_quality_rules(make_documents(spark, [])).isEmpty()
