"""Tests for suffix-array and chunk-based passage deduplication against a sliding-window reference."""

import random
from collections import Counter

import pytest

from claimtally.llm.chunking import chunk_by_content, remove_repeated_chunks
from claimtally.llm.queries import (
    texts_without_repeated_chunks,
    texts_without_repeated_passages,
)
from claimtally.llm.suffix_array import remove_repeated_passages, build_sparse_suffixes
from tests.compare import index_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_documents,
    generate_text,
    read_table_rows,
    words_of,
)

parametrize_dedup_operators = pytest.mark.parametrize(
    "remove", [remove_repeated_passages, remove_repeated_chunks]
)


def expected_remaining_words(texts, min_words=50):
    seen_hashes, remaining_words = set(), []
    for words in map(words_of, texts):
        duplicate_positions = set()
        for start in range(len(words) - min_words + 1):
            window_hash = hash(tuple(words[start : start + min_words]))
            if window_hash in seen_hashes:
                duplicate_positions.update(range(start, start + min_words))
            seen_hashes.add(window_hash)
        remaining_words.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return remaining_words


def remove_spans(text, spans):
    for span in reversed(spans):
        text = (
            text.encode()[: span.start] + text.encode()[span.start + span.length :]
        ).decode()
    return text


def make_texts_with_duplicates():
    rng, texts = random.Random(1), []
    for i, length in enumerate([20, 49, 50, 51, 52, 60, 75, 400] * 6):
        passage = generate_text(f"passage {i}", length)
        for separator in " \n\t":
            padding = [
                generate_text(rng.random(), rng.choice([0, 1, 30, 200]))
                for _ in range(2)
            ]
            texts.append(f"{padding[0]} {passage.replace(' ', separator)} {padding[1]}")
    texts += [
        f"{generate_text(seed, 9)} {generate_text('common', 70)} {generate_text(-seed, 9)}"
        for seed in range(1, 100)
    ]
    texts += [
        generate_text("copied", 600),
        replace_words(generate_text("copied", 600), [10, 200, 230, 599]),
        generate_text("copied", 600),
    ]
    texts += [
        f"{generate_text('twice', 80)} between {generate_text('twice', 80)}",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@parametrize_dedup_operators
def test_removes_only_later_occurrences_of_long_passages(session, remove):
    texts = make_texts_with_duplicates()
    result = index_by_key(
        remove(make_documents(session, texts, clashing=True)), "doc_id"
    )
    for doc_id, (text, expected_words) in enumerate(
        zip(texts, expected_remaining_words(texts))
    ):
        row = result[doc_id]
        assert words_of(row.text) == expected_words
        assert row.removed_words == len(words_of(text)) - len(expected_words)
        assert row.text == remove_spans(text, row.removed_spans)
        assert all(span.source_id <= doc_id for span in row.removed_spans)
        assert row.cut == row.edges == row["a.b"] == "mine"


@parametrize_dedup_operators
def test_detects_duplicate_passage_despite_partial_matches(spark, remove):
    rng, texts = random.Random(2), []
    for i in range(20):
        words = generate_text(f"passage {i}", rng.randint(50, 70)).split()
        for part in [
            words[:48],
            words[-48:],
            words,
            words[1:49],
            words[-49:],
            words[:49],
            words,
            words,
        ]:
            texts.append(
                " ".join(
                    [
                        generate_text(rng.random(), 40),
                        *part,
                        generate_text(rng.random(), 40),
                    ]
                )
            )
    result = index_by_key(remove(make_documents(spark, texts)), "doc_id")
    assert [
        words_of(result[i].text) for i in range(len(texts))
    ] == expected_remaining_words(texts)


@pytest.mark.parametrize(
    "query", [texts_without_repeated_passages, texts_without_repeated_chunks]
)
def test_query_matches_reference_on_sample(spark, larger_sample_dir, query):
    rows = sorted(read_table_rows(larger_sample_dir), key=lambda row: row["doc_id"])
    result = index_by_key(query(spark, larger_sample_dir), "doc_id")
    assert [
        words_of(result[row["doc_id"]].text) for row in rows
    ] == expected_remaining_words(row["text"] for row in rows)


@parametrize_dedup_operators
def test_duplicate_rows_count_as_one_document_and_null_ids_sort_first(spark, remove):
    text = generate_text(1, 90)
    other_text = generate_text(2, 90)
    result = remove(
        make_documents(
            spark, [text, text, text, other_text, other_text], ids=[4, 4, 5, 4, None]
        )
    )
    row_counts = Counter((row.doc_id, row.text) for row in result.collect())
    assert row_counts == {(4, text): 2, (5, ""): 1, (4, ""): 1, (None, other_text): 1}


@parametrize_dedup_operators
def test_handles_empty_input_and_null_text(spark, remove):
    assert remove(make_documents(spark, [])).isEmpty()
    assert tuple(remove(make_documents(spark, [None])).first()) == (
        0,
        None,
        "web",
        0,
        [],
    )


def test_insertion_changes_only_nearby_chunks(spark):
    words = generate_text(1, 3000).split()
    texts = [
        " ".join(words),
        " ".join(["new", *words[:1500], "also", "new", *words[1500:]]),
    ]
    chunks = chunk_by_content(make_documents(spark, texts)).collect()
    before, after = (
        [row for row in chunks if row.doc.doc_id == doc_id] for doc_id in (0, 1)
    )
    assert [
        position for row in before for position in range(row.start, row.end)
    ] == list(range(3000))
    assert len({row.end - row.start for row in before}) > 5
    assert len({row.digest for row in before} - {row.digest for row in after}) <= 6


def test_suffix_array_is_sparse_and_covers_every_window(spark):
    suffixes = build_sparse_suffixes(
        make_documents(spark, [generate_text(1, 9000)]), depth=50, head_words=20
    )
    starts = sorted(row.start for row in suffixes.collect())
    assert len(starts) == pytest.approx(9000 / 16, rel=0.15)
    assert (
        max(
            next_start - start
            for start, next_start in zip([-1, *starts], [*starts, 9000 - 19])
        )
        <= 31
    )
