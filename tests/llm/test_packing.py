"""Tests that sequence packing preserves the tokenizer's token IDs exactly."""

import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimtally.llm.packing import pack_documents, resolve_tokenizer_path
from claimtally.llm.queries import packed_pieces
from claimtally.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
)

TEXT_FRAGMENTS = [
    *"aB1é漢😀.,' \n\t\r\x0b\x1c\x00\x85  　",
    "'s",
    "  ",
    "the",
    "<|endoftext|>",
    "<|",
]


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name):
    return Encoder(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))


def ids_of(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(max_size=9)
        | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    token_ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        doc_token_ids.tolist()
        for doc_token_ids in np.split(token_ids, offsets[1:])[:-1]
    ] == expected


def test_splits_documents_into_power_of_two_sequences(session):
    packed = pack_documents(
        make_documents(session, EDGE_CASE_TEXTS, clashing=True),
        resolve_tokenizer_path(),
    ).collect()
    for doc_id, token_ids in enumerate(map(ids_of, EDGE_CASE_TEXTS)):
        sequences = sorted(
            (row for row in packed if row.doc_id == doc_id), key=lambda row: row.start
        )
        remainder_lengths = [
            1 << bit for bit in range(9, -1, -1) if len(token_ids) & 1 << bit
        ]
        assert [row.length for row in sequences] == [1024] * (
            len(token_ids) // 1024
        ) + remainder_lengths
        for row in sequences:
            assert (
                np.frombuffer(row.token_ids, TOKEN_ID_DTYPE).tolist()
                == token_ids[row.start : row.start + row.length]
            )

    sorted_rows = sorted(packed)
    assert [row.sequence_id for row in sorted_rows] == list(range(len(packed)))
    assert [row.length for row in sorted_rows] == sorted(
        (row.length for row in packed), reverse=True
    )


def test_packs_every_row_with_sequence_ids_independent_of_partitioning(
    spark, cramped_spark
):
    texts = [generate_text(i % 20, 30) for i in range(40)]
    doc_ids = [None, 1, 1, 2, 3] * 8
    first, second = (
        sorted(
            pack_documents(
                make_documents(session, texts[::step], doc_ids[::step]),
                resolve_tokenizer_path(),
                16,
            ).collect()
        )
        for session, step in ((spark, 1), (cramped_spark, -1))
    )
    assert first == second
    assert sum(row.length for row in first) == sum(len(ids_of(text)) for text in texts)


def test_handles_empty_input_and_rejects_non_power_of_two_length(spark):
    assert pack_documents(make_documents(spark, []), resolve_tokenizer_path()).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(make_documents(spark, []), resolve_tokenizer_path(), 1000)


def test_query_checksums_cover_each_sample_token_once(spark, sample_dir):
    sequences_by_doc = defaultdict(list)
    for row in sorted(packed_pieces(spark, sample_dir).collect()):
        sequences_by_doc[row.doc_id].append(row)
    for doc in read_table_rows(sample_dir):
        token_ids = np.array(ids_of(doc["text"]), TOKEN_ID_DTYPE)
        start = 0
        for row in sequences_by_doc[doc["doc_id"]]:
            assert (row.start, row.doc_tokens, row.offset) == (start, len(token_ids), 0)
            assert row.ids_crc32 == zlib.crc32(token_ids[start : start + row.length])
            start += row.length
        assert start == len(token_ids)
