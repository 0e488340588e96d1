"""Test in-task tokenization and hashing against plain Python implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimtally.llm.chunking import GEAR_TABLE, compute_gear_hashes
from claimtally.llm.words import Words, slice_by_bytes
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.none() | st.text("abAB é\n\t\x0b\x1c 😀", max_size=40), min_size=1, max_size=6
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def split(texts, lower=False):
    return Words.of(pa.array(["skipped", *texts], pa.string())[1:], lower)


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.booleans())
def test_splits_words_on_ascii_whitespace(texts, lower):
    words = split(texts, lower)
    vocabulary, codes = words.distinct()
    expected = [words_of(text, lower) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert vocabulary.take(codes).to_pylist() == [
        word.encode() for tokens in expected for word in tokens
    ]


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    words = split(texts)
    ngrams = [
        tuple(tokens[i : i + ngram_size])
        for tokens in map(words_of, texts)
        for i in range(len(tokens))
    ]
    hashes = words.gram_hashes(words.hashes(), ngram_size).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_gear_hash_matches_bytewise_rolling_hash(texts):
    expected = []
    for text in texts:
        rolling_hash = 0
        for word in words_of(text):
            for byte in word.encode():
                rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
            expected.append(rolling_hash)
    assert compute_gear_hashes(split(texts)).tolist() == expected


def test_slice_by_bytes_covers_each_text_exactly_once():
    texts = pa.array(["x" * 1_500_000, None, "y" * 5_000_000, "", "z"])
    slices = slice_by_bytes(texts)
    assert len(slices) > 1
    assert np.concatenate(
        [np.arange(5)[row_slice] for row_slice in slices]
    ).tolist() == [0, 1, 2, 3, 4]
