"""Encode text to token IDs from a `tokenizers` definition, caching results for repeated words."""

import json
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from claimtally.llm.words import (
    to_binary_array,
    get_bytes_and_offsets,
    is_whitespace,
    sizes_to_offsets,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_CACHE_SIZE = 300_000
_PIECES_PER_CALL = 256


class Encoder:
    """Produces the same IDs as `Tokenizer.encode(text, add_special_tokens=False)`, never truncated or padded.

    In a plain byte-level tokenizer, no token crosses the boundary between a word and the following
    whitespace, comma or period. Texts are split at these boundaries and each distinct piece is encoded once.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's offset into them. Null texts have no tokens."""
        data, text_starts = get_bytes_and_offsets(texts)
        if self._token_bytes is None:
            return self._encode_each(data, text_starts)
        is_boundary = _word_end_mask(data)
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        encoded, offsets = get_bytes_and_offsets(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return (
            encoded.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(boundaries, text_starts)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        cache_keys = pieces.to_numpy(False)
        encoded = np.fromiter(map(self._known.get, cache_keys), object, len(cache_keys))
        cache_misses = np.flatnonzero(~encoded.astype(bool))
        encoded[cache_misses] = self._encode_pieces(pieces.take(cache_misses)).to_numpy(
            False
        )
        to_cache = cache_misses[: _PIECE_CACHE_SIZE - len(self._known)]
        self._known.update(zip(cache_keys[to_cache], encoded[to_cache]))
        return pa.array(encoded, pa.large_binary())

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in concatenated batches, then split the IDs per piece using token byte lengths."""
        data, starts = get_bytes_and_offsets(pieces)
        is_batch_start = ~_word_end_mask(data)[starts]
        is_batch_start[::_PIECES_PER_CALL] = True
        ids, _ = self._encode_each(data, starts[is_batch_start])
        return to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), starts)
        )

    def _encode_each(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in pairwise(starts)
        ]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), sizes_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by ID, or None if this is not a plain byte-level BPE tokenizer."""
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type"), definition["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(re.search(r"[\s,.]", token["content"]) for token in added_tokens)
    )
    if not is_plain_bpe:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets between an ASCII letter and a comma or period, or before whitespace.

    The whitespace must follow a known non-whitespace character: printable ASCII, or U+00C0 to U+07FF.
    """
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_non_space = (data > 0x20) & (data < 0x7F)
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = (is_non_space[:-1] & is_whitespace(data[1:])) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    return is_word_end
