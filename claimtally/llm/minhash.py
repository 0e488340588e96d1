"""Shingle sets and their one-permutation MinHash signatures with optimal densification (Shrivastava, 2017)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from claimtally.llm.words import (
    Words,
    run_start_mask,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    hash_segments,
)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH. Texts are near duplicates if their shingles' Jaccard similarity is at least `percent`.

    Two sets with similarity s share no bucket with a probability of about (1 - s ** band_rows) ** bands:
    three in a million at the default threshold, and far less above it.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"{self} is out of range")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text under `shingle_words` is one shingle."""
        words = Words.of(texts, lower=True)
        hashes = words.gram_hashes(words.hashes(), self.shingle_words)
        counts = np.minimum(
            words.counts, np.maximum(words.counts - self.shingle_words + 1, 1)
        )
        sorted_hashes = (
            np.sort(hashes[start : start + count])
            for start, count in zip(words.offsets, counts)
        )
        return [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's signature: its minimum hash in each equal-width bin.

        An empty bin copies the first non-empty bin in its own random probe order, which all sets share.
        """
        n_bins = self.bands * self.band_rows
        hashes = np.concatenate(shingle_sets)
        bins = (((hashes >> 32) * np.uint64(n_bins)) >> 32).astype(np.int64)
        flat_indices = (
            offsets_to_segment_ids(
                sizes_to_offsets([len(shingles) for shingles in shingle_sets])
            )
            * n_bins
            + bins
        )
        is_bin_min = run_start_mask(flat_indices)
        signatures = np.zeros((len(shingle_sets), n_bins), np.uint64)
        filled = np.zeros((len(shingle_sets), n_bins), bool)
        signatures.flat[flat_indices[is_bin_min]] = hashes[is_bin_min]
        filled.flat[flat_indices[is_bin_min]] = True

        probes = (
            mix64(np.arange(n_bins * n_bins)).reshape(n_bins, n_bins).argsort(axis=0)
        )
        rows, empty_bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
        for probe in probes:
            found = filled[rows, probe[empty_bins]]
            signatures[rows[found], empty_bins[found]] = signatures[
                rows[found], probe[empty_bins[found]]
            ]
            rows = rows[~found]
            empty_bins = empty_bins[~found]
        return signatures

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's LSH buckets, one per band of its signature."""
        values = self.signatures(shingle_sets).ravel()
        band_hashes = hash_segments(
            values, np.arange(0, len(values) + 1, self.band_rows)
        ).reshape(-1, self.bands)
        return (band_hashes + mix64(np.arange(self.bands))).view(np.int64)


def compute_set_digests(shingle_sets: list[np.ndarray]) -> list[bytes | None]:
    """Return a 128-bit digest of each set, or None for an empty set."""
    return [
        xxhash.xxh3_128_digest(shingles) if len(shingles) else None
        for shingles in shingle_sets
    ]
