"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over the text, and a chunk ends at each word where the hash is a local
minimum. Boundaries depend only on nearby text, so an insertion affects only the adjacent chunks.
Local minima are used instead of a bit mask because they avoid both tiny and very long chunks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtally.llm.repeats import (
    PIECES_SCHEMA,
    remove_repeated_spans,
    match_to_first_occurrence,
    merged_span_id,
)
from claimtally.llm.tables import select_keyed_text, workspace
from claimtally.llm.words import (
    Words,
    map_texts,
    mix64,
    offsets_to_segment_ids,
    hash_segments,
)

# Each byte shifts the hash by one bit, so a 16-bit hash covers the last 16 bytes.
GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)
_GEAR_BYTES = 16

_MAX_CHUNK_RADII = 4


def remove_repeated_chunks(
    docs: DataFrame, min_words: int = 50, radius: int = 3
) -> DataFrame:
    """Remove chunks whose digest occurs earlier, if they form a passage of at least `min_words` words.

    Passages rarely align with chunk boundaries, so spans of duplicate chunks are extended to the full match
    before their length is checked. The output matches `remove_repeated_spans`: every row, with `text`,
    `removed_words` and `removed_spans`. The first occurrence, by id and then by position, is always kept.

    Null and short texts are unchanged. Null ids sort first. Rows with the same id and text are treated as
    one document and get identical results.
    """
    if not 0 < 4 * radius < min_words:
        raise ValueError("radius must be at least 1, and under a quarter of min_words")
    with workspace(docs.sparkSession) as store:
        duplicates = match_to_first_occurrence(store(chunk_by_content(docs, radius)))
        # One or two chunks can match by chance. Whole chunks cover well over a quarter of a real duplicate.
        span_words = F.sum(F.col("end") - F.col("start")).over(
            Window.partitionBy("doc", "stretch")
        )
        matches = (
            duplicates.withColumn(
                "stretch", merged_span_id(Window.partitionBy("doc").orderBy("start"))
            )
            .withColumn("stretch_words", span_words)
            .filter(F.col("stretch_words") >= min_words // 4)
        )
        return remove_repeated_spans(docs, matches, min_words, min_words, store)


def chunk_by_content(docs: DataFrame, radius: int = 3) -> DataFrame:
    """Split each `doc` into chunks with word offsets `start` and `end` and a `digest`, ignoring whitespace.

    Chunks have 2 * radius + 1 words on average, and 4 * radius at most.
    """
    return map_texts(
        select_keyed_text(docs), partial(_chunk_batch, radius), PIECES_SCHEMA
    )


def compute_gear_hashes(words: Words) -> np.ndarray:
    """Return the rolling hash `hash = 2 * hash + GEAR_TABLE[byte]` after each word, reset for each text."""
    byte_offsets = words.letter_offsets
    hashes = np.insert(
        GEAR_TABLE[words.letters],
        np.repeat(byte_offsets[words.offsets[1:]], _GEAR_BYTES),
        0,
    )
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes[byte_offsets[1:] - 1 + _GEAR_BYTES * words.owner]


def _find_chunk_boundaries(words: Words, radius: int) -> np.ndarray:
    """Return the start offset of each chunk, followed by the end offset of the last one.

    Text that keeps repeating a few words has no strict local minimum and is split at the maximum length.
    """
    hashes = compute_gear_hashes(words)
    is_local_min = np.ones(len(words), bool)
    for shift in range(1, radius + 1):
        crosses_docs = words.owner[shift:] != words.owner[:-shift]
        is_local_min[shift:] &= crosses_docs | (hashes[shift:] < hashes[:-shift])
        is_local_min[:-shift] &= crosses_docs | (hashes[:-shift] < hashes[shift:])
    boundaries = np.append(0, np.flatnonzero(is_local_min | (words.remaining == 1)) + 1)
    offset_in_chunk = (
        np.arange(len(words)) - boundaries[offsets_to_segment_ids(boundaries)]
    )
    return np.append(
        np.flatnonzero(offset_in_chunk % (_MAX_CHUNK_RADII * radius) == 0), len(words)
    )


def _chunk_batch(radius: int, batch: pa.RecordBatch) -> dict:
    words = Words.of(batch["text"])
    boundaries = _find_chunk_boundaries(words, radius)
    start = words.position[boundaries[:-1]]
    return {
        "digest": hash_segments(words.hashes(), boundaries).view(np.int64),
        "doc": batch["doc"].take(words.owner[boundaries[:-1]]),
        "start": start,
        "end": start + np.diff(boundaries),
    }
