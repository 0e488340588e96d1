"""Find repeated passages with a minimiser-sampled suffix array (Grabowski and Raniszewski, 2015).

In each window of `min_words` words, only the suffix with the lowest prefix hash is sampled, out of those
whose prefix fits in the window. The choice depends only on the window, so all occurrences of a passage
sample the same suffix, and sorting makes them adjacent. About one suffix in sixteen is retained.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.functions.labels import is_true
from claimtally.llm.repeats import remove_repeated_spans
from claimtally.llm.tables import (
    DOC_KEY_TYPE,
    find_hot_groups,
    select_keyed_text,
    workspace,
)
from claimtally.llm.words import Words, to_binary_rows, run_start_mask, map_texts
from claimtally.operators.ordering import OrderedGroups


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove passages of at least `min_words` words that occur earlier, ordered by ID and then position.

    Returns the output of `remove_repeated_spans`: every row, with `text`, `removed_words` and
    `removed_spans`. The first occurrence is always kept, all later ones are removed, and shorter repeats
    are left unchanged. Whitespace between words is ignored.

    Null and short texts are unchanged. Null IDs sort first. Rows with the same ID and text are treated as
    one document and get identical results.
    """
    if min_words < 3:
        raise ValueError("min_words must be at least 3")
    head_words = 2 * min_words // 5
    with workspace(docs.sparkSession) as store:
        suffixes = store(build_sparse_suffixes(docs, min_words, head_words))
        return remove_repeated_spans(
            docs,
            _find_suffix_matches(suffixes, head_words),
            min_words,
            min_words - head_words,
            store,
        )


def build_sparse_suffixes(docs: DataFrame, depth: int, head_words: int) -> DataFrame:
    """Return the sampled suffixes (`doc`, `start`) with a compact encoding of their first `depth` words.

    `head` is a hash of the first `head_words` words, and `tail` has one byte per remaining word. Sorting by
    both places each suffix next to those with which it shares the longest common prefix.
    """
    schema = f"head long, tail binary, doc {DOC_KEY_TYPE}, start int"
    return map_texts(
        select_keyed_text(docs), partial(_sample_suffixes, depth, head_words), schema
    )


def _sample_suffixes(depth: int, head_words: int, batch: pa.RecordBatch) -> dict:
    words = Words.of(batch["text"])
    hashes = words.hashes()
    head_hashes = words.gram_hashes(hashes, head_words)
    minimisers = _sliding_argmin(head_hashes, depth - head_words + 1)[
        words.remaining >= depth
    ]
    minimisers = minimisers[run_start_mask(minimisers)]
    row_indices = words.owner[minimisers]
    start = words.position[minimisers]
    tails = words.read(
        hashes.astype(np.uint8), row_indices, start + head_words, depth - head_words
    )
    return {
        "head": head_hashes[minimisers].view(np.int64),
        "tail": to_binary_rows(tails),
        "doc": batch["doc"].take(row_indices),
        "start": start,
    }


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in the window of `width` hashes starting at each position."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        window_size += step
    return minima.astype(np.uint32)


def _find_suffix_matches(suffixes: DataFrame, head_words: int) -> DataFrame:
    """Sort the suffixes and match neighbours with equal heads, treating the later occurrence as the duplicate.

    Suffixes with the same head form an interval of the suffix array. Each is also matched to the earliest
    occurrence in its interval, since that one is kept. This is unnecessary when a suffix is identical to
    the one starting a word earlier, as happens in a long run of a single word.
    """
    location = F.struct("doc", "start")
    suffix_array = (
        OrderedGroups.of(
            suffixes,
            ["head"],
            ["tail", "doc", "start"],
            [find_hot_groups(suffixes, "head")],
        )
        .with_previous("neighbour")
        .with_totals(earliest=F.min(location), n_places=F.count("*"))
    )
    neighbour = F.col("neighbour").dropFields("tail")
    repeats_previous = F.col("neighbour") == F.struct(
        "tail", "doc", (F.col("start") - 1).alias("start")
    )
    candidates = F.array(
        neighbour, F.when(~is_true(repeats_previous), F.col("earliest"))
    )
    pairs = (
        suffix_array.rows.filter("n_places > 1")
        .withColumn("partner", F.explode(candidates))
        .filter(F.col("partner") != location)
        .withColumns(
            {
                "copy": F.greatest(location, "partner"),
                "original": F.least(location, "partner"),
            }
        )
    )
    return pairs.select(
        "copy.doc",
        "copy.start",
        (F.col("copy.start") + head_words).alias("end"),
        F.col("original.doc").alias("source"),
        F.col("original.start").alias("source_start"),
        "n_places",
    ).distinct()
