"""Extend short seed matches between texts into full repeated passages and remove them.

A match records that words `start` to `end` of `doc` also occur earlier in the corpus, in `source` at
`source_start`, with `n_places` occurrences in total. Extending it needs only a few context words on each side
of the source occurrence, so texts are never joined pairwise and a widely quoted source is read only once.

With three or more occurrences, two duplicates may keep matching each other after they diverge from the
source. To catch these, every full-length window around the match that the source does not cover is hashed,
which compares all occurrences at once.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimtally.llm.tables import (
    DOC_KEY_TYPE,
    Store,
    join_doc_attributes,
    evaluate_once,
    doc_key,
    find_hot_groups,
    select_keyed_text,
    bloom_filter_join,
    materialize,
    unwrap_rows,
    with_totals,
    wrap_rows,
)
from claimtally.llm.words import Words, to_binary_rows, get_bytes_and_offsets, map_texts

PIECES_SCHEMA = f"digest long, doc {DOC_KEY_TYPE}, start int, end int"

_SHORT_HASH_DTYPE = np.dtype("<u4")


def remove_repeated_spans(
    docs: DataFrame, matches: DataFrame, min_words: int, reach: int, store: Store
) -> DataFrame:
    """Extend matches by up to `reach` words on each side and remove those of at least `min_words` words.

    Returns every row with its deduplicated `text`, `removed_words` and `removed_spans`, overwriting any
    columns with those names. A span runs from its first word to its last: `start` and `length` are in UTF-8
    bytes of the original text, and `source_id` is a document with an earlier occurrence of the span's prefix.
    """
    match_contexts = _collect_match_contexts(
        docs, store(_merge_contiguous_matches(matches)), reach, store
    )
    schema = f"{PIECES_SCHEMA}, byte_start int, byte_end int, source_id long"
    extended = store(
        map_texts(
            bloom_filter_join(select_keyed_text(docs), match_contexts),
            partial(_extend_matches, min_words, reach),
            schema,
        )
    )
    window_matches = match_to_first_occurrence(
        extended.dropna(subset="digest")
    ).withColumn("source_id", F.col("source.doc_id"))
    passages = extended.filter(F.isnull("digest")).unionByName(
        window_matches, allowMissingColumns=True
    )

    spans = F.col("spans")

    def remove_spans(text: Column) -> Column:
        starts = F.array_prepend(
            F.transform(spans, lambda span: span.start + span.length), 0
        )
        ends = F.array_append(spans.start, F.length(text))
        kept_segments = F.zip_with(
            starts,
            ends,
            lambda start, end: text.substr(start + 1, end - start).cast("string"),
        )
        return F.array_join(kept_segments, "")

    return unwrap_rows(
        join_doc_attributes(
            wrap_rows(docs, doc_key()),
            materialize(_merge_spans_by_doc(passages)),
            "left",
            F.size(spans),
        ),
        text=F.coalesce(
            evaluate_once(F.col("row.text").cast("binary"), remove_spans), "row.text"
        ),
        removed_words=F.zeroifnull("words"),
        removed_spans=F.coalesce(spans, F.array()),
    )


def match_to_first_occurrence(spans: DataFrame) -> DataFrame:
    """Match each repeated span (`digest`, `doc`, `start`, `end`) to the first occurrence of its digest."""
    location = F.struct("doc", "start")
    return (
        with_totals(
            spans,
            find_hot_groups(spans, "digest"),
            first=F.min(location),
            n_places=F.count("*"),
        )
        .filter(F.col("first") != location)
        .withColumns(
            {"source": F.col("first.doc"), "source_start": F.col("first.start")}
        )
        .drop("digest", "first")
        .distinct()
    )


def merged_span_id(window: WindowSpec) -> Column:
    """Assign an ID to each group of adjacent or overlapping ranges (`start`, `end`), ordered by start."""
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return F.count_if(F.col("start") > prev_max_end).over(window)


def _merge_contiguous_matches(matches: DataFrame) -> DataFrame:
    """Merge matches that are contiguous in both the document and its source."""
    alignment_keys = ["doc", "source", "shift"]
    return (
        matches.withColumn("shift", F.col("source_start") - F.col("start"))
        .withColumn(
            "stretch",
            merged_span_id(Window.partitionBy(*alignment_keys).orderBy("start")),
        )
        .groupBy(*alignment_keys, "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max("n_places").alias("n_places"),
        )
        .drop("stretch")
    )


def _collect_match_contexts(
    docs: DataFrame, matches: DataFrame, reach: int, store: Store
) -> DataFrame:
    """Collect two consecutive entries per match: the source's left context (`flank`), then its right."""
    context_starts = F.array(
        F.col("start") + F.col("shift") - reach, F.col("end") + F.col("shift")
    )
    edges = matches.withColumn("at", F.explode(context_starts))
    join_keys = ["source", "at"]
    positions = edges.select(F.col("source").alias("doc"), "at").distinct()
    sources = bloom_filter_join(
        select_keyed_text(docs),
        store(positions.groupBy("doc").agg(F.collect_list("at").alias("wanted"))),
    )
    contexts = map_texts(
        sources,
        partial(_extract_contexts, reach),
        f"source {DOC_KEY_TYPE}, at int, flank binary",
    )

    edge = F.struct("start", "end", "source", "shift", "n_places", "at", "flank")
    return store(
        find_hot_groups(edges, *join_keys)
        .join(edges, contexts.dropDuplicates(join_keys), spread_by="doc")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(edge)).alias("edges"))
    )


def _merge_spans_by_doc(passages: DataFrame) -> DataFrame:
    return (
        passages.withColumn(
            "stretch", merged_span_id(Window.partitionBy("doc").orderBy("start"))
        )
        .groupBy("doc", "stretch")
        .agg(
            (F.max("end") - F.min("start")).alias("words"),
            F.struct(
                F.min("byte_start").alias("start"),
                (F.max("byte_end") - F.min("byte_start")).alias("length"),
                F.min(F.struct("start", "source_id")).source_id.alias("source_id"),
            ).alias("span"),
        )
        .groupBy("doc")
        .agg(
            F.sum("words").alias("words"),
            F.sort_array(F.collect_list("span")).alias("spans"),
        )
    )


def _shorten_hashes(hashes: np.ndarray) -> np.ndarray:
    """Truncate word hashes to nonzero 32-bit values. Zero is reserved for out-of-bounds positions."""
    return hashes.astype(_SHORT_HASH_DTYPE) | 1


def _extract_contexts(reach: int, batch: pa.RecordBatch) -> dict:
    words = Words.of(batch["text"])
    row_indices = batch["wanted"].value_parent_indices().to_numpy()
    starts = batch["wanted"].flatten().to_numpy()
    contexts = words.read(_shorten_hashes(words.hashes()), row_indices, starts, reach)
    return {
        "source": batch["doc"].take(row_indices),
        "at": starts,
        "flank": to_binary_rows(contexts),
    }


def _extend_matches(min_words: int, reach: int, batch: pa.RecordBatch) -> dict:
    """Return matches that extend to `min_words` (with `source_id`) and candidate windows (with `digest`)."""
    words = Words.of(batch["text"])
    edges = batch["edges"].flatten()
    hashes = words.hashes()
    row_indices = batch["edges"].value_parent_indices().to_numpy()[::2]
    start, end, n_occurrences = (
        edges.field(name).to_numpy()[::2] for name in ("start", "end", "n_places")
    )

    contexts = np.stack(
        [
            words.read(_shorten_hashes(hashes), row_indices, pos, reach)
            for pos in (start - reach, end)
        ],
        axis=1,
    )
    is_match = (
        contexts
        == get_bytes_and_offsets(edges.field("flank"))[0]
        .view(_SHORT_HASH_DTYPE)
        .reshape(contexts.shape)
    ) & (contexts != 0)
    n_left = np.logical_and.accumulate(is_match[:, 0, ::-1], axis=1).sum(axis=1)
    n_right = np.logical_and.accumulate(is_match[:, 1], axis=1).sum(axis=1)
    extended = words.offsets[row_indices] + np.stack([start - n_left, end + n_right])
    long_matches = np.flatnonzero(extended[1] - extended[0] >= min_words)

    search_ranges = words.offsets[row_indices] + np.clip(
        [start - reach, end + reach], 0, words.counts[row_indices]
    )
    is_candidate = _windows_within_ranges(
        search_ranges[:, n_occurrences > 2], min_words, len(words)
    )
    window_starts = np.flatnonzero(
        is_candidate & ~_windows_within_ranges(extended, min_words, len(words))
    )
    digests = pa.array(
        words.gram_hashes(hashes, min_words)[window_starts].view(np.int64)
    )
    source_ids = edges.field("source").field("doc_id").take(2 * long_matches)

    span_starts, span_ends = np.hstack(
        [extended[:, long_matches], [window_starts, window_starts + min_words]]
    )
    return {
        "digest": pa.concat_arrays([pa.nulls(len(long_matches), pa.int64()), digests]),
        "doc": batch["doc"].take(words.owner[span_starts]),
        "start": words.position[span_starts],
        "end": words.position[span_ends - 1] + 1,
        "byte_start": words.starts[span_starts]
        - words.text_starts[words.owner[span_starts]],
        "byte_end": words.ends[span_ends - 1]
        - words.text_starts[words.owner[span_starts]],
        "source_id": pa.concat_arrays(
            [source_ids, pa.nulls(len(window_starts), pa.int64())]
        ),
    }


def _windows_within_ranges(ranges: np.ndarray, width: int, n_words: int) -> np.ndarray:
    """Return a mask of the start positions whose `width`-word window fits within one of the ranges."""
    start, end = ranges[:, ranges[1] - ranges[0] >= width]
    start_counts, end_counts = (
        np.bincount(pos, minlength=n_words) for pos in (start, end - width + 1)
    )
    return np.cumsum(start_counts - end_counts) > 0
