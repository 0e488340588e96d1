"""Rule-based quality filtering: per-document metrics and per-host boilerplate line removal."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.llm.tables import (
    DOC_KEY_TYPE,
    join_doc_attributes,
    evaluate_once,
    doc_key,
    find_hot_groups,
    materialize,
    unwrap_rows,
    workspace,
    wrap_rows,
)
from claimtally.llm.words import (
    Words,
    to_binary_array,
    get_bytes_and_offsets,
    run_start_mask,
    count_per_segment,
    hash_values,
    map_texts,
    mix64,
    hash_segments,
    starts_character,
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(b"123456789", b"000000000").lower(), np.uint8
)

_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_LINES_TYPE = "array<struct<line: long, number: long, words: long>>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document fails the base checks if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of them are in repeated trigrams. A line is boilerplate if it appears in more than
    `max_line_docs` of a host's documents and in more than `max_line_percent` of them. A document is also
    dropped if less than `min_left_percent` of its words remain after boilerplate removal.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_docs: int = 5
    max_line_percent: float = 1
    min_left_percent: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return doc_id, the metrics below, base_failed, kept, removed_lines and removed_words for each row.

    - n_words, word_chars: number of words, and number of code points in those words.
    - n_symbols: occurrences of the characters # * $ % & | < >.
    - n_dup_lines: non-blank lines that duplicate an earlier line in the same text.
    - n_repeat_words: words in a trigram that occurs more than once in the text.

    Line comparison across documents ignores whitespace and ASCII case, and treats all digits as equal.
    Exact duplicates count as one document, so a good text is not dropped just because it was copied.
    `removed_lines` holds the zero-based boilerplate line numbers. Null hosts are grouped together, null
    text has all-zero metrics and fails, and duplicate rows get identical results.
    """
    return _compute_verdicts(docs, rules, host).select(
        "doc.doc_id",
        *_METRIC_COLUMNS,
        "base_failed",
        "kept",
        "removed_lines",
        "removed_words",
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, keeping all columns and removing boilerplate lines."""
    affected_docs = _compute_verdicts(docs, rules, host).filter(
        "NOT kept OR removed_words > 0"
    )
    changes = materialize(
        affected_docs.select("doc", "kept", "removed_lines").distinct()
    )
    joined = join_doc_attributes(
        wrap_rows(docs, doc_key(host)), changes, "left", F.size("removed_lines")
    )

    def remove_boilerplate(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0).cast("long"), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(F.transform(kept_indices, lambda index: lines[index]), "\n")

    cleaned_text = F.when(
        F.col("kept"), evaluate_once(F.split("row.text", "\n"), remove_boilerplate)
    )
    return unwrap_rows(
        joined.filter("kept IS NOT FALSE"), text=F.coalesce(cleaned_text, "row.text")
    )


def _compute_verdicts(docs: DataFrame, rules: QualityRules, host: str) -> DataFrame:
    texts = docs.select(
        doc_key(host).alias("doc"),
        "text",
        F.struct(F.col(host).cast("string").alias("name")).alias("host"),
    )
    metric_fields = ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
    schema = f"doc {DOC_KEY_TYPE}, host struct<name: string>, {metric_fields}, lines {_LINES_TYPE}"
    n_words = F.col("n_words")
    n_removed = F.col("removed_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    with workspace(docs.sparkSession) as store:
        metrics = store(map_texts(texts, _compute_metrics, schema))
        # The key's hash covers host and text, so it identifies exact duplicates within a host.
        metrics = metrics.withColumn("version", F.col("doc.text_hash"))
        unique_docs = store(
            metrics.select("version", "host", "lines").dropDuplicates(["version"])
        )
        return materialize(
            find_hot_groups(metrics, "version")
            .join(
                metrics.drop("host", "lines"),
                _find_boilerplate(unique_docs, rules),
                "left",
                spread_by="doc",
            )
            .fillna({"removed_words": 0})
            .withColumn("removed_lines", F.coalesce("removed_lines", F.array()))
            .withColumn("base_failed", base_failed)
            .withColumn(
                "kept",
                ~base_failed
                & (100 * (n_words - n_removed) >= rules.min_left_percent * n_words),
            )
        )


def _find_boilerplate(unique_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return `removed_lines` and `removed_words` for each `version` that contains boilerplate."""
    lines = unique_docs.select("version", "host", F.inline("lines"))
    candidate_lines = (
        unique_docs.select(
            "host", F.explode(F.array_distinct("lines.line")).alias("line")
        )
        .groupBy("host", "line")
        .agg(F.count("*").alias("line_docs"))
        .filter(F.col("line_docs") > rules.max_line_docs)
    )
    boilerplate_lines = (
        find_hot_groups(unique_docs, "host")
        .join(
            candidate_lines,
            unique_docs.groupBy("host").agg(F.count("*").alias("host_docs")),
            spread_by="line",
        )
        .filter(100 * F.col("line_docs") > rules.max_line_percent * F.col("host_docs"))
    )
    return (
        find_hot_groups(lines, "host", "line")
        .join(lines, boilerplate_lines, "left_semi", spread_by="version")
        .groupBy("version")
        .agg(
            F.sort_array(F.collect_list("number")).alias("removed_lines"),
            F.sum("words").alias("removed_words"),
        )
    )


def _compute_metrics(batch: pa.RecordBatch) -> dict:
    words = Words.of(batch["text"])
    vocab, word_ids = words.distinct()
    vocab_bytes, vocab_offsets = get_bytes_and_offsets(vocab)
    normalized_hashes = hash_values(
        to_binary_array(_BYTE_NORMALIZATION_TABLE[vocab_bytes], vocab_offsets)
    )[word_ids]
    text_offsets = words.letter_offsets[words.offsets]
    return {
        "doc": batch["doc"],
        "host": batch["host"],
        "n_words": words.counts,
        "word_chars": np.diff(text_offsets)
        - count_per_segment(~starts_character(words.letters), text_offsets),
        "n_symbols": count_per_segment(_IS_SYMBOL[words.letters], text_offsets),
        "n_dup_lines": [
            _count_duplicate_lines(text or b"")
            for text in batch["text"].cast("binary").to_pylist()
        ],
        "n_repeat_words": count_per_segment(
            _in_repeated_trigram(words, word_ids), words.offsets
        ),
        "lines": _summarize_lines(words, normalized_hashes),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_trigram(words: Words, word_ids: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(words.remaining >= 3)
    trigram_hashes = (
        words.gram_hashes(mix64(word_ids), 3) + words.owner.astype(np.uint64)
    )[starts]
    trigram_ids = pa.array(trigram_hashes).dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return is_repeated


def _summarize_lines(words: Words, hashes: np.ndarray) -> pa.Array:
    """Return the hash, line number and word count of each non-blank line, grouped by text."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    line_numbers = (
        np.searchsorted(newlines, words.starts)
        - np.searchsorted(newlines, words.text_starts)[words.owner]
    )
    starts = np.flatnonzero(run_start_mask(line_numbers) | run_start_mask(words.owner))
    offsets = np.append(starts, len(words))
    fields = [
        hash_segments(hashes, offsets).view(np.int64),
        line_numbers[starts],
        np.diff(offsets),
    ]
    lines = pa.StructArray.from_arrays(fields, ["line", "number", "words"])
    return pa.ListArray.from_arrays(np.searchsorted(starts, words.offsets), lines)
