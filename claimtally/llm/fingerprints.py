"""FracMinHash sketches (Irber et al., 2022), implemented with native Spark expressions only.

A sketch is the sorted set of a text's shingle hashes that fall in the lowest `1 / scale` of the hash range.
Its size grows with the text, and a given shingle is either always or never sampled. As a result, the sketch
of a short text is a subset of the sketch of a book that quotes it, and sketches merge by set union.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.llm.tables import evaluate_once
from claimtally.llm.words import WORD_PATTERN

_HASH_RANGE = 1 << 63


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = 5, scale: int = 8
) -> DataFrame:
    """Add or replace a `sketch` column computed from each row's text. Duplicate rows are kept."""
    return docs.withColumn("sketch", sketch(F.col("text"), shingle_words, scale))


def sketch(text: Column, shingle_words: int = 5, scale: int = 8) -> Column:
    """Compute the sketch of a full text of any length. Case-sensitive; whitespace differences are ignored.

    A text with fewer than `shingle_words` words is treated as one shingle. A null or blank text has an
    empty sketch, as may a text of only a few times `scale` words.
    """
    if shingle_words < 1 or scale < 1:
        raise ValueError("shingle_words and scale must be at least 1")

    def hash_shingles(words: Column) -> Column:
        n_shingles = F.least(
            F.size(words), F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))
        )
        return F.transform(
            F.slice(words, 1, n_shingles),
            lambda first_word, i: F.shiftrightunsigned(
                F.xxhash64(
                    first_word,
                    *(F.get(words, i + offset) for offset in range(1, shingle_words))
                ),
                1,
            ),
        )

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)
    hashes = evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)), hash_shingles
    )
    return F.sort_array(
        F.array_distinct(
            F.filter(hashes, lambda value: value <= _HASH_RANGE // scale - 1)
        )
    )


def merge(left: Column, right: Column) -> Column:
    """Return the union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def merge_sketches_by_group(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge each group's sketches. Returns one row per `sketch_hash`, as the sketch grows with the group."""
    return sketches.select(*keys, F.explode("sketch").alias("sketch_hash")).distinct()


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to a larger `scale`, so that sketches of different scales can be compared."""
    return F.filter(hashes, lambda value: value <= _HASH_RANGE // scale - 1)


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of shingles in `part` that also occur in `whole`; null if `part` is empty."""
    return F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity. Identical sketches return 1, even if both are empty."""
    n_shared = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(n_shared, F.size(left) + F.size(right) - n_shared), F.lit(1.0)
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Format a sketch as space-separated hexadecimal values."""
    return F.array_join(F.transform(hashes, lambda value: F.hex(value)), " ")
