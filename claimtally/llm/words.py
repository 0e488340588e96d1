"""Vectorized word tokenization and hashing within a task, in batches of a few megabytes."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SLICE_BYTES = 2 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func` to Arrow batches, sliced by the byte size of `text`, to produce the columns of `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                yield pa.RecordBatch.from_pydict(
                    func(batch[row_slice]), schema=arrow_schema
                )

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_batches, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at the slice size, unless the session already sets a limit.

    Several copies of a batch are held off-heap, so Spark's default size costs each task hundreds of
    megabytes. The config must remain set because Spark only reads it at execution time.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, _SLICE_BYTES)


def slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Return row slices that bound memory use: each holds up to 2 MiB, plus its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // _SLICE_BYTES)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, flattened into a single sequence of words.

    Word i is `data[starts[i]:ends[i]]` and belongs to text `owner[i]`. Text t spans the bytes
    `text_starts[t]:text_starts[t + 1]` and the words `offsets[t]:offsets[t + 1]`. `letters` is `data`
    with whitespace removed.
    """

    data: np.ndarray
    letters: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Tokenize texts on whitespace. If `lower` is set, lowercase ASCII letters first."""
        data, text_starts = get_bytes_and_offsets(
            pc.ascii_lower(texts) if lower else texts
        )
        in_word = ~is_whitespace(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_starts] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        offsets = np.searchsorted(starts, text_starts)
        return cls(
            data,
            data[in_word],
            text_starts,
            starts,
            ends,
            offsets,
            offsets_to_segment_ids(offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def position(self) -> np.ndarray:
        """The zero-based index of each word within its text."""
        return np.arange(len(self)) - self.offsets[self.owner]

    @property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return self.offsets[1:][self.owner] - np.arange(len(self))

    @property
    def letter_offsets(self) -> np.ndarray:
        return sizes_to_offsets(self.ends - self.starts)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = to_binary_array(self.letters, self.letter_offsets).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        vocabulary, indices = self.distinct()
        return hash_values(vocabulary)[indices]

    def gram_hashes(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Hash the n-gram of `width` words starting at each word, truncated at the end of its text."""
        padded = np.insert(hashes, np.repeat(self.offsets[1:], width), 0)
        combined = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            combined *= _GOLDEN_GAMMA
            combined += padded[shift : shift + len(combined)]
        return mix64(combined[np.arange(len(self)) + width * self.owner])

    def read(
        self, values: np.ndarray, text_ids: np.ndarray, start: np.ndarray, width: int
    ) -> np.ndarray:
        """Gather a window of `width` per-word values for each text and start, zero-padded outside the text."""
        positions = start[:, None] + np.arange(width)
        in_bounds = (positions >= 0) & (positions < self.counts[text_ids, None])
        return (
            values.take(positions + self.offsets[text_ids, None], mode="clip")
            * in_bounds
        )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def starts_character(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the values between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_binary_rows(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(False)), np.uint64, len(values)
    )


def hash_segments(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Combine the hashes in each segment into a single order-sensitive hash."""
    positions = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.cumsum(
        np.insert(mix64(hashes + positions.astype(np.uint64) * _GOLDEN_GAMMA), 0, 0)
    )
    return np.diff(prefix_sums[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every output bit depends on all input bits."""
    values = values.astype(np.uint64) + _GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
