"""Pack documents into sequences of power-of-two lengths by dataset decomposition (Pouransari et al., 2024).

A document of 1,380 tokens becomes sequences of 1024, 256, 64, 32 and 4. A trainer samples each batch from a
single length bucket, so no padding is needed and attention never crosses document boundaries.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtally.llm.tables import materialize
from claimtally.llm.tokenizing import Encoder
from claimtally.llm.words import to_binary_array, map_texts, sizes_to_offsets
from claimtally.tuning import SHUFFLE_PARTITIONS

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, max_length: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Return one row per sequence: sequence_id, length, token_ids, checksum (CRC-32), doc_id, start, doc_tokens.

    Each document is tokenized and terminated with `eos_id`; `start` is the sequence's token offset in it.
    `token_ids` holds little-endian uint32 values. Sequence ids are consecutive from 0, longest bucket first,
    and follow a pseudorandom order within each bucket that does not depend on the input's partitioning.

    A null or empty text yields only `eos_id`. Every row is packed, even if its id is null or duplicated.
    The tokenizer file is read on the driver and shipped to the executors with the tasks.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    decomposer = _DocumentDecomposer(
        Path(tokenizer_path).read_text(encoding="utf-8"), max_length, eos_id
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    sequences = map_texts(texts, decomposer, _PIECES_SCHEMA).withColumn(
        "checksum", F.crc32("token_ids")
    )
    return _assign_sequence_ids(materialize(sequences))


def decompose_lengths(
    doc_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each sequence.

    A document yields as many `max_length` sequences as fit, then one per set bit of the remainder.
    """
    powers = max_length >> np.arange(max_length.bit_length())
    counts = doc_tokens[:, None] // powers
    counts[:, 1:] %= 2
    doc_indices, power_indices = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(powers)
    )
    return doc_indices, powers[power_indices]


class _DocumentDecomposer:
    """Tokenizes and splits documents. Each task has its own copy, which builds its encoder lazily."""

    def __init__(self, tokenizer_json: str, max_length: int, eos_id: int) -> None:
        self.definition = tokenizer_json
        self.max_length = max_length
        self.end_id = eos_id
        self.encoder: Encoder | None = None

    def __call__(self, batch: pa.RecordBatch) -> dict:
        if self.encoder is None:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self.encoder = Encoder(self.definition)
        token_ids, offsets = self.encoder.encode(batch["text"])
        doc_tokens = np.diff(offsets) + 1
        doc_indices, lengths = decompose_lengths(doc_tokens, self.max_length)
        sequence_offsets = sizes_to_offsets(lengths)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": sequence_offsets[:-1] - sizes_to_offsets(doc_tokens)[doc_indices],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "token_ids": to_binary_array(
                np.insert(token_ids, offsets[1:], self.end_id), sequence_offsets
            ),
        }


def _assign_sequence_ids(sequences: DataFrame) -> DataFrame:
    """Assign consecutive ids, sharding each length bucket by hash range to avoid skew."""
    shard_bits = (4 * SHUFFLE_PARTITIONS.of(sequences.sparkSession)).bit_length()
    sequences = sequences.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("doc_id", "start", "checksum"), 1)
    )
    sequences = sequences.withColumn("shard", F.shiftright("draw", 63 - shard_bits))

    # The unpartitioned window sees only one row per length and shard, regardless of the number of documents.
    preceding_shards = Window.orderBy(F.desc("length"), "shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_id = F.coalesce(F.sum("count").over(preceding_shards), F.lit(0)).alias(
        "first_id"
    )
    shard_offsets = (
        sequences.groupBy("length", "shard").count().select("length", "shard", first_id)
    )

    shard_window = Window.partitionBy("length", "shard").orderBy(
        "draw", "doc_id", "start", "doc_tokens"
    )
    sequence_id = (F.col("first_id") + F.row_number().over(shard_window) - 1).alias(
        "sequence_id"
    )
    with_offsets = sequences.join(F.broadcast(shard_offsets), ["length", "shard"])
    return with_offsets.select(
        sequence_id, "length", "token_ids", "checksum", "doc_id", "start", "doc_tokens"
    )
