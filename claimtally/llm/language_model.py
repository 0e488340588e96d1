"""Score texts with a class-factored log-bilinear language model trained on the corpus.

    P(word | previous words) = P(class | previous classes) * P(word | class)

Each of the most frequent words gets its own class, and the others are assigned a class by prefix hash.
The first factor is the neural model, which stays small enough to normalise exactly. The second comes from
exact counts over the full vocabulary, which stays in a DataFrame: only a bounded list of common words is
broadcast to the tasks, and rare words are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.functions.labels import is_true
from claimtally.llm.log_bilinear import LogBilinear, Trainer
from claimtally.llm.tables import materialize, workspace
from claimtally.llm.words import (
    Words,
    count_per_segment,
    hash_values,
    map_texts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    slice_by_bytes,
)

# End-of-text token, also used to pad the context at the start of a text. It cannot collide with a word.
END_TOKEN = b"\n"

_SCORED_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long,
    log_counts double, rest double, rare array<binary>
"""


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters. `listed_words` caps the broadcast size without affecting counts.

    Training runs for one epoch. The texts are split into `merges` rounds, each twice the size of the
    previous one. In each round, every task trains on its own partition and the models are then averaged.
    """

    word_classes: int = 255
    spelling_classes: int = 256
    context: int = 4
    width: int = 16
    smoothing: float = 0.1
    decoys: int = 32
    learning_rate: float = 0.1
    merges: int = 4
    listed_words: int = 100_000
    seed: int = 0

    @property
    def classes(self) -> int:
        return 1 + self.word_classes + self.spelling_classes


def score_texts(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows that are not `held_out`, and score every row.

    Tokens are the ASCII-lowercased words plus one end token. The result has doc_id, held_out, n_tokens,
    n_known (tokens seen in training), train_tokens, and two log10 probabilities of the text: base_score
    from smoothed unigram counts, and score from the model. Each class reserves one pseudocount for its
    out-of-vocabulary words.

    A null text has only the end token. A null `held_out` is treated as false, and duplicate rows are
    counted separately. With no training rows, the untrained model is used. `score` varies slightly with
    the input's partitioning.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), is_true(held_out).alias("held_out"), "text"
    )
    with workspace(docs.sparkSession) as store:
        counts = map_texts(
            texts,
            partial(_count_tokens, settings),
            "word binary, class long, seen long, count long",
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("seen", "count"))
        vocabulary = store(counts.groupBy("word", "class").agg(*sum_exprs))
        lexicon = _Lexicon.of(vocabulary, settings)
        model = _train(texts.filter("NOT held_out"), lexicon)

        scored = map_texts(texts, partial(_score, lexicon, model), _SCORED_SCHEMA)
        scored = store(scored.withColumn("row", F.monotonically_increasing_id()))
        scored = _add_rare_word_scores(scored, vocabulary, settings.smoothing)

        train_tokens = int(lexicon.class_tokens.sum())
        log_total = math.log10(
            train_tokens + settings.smoothing * (lexicon.class_words.sum() + 1)
        )
        return materialize(
            scored.select(
                "doc_id",
                "held_out",
                "n_tokens",
                "n_known",
                F.lit(train_tokens).cast("long").alias("train_tokens"),
                (F.col("log_counts") - F.col("n_tokens") * log_total).alias(
                    "base_score"
                ),
                (F.col("log_counts") + F.col("rest")).alias("score"),
            )
        )


@dataclass(frozen=True)
class _Tokens:
    """Dictionary-encoded tokens for a batch of texts: `codes` index into the distinct `spellings`."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        words = Words.of(texts, lower=True)
        spellings, codes = words.distinct()
        spellings_with_end = pa.concat_arrays(
            [spellings, pa.array([END_TOKEN], spellings.type)]
        )
        codes = np.insert(codes, words.offsets[1:], len(spellings))
        return cls(spellings_with_end, codes, sizes_to_offsets(words.counts + 1))


@dataclass(frozen=True)
class _Lexicon:
    """Bounded vocabulary summary: words with their own class, common word counts, and class totals."""

    settings: ModelSettings
    leading: pa.Array
    listed: pa.Table
    class_tokens: np.ndarray
    class_words: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame, settings: ModelSettings) -> "_Lexicon":
        known = vocabulary.filter("count > 0")
        top_rows = known.orderBy(
            F.col("word") != END_TOKEN, F.desc("count"), "word"
        ).take(1 + settings.word_classes)
        top_words = [bytes(row.word) for row in top_rows] or [END_TOKEN]
        totals = np.zeros((settings.classes, 2), np.int64)
        for class_id, row in enumerate(top_rows):
            totals[class_id] = row["count"], 1
        tail_words = known.filter(~F.col("word").isin(top_words))
        for class_id, n_tokens, n_words in (
            tail_words.groupBy("class").agg(F.sum("count"), F.count("*")).collect()
        ):
            totals[class_id] = n_tokens, n_words
        # Rank by frequency across all texts, including held-out ones, so the rare-word join has no hot keys.
        common_words = vocabulary.orderBy(F.desc("seen"), "word").limit(
            settings.listed_words
        )
        return cls(
            settings,
            pa.array(top_words),
            common_words.select("word", "count").toArrow(),
            *totals.T,
        )

    @property
    def class_weights(self) -> np.ndarray:
        """Total smoothed count per class, plus a pseudocount for classes that can contain unseen words."""
        allows_unseen = (
            np.arange(self.settings.classes) > self.settings.word_classes
        ) | (self.class_words == 0)
        return self.class_tokens + self.settings.smoothing * (
            self.class_words + allows_unseen
        )

    def examples(self, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context classes (one row per lag) and target class. The end token is class 0."""
        top_index = pc.index_in(tokens.spellings, self.leading).fill_null(-1).to_numpy()
        classes = np.where(
            top_index < 0,
            _assign_spelling_classes(tokens.spellings, self.settings),
            top_index,
        )[tokens.codes]
        position = (
            np.arange(len(classes))
            - tokens.offsets[offsets_to_segment_ids(tokens.offsets)]
        )
        lags = range(1, self.settings.context + 1)
        return (
            np.stack([np.roll(classes, lag) * (position >= lag) for lag in lags]),
            classes,
        )


def _assign_spelling_classes(
    spellings: pa.Array, settings: ModelSettings
) -> np.ndarray:
    prefixes = pc.binary_slice(spellings, 0, 3).dictionary_encode()
    classes = (
        hash_values(prefixes.dictionary) % np.uint64(settings.spelling_classes)
    ).astype(np.int64)
    return 1 + settings.word_classes + classes[prefixes.indices.to_numpy()]


def _count_tokens(settings: ModelSettings, batch: pa.RecordBatch) -> dict:
    tokens = _Tokens.of(batch["text"])
    is_training = np.repeat(~batch["held_out"].to_numpy(False), np.diff(tokens.offsets))
    return {
        "word": tokens.spellings,
        "class": _assign_spelling_classes(tokens.spellings, settings),
        "seen": np.bincount(tokens.codes),
        "count": np.bincount(
            tokens.codes[is_training], minlength=len(tokens.spellings)
        ),
    }


def _train(texts: DataFrame, lexicon: _Lexicon) -> LogBilinear:
    settings = lexicon.settings
    weights = lexicon.class_weights
    model = LogBilinear.untrained(
        weights / weights.sum(), settings.context, settings.width, settings.seed
    )
    hash_bucket = (
        F.pmod(F.xxhash64(F.lit(settings.seed), "doc_id"), 2**settings.merges - 1) + 1
    )
    for merge in range(settings.merges):
        round_texts = texts.filter(F.shiftright(hash_bucket, merge) == 1).select("text")
        averaged = (
            round_texts.mapInArrow(
                partial(_train_partition, lexicon, model, merge),
                "seen long, parameters array<float>",
            )
            .select("seen", F.posexplode("parameters"))
            .groupBy("pos")
            .agg(
                (
                    F.sum(F.col("col").cast("double") * F.col("seen")) / F.sum("seen")
                ).alias("mean")
            )
            .toArrow()
        )
        if len(averaged):
            model = model.with_parameters(averaged.sort_by("pos")["mean"].to_numpy())
    return model


def _train_partition(
    lexicon: _Lexicon, model: LogBilinear, merge: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    settings = lexicon.settings
    seed = [settings.seed, merge, TaskContext.get().partitionId()]
    trainer = Trainer(model, settings.decoys, settings.learning_rate, seed)
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            trainer.learn(*lexicon.examples(_Tokens.of(batch["text"][chunk])))
    if trainer.seen:
        yield pa.record_batch(
            {"seen": [trainer.seen], "parameters": [trainer.model.parameters]}
        )


def _score(lexicon: _Lexicon, model: LogBilinear, batch: pa.RecordBatch) -> dict:
    """Score a batch as `rest` plus each token's log10 smoothed count. Rare word counts are added later."""
    tokens = _Tokens.of(batch["text"])
    contexts, classes = lexicon.examples(tokens)
    class_scores = (
        model.log10_probabilities(contexts, classes)
        - np.log10(lexicon.class_weights)[classes]
    )

    counts = lexicon.listed["count"].take(
        pc.index_in(tokens.spellings, lexicon.listed["word"])
    )
    log_counts = (
        pc.log10(pc.add(counts, lexicon.settings.smoothing))
        .fill_null(0)
        .to_numpy()[tokens.codes]
    )
    counts = counts.fill_null(-1).to_numpy()[tokens.codes]
    rare_words = tokens.spellings.take(tokens.codes[counts < 0])
    return {
        "doc_id": batch["doc_id"],
        "held_out": batch["held_out"],
        "n_tokens": np.diff(tokens.offsets),
        "n_known": count_per_segment(counts > 0, tokens.offsets),
        "log_counts": np.add.reduceat(log_counts, tokens.offsets[:-1]),
        "rest": np.add.reduceat(class_scores, tokens.offsets[:-1]),
        "rare": pa.ListArray.from_arrays(
            sizes_to_offsets(count_per_segment(counts < 0, tokens.offsets)), rare_words
        ),
    }


def _add_rare_word_scores(
    scored: DataFrame, vocabulary: DataFrame, smoothing: float
) -> DataFrame:
    count = F.col("count")
    rare_scores = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(vocabulary, "word")
        .groupBy("row")
        .agg(
            F.count_if(count > 0).alias("rare_known"),
            F.sum(F.log10(count + smoothing)).alias("rare_logs"),
        )
    )
    return scored.join(rare_scores, "row", "left").withColumns(
        {
            "n_known": F.col("n_known") + F.zeroifnull("rare_known"),
            "log_counts": F.col("log_counts") + F.zeroifnull("rare_logs"),
        }
    )
