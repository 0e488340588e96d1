"""Text quality classifier: a linear SVM on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by its set of hashed word and word-shape n-grams. Each feature is scaled by its
log-count ratio between good and bad texts, and the vector is L2-normalised. The ratios are computed
over all labelled texts. The hinge loss is minimised on a bounded sample of them by dual coordinate descent
(Hsieh et al., 2008), and margins are calibrated to probabilities with Platt scaling.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.llm.tables import DOC_KEY_TYPE, select_keyed_text, workspace
from claimtally.llm.words import (
    Words,
    get_bytes_and_offsets,
    run_start_mask,
    hash_values,
    map_texts,
    mix64,
)
from claimtally.operators.skew import broadcast_if_small
from claimtally.tuning import BROADCAST_KEYS

FEATURE_BITS = 20
WORD_GRAMS, SHAPE_GRAMS = (1, 2), (1, 2, 3)

_LOWER, _UPPER, _DIGIT, _MARK = 1, 2, 4, 8
_BYTE_CHAR_CLASS = np.array(
    [
        (
            _UPPER
            if char.isupper()
            else _DIGIT if char.isdigit() else _LOWER if char.islower() else _MARK
        )
        for char in map(chr, range(128))
    ]
    + [0] * 128,
    np.uint8,
)

_NUM_FOLDS = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters: `cost` weights the hinge loss; n-grams in under `min_docs` labelled texts are ignored.

    Training data is sampled by hash. The sample has about `max_rows` texts, or fewer if their total n-gram
    count would exceed about `max_grams`. A smaller labelled set is used in full.
    """

    cost: float = 1.0
    smoothing: float = 1.0
    min_docs: int = 2
    max_rows: int = 20_000
    max_grams: int = 8_000_000
    max_epochs: int = 50
    tolerance: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """Linear model: the log-odds of a good text are `weights` dot its L2-normalised `ratios`, plus `bias`."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`: the probability it is good, based only on its full text.

        Texts with no known n-grams, including null and empty ones, are scored by the bias alone.
        """
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        return map_texts(texts, self._score, "doc_id long, score double")

    def _score(self, batch: pa.RecordBatch) -> dict:
        ngrams = extract_ngram_features(batch["text"])
        row_indices = ngrams.value_parent_indices().to_numpy()
        feature_ids = ngrams.flatten().to_numpy()
        values = self.ratios[feature_ids]
        norms = np.sqrt(np.bincount(row_indices, values**2, len(batch)))
        dot_products = np.bincount(
            row_indices, values * self.weights[feature_ids], len(batch)
        )
        scores = _sigmoid(dot_products / np.maximum(norms, 1e-12) + self.bias)
        return {"doc_id": batch["doc_id"], "score": scores}


def train_classifier(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityClassifier:
    """Train on the documents whose `label` in `labels` (doc_id, label) is 1 for good or 0 for bad.

    Other labels, null ids and documents with conflicting labels are ignored. Duplicate rows in `docs` are
    each counted. With only one class, every text scores the smoothed class prior; with no labels, 0.5.
    """
    labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    with workspace(docs.sparkSession) as store:
        labels = broadcast_if_small(
            store(labels.select("doc_id", "label")), limit=BROADCAST_KEYS
        )
        labelled = select_keyed_text(
            docs.select("doc_id", "text").join(labels, "doc_id"), "label"
        )
        schema = f"doc {DOC_KEY_TYPE}, label int, size int, grams array<int>"
        examples = store(map_texts(labelled, _featurize_batch, schema))
        n_rows, n_positive, total_ngrams = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1), F.sum("size")
        ).first()
        ratios = _compute_log_count_ratios(examples, training)
        if n_positive in (0, n_rows):
            odds = (n_positive + 1) / (n_rows - n_positive + 1)
            return QualityClassifier(ratios, np.zeros_like(ratios), float(np.log(odds)))

        fraction = min(
            1, training.max_rows / n_rows, training.max_grams / max(total_ngrams, 1)
        )
        doc_hash = F.pmod(F.xxhash64(F.lit(training.seed), "doc"), 1 << 40)
        sample = (
            examples.filter(doc_hash < fraction * (1 << 40))
            .repartition(1)
            .sortWithinPartitions(doc_hash, "doc")
        )
        weights = sample.mapInArrow(partial(_fit, ratios, training), "weight float")
        weights = weights.toArrow()["weight"].to_numpy()
    return QualityClassifier(ratios, weights[:-1], float(weights[-1]))


def extract_ngram_features(texts: pa.Array) -> pa.Array:
    """Return the distinct hashed n-grams of each text.

    Word shapes let patterns such as all caps, symbol noise and repeated words generalise to unseen words.
    """
    words = Words.of(texts)
    vocab, word_ids = words.distinct()
    is_repeat = ~run_start_mask(word_ids) & (words.position > 0)
    shape_hashes = mix64(_compute_word_shapes(vocab)[word_ids] * 2 + is_repeat)
    feature_groups = [
        (WORD_GRAMS, hash_values(vocab)[word_ids]),
        (SHAPE_GRAMS, shape_hashes),
    ]
    row_prefix = words.owner.astype(np.uint64) << FEATURE_BITS
    remaining = words.remaining
    packed_keys = [
        (row_prefix | words.gram_hashes(hashes, n) >> 64 - FEATURE_BITS)[remaining >= n]
        for ngram_sizes, hashes in feature_groups
        for n in ngram_sizes
    ]
    packed_keys = np.sort(np.concatenate(packed_keys)).view(np.int64)
    packed_keys = packed_keys[run_start_mask(packed_keys)]
    offsets = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return pa.ListArray.from_arrays(
        offsets, (packed_keys & (1 << FEATURE_BITS) - 1).astype(np.int32)
    )


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
    training: TrainingConfig,
) -> np.ndarray:
    """Return the weights minimising half their squared norm plus `cost` times hinge loss on sparse vectors.

    The weights are a linear combination of the vectors, signed by their +1/-1 labels. Each step optimises
    one dual coefficient within [0, `cost`], until no margin violation exceeds `tolerance`.
    """
    weights = np.zeros(n_features)
    alphas = np.zeros(len(vectors))
    rng = np.random.default_rng(training.seed)
    for _ in range(training.max_epochs):
        max_violation = 0.0
        for row in rng.permutation(len(vectors)):
            indices, values = vectors[row]
            gradient = labels[row] * (weights.take(indices) @ values) - 1
            alpha = min(
                max(alphas[row] - gradient / (values @ values), 0), training.cost
            )
            if alpha != alphas[row]:
                weights[indices] += (alpha - alphas[row]) * labels[row] * values
                alphas[row], max_violation = alpha, max(max_violation, abs(gradient))
        if max_violation < training.tolerance:
            break
    return weights


def _compute_word_shapes(vocab: pa.Array) -> np.ndarray:
    """Encode each word's character classes and its trailing punctuation mark, if any."""
    word_bytes, offsets = get_bytes_and_offsets(vocab)
    last_byte = word_bytes[offsets[1:] - 1]
    char_classes = np.bitwise_or.reduceat(_BYTE_CHAR_CLASS[word_bytes], offsets[:-1])
    return char_classes.astype(np.int64) << 8 | last_byte * (
        _BYTE_CHAR_CLASS[last_byte] == _MARK
    )


def _featurize_batch(batch: pa.RecordBatch) -> dict:
    ngrams = extract_ngram_features(batch["text"])
    return {
        "doc": batch["doc"],
        "label": batch["label"],
        "size": ngrams.value_lengths(),
        "grams": ngrams,
    }


def _compute_log_count_ratios(
    examples: DataFrame, training: TrainingConfig
) -> np.ndarray:
    """Compute each feature's log-count ratio. Collects at most 2 ** FEATURE_BITS rows to the driver."""
    counts = (
        examples.select("label", F.explode("grams").alias("gram"))
        .groupBy("gram")
        .agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"))
        .filter(F.col("good") + F.col("bad") >= training.min_docs)
        .toArrow()
        .sort_by("gram")
    )
    positive, negative = (
        counts[name].to_numpy() + training.smoothing for name in ("good", "bad")
    )
    ratios = np.zeros(1 << FEATURE_BITS, np.float32)
    ratios[counts["gram"].to_numpy()] = np.log(positive / positive.sum()) - np.log(
        negative / negative.sum()
    )
    return ratios


def _fit(
    ratios: np.ndarray, training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit the SVM and yield its calibrated weights. The last is the bias, learned as a constant feature."""
    vectors, labels = [], []
    for batch in batches:
        labels.extend(2 * batch["label"].to_numpy() - 1)
        for ngrams in batch["grams"]:
            indices = ngrams.values.to_numpy()
            indices = indices[ratios[indices] != 0]
            values = ratios[indices] / np.linalg.norm(ratios[indices])
            vectors.append(
                (np.insert(indices, 0, len(ratios)), np.insert(values, 0, 1))
            )
    labels = np.array(labels)

    def fit_weights(rows: np.ndarray) -> np.ndarray:
        return dual_coordinate_descent(
            [vectors[row] for row in rows], labels[rows], len(ratios) + 1, training
        )

    # In-sample margins are overconfident, so calibrate on out-of-fold margins.
    rows = np.arange(len(vectors))
    margins = np.zeros(len(vectors))
    for fold in range(_NUM_FOLDS):
        weights = fit_weights(rows[rows % _NUM_FOLDS != fold])
        margins[fold::_NUM_FOLDS] = [
            weights[indices] @ values for indices, values in vectors[fold::_NUM_FOLDS]
        ]
    slope, intercept = _platt_scale(margins, labels > 0)
    weights = slope * fit_weights(rows)
    weights[-1] += intercept
    yield pa.record_batch({"weight": weights.astype(np.float32)})


def _platt_scale(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the log-odds slope and intercept by Newton's method, weakly regularised towards the raw margins."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.stack([margins, np.ones_like(margins)])
    prior = np.array([1.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = _sigmoid(coefs @ inputs)
        hessian = (inputs * probs * (1 - probs)) @ inputs.T + np.eye(2)
        coefs -= np.linalg.solve(hessian, inputs @ (probs - targets) + coefs - prior)
    return coefs


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
