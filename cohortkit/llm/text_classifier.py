"""Score document text for faults such as junk or abuse.

Each fault has a logistic regression over text statistics and *marker words*: words that, among
the labelled documents, occur almost only in those with that fault. The models are
language-agnostic and learned entirely from the labels.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.arrays import (
    TextBuffer,
    WordSpans,
    run_start_mask,
    find_sorted,
    ngram_hashes,
    mix64,
    rebatch_by_bytes,
)
from cohortkit.llm.corpus import (
    ship_package,
    identified,
    small_arrow_batches,
    select_texts,
)
from cohortkit.sources.scratch import materialize

# The classifier is fitted on at most this many labelled documents, sampled by the hash of their id.
MAX_TRAINING_ROWS = 30_000
READ_BATCH_BYTES = 2 << 20

# Priors: one word in ten thousand is a marker, and a marker is wrong once in a thousand times.
_MARKER_PRIOR, _MARKER_ERROR = 1e-4, 1e-3
_RIDGE, _NEWTON_STEPS = 1.0, 30

# Byte classes whose proportions are used as features; an implicit last class has all other bytes.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
)


@dataclass(frozen=True)
class _MarkerWords:
    """Sorted word hashes, with the log odds that each is a marker for the fault."""

    words: np.ndarray
    log_odds: np.ndarray
    # The log odds that one negative and one positive document add to each of their words.
    votes: tuple[float, float]

    def features(
        self, words: WordSpans, training_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute marker frequency features per text, using leave-one-out odds for training texts."""
        found, marker_indices = find_sorted(self.words, words.hashes.view(np.int64))
        rows = words.rows()[found]
        log_odds = self.log_odds[marker_indices]
        if training_labels is not None:
            log_odds = log_odds - np.take(self.votes, training_labels[rows].astype(int))
        probabilities = _sigmoid(log_odds)
        word_counts = np.diff(words.bounds)
        _, unique_indices = np.unique(
            rows * len(self.words) + marker_indices, return_index=True
        )
        distinct_counts = np.bincount(
            rows[unique_indices], probabilities[unique_indices], len(word_counts)
        )
        marker_ratio = np.bincount(
            rows, probabilities, len(word_counts)
        ) / word_counts.clip(min=1)
        return np.column_stack(
            [
                np.log1p(distinct_counts),
                np.sqrt(marker_ratio),
                np.tanh(100 * marker_ratio),
            ]
        )


@dataclass(frozen=True)
class FaultModel:
    """A text classifier for one fault, with the fault's base rate in the training labels."""

    rate: float
    markers: _MarkerWords
    weights: np.ndarray
    bias: float
    # Each feature's minimum and maximum in training; features are clipped to avoid extrapolation.
    seen: tuple[np.ndarray | float, np.ndarray | float] = (0.0, 0.0)

    def evidence(self, statistics: np.ndarray, words: WordSpans) -> np.ndarray:
        """Return the log likelihood ratio of each text. The caller applies the prior."""
        features = np.hstack([statistics, self.markers.features(words)])
        return features.clip(*self.seen) @ self.weights + self.bias


def fit_fault_models(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> dict[str, FaultModel]:
    """Fit a model for each column of ``labels`` except ``doc_id``; true means the fault is present.

    Null labels are ignored, texts are deduplicated, and conflicting labels resolve to true.
    A fault that lacks positive or negative examples gets a model that scores every text as zero.
    All markers learned from the sample are kept, so only ``max_training_rows`` bounds model size.
    """
    faults = [name for name in labels.columns if name != "doc_id"]
    sampled_labels = (
        labels.dropna(how="all", subset=faults)
        .join(identified(docs).select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), *labels.columns)
        .limit(max_training_rows)
    )
    sample = materialize(
        ship_package(select_texts(docs))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(*(F.max(name).alias(name) for name in faults))
    )
    with small_arrow_batches(docs.sparkSession):
        return {
            name: _fit_fault_model(
                sample.select("text", F.col(name).alias("label")).dropna()
            )
            for name in faults
        }


def _fit_fault_model(sample: DataFrame) -> FaultModel:
    num_rows, num_positive = sample.agg(F.count("*"), F.count_if("label")).first()
    base_rate = (num_positive + 0.1) / (num_rows + 1)
    broadcast_markers = sample.sparkSession.sparkContext.broadcast(
        _find_marker_words(sample, base_rate)
    )

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, READ_BATCH_BYTES):
            labels = batch["label"].to_numpy(zero_copy_only=False)
            rows = np.column_stack(
                [labels, extract_features(TextBuffer.of(batch["text"]), labels)]
            )
            yield pa.record_batch({"rows": [rows.tobytes()]})

    def extract_features(
        texts: TextBuffer, labels: np.ndarray | None = None
    ) -> np.ndarray:
        words = WordSpans.of(texts)
        return np.hstack(
            [
                compute_text_statistics(texts, words),
                broadcast_markers.value.features(words, labels),
            ]
        )

    num_features = extract_features(TextBuffer.of(pa.array([""]))).shape[1]
    if not 0 < num_positive < num_rows:
        return FaultModel(
            base_rate, broadcast_markers.value, np.zeros(num_features), 0.0
        )
    serialized_rows = b"".join(
        row.rows
        for row in sample.mapInArrow(featurize_batches, "rows binary").collect()
    )
    training_data = np.frombuffer(serialized_rows).reshape(num_rows, 1 + num_features)
    weights, bias = _fit_logistic_regression(training_data[:, 1:], training_data[:, 0])
    feature_bounds = training_data[:, 1:].min(axis=0), training_data[:, 1:].max(axis=0)
    return FaultModel(
        base_rate,
        broadcast_markers.value,
        weights,
        bias - math.log(base_rate / (1 - base_rate)),
        feature_bounds,
    )


def _find_marker_words(sample: DataFrame, base_rate: float) -> _MarkerWords:
    """Select words by their log odds of being specific to the fault rather than independent of it."""
    log_ratios = (
        math.log(_MARKER_ERROR / (1 - base_rate)),
        math.log((1 - _MARKER_ERROR) / base_rate),
    )

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, 2 * READ_BATCH_BYTES):
            words = WordSpans.of(TextBuffer.of(batch["text"]))
            _, unique_indices = np.unique(
                words.hashes + mix64(words.rows()), return_index=True
            )
            labels = (
                batch["label"].cast(pa.int8()).to_numpy()[words.rows()[unique_indices]]
            )
            vocabulary, word_indices = np.unique(
                words.hashes[unique_indices].view(np.int64), return_inverse=True
            )
            scores = np.bincount(word_indices, np.take(log_ratios, labels)).astype(
                float
            )
            yield pa.record_batch({"word": vocabulary, "vote": scores})

    markers = (
        sample.mapInArrow(score_words, "word bigint, vote double")
        .groupBy("word")
        .agg((F.sum("vote") + math.log(_MARKER_PRIOR)).alias("log_odds"))
        .filter(F.col("log_odds") > math.log(_MARKER_PRIOR) / 2)
        .toArrow()
        .sort_by("word")
    )
    return _MarkerWords(
        markers["word"].to_numpy(), markers["log_odds"].to_numpy(), log_ratios
    )


def compute_text_statistics(texts: TextBuffer, words: WordSpans) -> np.ndarray:
    """Compute length, byte class distribution and repetition features for each text."""
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    num_texts = len(texts)
    for class_id, members in enumerate(_BYTE_CLASSES):
        byte_to_class[list(members)] = class_id
    num_classes = len(_BYTE_CLASSES) + 1
    byte_counts = np.diff(texts.bounds)
    bin_indices = (
        np.repeat(np.arange(num_texts) * num_classes, byte_counts)
        + byte_to_class[texts.data]
    )
    class_counts = np.bincount(bin_indices, minlength=num_texts * num_classes).reshape(
        num_texts, num_classes
    )

    rows = words.rows()
    word_counts = np.diff(words.bounds).clip(min=1)
    repeats = [
        np.bincount(rows[~run_start_mask(words.hashes, rows)], minlength=num_texts)
    ]
    for width in (1, 3):
        ngrams = ngram_hashes(words.hashes, width)
        start_rows = rows[: len(ngrams)]
        end_rows = rows[len(rows) - len(ngrams) :]
        keys = np.sort(
            (start_rows << 32 | (ngrams >> 32).astype(np.int64))[start_rows == end_rows]
        )
        repeats.append(
            np.bincount(keys[~run_start_mask(keys)] >> 32, minlength=num_texts)
        )

    ratios = np.hstack(
        [
            class_counts / byte_counts.clip(min=1)[:, None],
            np.transpose(repeats / word_counts),
        ]
    )
    return np.column_stack(
        [
            ratios,
            np.sqrt(ratios),
            np.log(word_counts),
            np.log1p(byte_counts / word_counts),
        ]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by Newton's method, with L2 regularisation on standardised features."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        fitted = _sigmoid(design @ weights)
        hessian = (design.T * (fitted * (1 - fitted))) @ design + _RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (labels - fitted) - _RIDGE * weights)
        weights += step / max(1, np.abs(step).max() / 2)
    coefficients = weights[:-1] / scale
    return coefficients, float(weights[-1] - mean @ coefficients)
