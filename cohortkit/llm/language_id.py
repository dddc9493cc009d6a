"""Language identification for texts that may switch language mid-sentence.

A word is a run of letters in one script. The script limits the candidate languages, and naive Bayes
over the word's hashed letters and trigrams scores the candidates. Viterbi decoding then finds the
highest-scoring label sequence, with a fixed penalty for each language switch.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.arrays import (
    sizes_to_bounds,
    run_start_mask,
    build_list_array,
    concat_ranges,
    rebatch_by_bytes,
)
from cohortkit.llm.corpus import ship_package, select_texts

UNDETERMINED = "und"
# In nats; a typical word favours its own language by about ten.
SWITCH_PENALTY = 30.0

# Unicode scripts, numbered from 2 in this order. 0 is a non-letter, 1 a letter of any other script.
SCRIPTS = (
    "Latin",
    "Greek",
    "Cyrillic",
    "Armenian",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Bengali",
    "Gurmukhi",
    "Gujarati",
    "Oriya",
    "Tamil",
    "Telugu",
    "Kannada",
    "Malayalam",
    "Sinhala",
    "Thai",
    "Lao",
    "Tibetan",
    "Myanmar",
    "Georgian",
    "Hangul",
    "Ethiopic",
    "Khmer",
    "Hiragana",
    "Katakana",
    "Han",
)
# Minimum share of a language's letters for a script to count as one of its scripts.
_MIN_SCRIPT_SHARE = 0.01
# Interpolation weight of the all-language average in each feature's probability.
_SMOOTHING = 0.05

# Feature indices fall into three ranges: hashed trigrams, hashed letters, and scripts.
_TRIGRAM_BITS = 16
_LETTER_FEATURE_OFFSET = 1 << _TRIGRAM_BITS
_SCRIPT_FEATURE_OFFSET = _LETTER_FEATURE_OFFSET + (1 << 14)
_NUM_FEATURES = _SCRIPT_FEATURE_OFFSET + len(SCRIPTS) + 2
_READ_BATCH_BYTES = 2 << 20

_PREDICTION_SCHEMA = (
    "doc_id bigint, lang_pred string, score double, "
    "spans array<struct<start: bigint, end: bigint, lang: string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Feature weights and excluded scripts per language, in descending order of training size."""

    languages: list[str]
    weights: np.ndarray
    ruled_out: np.ndarray


def fit_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with no language or no letters.

    Counts are pre-aggregated per task, and at most one row per language and feature is collected.
    Any number of languages is supported; each adds 320 KB to the model.
    """
    training_df = select_texts(labelled_docs, lang=F.col("lang").cast("string")).dropna(
        subset="lang"
    )
    languages = sorted(
        row.lang for row in training_df.select("lang").distinct().collect()
    )
    sparse_counts = (
        ship_package(training_df)
        .mapInArrow(
            partial(_count_features, languages=languages), "cell bigint, n bigint"
        )
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_FEATURES), np.float32)
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()

    letter_counts = counts[:, _SCRIPT_FEATURE_OFFSET:].sum(axis=1)
    trained_indices = np.argsort(-letter_counts, kind="stable")[
        : np.count_nonzero(letter_counts)
    ]
    rates = counts[trained_indices] / letter_counts[trained_indices, None]
    mean_rates = rates.sum(axis=0) / max(len(trained_indices), 1)
    lift = np.divide(rates, mean_rates, out=np.ones_like(rates), where=mean_rates > 0)
    uses_script = rates[:, _SCRIPT_FEATURE_OFFSET:] >= _MIN_SCRIPT_SHARE
    return LanguageModel(
        [languages[i] for i in trained_indices],
        np.log(_SMOOTHING + (1 - _SMOOTHING) * lift),
        ~uses_script & uses_script.any(axis=0),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and language ``spans`` for each row.

    Spans are character offsets from ``start`` to ``end`` (exclusive). The prediction is the language
    whose spans contain the most letters; ties go to the one with more training data. The score is
    its share of the letters times its probability given those spans. Null texts and texts without
    letters get ``und``, a score of 0 and no spans, as do all texts if the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict = partial(_label_batches, model=broadcast_model, penalty=switch_penalty)
    return ship_package(select_texts(docs)).mapInArrow(predict, _PREDICTION_SCHEMA)


@cache
def _build_unicode_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build code point lookup tables: script id, lowercase form (0 outside words), letter flag."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    scripts = np.zeros(len(code_points), np.uint8)
    for match in regex.finditer(r"\p{L}+", all_chars):
        scripts[slice(*match.span())] = 1
    is_letter = scripts > 0
    for script_id, name in enumerate(SCRIPTS, start=2):
        # Treat a script's vowel signs and other marks as word characters.
        for match in regex.finditer(
            rf"(?V1)[\p{{{name}}}&&[\p{{L}}\p{{M}}]]+", all_chars
        ):
            scripts[slice(*match.span())] = script_id
    lowercase = np.zeros_like(code_points)
    lowercase[scripts > 0] = [
        ord(chr(code_point).lower()[0]) for code_point in np.flatnonzero(scripts)
    ]
    return scripts, lowercase, is_letter


@dataclass(frozen=True)
class _CharacterFeatures:
    """Code points and per-character features of concatenated texts, with a space around each."""

    points: np.ndarray
    bounds: np.ndarray
    scripts: np.ndarray
    trigrams: np.ndarray
    singles: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> _CharacterFeatures:
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        scripts, lowercase, _ = _build_unicode_tables()
        letters = lowercase[code_points]
        hashes = np.roll(letters, 1)
        for term in (letters, np.roll(letters, -1), 0):
            hashes = hashes * np.uint32(0x9E3779B1) ^ term
        trigrams = (hashes >> (32 - _TRIGRAM_BITS)).astype(np.intp)
        unigrams = (
            letters & (_SCRIPT_FEATURE_OFFSET - _LETTER_FEATURE_OFFSET - 1)
            | _LETTER_FEATURE_OFFSET
        ).astype(np.intp)
        bounds = 1 + sizes_to_bounds([len(text) + 1 for text in texts])
        return cls(code_points, bounds, scripts[code_points], trigrams, unigrams)


def _count_features(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(partial(np.zeros, _NUM_FEATURES, np.int64))
    for batch in rebatch_by_bytes(batches, _READ_BATCH_BYTES):
        labels = batch["lang"].dictionary_encode()
        for code, language in enumerate(labels.dictionary.to_pylist()):
            chars = _CharacterFeatures.of(
                batch["text"].filter(labels.indices.to_numpy() == code).to_pylist()
            )
            in_word = np.flatnonzero(chars.scripts)
            scripts = chars.scripts[in_word].astype(np.intp) + _SCRIPT_FEATURE_OFFSET
            for features in (chars.trigrams[in_word], chars.singles[in_word], scripts):
                counts[language] += np.bincount(features, minlength=_NUM_FEATURES)
    for language, feature_counts in counts.items():
        features = np.flatnonzero(feature_counts)
        flat_indices = languages.index(language) * _NUM_FEATURES + features
        yield pa.record_batch({"cell": flat_indices, "n": feature_counts[features]})


def _label_batches(
    batches: Iterator[pa.RecordBatch], model: Broadcast, penalty: float
) -> Iterator[pa.RecordBatch]:
    # The score matrix is languages x words, so shrink batches as languages grow to bound memory.
    for batch in rebatch_by_bytes(
        batches, 8 * _READ_BATCH_BYTES // max(len(model.value.languages), 8)
    ):
        labels = _label_texts(batch["text"].to_pylist(), model.value, penalty)
        yield pa.record_batch({"doc_id": batch["doc_id"], **labels})


def _label_texts(
    texts: list[str], model: LanguageModel, penalty: float
) -> dict[str, pa.Array]:
    chars = _CharacterFeatures.of(texts)
    num_languages = len(model.languages)
    run_starts = np.flatnonzero(run_start_mask(chars.scripts))
    has_letter = np.logical_or.reduceat(
        _build_unicode_tables()[2][chars.points], chars.bounds[:-1]
    )
    word_runs = np.flatnonzero(chars.scripts[run_starts])
    words_per_text = np.diff(np.searchsorted(run_starts[word_runs], chars.bounds))
    word_runs = word_runs[np.repeat(has_letter & (num_languages > 0), words_per_text)]
    starts = run_starts[word_runs]
    ends = run_starts[word_runs + 1]

    scores = np.zeros((max(num_languages, 1), len(word_runs)), np.float32)
    for language, (weights, excluded_scripts) in enumerate(
        zip(model.weights, model.ruled_out)
    ):
        prefix_sums = np.cumsum(
            weights.take(chars.trigrams) + weights.take(chars.singles), dtype=np.float64
        )
        scores[language] = prefix_sums[ends - 1] - prefix_sums[starts - 1]
        scores[language, excluded_scripts[chars.scripts[starts]]] = -np.inf

    first_words, span_labels = viterbi(
        scores, np.searchsorted(starts, chars.bounds), penalty
    )
    rows = np.searchsorted(chars.bounds, starts[first_words], side="right") - 1
    letter_counts = np.zeros((len(texts), len(scores)))
    np.add.at(
        letter_counts, (rows, span_labels), np.add.reduceat(ends - starts, first_words)
    )
    predicted = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)

    logits = np.zeros_like(letter_counts)
    is_predicted = span_labels == predicted[rows]
    np.add.at(
        logits,
        rows[is_predicted],
        np.add.reduceat(scores, first_words, axis=1).T[is_predicted],
    )
    log_posterior = logits[np.arange(len(texts)), predicted] - np.logaddexp.reduce(
        logits, axis=1
    )
    label_names = pa.array([*model.languages, UNDETERMINED])
    last_words = np.roll(first_words, -1) - 1
    return {
        "lang_pred": label_names.take(
            np.where(total_letters > 0, predicted, num_languages)
        ),
        "score": letter_counts.max(axis=1)
        / total_letters.clip(min=1)
        * np.exp(log_posterior),
        "spans": build_list_array(
            rows,
            len(texts),
            start=starts[first_words] - chars.bounds[rows],
            end=ends[last_words] - chars.bounds[rows],
            lang=label_names.take(span_labels),
        ),
    }


def viterbi(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Decode each text's best label sequence; return each span's first word and label, in order.

    ``scores`` has a row per label and a column per word, and ``bounds`` delimits the texts. Texts
    are decoded together, longest first, so each step handles all their n-th words as one slice.
    """
    lengths = np.diff(bounds)
    num_words = scores.shape[1]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = sizes_to_bounds(active_counts)
    packed_indices = step_offsets[concat_ranges(0, lengths)] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    # Score of the best path ending in each label, relative to the best path overall.
    relative_scores = np.empty_like(scores)
    relative_scores[:, packed_indices] = scores
    prev_scores = np.zeros((len(scores), len(lengths)), scores.dtype)
    for offset, num_active in zip(step_offsets.tolist(), active_counts.tolist()):
        step_scores = relative_scores[:, offset : offset + num_active]
        step_scores += prev_scores[:, :num_active]
        step_scores -= step_scores.max(axis=0)
        prev_scores = np.maximum(step_scores, -penalty)
    relative_scores = relative_scores.take(packed_indices, axis=1)

    # Backtrack: a span extends back until its label trails the best by more than the penalty.
    switch_points = np.append(-1, np.flatnonzero(relative_scores < -penalty))
    start_labels = np.full(num_words, -1)
    text_starts = bounds[:-1][lengths > 0]
    last_words = bounds[1:][lengths > 0] - 1
    while len(last_words):
        labels = relative_scores[:, last_words].argmax(axis=0)
        prev_switch = (
            switch_points[
                np.searchsorted(switch_points, labels * num_words + last_words) - 1
            ]
            - labels * num_words
        )
        start_labels[np.maximum(prev_switch + 1, text_starts)] = labels
        text_starts, last_words = (
            text_starts[prev_switch >= text_starts],
            prev_switch[prev_switch >= text_starts],
        )
    first_words = np.flatnonzero(start_labels >= 0)
    return first_words, start_labels[first_words]
