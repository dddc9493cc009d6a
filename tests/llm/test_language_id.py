import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.llm import reports
from cohortkit.llm.language_id import fit_language_model, identify_languages, viterbi
from tests.llm import samples

VOCABULARIES = {
    "north": samples.vocabulary(1, letters="aeiktlsn"),
    "south": samples.vocabulary(2, letters="aoubdmrné"),
    "east": samples.vocabulary(3, letters="абвгдежз"),
}


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 6),
    st.integers(0, 999),
)
def test_viterbi_finds_optimal_labelling(lengths, penalty, seed):
    bounds = np.cumsum([0, *lengths])
    scores = (
        np.random.default_rng(seed).integers(-6, 6, (3, bounds[-1])).astype(np.float32)
    )
    span_starts, labels = viterbi(scores, bounds, penalty)
    path = np.repeat(labels, np.diff(span_starts, append=bounds[-1]))

    def score_path(labelling, start):
        switches = sum(a != b for a, b in pairwise(labelling))
        emission_score = sum(
            scores[label, start + n] for n, label in enumerate(labelling)
        )
        return emission_score - penalty * switches

    for start, end in pairwise(bounds):
        best_score = max(
            score_path(candidate, start)
            for candidate in product(range(3), repeat=end - start)
        )
        assert score_path(path[start:end], start) == best_score


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (1, samples.make_random_text(rng, 3000, words), lang)
        for lang, words in VOCABULARIES.items()
    ]
    rows += [(2, "unlabelled", None), (3, None, "north"), (4, "123", "letterless")]
    return fit_language_model(samples.documents(spark, rows))


def test_segments_mixed_language_text_into_spans(spark, model):
    rng = random.Random(1)
    north, south, east = (
        samples.make_random_text(rng, n, w)
        for n, w in zip((60, 30, 1), VOCABULARIES.values())
    )
    text = f"{north}. {south.upper()} ({east})"
    rows = [(1, text), (2, f"{north} ob {north}")]
    mixed_doc, noisy_doc = sorted(
        identify_languages(samples.documents(spark, rows), model).collect()
    )
    spans = [(span.lang, text[span.start : span.end]) for span in mixed_doc.spans]
    assert spans == [("north", north), ("south", south.upper()), ("east", east)]
    assert mixed_doc.lang_pred == "north" and 0.55 < mixed_doc.score < 0.75
    assert [span.lang for span in noisy_doc.spans] == [
        "north"
    ] and noisy_doc.score > 0.99


def test_handles_edge_case_rows(spark, model):
    rows = [*samples.make_edge_case_rows(), (90, "ि́"), (91, "ª"), (92, "Ⅷ²")]
    predictions = identify_languages(samples.documents(spark, rows), model).collect()
    assert sorted(
        (row.doc_id, row.lang_pred != "und") for row in predictions
    ) == sorted(
        (doc_id, any(map(str.isalpha, text)))
        for doc_id, text in samples.normalize_rows(rows)
    )
    assert {row.lang_pred for row in predictions} <= {*VOCABULARIES, "und"}
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)


def extract_char_ngrams(text):
    """Return each word's space-padded character trigrams and its unigrams as lowercase strings."""
    padded = [f" {word} " for word in text.lower().split()]
    trigrams = [word[pos : pos + 3] for word in padded for pos in range(len(word) - 2)]
    return trigrams + [letter for _, letter, _ in trigrams]


def test_fitting_and_scoring_match_reference_naive_bayes(spark):
    rng = random.Random(2)
    alphabets = {"one": "aabc", "two": "abbc", "three": "abcc"}
    texts = {
        lang: samples.make_random_text(rng, 500, samples.vocabulary(0, 99, a))
        for lang, a in alphabets.items()
    }
    counts = {lang: Counter(extract_char_ngrams(text)) for lang, text in texts.items()}

    def log_likelihood_ratio(lang, feature):
        freqs = {
            label: counter[feature] / counter.total()
            for label, counter in counts.items()
        }
        mean_freq = sum(freqs.values()) / len(freqs)
        return math.log(0.05 + 0.95 * freqs[lang] / mean_freq) if mean_freq else 0

    fitted_model = fit_language_model(
        samples.documents(spark, [(1, text, lang) for lang, text in texts.items()])
    )
    eval_texts = [
        samples.make_random_text(rng, 2, samples.vocabulary(1, 99, "aBc"))
        for _ in range(30)
    ]
    for row in identify_languages(
        samples.documents(spark, [*enumerate(eval_texts)]), fitted_model
    ).collect():
        features = extract_char_ngrams(eval_texts[row.doc_id])
        odds = {
            lang: math.exp(sum(log_likelihood_ratio(lang, f) for f in features))
            for lang in texts
        }
        assert row.lang_pred == max(odds, key=odds.get)
        assert row.score == pytest.approx(
            max(odds.values()) / sum(odds.values()), rel=1e-4
        )


def test_fits_300_languages_and_breaks_ties_by_training_size(spark):
    # Synthetic languages, each using a single distinct Han character.
    rows = [
        (n, chr(0x4E00 + n) * (41 if n == 7 else 40), f"lang{n}") for n in range(300)
    ]
    fitted_model = fit_language_model(samples.documents(spark, rows))
    tied_rows = [
        (300, f"{rows[1][1]} {rows[7][1][1:]}"),
        (301, f"{rows[7][1][1:]} {rows[1][1]}"),
    ]
    predictions_df = identify_languages(
        samples.documents(spark, rows + tied_rows).coalesce(1), fitted_model
    )
    expected = [(n, lang) for n, _, lang in rows] + [(300, "lang7"), (301, "lang7")]
    assert (
        samples.collect_sorted_rows(predictions_df.select("doc_id", "lang_pred"))
        == expected
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [i for i in range(40) if zlib.crc32(str(i).encode()) % 5 == 0]
    data_dir = samples.write_dataset(
        tmp_path, [(i, "some words", "secret") for i in held_out_ids]
    )
    report_df = reports.document_languages(spark, data_dir)
    assert samples.collect_sorted_rows(report_df) == [
        (i, True, "und", 0.0, []) for i in held_out_ids
    ]


def test_held_out_accuracy_on_sample(spark):
    true_labels = dict(samples.read_sample_rows("documents", "doc_id", "lang"))
    predictions = (
        reports.document_languages(spark, samples.get_sample_dir())
        .filter("held_out")
        .collect()
    )
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in predictions])
        >= 0.98
    )
