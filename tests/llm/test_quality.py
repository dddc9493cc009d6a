import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import reports
from cohortkit.llm.arrays import TextBuffer, WordSpans
from cohortkit.llm.corpus import read_table
from cohortkit.llm.quality import drop_rejected, parse_host_and_path, score_quality
from cohortkit.llm.text_classifier import fit_fault_models, compute_text_statistics
from tests.llm import samples


def junk(rng):
    # Synthetic spam: ordinary words, deliberately corrupted.
    return samples.make_random_text(rng, 80).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(0)
    rows = [
        (i, samples.make_random_text(rng, 80) if i % 4 else junk(rng))
        for i in range(200)
    ]
    labels = [(i, i % 4 == 0) for i in range(210)] + [
        (1, None),
        (None, True),
        (2, False),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, junk boolean")
    return fit_fault_models(
        samples.documents(spark, rows), labels, max_training_rows=150
    )


def test_held_out_accuracy_on_sample_data(spark):
    folder = samples.get_sample_dir("sf0.1")
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    scores = reports.compute_quality_scores(docs, labels.filter("doc_id % 4 > 0"))
    rows = scores.join(labels.filter("doc_id % 4 = 0"), "doc_id").collect()
    assert np.mean([(row.p_junk > 0.5) == (row.quality == 0) for row in rows]) >= 0.97
    assert np.mean([row.keep for row in rows if row.quality and not row.toxic]) >= 0.99
    assert np.mean([not row.keep for row in rows if row.toxic]) >= 0.9


def test_priors_track_large_site_rates_and_shrink_for_sparse_sites(spark, models):
    rng, rows = random.Random(1), []
    junk_rates = {
        f"site{n}.test/pages/": rate for n, rate in enumerate([0.1, 0.2, 0.3, 0.4] * 3)
    }
    junk_rates |= {
        "spam.test/pages/": 0.9,
        "mixed.test/forum/": 0.8,
        "mixed.test/news/": 0.0,
    }
    for site, rate in junk_rates.items():
        rows += [
            (junk(rng) if n < 60 * rate else samples.make_random_text(rng, 80), site)
            for n in range(60)
        ]
    rows.append((junk(rng), "tiny.test/pages/"))
    ambiguous_text = samples.make_random_text(rng, 50) + " " + junk(rng)[:300]
    probe_sites = [
        "spam.test/pages/",
        "tiny.test/pages/",
        "new.test/",
        *list(junk_rates)[-2:],
    ]
    rows = [(ambiguous_text, site) for site in probe_sites] + rows
    docs = samples.documents(
        spark, [(i, t, None, f"https://{s}{i}") for i, (t, s) in enumerate(rows)]
    )

    scores = score_quality(docs, models, *parse_host_and_path(F.col("source")))
    spam, tiny, new, forum, news = scores.orderBy("doc_id").take(5)
    assert new.prior_junk == pytest.approx(np.mean(list(junk_rates.values())), abs=0.03)
    assert spam.prior_junk > 0.8 and new.prior_junk < tiny.prior_junk < 0.65
    assert forum.prior_junk > 0.65 and news.prior_junk < 0.15
    assert spam.p_junk > new.p_junk > news.p_junk


def compute_reference_scores(base_rate, evidence, sites):
    """Compute each document's leave-one-out prior and its posterior using plain Python loops."""

    def compute_posterior(prior, idx):
        return 1 / (1 + (1 / prior - 1) * np.exp(-evidence[idx]))

    probs = [compute_posterior(base_rate, idx) for idx in range(len(sites))]

    def get_site_probs(site):
        return [
            prob
            for prob, doc_site in zip(probs, sites)
            if doc_site[: len(site)] == site
        ]

    def estimate_prior_strength(depth):
        excess_variance = weight = 0
        for site in {doc_site[:depth] for doc_site in sites}:
            site_probs = get_site_probs(site)
            parent_probs = get_site_probs(site[:-1])
            sampling_variance = (
                np.mean(parent_probs)
                * (1 - np.mean(parent_probs))
                * (1 - len(site_probs) / len(parent_probs))
            )
            excess_variance += (
                len(site_probs) * (np.mean(site_probs) - np.mean(parent_probs)) ** 2
                - sampling_variance
            )
            weight += sampling_variance * (len(site_probs) - 1)
        return max(weight / excess_variance - 1, 2)

    prior_strengths = [2, estimate_prior_strength(1), estimate_prior_strength(2)]
    scores = []
    for idx, site in enumerate(sites):
        prior = base_rate
        for depth, weight in enumerate(prior_strengths):
            site_probs = get_site_probs(site[:depth])
            prior = (sum(site_probs) - probs[idx] + weight * prior) / (
                len(site_probs) - 1 + weight
            )
        scores.append((prior, compute_posterior(prior, idx)))
    return scores


def test_scores_match_reference_and_keep_threshold_is_inclusive(spark, models):
    rng = random.Random(2)
    junk_rates = {
        (host, path): rng.random() ** n
        for n, host in enumerate("abcd")
        for path in "xyz"
    }
    sites = [*rng.choices(list(junk_rates), k=150), ("", "x"), ("a", "")]
    junk_flags = (rng.random() < junk_rates.get(site, 0) for site in sites)
    texts = [
        junk(rng) if is_junk else samples.make_random_text(rng, 80)
        for is_junk in junk_flags
    ]
    texts[::10] = [
        samples.make_random_text(rng, 50) + junk(rng)[:300] for _ in texts[::10]
    ]
    model, words = models["junk"], WordSpans.of(
        buffer := TextBuffer.of(pa.array(texts))
    )
    expected = compute_reference_scores(
        model.rate, model.evidence(compute_text_statistics(buffer, words), words), sites
    )

    rows = [
        (n, texts[n], path or None, host or None)
        for n, (host, path) in enumerate(sites)
    ]
    args = (
        samples.documents(spark, rows).coalesce(1),
        models,
        F.col("source"),
        F.col("lang"),
    )
    actual = (
        score_quality(*args).orderBy("doc_id").select("prior_junk", "p_junk").collect()
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-6)
    threshold = actual[0].p_junk
    scored_rows = score_quality(*args, threshold=threshold).orderBy("doc_id").collect()
    assert [row.keep for row in scored_rows] == [
        row.p_junk <= threshold for row in actual
    ]


def test_marker_vocabulary_is_not_truncated(spark):
    # Synthetic toxic text: 210,000 distinct words used only by the three toxic documents.
    toxic_text = " ".join(f"z{n:x}" for n in range(210_000))
    rng = random.Random(3)
    rows = [
        (n, toxic_text + " " * n if n < 3 else samples.make_random_text(rng, 20))
        for n in range(60)
    ]
    labels = spark.range(60).selectExpr("id AS doc_id", "id < 3 AS toxic")
    assert (
        len(
            fit_fault_models(samples.documents(spark, rows), labels)[
                "toxic"
            ].markers.words
        )
        == 210_000
    )


def test_scores_and_filters_edge_case_rows(spark, models):
    rows = samples.make_edge_case_rows()
    docs = samples.documents(spark, rows)
    scores = score_quality(docs, models, F.col("source"), F.col("lang"))
    actual = scores.collect()
    assert sorted(row.doc_id for row in actual) == sorted(
        i for i, _ in samples.normalize_rows(rows)
    )
    assert all(0 <= row.p_junk <= 1 for row in actual)
    filtered_df = drop_rejected(docs, scores)
    texts = [row.text for row in filtered_df.collect()]
    assert filtered_df.columns == docs.columns and all(
        text and text.strip() for text in texts
    )
    assert all(
        text in texts for _, text in samples.normalize_rows(rows) if len(text) > 300
    )


def test_rejects_only_blank_texts_when_no_labels_exist(spark, tmp_path):
    folder = samples.write_dataset(tmp_path, [(1, "some words"), (2, " "), (3, "$$$")])
    actual = reports.document_quality(spark, folder).select("doc_id", "keep")
    assert samples.collect_sorted_rows(actual) == [(1, True), (2, False), (3, True)]
