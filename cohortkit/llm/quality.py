"""Hierarchical empirical Bayes quality filter that scores documents by their text and site.

The text classifier produces a log-likelihood ratio per document and fault. The resulting
probabilities are aggregated into fault rates per host and per (host, path). Host rates are shrunk
toward the corpus rate and path rates toward the host rate, according to the between-site variance:
a site stays near its parent's rate if it has few pages or if sites vary little. Each document's
prior is the leave-one-out rate of its path, which is then updated with the classifier's evidence.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import all_of
from cohortkit.functions.numbers import ratio
from cohortkit.llm.arrays import TextBuffer, WordSpans, rebatch_by_bytes
from cohortkit.llm.corpus import (
    ship_package,
    small_arrow_batches,
    select_texts,
    exclude_documents,
)
from cohortkit.llm.text_classifier import (
    READ_BATCH_BYTES,
    FaultModel,
    compute_text_statistics,
)
from cohortkit.operators.joins import salted_join
from cohortkit.sources.scratch import materialize

THRESHOLD = 0.5
# Bounds on prior strength: the weight of the parent's rate, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e9
_RATE_EPSILON = 1e-6


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's lowercased host and first path directory. The scheme is optional."""
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*)(?:/([^/?#]*)/)?"
    return F.lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def score_quality(
    docs: DataFrame,
    models: dict[str, FaultModel],
    host: Column,
    path: Column,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``keep``, and each ``p_<fault>`` and ``prior_<fault>``.

    A document is kept if it has at least one word and no fault probability exceeds the threshold,
    so null or blank texts are rejected. Rows with a null host or path are grouped as their own
    site. Duplicate rows are scored separately, and each counts toward its site's rate.
    """
    with small_arrow_batches(docs.sparkSession):
        evidence = materialize(_compute_evidence(docs, models, host, path))
    soft_labels = {
        name: _posterior_probability(F.lit(m.rate), F.col(f"evidence_{name}"))
        for name, m in models.items()
    }
    sums = (F.sum(prob).alias(f"path_{name}_sum") for name, prob in soft_labels.items())
    path_stats = materialize(
        evidence.groupBy("host", "path").agg(F.count("*").alias("path_n"), *sums)
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(*_sum_to_parent("path", "host", models))
    )
    corpus_stats = (
        host_stats.agg(*_sum_to_parent("host", "all", models)).first().asDict()
    )
    corpus_cols = {name: F.lit(value or 0) for name, value in corpus_stats.items()}
    site_stats = materialize(salted_join(path_stats, host_stats, ["host"]))
    strengths = {
        "host": _estimate_prior_strengths(
            host_stats.withColumns(corpus_cols), "host", "all", models
        ),
        "path": _estimate_prior_strengths(site_stats, "path", "host", models),
    }

    key_counts = path_stats.select("host", "path", F.col("path_n").alias("count"))
    enriched = salted_join(
        evidence, site_stats, ["host", "path"], sizes=key_counts
    ).withColumns(corpus_cols)
    priors, posteriors = {}, {}
    for name, model in models.items():
        rate = F.lit(model.rate)
        for level in ("all", "host", "path"):
            strength = strengths[level][name] if level in strengths else _WEAKEST_PRIOR
            leave_one_out_sum = F.col(f"{level}_{name}_sum") - soft_labels[name]
            rate = (leave_one_out_sum + strength * rate) / (
                F.col(f"{level}_n") - 1 + strength
            )
        priors[f"prior_{name}"] = rate
        posteriors[f"p_{name}"] = _posterior_probability(
            F.col(f"prior_{name}"), F.col(f"evidence_{name}")
        )
    keep = F.col("has_words") & all_of(F.col(name) <= threshold for name in posteriors)
    scored = enriched.withColumns(priors).withColumns(posteriors)
    return scored.select("doc_id", keep.alias("keep"), *posteriors, *priors)


def drop_rejected(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop every row whose id has a rejected score, preserving the input columns."""
    return exclude_documents(docs, scores.filter(~F.col("keep")))


def _compute_evidence(
    docs: DataFrame, models: dict[str, FaultModel], host: Column, path: Column
) -> DataFrame:
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, READ_BATCH_BYTES):
            texts = TextBuffer.of(batch["text"])
            words = WordSpans.of(texts)
            statistics = compute_text_statistics(texts, words)
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "host", "path")}
                | {"has_words": words.bounds[1:] > words.bounds[:-1]}
                | {
                    f"evidence_{n}": m.evidence(statistics, words)
                    for n, m in broadcast_models.value.items()
                }
            )

    host, path = (F.coalesce(level.cast("string"), F.lit("")) for level in (host, path))
    columns = ["doc_id bigint", "host string", "path string", "has_words boolean"]
    columns += [f"evidence_{name} double" for name in models]
    return ship_package(select_texts(docs, host=host, path=path)).mapInArrow(
        score_batches, ", ".join(columns)
    )


def _posterior_probability(prior: Column, evidence: Column) -> Column:
    """Apply Bayes' rule, with ``evidence`` given as a log-likelihood ratio."""
    prior = F.least(F.greatest(prior, F.lit(_RATE_EPSILON)), F.lit(1 - _RATE_EPSILON))
    return 1 / (1 + (1 / prior - 1) * F.exp(-evidence))


def _sum_to_parent(level: str, parent: str, faults: dict) -> list[Column]:
    suffixes = ["n", *(f"{fault}_sum" for fault in faults)]
    return [
        F.sum(f"{level}_{suffix}").alias(f"{parent}_{suffix}") for suffix in suffixes
    ]


def _estimate_prior_strengths(
    site_stats: DataFrame, level: str, parent: str, faults: dict
) -> dict[str, float]:
    """Estimate the weight of the parent's rate for each fault, as a pseudo-count of documents.

    Uses Kleinman's moment estimator for the beta-binomial: the within-site correlation comes from
    the squared deviations of site rates from their parent rates, in excess of sampling variance.
    """
    n_docs = F.col(f"{level}_n")
    dof = 1 - ratio(n_docs, f"{parent}_n")
    correlations = []
    for fault in faults:
        parent_rate = ratio(f"{parent}_{fault}_sum", f"{parent}_n")
        expected = parent_rate * (1 - parent_rate) * dof
        observed = n_docs * (F.col(f"{level}_{fault}_sum") / n_docs - parent_rate) ** 2
        correlations.append(
            ratio(F.sum(observed - expected), F.sum(expected * (n_docs - 1)))
        )
    strengths = (
        1 / r - 1 if r and r > 0 else math.inf
        for r in site_stats.agg(*correlations).first()
    )
    return {
        f: min(max(s, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        for f, s in zip(faults, strengths)
    }
