import random

import pytest

import corpus_pipeline
from cohortkit.llm import reports
from cohortkit.llm.blocks import BLOCK_BYTES
from cohortkit.llm.corpus import read_table
from cohortkit.session import run_concurrently
from cohortkit.sources.scratch import materialize
from tests.llm import samples
from tests.llm.test_simhash import fingerprint
from tests.llm.test_tokens import WORDS, library


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)

    def make_text():
        return samples.make_random_text(rng, rng.randint(80, 200))

    clean = {i: make_text() for i in range(100)}
    # Synthetic spam and a placeholder toxic word.
    junk = {i: make_text().upper().replace(" ", "!! ") for i in range(100, 120)}
    toxic = {i: f"zorkface {make_text()} zorkface" for i in range(120, 140)}
    benchmark_text = samples.make_random_text(rng, 30)
    unique_text = samples.make_random_text(rng, 90)
    injected = {
        200: clean[1].replace(" ", "\n", 1),
        201: f"{unique_text}|{clean[2][:400]}",
        202: f"{samples.make_random_text(rng, 90)} {benchmark_text}",
        203: None,
        204: samples.make_random_text(rng, 4000),
    }
    rows = [*(clean | junk | toxic | injected).items(), (None, "no id"), (3, clean[3])]
    labels = [(i, int(i not in junk), int(i in toxic)) for i in range(140) if i % 5]
    folder = samples.write_dataset(
        tmp_path, rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs = source = read_table(spark, folder, "documents")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, folder))
        assert docs.dtypes == source.dtypes
        dropped_ids.append(
            {r.doc_id for r in input_docs.collect()}
            - {r.doc_id for r in docs.collect()}
        )
    assert dropped_ids == [{*junk, *toxic, 203, None}, {200}, set(), {202}]
    expected = sorted(
        [*clean.items(), (3, clean[3]), (201, f"{unique_text}|"), (204, injected[204])]
    )
    assert samples.collect_sorted_rows(docs.select("doc_id", "text")) == expected

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert sum(segment.length for segment in packed) == sum(
        len(library(WORDS)(t)) + 1 for _, t in expected
    )


def test_text_larger_than_slice_or_block_is_not_truncated(spark, tmp_path):
    rng = random.Random(3)
    words = samples.vocabulary(5, 20_000, letters="abcdefghiklmnoprstu")
    body = samples.make_random_text(rng, 700_000, words)
    suffix = samples.make_random_text(rng, 60, words)
    rows = [(1, suffix, "xx"), (2, f"{body} {suffix}", "xx")]
    folder = samples.write_dataset(tmp_path, rows, benchmark=[(1, suffix)])
    assert len(body) > BLOCK_BYTES

    def make_report_task(report, *columns):
        return lambda: tuple(
            report(spark, folder).filter("doc_id = 2").select(*columns).first()
        )

    exact, fuzzy, contamination, tokens, (spans,), keep, simhash, written, packed = (
        run_concurrently(
            spark,
            make_report_task(reports.exact_repeats, "n_removed"),
            make_report_task(reports.fuzzy_repeats, "n_words", "n_removed"),
            make_report_task(reports.benchmark_contamination, "n_words", "n_hit"),
            make_report_task(reports.token_counts, "n_tokens"),
            make_report_task(reports.document_languages, "spans"),
            make_report_task(reports.document_quality, "keep"),
            make_report_task(reports.near_duplicates, "fingerprint"),
            make_report_task(reports.token_file_contents, "n_tokens"),
            lambda: reports.packed_sequences(spark, folder)
            .filter("doc_id = 2")
            .collect(),
        )
    )
    text = rows[1][1]
    assert (exact, keep, spans) == ((len(suffix),), (True,), [(0, len(text), "xx")])
    assert fuzzy == contamination == (700_060, 60) and simhash == (
        f"{fingerprint(text):016x}",
    )
    assert tokens == (len(library(reports.COUNTING_TOKENIZER)(text)),)
    assert (
        written
        == (sum(segment.length for segment in packed),)
        == (len(library(WORDS)(text)) + 1,)
    )


@pytest.mark.parametrize(
    "report",
    [
        reports.embedding_neighbours,
        reports.exact_repeats,
        reports.fuzzy_repeats,
        reports.token_counts,
        reports.document_languages,
        reports.benchmark_contamination,
        reports.token_file_contents,
        reports.packed_sequences,
        reports.document_quality,
        reports.near_duplicates,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, report):
    assert report(spark, samples.write_dataset(tmp_path)).collect() == []
