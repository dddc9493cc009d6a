import random
import re
import time
from itertools import combinations, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.llm import packets, passages, reports
from cohortkit.llm.alignment import (
    Match,
    PassageRules,
    chain_matches,
    edit_distance,
    extend,
    passages_through,
    find_candidate_extensions,
    find_candidate_spans,
)
from cohortkit.llm.arrays import compress_texts
from cohortkit.llm.fuzzy_repeats import find_fuzzy_repeats, remove_fuzzy_repeats
from tests.llm import samples

short_word_lists = st.lists(st.integers(0, 2), max_size=14)


def compute_edit_distance_table(words, source_words):
    table = [list(range(len(source_words) + 1))]
    for word in words:
        row = [table[-1][0] + 1]
        for j, source_word in enumerate(source_words):
            row.append(
                min(
                    row[-1] + 1,
                    table[-1][j + 1] + 1,
                    table[-1][j] + (word != source_word),
                )
            )
        table.append(row)
    return table


@settings(deadline=None, max_examples=300)
@given(short_word_lists, short_word_lists)
def test_edit_distance_and_extension_match_full_dp_table(words, source_words):
    table = compute_edit_distance_table(words, source_words)
    assert edit_distance(words, source_words) == table[-1][-1]
    length, source_length, edits = extend(words, source_words, edit_cost=2, drop=99)
    assert edits == table[length][source_length]
    scores = [
        (i + j) / 2 - 2 * d for i, row in enumerate(table) for j, d in enumerate(row)
    ]
    assert (length + source_length) / 2 - 2 * edits == max(scores)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(0, 5)), min_size=1, max_size=8)
)
def test_first_chain_has_highest_score(source_spans):
    matches = [
        Match(10 * i, 10 * i + n, pos, pos + n, n + 6)
        for i, (pos, n) in enumerate(source_spans)
    ]

    def score_chain(chain):
        links = list(pairwise(chain))
        if any(b.source_first <= a.source_last for a, b in links):
            return float("-inf")
        gaps = sum(b.first - a.last + b.source_first - a.source_last for a, b in links)
        return sum(match.weight for match in chain) - gaps / 4

    chains = chain_matches(matches, gap_cost=1 / 4)
    candidates = (
        c for size in range(1, len(matches) + 1) for c in combinations(matches, size)
    )
    assert score_chain([matches[i] for i in chains[0]]) == max(
        map(score_chain, candidates)
    )
    assert sorted(i for chain in chains for i in chain) == list(range(len(matches)))


def edited(rng, text, interval):
    """Return the text with one word per interval substituted, deleted or replaced by two words."""
    replacements = (["changed"], [], ["two", "more"])
    words = text.split()
    parts = (
        rng.choice(replacements) if i % interval == 7 else [word]
        for i, word in enumerate(words)
    )
    return " ".join(word for part in parts for word in part)


def assert_passages_match_sources(results, texts):
    for row in results:
        for passage in row.passages:
            words = texts[row.doc_id].encode()[passage.start : passage.end].split()
            source = texts[passage.source_id].encode()[
                passage.source_start : passage.source_end
            ]
            assert passage.source_id < row.doc_id and len(words) == passage.words >= 50
            assert (
                edit_distance(words, source.split())
                <= passage.edits
                <= 0.2 * passage.words
            )


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(3)
    long_passage, short_passage, line = (
        samples.make_random_text(rng, n) for n in (120, 50, 35)
    )

    def pad_text(*parts):
        return " ".join(
            [
                samples.make_random_text(rng, 150),
                *parts,
                samples.make_random_text(rng, 150),
            ]
        )

    suffix = samples.make_random_text(rng, 20)
    return {
        100: pad_text(
            long_passage,
            samples.make_random_text(rng, 200),
            short_passage,
            samples.make_random_text(rng, 60),
            line,
        ),
        101: pad_text(short_passage),
        102: pad_text(edited(rng, long_passage, 15)),
        103: pad_text(short_passage, samples.make_random_text(rng, 300), long_passage),
        104: pad_text(" ".join(long_passage.split()[:40])),
        105: pad_text(" ".join(sorted(long_passage.split()))),
        106: pad_text(line, suffix),
        107: pad_text(line, suffix),
        108: "la " * 3000,
        109: "la " * 3000,
    }


def test_removes_only_injected_duplicate_passages(spark, planted):
    docs_df = samples.documents(spark, list(planted.items()))
    results = find_fuzzy_repeats(docs_df, block_bytes=4000).collect()
    removed_counts = {row.doc_id: row.n_removed for row in results}
    assert 105 <= removed_counts.pop(102) <= 130
    assert removed_counts == {
        100: 0,
        101: 50,
        103: 170,
        104: 0,
        105: 0,
        106: 0,
        107: 55,
        108: 0,
        109: 3000,
    }
    assert all(len(row.text.split()) == row.n_words - row.n_removed for row in results)
    assert_passages_match_sources(results, planted)
    assert sorted(results) == sorted(find_fuzzy_repeats(docs_df.coalesce(1)).collect())


def test_removal_handles_edge_case_rows(spark):
    rows = samples.make_edge_case_rows()
    longest_text = max(samples.normalize_rows(rows), key=lambda row: len(row[1]))[1]
    rows.append((99, longest_text))
    docs_df = samples.documents(spark, rows)
    cleaned_df = remove_fuzzy_repeats(docs_df)
    first_seen = {
        text: doc_id
        for doc_id, text in sorted(samples.normalize_rows(rows), reverse=True)
    }
    expected = [
        (i, t)
        for i, t in samples.normalize_rows(rows)
        if first_seen[t] == i or len(t.split()) < 50
    ]
    assert cleaned_df.dtypes == docs_df.dtypes
    assert sorted(samples.normalize_rows(cleaned_df.collect())) == sorted(expected)


def test_report_finds_every_exact_repeat_in_sample(spark):
    texts = dict(samples.read_sample_rows("documents", "doc_id", "text"))
    first_seen = {}
    ids_with_repeats = set()
    for doc_id, words in sorted((i, text.split()) for i, text in texts.items()):
        for pos in range(len(words) - 49):
            if (
                first_seen.setdefault(hash(tuple(words[pos : pos + 50])), doc_id)
                < doc_id
            ):
                ids_with_repeats.add(doc_id)
    results = reports.fuzzy_repeats(spark, samples.get_sample_dir()).collect()
    assert ids_with_repeats and ids_with_repeats <= {
        row.doc_id for row in results if row.passages
    }
    assert_passages_match_sources(results, texts)


def assert_exact_repeats_removed(results, texts):
    first_seen = {}
    passages_by_doc = {row.doc_id: row.passages for row in results}
    for doc_id, text in sorted(texts.items()):
        spans = [word.span() for word in re.finditer(rb"\S+", text.encode())]
        is_removed = [
            any(p.start <= a and b <= p.end for p in passages_by_doc[doc_id])
            for a, b in spans
        ]
        words = text.encode().split()
        for pos in range(len(words) - 49):
            if (
                first_seen.setdefault(hash(tuple(words[pos : pos + 50])), doc_id)
                < doc_id
            ):
                assert all(is_removed[pos : pos + 50]), (doc_id, pos)


def test_finds_duplicate_despite_many_earlier_partial_matches(spark):
    words = [f"w{pos}" for pos in range(60)]
    parts = [words[:40], words[20:]]
    for i, part in enumerate(parts * 20):
        unique_words = [f"u{i}.{pos}" for pos in range(60)]
        parts.append([*unique_words[:30], *part, *unique_words[30:]])
    texts = dict(enumerate(map(" ".join, [*parts, words, words, ["so", *words, "on"]])))
    docs_df = samples.documents(spark, list(texts.items()))
    for size_options in ({}, {"block_bytes": 4000, "lot_size": 5}):
        results = find_fuzzy_repeats(docs_df, **size_options).collect()
        assert {row.doc_id: row.n_removed for row in results if row.passages} == {
            43: 60,
            44: 60,
        }
        assert_passages_match_sources(results, texts)


def test_removes_exact_repeats_completely(spark):
    rng = random.Random(6)
    # Synthetic boilerplate: a few lines and runs of repeated words, combined in many orders.
    lines = [
        samples.make_random_text(rng, count) for count in (3, 8, 15, 20, 30, 45, 130)
    ]
    lines += [word * count for word in ("la ", "tra la ") for count in (5, 20, 60, 170)]
    texts = {
        doc_id: " ".join(rng.choices(lines, k=rng.randint(1, 6)))
        for doc_id in range(120)
    }
    docs_df = samples.documents(spark, list(texts.items()))
    sample_texts = dict(samples.read_sample_rows("documents", "doc_id", "text"))
    for results, corpus in (
        (find_fuzzy_repeats(docs_df, block_bytes=20_000).collect(), texts),
        (
            reports.fuzzy_repeats(spark, samples.get_sample_dir()).collect(),
            sample_texts,
        ),
    ):
        assert_exact_repeats_removed(results, corpus)
        assert_passages_match_sources(results, corpus)


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def test_finds_short_passages_down_to_min_similarity(spark):
    rng = random.Random(7)
    texts = {}
    duplicate_ids = set()
    for length in range(50, 71):
        patterns = [
            range(interval - 1, length - 1, interval) for interval in range(6, 11)
        ]
        patterns += [
            rng.sample(range(1, length - 1), length // n) for n in (5, 5, 6, 8, 10)
        ]
        # Only the first five words form an unedited seed.
        patterns.append(range(5, length - 1, 5))
        for edit_positions in patterns:
            source_id = len(texts)
            words = [f"w{source_id}.{pos}" for pos in range(length)]
            edits = {
                pos: rng.choice((["other"], [], ["more", words[pos]]))
                for pos in edit_positions
            }
            source = " ".join(
                w for pos, word in enumerate(words) for w in edits.get(pos, [word])
            )
            if any(
                " ".join(words[pos : pos + 5]) in source for pos in range(length - 4)
            ):
                texts[source_id] = " ".join(
                    [
                        samples.make_random_text(rng, 30),
                        source,
                        samples.make_random_text(rng, 30),
                    ]
                )
                texts[source_id + 1] = " ".join(["Before", *words, "After"])
                duplicate_ids.add(source_id + 1)
    results = find_fuzzy_repeats(
        samples.documents(spark, list(texts.items()))
    ).collect()
    flagged_ids = {row.doc_id for row in results if row.passages}
    assert len(flagged_ids) == len(duplicate_ids) > 220 and flagged_ids == duplicate_ids
    assert_passages_match_sources(results, texts)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(short_word_lists, min_size=4, max_size=4), st.sampled_from([0.7, 0.8, 1.0])
)
def test_seed_extension_matches_full_dp_table(contexts, similarity):
    rules = PassageRules(min_words=8, min_similarity=similarity, seed_words=2)

    def make_window(before, after):
        before, after = (
            [w + 2 for w in context] + [0] * (14 - len(context))
            for context in (before, after)
        )
        return np.array([[*before[::-1], 9, 9, *after]], np.uint32)

    def list_extensions(words, source_words):
        table = compute_edit_distance_table(words, source_words)
        cells = product(range(len(words)), range(len(source_words)))
        endpoints = {
            (i + 1, table[i][j]) for i, j in cells if words[i] == source_words[j]
        }
        scores = {
            (n, edits): n - 2 * edits
            for n, edits in endpoints
            if rules.allows(16, edits)
        }
        scores[0, 0] = 0
        return [
            e
            for e in scores
            if scores[e] + 4 >= max(scores[o] for o in scores if o[0] <= e[0])
        ]

    extension_pairs = product(
        list_extensions(contexts[0], contexts[2]),
        list_extensions(contexts[1], contexts[3]),
    )
    valid_lengths = {
        (a, b)
        for (a, x), (b, y) in extension_pairs
        if a + b >= 6 and rules.allows(a + b + 2, x + y)
    }
    (is_match,), (left,), (right,) = passages_through(
        make_window(*contexts[:2]), make_window(*contexts[2:]), rules
    )
    assert (left, right) in valid_lengths if is_match else not valid_lengths
    min_edits_by_length = dict(
        sorted(list_extensions(contexts[0], contexts[2]), reverse=True)
    )
    max_length_by_edits = {
        edits: length for length, edits in sorted(min_edits_by_length.items())
    }
    extensions = find_candidate_extensions(contexts[0], contexts[2], rules)
    assert {edits: length for length, _, edits in extensions} == max_length_by_edits


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(0, 45), min_size=1, max_size=3),
    st.integers(1, 4),
    st.randoms(),
)
def test_candidate_spans_cover_every_window_with_enough_shared_ngrams(
    sizes, width, rng
):
    rules = PassageRules(min_words=20)
    bounds = np.cumsum([0, *sizes])
    density = rng.random() ** 2
    ngram_starts = [pos for a, b in pairwise(bounds) for pos in range(a, b - width + 1)]
    shared_starts = np.array(
        [pos for pos in ngram_starts if rng.random() < density], np.int64
    )
    spans = list(zip(*find_candidate_spans(shared_starts, width, bounds, rules)))
    for start, end in (
        w for a, b in pairwise(bounds) for w in combinations(range(a, b + 1), 2)
    ):
        n_shared = np.count_nonzero(
            (shared_starts >= start) & (shared_starts <= end - width)
        )
        for length in range(20, 60):
            if max(
                length, end - start
            ) - width + 1 - n_shared <= width * rules.most_edits(length):
                assert any(a <= start and end <= b for a, b in spans)


def make_pages_with_shared_line(rng, line, count, words):
    """Generate pages sharing a line; every fifth near-duplicates an earlier page's context."""
    pages = []
    for page_id in range(count):
        before, after = (rng.choices(words, k=rng.randint(0, 70)) for _ in "ab")
        if page_id and page_id % 5 == 0:
            interval, length = rng.randint(2, 6), rng.randint(5, 70)
            before, after = (
                [
                    w if pos % interval else rng.choice(words)
                    for pos, w in enumerate(context[:length])
                ]
                for context in rng.choice(pages)
            )
            after.insert(rng.randint(0, 9), rng.choice(words))
        pages.append((before, after))
    return [(len(before), [*before[::-1], *line, *after]) for before, after in pages]


def search_candidate_group(pages, line_words):
    """Return the ids of pages with a repeated passage that overlaps the shared line."""
    page_ids = np.arange(len(pages))
    line_starts = np.array([start for start, _ in pages])
    excerpts = {"meeting": 0 * page_ids, "start": 0 * page_ids, "offset": 0 * page_ids}
    excerpts |= {"block": page_ids, "doc_id": page_ids}
    excerpts |= {"first_seed": line_starts, "last_seed": line_starts + line_words - 5}
    texts = compress_texts(" ".join(words).encode() for _, words in pages)
    table = pa.table(excerpts | {"text": texts})
    matches, _ = passages.find_passages(table, page_ids >= 0, PassageRules())
    return set(matches["block"].to_pylist())


@pytest.mark.parametrize("line_words", [5, 20, 35, 42])
@pytest.mark.parametrize("vocabulary", [400, 50_000])
def test_candidate_filter_keeps_every_match_from_all_pairs_search(
    line_words, vocabulary
):
    rng = random.Random(line_words)
    rules = PassageRules()
    line = [str(10**6 + pos) for pos in range(line_words)]
    pages = make_pages_with_shared_line(
        rng, line, 200, [str(2 + n) for n in range(vocabulary)]
    )
    padded = (
        [0] * (95 - start) + [*map(int, words)] + [0] * 195 for start, words in pages
    )
    windows = np.array([row[: rules.width] for row in padded], np.uint32)
    later, earlier = np.tril_indices(len(pages), -1)
    expected = set(
        later[passages_through(windows[later], windows[earlier], rules)[0]].tolist()
    )
    assert expected and expected <= search_candidate_group(pages, line_words)


@pytest.mark.parametrize("holders", [1000, 4000])
def test_shared_line_does_not_trigger_all_pairs_alignment(monkeypatch, holders):
    rng = random.Random(1)
    words = samples.vocabulary(2, 50_000)
    pair_counts = []

    def spy_passages_through(windows, *args):
        pair_counts.append(len(windows))
        return passages_through(windows, *args)

    monkeypatch.setattr(passages, "passages_through", spy_passages_through)
    line = [f"line{pos}" for pos in range(35)]
    contexts = (rng.choices(words, k=120) for _ in range(holders))
    pages = [(60, [*context[:60], *line, *context[60:]]) for context in contexts]
    assert (
        search_candidate_group(pages, 35) == set() and sum(pair_counts) < 1.5 * holders
    )


def has_similar_passage(words, source_words):
    """Check every start offset for a passage of 50+ words with edit similarity of at least 0.8."""
    table = np.zeros((len(words), len(source_words) + 1), np.int16)
    columns = np.arange(len(source_words) + 1)
    for length in range(1, len(words) + 1):
        mismatches = words[length - 1 :, None] != source_words
        next_table = table[: len(mismatches)] + 1
        next_table[:, 1:] = np.minimum(
            next_table[:, 1:], table[: len(mismatches), :-1] + mismatches
        )
        table = np.minimum.accumulate(next_table - columns, axis=1) + columns
        if length >= 50 and 5 * table.min() <= length:
            return True
        if 5 * table.min() > len(words):
            break
    return False


def test_recall_against_exhaustive_all_pairs_alignment(spark, monkeypatch):
    monkeypatch.setattr(packets, "MOST_PACKETS", 3)
    rng, texts = random.Random(12), []
    for doc_id in range(70):
        words = rng.choices(range(400), k=rng.randint(60, 110))
        if doc_id > 9:
            edit_rate, source = (
                rng.uniform(0, 0.3),
                rng.choice(texts)[rng.randrange(15) :],
            )
            weights = [3 * (1 - edit_rate), edit_rate, edit_rate, edit_rate]
            edits = (
                rng.choices([[w], [], [999], [w, 999]], weights)[0] for w in source
            )
            words = words[:15] + [word for edit in edits for word in edit]
        texts.append(words)
    arrays = [np.array(words) for words in texts]
    expected = {
        n
        for n, doc in enumerate(arrays)
        if any(has_similar_passage(doc, earlier) for earlier in arrays[:n])
    }
    rows = [(n, " ".join(map(str, words))) for n, words in enumerate(texts)]
    docs_df = samples.documents(spark, rows)
    results = find_fuzzy_repeats(docs_df, block_bytes=3000, lot_size=4).collect()
    flagged_ids = {row.doc_id for row in results if row.passages}
    assert flagged_ids <= expected and len(flagged_ids) >= 0.95 * len(expected) > 30
    assert_passages_match_sources(results, dict(rows))
