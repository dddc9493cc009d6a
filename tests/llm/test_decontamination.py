import hashlib
import random
import re
from collections import defaultdict

from cohortkit.llm import reports
from cohortkit.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm import samples


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, benchmark):
    ngram_index, result = defaultdict(set), []
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in benchmark):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    for doc_id, words in (
        (i, tokenize(text)) for i, text in set(samples.normalize_rows(rows))
    ):
        positions, item_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in ngram_index:
                    positions.update(range(start, start + size))
                    item_ids |= ngram_index[ngram] - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        result.append(
            (doc_id, len(words), len(positions), len(item_ids), digest, bool(positions))
        )
    return sorted(result)


def test_report_matches_brute_force_on_sample_data(spark):
    rows = samples.read_sample_rows("documents", "doc_id", "text")
    expected = brute_force(
        rows, samples.read_sample_rows("benchmark", "item_id", "text")
    )
    assert any(row[-1] for row in expected)
    actual_df = reports.benchmark_contamination(spark, samples.get_sample_dir())
    assert samples.collect_sorted_rows(actual_df) == expected


def test_report_matches_brute_force_on_edge_cases(spark, tmp_path):
    rng = random.Random(4)
    item = samples.make_random_text(rng, 14, samples.vocabulary(1, letters="klmnop"))
    benchmark = [
        (9, item),
        (10, item),
        (10, item),
        (11, "Short, ITEM"),
        (12, None),
        (13, "?!"),
    ]
    benchmark += [(None, "nameless"), (14, "École"), (15, "x")]
    # Place the benchmark item at every offset around a document chunk boundary.
    rows = [
        (200 + n, "w " * n + item.upper().replace(" ", "_-")) for n in range(240, 260)
    ]
    rows += [(100, " ".join(item.split()[:9])), (101, "short item short item. short")]
    rows += [
        (102, "a nameless école"),
        (103, "ÉCOLE"),
        (103, "other"),
        *samples.make_edge_case_rows(),
    ]
    input_dir = samples.write_dataset(tmp_path, rows, benchmark=benchmark)
    actual_df = reports.benchmark_contamination(spark, input_dir)
    assert samples.collect_sorted_rows(actual_df) == brute_force(rows, benchmark)


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "red green blue white")], "item_id long, text string"
    )
    rows = [
        (1, "- Keep: RED, green blue! This too; green blue white"),
        (2, "red green"),
        (3, None),
    ]
    docs = samples.documents(spark, rows)
    cleaned_df = remove_contaminated_spans(docs, benchmark_df, window_words=3)
    assert cleaned_df.dtypes == docs.dtypes
    assert samples.collect_sorted_rows(cleaned_df.select("doc_id", "text")) == [
        (1, "- Keep: This too; "),
        *rows[1:],
    ]
    filtered_df = drop_contaminated(docs, benchmark_df, window_words=3)
    assert samples.collect_sorted_rows(filtered_df) == samples.collect_sorted_rows(
        docs.filter("doc_id > 1")
    )
    matches_df = find_contamination(
        docs, benchmark_df, window_words=3, broadcast_bytes=50
    )
    assert samples.collect_sorted_rows(matches_df) == [
        (1, 9, [(1, 4), (6, 9)], [1]),
        (2, 2, [], []),
        (3, 0, [], []),
    ]
