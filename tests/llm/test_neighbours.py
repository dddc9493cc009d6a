import math

import numpy as np
import pytest

from cohortkit.llm import reports
from cohortkit.llm.neighbours import find_nearest_neighbours
from cohortkit.session import default_setting
from tests.llm import samples


def brute_force(rows, k, query_interval):
    valid_vectors = {
        i: np.array(vector, np.float32).astype(float)
        for i, vector in rows
        if i is not None and vector and None not in vector
    }
    valid_vectors = {
        i: v for i, v in valid_vectors.items() if v.any() and np.isfinite(v).all()
    }
    result = []
    for query_id, query in (
        (i, v) for i, v in valid_vectors.items() if i % query_interval == 0
    ):
        candidates = (
            (i, v)
            for i, v in valid_vectors.items()
            if i != query_id and len(v) == len(query)
        )
        top_k = sorted((-np.cumsum(query * v)[-1], i) for i, v in candidates)[:k]
        result += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(top_k, start=1)
        ]
    return sorted(result)


def test_report_matches_brute_force_on_sample(spark):
    rows = samples.read_sample_rows("embeddings", "vec_id", "embedding")
    report_df = reports.embedding_neighbours(spark, samples.get_sample_dir())
    assert samples.collect_sorted_rows(report_df) == brute_force(rows, 20, 20)


def test_report_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [2, 1]),
        (2, [2, 1]),
        (3, [-1, 0]),
        (-20, [3e38, 1e-40]),
    ]
    rows += [(20, None), (40, []), (60, [0, 0]), (80, [1, None]), (100, [math.nan, 1])]
    rows += [
        (5, [-math.inf, 1]),
        (None, [1, 1]),
        (120, [1, 2, 3]),
        (6, [1, 1, 1]),
        (140, [7]),
    ]
    report_df = reports.embedding_neighbours(
        spark, samples.write_dataset(tmp_path, embeddings=rows)
    )
    assert samples.collect_sorted_rows(report_df) == brute_force(rows, 20, 20)


@pytest.mark.parametrize("block_rows", [9, 200])
def test_handles_near_ties_duplicates_and_varying_norms_across_blocks(
    spark, block_rows
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(360, 16)) * np.exp(rng.normal(size=(360, 1)))
    # A third are duplicates, and a third differ from those by less than one quantisation step.
    vectors[::3] = 9 * vectors[0]
    vectors[1::3] = vectors[0] + rng.normal(size=(120, 16)) * 1e-4
    rows = list(enumerate(vectors.tolist()))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    df = df.selectExpr("*", "'extra' AS block", "'extra' AS id", "'extra' AS score")
    with default_setting(spark, "spark.sql.files.maxRecordsPerFile", block_rows):
        with default_setting(
            spark, "spark.sql.execution.arrow.maxRecordsPerBatch", block_rows
        ):
            result_df = find_nearest_neighbours(
                df.filter("vec_id % 20 = 0"), df, 5, block_rows
            )
    assert samples.collect_sorted_rows(result_df) == brute_force(rows, 5, 20)


def test_deduplicates_ids_keeping_first_vector_in_byte_order(spark):
    # As little-endian doubles, 2.0 sorts before 1.0.
    rows = [(0, [1.0, 1.0]), (1, [1.0, 9.0]), (1, [2.0, 1.0]), (2, [4.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    result_df = find_nearest_neighbours(df.filter("vec_id < 2"), df, k=3)
    assert samples.collect_sorted_rows(result_df) == [
        (0, 1, 2, 4),
        (0, 2, 1, 3),
        (1, 1, 2, 8),
        (1, 2, 0, 3),
    ]
