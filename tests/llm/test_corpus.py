import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cohortkit.llm.corpus import (
    ARROW_BATCH_BYTES,
    small_arrow_batches,
    exclude_documents,
)
from tests.llm import samples


def test_limits_arrow_batch_size_without_truncating_text(spark):
    def measure_batch_bytes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    df = spark.range(200, numPartitions=1).selectExpr(
        "repeat('x', 100000 + int(id)) AS text"
    )
    with small_arrow_batches(spark):
        sizes = [
            row.size
            for row in df.mapInArrow(measure_batch_bytes, "size bigint").collect()
        ]
    assert sum(sizes) == sum(range(100_000, 100_200))
    assert max(sizes) < ARROW_BATCH_BYTES + 100_200


@pytest.mark.parametrize("broadcast_ids", [0, 10])
def test_excludes_same_documents_regardless_of_broadcast_threshold(
    spark, broadcast_ids
):
    docs = samples.documents(
        spark, [(1, "a"), (2, "b"), (2, "c"), (3, None), (None, "d")]
    )
    filtered_df = exclude_documents(docs, docs.filter("text > 'a'"), broadcast_ids)
    assert filtered_df.columns == docs.columns
    assert samples.collect_sorted_rows(filtered_df.select("doc_id", "text")) == [
        (1, "a"),
        (3, None),
    ]
