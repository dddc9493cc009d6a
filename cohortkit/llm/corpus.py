"""Input contract and shared helpers for the corpus operators.

Documents have an integer ``doc_id`` and a ``text``. Rows with a null id cannot be referenced, so
every operator drops them. Additional columns never affect an operator, regardless of their names.
Texts are never truncated, and an empty input produces an empty result.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.session import default_setting
from cohortkit.sources.scratch import materialize, ship_library

# Broadcast up to this many document ids to avoid shuffling the texts.
MAX_BROADCAST_IDS = 2_000_000
ARROW_BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ship_package(df: DataFrame) -> DataFrame:
    """Make this library importable on the Python workers and return ``df`` unchanged."""
    ship_library(df.sparkSession)
    return df


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches to a few megabytes for jobs that run inside this context.

    By default a batch covers most of a partition, and an executor holds several off-heap copies of
    it: in vectors that grow by doubling, in the socket buffer, and in the Python worker.
    """
    return default_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Have Spark delete shuffle files as each job ends instead of waiting for garbage collection."""
    return default_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def settled(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and delete its upstream shuffle files to free disk space."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def identified(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("doc_id").isNotNull())


def select_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as valid UTF-8 (empty if null), and any extra columns."""
    return identified(docs).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
            "text"
        ),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def text_version() -> Column:
    """Return a content hash that distinguishes texts sharing an id and is equal for duplicates."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. For pure ASCII text, ``lower`` is equivalent and much faster."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, uppercase, uppercase.lower())
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    docs = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        return docs.withColumn("n_chars", F.length("text").cast("bigint"))
    return docs


def exclude_documents(
    docs: DataFrame, rejected_df: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Anti-join the documents with ``rejected_df`` on ``doc_id``, preserving their columns."""
    rejected_ids = materialize(rejected_df.select("doc_id"))
    if rejected_ids.count() <= max_broadcast_ids:
        rejected_ids = F.broadcast(rejected_ids)
    return identified(docs).join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
