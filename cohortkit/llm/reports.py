"""Reports that run each operator with production settings on the full tables in a data directory.

The operators return texts, spans and ids. These reports reduce large outputs to sizes and
checksums so that two runs can be compared.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortkit.llm.corpus import ship_package, read_table
from cohortkit.llm.decontamination import find_contamination
from cohortkit.llm.exact_repeats import find_exact_repeats
from cohortkit.llm.fuzzy_repeats import find_fuzzy_repeats
from cohortkit.llm.language_id import fit_language_model, identify_languages
from cohortkit.llm.merkle import root_from_proof, write_manifest
from cohortkit.llm.neighbours import find_nearest_neighbours
from cohortkit.llm.ordered_packing import pack_in_order
from cohortkit.llm.packing import split_into_pieces, pack_pieces
from cohortkit.llm.prefix_trie import PrefixTrie
from cohortkit.llm.quality import parse_host_and_path, score_quality
from cohortkit.llm.simhash import find_near_duplicate_groups
from cohortkit.llm.text_classifier import fit_fault_models
from cohortkit.llm.token_counts import count_tokens
from cohortkit.llm.token_files import read_token_files, write_token_files
from cohortkit.operators.joins import salted_join
from cohortkit.sources.scratch import materialize, scratch_folder

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_END_ID, FILE_END_ID = 0, 2
TOKEN_LIMIT = 4096
NEIGHBOURS, QUERY_EVERY = 20, 20
LANGUAGE_FOLDS = 5
# Log2 of the maximum number of ids per serialized chunk and of hashes per output batch.
_ID_CHUNK_BITS = 12


def _total_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_EVERY == 0)
    return find_nearest_neighbours(queries, embeddings, NEIGHBOURS)


def exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that duplicate an earlier document, and hash the remainder."""
    return find_exact_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def fuzzy_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicates of earlier passages, and its deduplicated text."""
    return find_fuzzy_repeats(read_table(spark, data_dir, "documents"))


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces of at most 2048 token ids and add a checksum to each."""
    pieces = split_into_pieces(docs, TRAINING_TOKENIZER, PACKING_END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return pack_pieces(
        build_training_pieces(read_table(spark, data_dir, "documents")).drop(
            "token_ids"
        )
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the context limit."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), COUNTING_TOKENIZER)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    predictions = identify_languages(docs, fit_language_model(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def compute_quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents for junk and toxicity with models fit on ``quality`` and ``toxic`` labels.

    The host and path are parsed from ``source``. If it has no path, ``lang`` is used instead.
    """
    fault_labels = labels.select(
        "doc_id",
        (F.col("quality") == 0).alias("junk"),
        (F.col("toxic") == 1).alias("toxic"),
    )
    host, path = parse_host_and_path(F.col("source"))
    section = F.coalesce(F.nullif(path, F.lit("")), F.col("lang"))
    return score_quality(docs, fit_fault_models(docs, fault_labels), host, section)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``keep`` flag and its junk and toxicity probabilities."""
    return compute_quality_scores(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        _total_length("spans").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and summarize each document."""
    folder = scratch_folder(spark).path
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, folder, TRAINING_TOKENIZER, FILE_END_ID)
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def verify_proofs(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Write a Merkle manifest and verify each document's proof against its current leaf hash.

    ``changes`` maps ``leaf`` to ``new_leaf`` for rows modified since the manifest was written.
    """
    manifest = write_manifest(docs, scratch_folder(docs.sparkSession).path)
    leaves = materialize(
        salted_join(manifest.leaves(), changes.distinct(), ["leaf"], "left")
    )
    siblings = F.transform("proof", lambda step: F.concat(step.before, step.after))
    recomputed = manifest.with_proofs(leaves).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        root_from_proof(F.coalesce("new_leaf", "leaf"), F.col("proof")).alias(
            "folded_root"
        ),
    )
    return recomputed.withColumn("verified", F.col("folded_root") == F.col("root"))


def build_prefix_nodes(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return one row per prefix, with a hash of the ids of the conversations that end there."""
    trie = PrefixTrie().insert(turns, conv_ids)
    return (
        trie.nodes()
        .join(_hash_ids_per_node(trie.ends), "node", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            F.col("saved_bytes").alias("saved_tokens"),
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def _hash_ids_per_node(terminal_nodes: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each node's sorted conversation ids.

    SHA-256 cannot be parallelized. The ids are sorted and serialized in chunks across executors,
    then each node's chunks are streamed through the hash, so no task holds a full list in memory.
    """
    ids_csv = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    chunk_id = F.shiftright("conv_id", _ID_CHUNK_BITS).alias("chunk")
    chunks = terminal_nodes.groupBy("node", chunk_id).agg(
        ids_csv.cast("binary").alias("ids")
    )
    sorted_chunks = (
        ship_package(chunks).repartition("node").sortWithinPartitions("node", "chunk")
    )
    schema = StructType([terminal_nodes.schema["node"]]).add("sha256", "string")
    return sorted_chunks.mapInArrow(
        partial(_hash_chunks, schema=to_arrow_schema(schema)), schema
    )


def _hash_chunks(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def hash_node(node: dict, chunks: Iterator[dict]) -> dict:
        digest = hashlib.sha256(next(chunks)["ids"])
        for chunk in chunks:
            digest.update(b"," + chunk["ids"])
        return {"node": node, "sha256": digest.hexdigest()}

    rows = (row for batch in batches for row in batch.to_pylist())
    node_hashes = (
        hash_node(node, chunks) for node, chunks in groupby(rows, itemgetter("node"))
    )
    while output_rows := list(islice(node_hashes, 1 << _ID_CHUNK_BITS)):
        yield pa.RecordBatch.from_pylist(output_rows, schema)


def ordered_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each piece when all documents are packed in id order."""
    docs = read_table(spark, data_dir, "documents")
    return pack_in_order(docs, TRAINING_TOKENIZER, FILE_END_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "padding",
    )
