"""Substring dedup: remove passages that exactly or nearly match a passage of an earlier document.

1. :mod:`cohortkit.llm.seeds` extracts an excerpt around every shared seed and groups the excerpts
   by seed. Large groups are split into partitions (``lot``), each with its own key (``meeting``).
2. :mod:`cohortkit.llm.passages` joins on the seeds within each partition, chains each pair's matches
   with a Fenwick tree and aligns the chains. Identical excerpts are deduplicated to the earliest.
3. When a group spans several partitions, excerpts with no match in their own partition probe the
   others. That is about one per partition for a group of duplicates, but all for a common line.

Excerpts and probes both grow faster than the corpus. They are shuffled in chunks no larger than
the input texts, and each chunk's shuffle data is released before the next one starts.

Every reported passage is verified word by word, and exact repeats of at least the minimum length
are removed entirely. A passage is missed if edits break all its shingles, which by default takes
one edit every five words. In a passage over twice the minimum length, some part must qualify alone.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortkit.llm.alignment import PassageRules
from cohortkit.llm.arrays import (
    TextBuffer,
    WordSpans,
    run_start_mask,
    build_list_array,
    runs,
    rebatch_by_bytes,
    decompress_texts,
)
from cohortkit.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from cohortkit.llm.corpus import settled
from cohortkit.llm.passages import PASSAGE_COLUMNS, find_passages
from cohortkit.llm.seeds import (
    EXCERPT_SCHEMA,
    PARTITION_SIZE,
    locate_excerpts,
    extract_excerpts,
)
from cohortkit.operators.joins import union_by_name
from cohortkit.session import get_shuffle_parallelism

_PASSAGE_FIELDS = ", ".join(f"{name}: bigint" for name in PASSAGE_COLUMNS)
_PASSAGE_SCHEMA = ", ".join(f"{name} bigint" for name in ("block", *PASSAGE_COLUMNS))
# Each row is a passage or an excerpt for the cross-partition search. Every such excerpt is a
# candidate in its own partition; unmatched ones (is_open) also probe the other partitions.
_SEARCH_RESULT_SCHEMA = f"is_open boolean, excerpt struct<{EXCERPT_SCHEMA}>, passage struct<{_PASSAGE_SCHEMA}>"
_EXCERPT_SORT_KEYS = ("meeting", "doc_id", "offset", "first_seed", "text")
_SEARCHED_AT_ONCE = 1 << 20
_VISITORS_AT_ONCE = 4 << 20


def find_fuzzy_repeats(
    docs: DataFrame,
    rules: PassageRules = PassageRules(),
    block_bytes: int = BLOCK_BYTES,
    lot_size: int = PARTITION_SIZE,
) -> DataFrame:
    """Find repeated passages and return each document's matches and deduplicated text.

    Returns ``doc_id``, ``n_words``, ``n_removed`` (in words), ``passages`` and ``text`` per row.
    Words are split on ASCII whitespace. Each passage has a byte range (``start`` to ``end``,
    exclusive), counts of ``words`` and ``edits``, and its byte range in the earlier document
    ``source_id``. A long repeat is reported as several overlapping passages. Null text is treated
    as empty. Rows that share an id each get a result, and neither counts as earlier.
    """
    blocks = BlockedCorpus.deal(docs, block_bytes).stored()
    edited = _remove_passages(blocks, _find_all_passages(blocks, rules, lot_size))
    text = F.col("kept").cast("string").alias("text")
    return edited.select("doc_id", "n_words", "n_removed", "passages", text)


def remove_fuzzy_repeats(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove repeated passages, keeping the input columns; drop documents reduced to whitespace."""
    blocks = BlockedCorpus.deal(docs)
    edited = _remove_passages(blocks, _find_all_passages(blocks.stored(), rules))
    return blocks.documents(edited, changed=F.col("n_removed") > 0)


def _find_all_passages(
    blocks: BlockedCorpus, rules: PassageRules, lot_size: int = PARTITION_SIZE
) -> DataFrame:
    """Find repeated passages in materialized blocks, both within and across partitions."""
    schema = StructType.fromDDL(_SEARCH_RESULT_SCHEMA)
    search = partial(
        _search_within_partitions, rules=rules, schema=to_arrow_schema(schema)
    )

    def search_chunk(locations: DataFrame) -> DataFrame:
        excerpts = (
            extract_excerpts(blocks, locations)
            .repartition("meeting")
            .sortWithinPartitions("meeting")
        )
        return settled(excerpts.mapInArrow(search, schema))

    locations = locate_excerpts(blocks, rules, lot_size)
    results = union_by_name(
        map(search_chunk, blocks.in_waves(locations, F.col("meeting"), F.col("size")))
    )
    local_passages = results.where(F.col("passage").isNotNull()).select("passage.*")
    split_group_excerpts = results.where(F.col("excerpt").isNotNull())
    return union_by_name(
        [
            local_passages,
            *_find_cross_partition_passages(blocks, split_group_excerpts, rules),
        ]
    )


def _find_cross_partition_passages(
    blocks: BlockedCorpus, excerpts: DataFrame, rules: PassageRules
) -> Iterator[DataFrame]:
    """Find passages by replicating unmatched excerpts to the other partitions of their group."""
    if excerpts.isEmpty():
        return
    partition_key, partition_index, num_partitions = (
        F.col("excerpt")[name] for name in ("meeting", "lot", "lots")
    )
    steps = F.sequence(
        F.lit(0).cast("bigint"),
        F.when(F.col("is_open"), num_partitions - 1).otherwise(0),
    )
    replicated = excerpts.withColumn("step", F.explode(steps)).select(
        (
            partition_key
            - partition_index
            + (partition_index + F.col("step")) % num_partitions
        ).alias("lot"),
        (F.col("step") > 0).alias("visits"),
        "excerpt",
    )
    for chunk in blocks.in_waves(replicated, F.col("lot"), F.length("excerpt.text")):
        yield settled(
            chunk.repartition(get_shuffle_parallelism(chunk.sparkSession), "lot")
            .sortWithinPartitions("lot", "visits", "excerpt.doc_id", "excerpt.offset")
            .mapInArrow(
                partial(_search_across_partitions, rules=rules), _PASSAGE_SCHEMA
            )
        )


def _remove_passages(blocks: BlockedCorpus, passages: DataFrame) -> DataFrame:
    columns = (
        f"n_words bigint, n_removed bigint, passages array<struct<{_PASSAGE_FIELDS}>>"
    )
    return blocks.edit(passages, _remove_block_passages, columns)


def _sort_excerpts(excerpts: pa.Table) -> pa.Table:
    return excerpts.sort_by(
        [(name, "ascending") for name in _EXCERPT_SORT_KEYS]
    ).combine_chunks()


def _iter_excerpt_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield tables of complete ``meeting`` groups from batches already sorted by that key."""
    pending: list[pa.RecordBatch] = []
    for batch in rebatch_by_bytes(batches, _SEARCHED_AT_ONCE):
        keys = batch["meeting"].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield _sort_excerpts(
                pa.Table.from_batches([*pending, batch[:last_group_start]])
            )
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield _sort_excerpts(pa.Table.from_batches(pending))


def _search_within_partitions(
    batches: Iterator[pa.RecordBatch], rules: PassageRules, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def to_result_batches(
        name: str, rows: pa.Table, **extra_columns: np.ndarray
    ) -> list[pa.RecordBatch]:
        if not len(rows):
            return []
        columns = {field.name: pa.nulls(len(rows), field.type) for field in schema}
        return pa.table(
            columns | {name: rows.to_struct_array(), **extra_columns}
        ).to_batches()

    for excerpts in _iter_excerpt_groups(batches):
        excerpts, duplicates = _deduplicate_excerpts(excerpts, rules)
        matches, is_unmatched = find_passages(
            excerpts, np.ones(len(excerpts), bool), rules
        )
        for passages in (duplicates, matches):
            yield from to_result_batches("passage", passages)
        in_split_group = excerpts["lots"].to_numpy() > 1
        yield from to_result_batches(
            "excerpt",
            excerpts.filter(in_split_group),
            is_open=is_unmatched[in_split_group],
        )


def _deduplicate_excerpts(
    excerpts: pa.Table, rules: PassageRules
) -> tuple[pa.Table, pa.Table]:
    """Return the deduplicated excerpts, and the removed duplicates as passages.

    A duplicate has at least ``rules.min_words`` words and the same ``meeting`` key and text as an
    excerpt of an earlier document.
    """
    text_codes = (
        excerpts["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    dedup_keys = (
        np.cumsum(run_start_mask(excerpts["meeting"].to_numpy())) << 32 | text_codes
    )
    _, first_indices, inverse = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    ids, offsets, word_counts = (
        excerpts[name].to_numpy() for name in ("doc_id", "offset", "words")
    )
    is_duplicate = (ids > ids[first_indices[inverse]]) & (
        word_counts >= rules.min_words
    )

    duplicates = excerpts.filter(is_duplicate)
    source_indices = first_indices[inverse][is_duplicate]
    starts = duplicates["start"].to_numpy()
    sizes = np.diff(TextBuffer.of(decompress_texts(duplicates["text"])).bounds)
    duplicate_columns = [
        duplicates["block"],
        starts,
        starts + sizes,
        duplicates["words"],
        np.zeros_like(sizes),
    ]
    source_columns = [
        ids[source_indices],
        offsets[source_indices],
        offsets[source_indices] + sizes,
    ]
    return excerpts.filter(~is_duplicate), pa.table(
        [*duplicate_columns, *source_columns], ["block", *PASSAGE_COLUMNS]
    )


def _search_across_partitions(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    """Find passages for probe excerpts from other partitions.

    A partition's own excerpts arrive first and are buffered; probes are streamed against them.
    """

    def iter_keyed_batches() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            partition_keys = batch["lot"].to_numpy()
            is_probe = batch["visits"].to_numpy(zero_copy_only=False)
            for start, size in zip(*runs(run_start_mask(partition_keys, is_probe))):
                rows = pa.RecordBatch.from_struct_array(
                    batch["excerpt"][start : start + size]
                )
                yield (partition_keys[start], is_probe[start]), rows

    local_key, local_batches = None, []
    for (partition_key, is_probe), group in groupby(
        iter_keyed_batches(), lambda item: item[0]
    ):
        group_batches = (batch for _, batch in group)
        if not is_probe:
            local_key = partition_key
            local_batches = list(group_batches)
        elif partition_key == local_key:
            for probe_batch in rebatch_by_bytes(group_batches, _VISITORS_AT_ONCE):
                excerpts = pa.Table.from_batches([*local_batches, probe_batch])
                excerpts = _sort_excerpts(
                    excerpts.set_column(
                        0, "meeting", pa.repeat(local_key, len(excerpts))
                    )
                )
                probe_mask = (
                    excerpts["lot"].to_numpy() != local_batches[0]["lot"][0].as_py()
                )
                yield from find_passages(excerpts, probe_mask, rules)[0].to_batches()


def _remove_block_passages(block: Block, passages: pa.Table) -> pa.Table:
    """Remove a block's passages and report those not contained in another passage."""
    texts = block.texts
    words = WordSpans.of(block.texts)
    table = np.array([passages[name].to_numpy() for name in PASSAGE_COLUMNS], np.int64)
    table = table[:, np.lexsort([*table[:1:-1], -table[1], table[0]])]
    table = table[:, run_start_mask(np.maximum.accumulate(table[1]))]
    starts, ends = texts.union(table[0], table[1])
    removed_word_counts = np.searchsorted(words.starts, ends) - np.searchsorted(
        words.starts, starts
    )
    rows = texts.rows_at(table[0])
    table[:2] -= texts.bounds[rows]
    return block.edited(
        starts,
        ends,
        n_words=np.diff(words.bounds),
        n_removed=np.bincount(
            texts.rows_at(starts), removed_word_counts, len(texts)
        ).astype(np.int64),
        passages=build_list_array(
            rows, len(texts), **dict(zip(PASSAGE_COLUMNS, table))
        ),
    )
