"""Store token ids as Arrow files of fixed-length sequences, for zero-copy random access.

A dataset is a folder with ``shards/*.arrow`` and a Parquet ``manifest`` that lists them in order.
Each shard is an Arrow IPC stream followed by the file footer, so it can be read sequentially or
memory-mapped. All its batches except the last have the same number of rows, and each row is one
sequence:

* ``input_ids``: a fixed-size list of ids, 16-bit if the vocabulary fits and 32-bit otherwise;
* ``attention_mask``: false for padding, which only occurs in a shard's last sequence;
* ``document_mask``: true where a document begins, since the end id may also be an ordinary token;
* ``doc_ids``: the documents that begin in the sequence.

Every task attempt writes a uniquely named file, and the manifest is committed last. Orphaned files
from a lost executor are therefore never listed, and the dataset is published atomically.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.arrays import rebatch_by_bytes
from cohortkit.llm.corpus import ship_package, select_texts
from cohortkit.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    TokenizerFile,
    encode_documents,
    pack_token_ids,
)
from cohortkit.sources.location import arrow_file_system

SEQUENCE_LENGTH = 2048
BATCH_ROWS = 256

_MANIFEST_SCHEMA = "file string, first_doc_id bigint, documents bigint, sequences bigint, tokens bigint"


class Sequence(NamedTuple):
    """One row of a shard. Its fields are zero-copy views of the file's buffers."""

    input_ids: np.ndarray
    attention_mask: pa.BooleanArray
    document_mask: pa.BooleanArray
    doc_ids: np.ndarray


class Shard:
    """Random-access reader for a shard's sequences. Local files are memory-mapped to avoid copies."""

    def __init__(self, path: str):
        filesystem, path = arrow_file_system(path)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self._file = pa.ipc.open_file(
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        )
        self._batch_rows = int(self._file.schema.metadata[b"batch_rows"])

    def __len__(self) -> int:
        last_index = self._file.num_record_batches - 1
        return last_index * self._batch_rows + len(self._file.get_batch(last_index))

    def __getitem__(self, number: int) -> Sequence:
        batch_index, row_index = divmod(range(len(self))[number], self._batch_rows)
        return _flatten_batch(self._file.get_batch(batch_index).slice(row_index, 1))

    def stretches(self) -> Iterator[Sequence]:
        """Yield the concatenated sequences of each record batch."""
        return (
            _flatten_batch(self._file.get_batch(i))
            for i in range(self._file.num_record_batches)
        )


def _flatten_batch(batch: pa.RecordBatch) -> Sequence:
    ids, attention_mask, document_mask, doc_ids = (
        column.flatten() for column in batch.columns
    )
    return Sequence(ids.to_numpy(), attention_mask, document_mask, doc_ids.to_numpy())


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Write each text's token ids and ``end_id`` in ascending ``doc_id`` order; return the manifest.

    ``folder`` must be an absolute path or URI shared by all executors, with no existing dataset.
    A null or empty text is written as the end id alone. Rows that share an id are all written,
    sorted by text. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    write_partition = partial(
        _write_shard,
        folder=folder,
        file=TokenizerFile.ship(spark, tokenizer_path),
        end_id=end_id,
        length=sequence_length,
        batch_rows=batch_rows,
    )
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    # This unpartitioned window only processes one row per task.
    cumulative_window = Window.orderBy("first_doc_id")
    manifest = sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).withColumns(
        {
            "first_sequence": F.sum("sequences").over(cumulative_window)
            - F.col("sequences"),
            "first_token": F.sum("tokens").over(cumulative_window) - F.col("tokens"),
        }
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``) and ``token_ids``.

    Token ids are packed as little-endian unsigned 32-bit integers. Padding is not counted.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _iter_shard_documents(
                Shard(f"{folder}/{entry['file']}"), entry["first_token"]
            )

    manifest = spark.read.parquet(f"{folder}/manifest")
    repartitioned = ship_package(manifest).repartition(max(manifest.count(), 1))
    return repartitioned.mapInArrow(
        read_shards, "doc_id bigint, start bigint, token_ids binary"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    file: TokenizerFile,
    end_id: int,
    length: int,
    batch_rows: int,
) -> Iterator[pa.RecordBatch]:
    sequence_batches = _iter_sequence_batches(batches, file, end_id, length, batch_rows)
    if (first_batch := next(sequence_batches, None)) is None:
        return
    filesystem, root = arrow_file_system(folder)
    filesystem.create_dir(f"{root}/shards")
    first_doc_id = first_batch["doc_ids"].values[0].as_py()
    shard_path = f"shards/{first_doc_id}-{uuid.uuid4().hex}.arrow"
    totals = {"documents": 0, "sequences": 0, "tokens": 0}
    schema = first_batch.schema.with_metadata(
        {"batch_rows": str(batch_rows), "end_id": str(end_id)}
    )
    with filesystem.open_output_stream(f"{root}/{shard_path}") as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for batch in chain([first_batch], sequence_batches):
            writer.write_batch(batch)
            totals["documents"] += len(batch["doc_ids"].values)
            totals["sequences"] += len(batch)
            totals["tokens"] += batch["attention_mask"].values.true_count
    yield pa.RecordBatch.from_pylist(
        [{"file": shard_path, "first_doc_id": first_doc_id, **totals}]
    )


def _iter_sequence_batches(
    batches: Iterator[pa.RecordBatch],
    file: TokenizerFile,
    end_id: int,
    length: int,
    batch_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition's documents and pack the ids into batches of ``batch_rows`` sequences."""
    tokenizer = file.load()
    batch_tokens = length * batch_rows
    id_dtype = np.uint16 if max(tokenizer.id_count - 1, end_id) < 2**16 else np.uint32
    ids = np.zeros(0, id_dtype)
    starts = np.zeros(0, np.int64)
    doc_ids = np.zeros(0, np.int64)
    for batch in rebatch_by_bytes(batches, ENCODE_BATCH_BYTES):
        new_ids, bounds = encode_documents(tokenizer, batch["text"], end_id)
        starts = np.concatenate([starts, len(ids) + bounds[:-1]])
        doc_ids = np.concatenate([doc_ids, batch["doc_id"].to_numpy()])
        ids = np.concatenate([ids, new_ids.astype(id_dtype)])
        while len(ids) >= batch_tokens:
            num_docs = np.searchsorted(starts, batch_tokens)
            yield _build_sequence_batch(
                ids[:batch_tokens], starts[:num_docs], doc_ids[:num_docs], length
            )
            ids = ids[batch_tokens:]
            starts = starts[num_docs:] - batch_tokens
            doc_ids = doc_ids[num_docs:]
    if len(ids):
        yield _build_sequence_batch(ids, starts, doc_ids, length)


def _build_sequence_batch(
    ids: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray, length: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % length))
    attention_mask, document_mask = np.zeros((2, len(padded)), bool)
    attention_mask[: len(ids)], document_mask[starts] = True, True
    columns = [
        pa.FixedSizeListArray.from_arrays(v, length)
        for v in (padded, attention_mask, document_mask)
    ]
    bounds = np.searchsorted(starts, np.arange(0, len(padded) + 1, length)).astype(
        np.int32
    )
    return pa.record_batch(
        [*columns, pa.ListArray.from_arrays(bounds, doc_ids)], [*Sequence._fields]
    )


def _iter_shard_documents(shard: Shard, token_offset: int) -> Iterator[pa.RecordBatch]:
    """Yield a shard's documents, buffering each until the next one begins or the file ends."""
    buffered_ids, starts, doc_ids = [], np.zeros(0, np.int64), np.zeros(0, np.int64)

    def build_document_batch(ids: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        columns = [
            doc_ids[: len(bounds) - 1],
            bounds[:-1],
            pack_token_ids(ids, bounds - bounds[0]),
        ]
        return pa.record_batch(columns, ["doc_id", "start", "token_ids"])

    for flat_batch in shard.stretches():
        local_starts = np.flatnonzero(
            flat_batch.document_mask.to_numpy(zero_copy_only=False)
        )
        starts = np.concatenate([starts, token_offset + local_starts])
        doc_ids = np.concatenate([doc_ids, flat_batch.doc_ids])
        buffered_ids.append(
            flat_batch.input_ids[: flat_batch.attention_mask.true_count]
        )
        token_offset += len(buffered_ids[-1])
        if len(starts) > 1:
            completed_ids, remaining_ids = np.split(
                np.concatenate(buffered_ids), [starts[-1] - starts[0]]
            )
            yield build_document_batch(completed_ids, starts)
            buffered_ids, starts, doc_ids = [remaining_ids], starts[-1:], doc_ids[-1:]
    yield build_document_batch(
        np.concatenate(buffered_ids), np.append(starts, token_offset)
    )
