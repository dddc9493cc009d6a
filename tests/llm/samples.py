"""Helpers for building small test corpora."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
SCHEMAS = {
    "benchmark": pa.schema([("item_id", pa.int64()), ("text", pa.string())]),
    "labels": pa.schema(
        [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
    ),
    "embeddings": pa.schema(
        [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))]
    ),
}
# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "block",
    "rest",
    "kept",
    "version",
    "words",
    "spans",
    "start",
    "row",
    "length",
    "hash",
    "keep",
    "fingerprint",
    "n_bytes",
    "host",
    "score",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "12 345 -- !!",
    "<|endoftext|> a<|endoftext|>b <|ENDOFTEXT|> <s> </s> <unk> it's they'll.,.",
    "J̌ ǰ İ ΟΔΟΣ é, no break ́ \x00\x1c\x85 ▁ \r\n",
    "日本語のテキスト。😀😀 Привет, мир.",
]


def vocabulary(seed, size=400, letters="abcdefghijklmnopqrstuvwxyzé"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(size)]


def make_random_text(rng, word_count, words=vocabulary(0)):
    return " ".join(rng.choices(words, k=word_count))


def make_edge_case_rows(seed=0):
    """Build (doc_id, text) rows with nulls, special characters, a long text and duplicates."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(rng, 20_000),
        *(make_random_text(rng, rng.randint(1, 300)) for _ in range(20)),
    ]
    rows = list(enumerate([*texts, texts[-1], texts[-2].title() + "."], start=-3))
    return [*rows, rows[-4], (None, texts[-3])]


def make_documents_table(rows, add_conflicting_columns=True):
    """Build a documents table from (doc_id, text) rows, optionally followed by lang and source."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    )
    for name in CONFLICTING_COLUMNS if add_conflicting_columns else ():
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return table


def documents(spark, rows):
    return spark.createDataFrame(make_documents_table(rows)).repartition(3)


def write_dataset(folder, documents=(), **tables):
    folder.mkdir(exist_ok=True)
    pq.write_table(make_documents_table(documents), folder / "documents.parquet")
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def normalize_rows(rows):
    """Drop rows with null ids and replace null texts with empty strings, as the operators do."""
    return [(doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None]


def get_sample_dir(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_rows(name, *columns, scale="sf0.01"):
    table = pq.read_table(
        f"{get_sample_dir(scale)}/{name}.parquet", columns=list(columns)
    )
    return list(zip(*(table[column].to_pylist() for column in columns)))


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))
