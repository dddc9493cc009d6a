"""Find and remove benchmark passages in training documents, using only DataFrame functions.

Texts are tokenized by lowercasing A-Z and splitting on non-alphanumeric ASCII characters. The
hashes of the benchmark's windows (word n-grams) are broadcast and joined to every document window
during the scan. Each hash match is verified by comparing the words. Only hits are shuffled.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.corpus import (
    identified,
    lower_ascii,
    text_version,
    select_texts,
    with_text,
    exclude_documents,
)
from cohortkit.operators.joins import union_by_name
from cohortkit.sources.scratch import materialize

WINDOW_WORDS = 10
# If the distinct benchmark windows exceed this size, they are broadcast in chunks, one scan each.
MAX_BROADCAST_BYTES = 256 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The equivalent word separators for text that has not been lowercased.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Windows are built from segments of this many words, so no row holds an entire long document.
_SEGMENT_WORDS = 256
_DOCUMENT_KEY = ["doc_id", "version"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's ``n_words``, contaminated word ``spans`` and matching ``item_ids``.

    The benchmark has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an
    item, or the whole item if it is shorter. Spans are maximal word ranges ``[start, end)``.
    Null texts have no words. Item ids are deduplicated; an item with a null id can match but is not
    listed. Duplicate rows produce one result; different texts with the same id produce one each.
    """
    windows = _build_benchmark_windows(benchmark, window_words)
    scanned_df = _scan(docs, windows, broadcast_bytes)
    hits = scanned_df.filter(F.col("window").isNotNull())
    matched_items = (
        hits.join(windows.select("window", "item_id"), "window")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        scanned_df.select(*_DOCUMENT_KEY, "n_words")
        .distinct()
        .join(
            _merge_hit_spans(hits).join(matched_items, _DOCUMENT_KEY),
            _DOCUMENT_KEY,
            "left",
        )
        .select(
            "doc_id",
            "n_words",
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("spans", "item_ids")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop all rows whose ``doc_id`` has a benchmark hit, preserving the input columns."""
    return exclude_documents(
        docs, _find_hits(docs, benchmark, window_words).select("doc_id").distinct()
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators, keeping all documents and columns."""
    keyed_df = identified(docs).select(
        "doc_id", text_version().alias("version"), "text", F.struct("*").alias("row")
    )
    token_pattern = F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*")
    annotated_df = keyed_df.join(
        _merge_hit_spans(_find_hits(docs, benchmark, window_words)),
        _DOCUMENT_KEY,
        "left",
    ).withColumn(
        "words",
        F.when(
            F.col("spans").isNotNull(), F.regexp_extract_all("text", token_pattern, 0)
        ),
    )
    clean_fragments = F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", F.size("words")),
        lambda start, end: F.array_join(F.slice("words", start + 1, end - start), ""),
    )
    cleaned_text = F.concat(
        F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0),
        F.array_join(clean_fragments, ""),
    )
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(cleaned_text)
    edited_df = annotated_df.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")
    return with_text(edited_df, F.col("text"))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(text), F.lit(_WORD_PATTERN), 0)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct rows of ``item_id``, ``window`` (joined words), ``length`` and ``hash``."""
    items = benchmark.select(
        "item_id", _words(F.col("text").cast("string")).alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    words = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, window_words))
    )
    windows = items.filter(F.size("words") > 0).select("item_id", words.alias("words"))
    return materialize(
        windows.select(
            "item_id",
            F.array_join("words", " ").alias("window"),
            F.size("words").alias("length"),
            F.xxhash64("words").alias("hash"),
        ).distinct()
    )


def _scan(docs: DataFrame, windows: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Return verified hits, plus rows for each text's first word (null ``window`` if unmatched)."""
    lookup_df = windows.drop("item_id").distinct()
    bytes_by_length = dict(
        lookup_df.groupBy("length").agg(F.sum(F.octet_length("window") + 48)).collect()
    )
    lookup_df = lookup_df.select(F.col("hash").alias("known_hash"), "window")
    lengths = sorted(bytes_by_length) or [1]
    num_chunks = math.ceil(sum(bytes_by_length.values()) / broadcast_bytes) or 1

    def build_segment(offset: Column) -> Column:
        words = F.slice("words", offset + 1, _SEGMENT_WORDS + lengths[-1] - 1)
        return F.struct(offset.alias("first"), words.alias("words"))

    last_idx = F.greatest(F.size("words") - 1, F.lit(0))
    segments = F.transform(
        F.sequence(F.lit(0), last_idx, F.lit(_SEGMENT_WORDS)), build_segment
    )
    words = F.slice("words", F.col("at") + 1, F.col("length"))
    start = F.col("first") + F.col("at")
    probe_df = (
        select_texts(docs, version=text_version())
        .select(*_DOCUMENT_KEY, _words(F.col("text")).alias("words"))
        .withColumn("n_words", F.size("words").cast("bigint"))
        .select(*_DOCUMENT_KEY, "n_words", F.inline(segments))
        .withColumn("length", F.explode(F.lit(lengths)))
        .withColumn(
            "at",
            F.explode(
                F.sequence(F.lit(0), F.least(last_idx, F.lit(_SEGMENT_WORDS - 1)))
            ),
        )
        .select(*_DOCUMENT_KEY, "n_words", start.alias("start"), words.alias("words"))
    )
    # A plain equality would become a join key, making Spark concatenate the words of every window.
    words_match = F.array_contains(F.array("window"), F.array_join("words", " "))
    is_hit = (F.xxhash64("words") == F.col("known_hash")) & words_match
    end = F.col("start") + F.size("words")

    def scan_chunk(chunk: int) -> DataFrame:
        broadcast_df = F.broadcast(
            lookup_df.filter(F.pmod("known_hash", F.lit(num_chunks)) == chunk)
        )
        joined_df = probe_df.join(broadcast_df, is_hit, "left")
        filtered_df = joined_df.filter(
            F.col("window").isNotNull() | (F.col("start") == 0)
        )
        return materialize(
            filtered_df.select(
                *_DOCUMENT_KEY, "n_words", "start", end.alias("end"), "window"
            )
        )

    return union_by_name(map(scan_chunk, range(num_chunks)))


def _find_hits(docs: DataFrame, benchmark: DataFrame, window_words: int) -> DataFrame:
    scanned_df = _scan(
        docs, _build_benchmark_windows(benchmark, window_words), MAX_BROADCAST_BYTES
    )
    return scanned_df.filter(F.col("window").isNotNull())


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent hits into a sorted ``spans`` array per document with hits."""
    window_spec = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hits.withColumn("opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1)))
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy(*_DOCUMENT_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
