"""Co-locate all texts that share a seed in one task. A seed is a shingle of a few words.

1. Prefilter: each block sends a short hash of every n-gram slightly shorter than a seed, and gets
   back those that may occur elsewhere. Regions where these are too sparse, as around most stock
   phrases, cannot contain a passage and are pruned.
2. Count: the remaining seeds are sent with their occurrence count and a routing key (``home``), a
   hash of the document window containing them. The minimum key is used for all occurrences.
3. Route: a seed with the same neighbour in every occurrence needs no group of its own and inherits
   the neighbour's routing key. A text's nearby seeds with the same routing key are shuffled as one
   *excerpt*, with enough context to align any passage through them.

Very common seeds are salted (``lot`` is the salt), so no task has to hold all their occurrences.

The larger a corpus, the more of its seeds are shared. Step 2 therefore runs in enough passes to
limit each shuffle to the size of the texts, and only each step's responses are materialized.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortkit.llm.alignment import PassageRules, find_candidate_spans
from cohortkit.llm.arrays import (
    WordSpans,
    run_start_mask,
    ngram_hashes,
    mix64,
    concat_ranges,
    runs,
    compress_texts,
    window_minima,
)
from cohortkit.llm.blocks import Block, BlockedCorpus, to_bucketed_keys
from cohortkit.llm.corpus import settled
from cohortkit.llm.packets import (
    PACKET_SCHEMA,
    PacketExchange,
    count_entries,
    memo,
    unpack_entries,
    with_memos,
)
from cohortkit.operators.joins import union_by_name

PARTITION_SIZE = 16_384
# ``start`` is a byte offset in the block and ``offset`` in the document; seeds are word indices.
_LOCATION_SCHEMA = (
    "meeting bigint, lot bigint, lots bigint, block bigint, doc_id bigint, start bigint, "
    "offset bigint, first_seed bigint, last_seed bigint, words bigint"
)
EXCERPT_SCHEMA = f"{_LOCATION_SCHEMA}, text binary"

_ROUTING_WINDOW_WORDS = 512
_MAX_EXCERPT_WORDS = 4 * _ROUTING_WINDOW_WORDS
_PREFILTER_DTYPE = np.dtype([("key", "<u4")])
_PREFILTER_MASK = np.uint64(0xFFFFFFFF_0FFFFFFF)
# ``before`` and ``after`` identify the adjacent seed common to all occurrences, or are 0 if none is.
_SIDES = ("before", "after")
_SEED_COUNT_DTYPE = np.dtype(
    [("key", "<u4"), ("home", "<u4"), ("count", "<u4"), ("shared", "?")]
    + [(side, "<u2") for side in _SIDES]
)
# A response refers to its request by index among the block's requests, which compresses well.
_MATCH_DTYPE = np.dtype([("number", "<u4")])
_ROUTE_DTYPE = np.dtype(
    [("number", "<u4"), ("home", "<u4"), ("lots", "<u4")]
    + [(side, "?") for side in _SIDES]
)


def locate_excerpts(
    blocks: BlockedCorpus, rules: PassageRules, partition_size: int = PARTITION_SIZE
) -> DataFrame:
    """Return the location and byte ``size`` of the excerpts around seeds shared across documents.

    All excerpts of a seed have the same grouping key (``meeting``), offset by their salt (``lot``).
    """
    exchange = blocks.post
    router = _SeedRouter(rules, blocks.post, blocks.count, partition_size)

    def process_requests(
        packets: DataFrame,
        request_dtype: np.dtype,
        handler: Callable,
        response_dtype: np.dtype,
    ) -> DataFrame:
        by_bucket = exchange.delivered(packets, request_dtype).groupBy("block")
        responses = by_bucket.applyInArrow(
            lambda requests: handler(requests), PACKET_SCHEMA
        )
        return settled(exchange.delivered(responses, response_dtype))

    by_block = blocks.rows.groupBy("block")
    prefilter_keys = by_block.applyInArrow(
        lambda rows: router.glimpses(Block.of(rows)), PACKET_SCHEMA
    )
    matches = process_requests(
        prefilter_keys, _PREFILTER_DTYPE, router.matched, _MATCH_DTYPE
    )
    # Each match produces about one seed count, which is shuffled once per hop.
    num_passes = blocks.waves(
        count_entries(matches) * _SEED_COUNT_DTYPE.itemsize * len(exchange.spans)
    )
    routes = []
    for buckets in np.array_split(
        np.arange(blocks.count), min(num_passes, blocks.count)
    ):
        count_seeds = partial(
            router.tallies, buckets=range(buckets[0], buckets[-1] + 1)
        )
        seed_counts = blocks.beside(matches, count_seeds, PACKET_SCHEMA)
        routes.append(
            process_requests(
                seed_counts, _SEED_COUNT_DTYPE, router.addresses, _ROUTE_DTYPE
            )
        )
        matches = routes[0].dropna(subset="memo")
    return settled(
        blocks.beside(
            union_by_name(routes), router.places, f"{_LOCATION_SCHEMA}, size bigint"
        )
    )


def extract_excerpts(blocks: BlockedCorpus, locations: DataFrame) -> DataFrame:
    """Attach the compressed ``text`` to the given rows from :func:`locate_excerpts`."""

    def attach_texts(block: Block, block_locations: pa.Table) -> pa.Table:
        spans = zip(
            block_locations["start"].to_numpy().tolist(),
            block_locations["size"].to_numpy().tolist(),
        )
        texts = compress_texts(
            block.texts.data[start : start + size] for start, size in spans
        )
        return block_locations.drop_columns("size").append_column("text", texts)

    return blocks.beside(locations, attach_texts, EXCERPT_SCHEMA)


@dataclass(frozen=True)
class _Seeds:
    """A block's candidate passage seeds: start word, hash, text row and enclosing word span."""

    words: WordSpans
    at: np.ndarray
    keys: np.ndarray
    rows: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    def places(self) -> np.ndarray:
        """Return the word offset of each seed within its text."""
        return self.at - self.words.bounds[self.rows]

    def neighbours(self) -> list[np.ndarray]:
        """Return short hashes of the seeds one word before and after each seed, or 0 if absent."""
        short_hashes = (self.keys % np.uint64(0xFFFF) + 1).astype(np.uint16)
        return [
            np.roll(short_hashes, shift) * (self.at - np.roll(self.at, shift) == shift)
            for shift in (1, -1)
        ]


@dataclass(frozen=True)
class _SeedRouter:
    """Alternating per-block and per-bucket routing steps. Key collisions only add extra excerpts."""

    rules: PassageRules
    post: PacketExchange
    buckets: int
    lot_size: int

    def _glimpsed(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's start position and prefilter key (bucket and short hash)."""
        width = self.rules.sure_words
        positions = concat_ranges(
            words.bounds[:-1], (np.diff(words.bounds) - width + 1).clip(min=0)
        )
        return (
            positions,
            to_bucketed_keys(
                ~ngram_hashes(words.hashes, width)[positions], self.buckets
            )
            & _PREFILTER_MASK,
        )

    def _shared(self, words: WordSpans, matches: pa.Table) -> np.ndarray:
        """Return a mask of the words that start an n-gram repeated in this or another block."""
        positions, keys = self._glimpsed(words)
        order = np.argsort(keys)
        run_starts, sizes = runs(run_start_mask(keys := keys[order]))
        is_repeated = sizes > 1
        is_shared = np.zeros(len(words.hashes), bool)
        is_repeated[_match_responses(matches, _MATCH_DTYPE, keys[run_starts])[0]] = True
        is_shared[positions[order[np.repeat(is_repeated, sizes)]]] = True
        return is_shared

    def _seeds(self, words: WordSpans, is_shared: np.ndarray) -> _Seeds:
        rules = self.rules
        starts, ends = find_candidate_spans(
            np.flatnonzero(is_shared), rules.sure_words, words.bounds, rules
        )
        positions = concat_ranges(
            starts, (ends - starts - rules.seed_words + 1).clip(min=0)
        )
        positions = positions[
            window_minima(is_shared, rules.seed_words - rules.sure_words + 1)[positions]
        ]
        keys = to_bucketed_keys(
            ngram_hashes(words.hashes, rules.seed_words)[positions], self.buckets
        )
        rows, spans = (
            np.searchsorted(bounds, positions, "right") - 1
            for bounds in (words.bounds, starts)
        )
        return _Seeds(words, positions, keys, rows, starts[spans], ends[spans])

    def glimpses(self, block: Block) -> pa.Table:
        keys = np.sort(self._glimpsed(WordSpans.of(block.texts))[1])
        keys = keys[run_start_mask(keys)]
        return self.post.send(
            block.number, keys >> 32, keys.astype("<u4").view(_PREFILTER_DTYPE)
        )

    def matched(self, packets: pa.Table) -> pa.Table:
        """Report to each block which of its prefilter keys another block also sent."""
        entries, senders = unpack_entries(packets, _PREFILTER_DTYPE)
        by_key = np.sort(
            entries["key"].astype(np.int64) << 32 | np.arange(len(entries))
        )
        _, sizes = runs(run_start_mask(by_key >> 32))
        duplicate_indices = by_key[np.repeat(sizes > 1, sizes)] & 0xFFFFFFFF
        return self._reply(packets, senders, duplicate_indices, _MATCH_DTYPE)

    def _reply(
        self,
        packets: pa.Table,
        senders: np.ndarray,
        indices: np.ndarray,
        dtype: np.dtype,
        *values,
    ) -> pa.Table:
        """Build response packets for the bucket's received entries at ``indices``."""
        order = np.argsort(senders[indices] << 32 | indices)
        request_indices = concat_ranges(0, runs(run_start_mask(senders))[1])[indices]
        responses = np.rec.fromarrays(
            [column[order] for column in (request_indices, *values)], dtype
        )
        return self.post.send(
            packets["block"][0].as_py(), senders[indices][order], responses
        )

    def tallies(self, block: Block, matches: pa.Table, buckets: range) -> pa.Table:
        """Count the block's seeds in ``buckets``. The first pass caches the matches in a memo."""
        words = WordSpans.of(block.texts)
        is_first_pass = buckets.start == 0
        shared_ngram_mask = (
            self._shared(words, matches)
            if is_first_pass
            else _read_shared_run_starts(matches)
        )
        seeds = self._seeds(words, shared_ngram_mask)
        seed_buckets = seeds.keys >> 32
        selected = np.flatnonzero(
            (seed_buckets >= buckets.start) & (seed_buckets < buckets.stop)
        )
        order = selected[np.argsort(seeds.keys[selected])]
        keys = seeds.keys[order]
        doc_ids = block.ids[seeds.rows[order]]
        run_starts, sizes = runs(run_start_mask(keys))
        routing_keys = (
            mix64(
                mix64(doc_ids)
                + (seeds.places()[order] // _ROUTING_WINDOW_WORDS + 1).astype(np.uint64)
            )
            >> 32
        )
        is_shared = np.minimum.reduceat(doc_ids, run_starts) < np.maximum.reduceat(
            doc_ids, run_starts
        )
        columns = [
            keys[run_starts],
            np.minimum.reduceat(routing_keys, run_starts),
            sizes,
            is_shared,
        ]
        columns += [
            _common_value_per_run(hashes[order], run_starts)
            for hashes in seeds.neighbours()
        ]
        packets = self.post.send(
            block.number,
            keys[run_starts] >> 32,
            np.rec.fromarrays(columns, _SEED_COUNT_DTYPE),
        )
        if not is_first_pass:
            return packets
        return with_memos(
            packets, memo(block.number, np.packbits(shared_ngram_mask).tobytes())
        )

    def addresses(self, packets: pa.Table) -> pa.Table:
        """Send each block the routing key and salt count of its seeds shared across documents."""
        seed_counts, senders = unpack_entries(packets, _SEED_COUNT_DTYPE)
        order = np.argsort(seed_counts["key"])
        run_starts, sizes = runs(run_start_mask(seed_counts["key"][order]))
        routing_keys = np.minimum.reduceat(seed_counts["home"][order], run_starts)
        num_salts = -(
            -np.add.reduceat(seed_counts["count"][order], run_starts, dtype=np.int64)
            // self.lot_size
        )
        is_shared = (sizes > 1) | seed_counts["shared"][order[run_starts]]
        same_neighbour = [
            _common_value_per_run(seed_counts[side][order], run_starts) > 0
            for side in _SIDES
        ]
        values = (
            np.repeat(column[is_shared], sizes[is_shared])
            for column in (routing_keys, num_salts, *same_neighbour)
        )
        responses = self._reply(
            packets, senders, order[np.repeat(is_shared, sizes)], _ROUTE_DTYPE, *values
        )
        return with_memos(responses, packets)

    def places(self, block: Block, packets: pa.Table) -> pa.Table:
        rules = self.rules
        seeds = self._seeds(WordSpans.of(block.texts), _read_shared_run_starts(packets))
        keys, key_indices = np.unique(seeds.keys, return_inverse=True)
        matched_indices, routes = _match_responses(packets, _ROUTE_DTYPE, keys)
        key_to_route = np.full(len(keys), -1)
        key_to_route[matched_indices] = np.arange(len(matched_indices))
        is_shared = key_to_route[key_indices] >= 0
        route_indices = key_to_route[key_indices[is_shared]]
        routing_keys = (
            routes["home"][route_indices].astype(np.uint64) << 32
            | routes["lots"][route_indices]
        )
        before, after = (routes[side][route_indices] for side in _SIDES)
        reverse_cummin = _segmented_cummin(routing_keys[::-1], after[::-1])[::-1]
        routing_keys = np.minimum(
            _segmented_cummin(routing_keys, before), reverse_cummin
        )
        order = np.argsort(routing_keys, kind="stable")
        routing_keys = routing_keys[order]
        seed_indices = np.flatnonzero(is_shared)[order]
        is_excerpt_start = run_start_mask(
            routing_keys,
            seeds.begins[seed_indices],
            seeds.places()[seed_indices] // _MAX_EXCERPT_WORDS,
        )
        is_excerpt_start[1:] |= np.diff(seeds.at[seed_indices]) > rules.width
        run_starts, sizes = runs(is_excerpt_start)
        routing_keys = routing_keys[run_starts]
        first = seed_indices[run_starts]
        last = seed_indices[run_starts + sizes - 1]

        start_word = np.maximum(seeds.at[first] - rules.reach, seeds.begins[first])
        end_word = np.minimum(
            seeds.at[last] + rules.seed_words + rules.reach, seeds.ends[last]
        )
        rows = seeds.rows[first]
        starts = seeds.words.starts[start_word]
        ends = seeds.words.ends[end_word - 1]
        num_salts = routing_keys & np.uint64(0xFFFFFFFF)
        salt = (
            mix64(mix64(block.ids[rows]) ^ seeds.places()[first].astype(np.uint64))
            % num_salts
        )
        return pa.table(
            {
                "meeting": (mix64(routing_keys) + salt).view(np.int64),
                "lot": salt.view(np.int64),
                "lots": num_salts.view(np.int64),
                "block": np.full(len(rows), block.number),
                "doc_id": block.ids[rows],
                "start": starts,
                "offset": starts - block.texts.bounds[rows],
                "first_seed": seeds.at[first] - start_word,
                "last_seed": seeds.at[last] - start_word,
                "words": end_word - start_word,
                "size": ends - starts,
            }
        )


def _read_shared_run_starts(packets: pa.Table) -> np.ndarray:
    """Read the mask of words that start a shared n-gram from the block's memo packet."""
    (bitmap,) = packets["memo"].drop_null().to_pylist()
    return np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)


def _match_responses(
    packets: pa.Table, dtype: np.dtype, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a block's sorted request keys that got a response, and the responses."""
    entries, buckets = unpack_entries(packets, dtype)
    run_starts, sizes = runs(run_start_mask(buckets))
    bucket_starts = np.searchsorted(keys, buckets[run_starts].astype(np.uint64) << 32)
    key_indices = np.repeat(bucket_starts, sizes) + entries["number"]
    order = np.argsort(key_indices, kind="stable")
    return key_indices[order], entries[order]


def _common_value_per_run(values: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Return each run's common value, or 0 if its values differ."""
    minima = np.minimum.reduceat(values, run_starts)
    return minima * (minima == np.maximum.reduceat(values, run_starts))


def _segmented_cummin(values: np.ndarray, continues_segment: np.ndarray) -> np.ndarray:
    """Return the cumulative minimum, resetting wherever ``continues_segment`` is false."""
    distinct, ranks = np.unique(values, return_inverse=True)
    segment_offsets = np.cumsum(~continues_segment) * len(distinct)
    return distinct[np.minimum.accumulate(ranks - segment_offsets) + segment_offsets]
