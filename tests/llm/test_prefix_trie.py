"""Compare the prefix trie with a brute-force prefix table, using synthetic conversations."""

import hashlib
import random
from collections import defaultdict
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from cohortkit.llm import reports
from cohortkit.llm.prefix_trie import PrefixTrie, two_fattest

COUNT_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
]


def compute_reference_nodes(conversations):
    """Return each prefix's counts, bytes saved and hash of the conversation IDs ending there."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_bytes = defaultdict(int)
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        leaf_counts[prefix] += not child_counts[prefix]
        if prefix:
            saved_bytes[prefix] += (len(ids_by_prefix[prefix]) - 1) * len(
                prefix[-1][1].encode()
            )
            child_counts[prefix[:-1]] += 1
            leaf_counts[prefix[:-1]] += leaf_counts[prefix]
            saved_bytes[prefix[:-1]] += saved_bytes[prefix]

    def build_node(prefix, conv_ids):
        terminal_ids = ",".join(
            str(c) for c in conv_ids if len(conversations[c]) == len(prefix)
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        counts = (
            len(conv_ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_bytes[prefix],
        )
        return (
            conv_ids[0],
            len(prefix),
            parent,
            *counts,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(build_node(*entry) for entry in ids_by_prefix.items())


def make_turns_df(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id bigint, turn int, role string, text string"
    )
    return turns.withColumns(
        dict.fromkeys(["path", "depth", "node", "bytes"], F.lit("clashing"))
    )


def conversations_to_df(spark, conversations):
    rows = [
        (c, idx, *turn)
        for c, turns in conversations.items()
        for idx, turn in enumerate(turns)
    ]
    return make_turns_df(spark, rows[::-1])


def make_branching_conversations(seed, count, first_id=0):
    """Generate conversations that each extend a random prefix of an earlier one by 0-25 turns."""
    rng = random.Random(seed)
    conversations = [[("system", "Be brief.")]]
    while len(conversations) < count:
        parent = rng.choice(conversations)
        n_turns = rng.choice([0, 0, 1, 2, 5, 25])
        turns = [
            (rng.choice("ab"), rng.choice(["", "é", "yes"])) for _ in range(n_turns)
        ]
        conversations.append(
            parent[: rng.randint(0 if turns else 1, len(parent))] + turns
        )
    rng.shuffle(conversations)
    return dict(enumerate(conversations, first_id))


def test_two_fattest_returns_number_with_most_trailing_zeros(spark):
    ranges = spark.range(40 * 40).selectExpr("id div 40 AS low", "id % 40 AS high")
    for low, high, actual in ranges.select(
        "*", two_fattest(F.col("low"), F.col("high"))
    ).collect():
        assert actual == max(
            range(low + 1, high + 1), key=lambda n: n & -n, default=None
        )


@pytest.mark.parametrize(
    "trie",
    [PrefixTrie(), PrefixTrie(leg_turns=5, hot_key_rows=20)],
    ids=["plain", "spread"],
)
def test_incremental_inserts_index_every_prefix(spark, trie):
    conversations = make_branching_conversations(seed=1, count=240, first_id=-5)
    first_batch, second_batch = (
        {c: t for c, t in conversations.items() if c % 2 == n} for n in (0, 1)
    )
    trie = trie.insert(conversations_to_df(spark, first_batch), batches=1)

    def measure_shared_prefix(turns):
        longest = max(
            (commonprefix([turns, other]) for other in first_batch.values()), key=len
        )
        return len(longest), sum(len(text.encode()) for _, text in longest)

    actual = trie.shared_prefixes(conversations_to_df(spark, second_batch)).collect()
    assert {row[0]: row[1:] for row in actual} == {
        c: measure_shared_prefix(turns) for c, turns in second_batch.items()
    }

    trie = trie.insert(conversations_to_df(spark, second_batch), batches=1)
    actual = trie.nodes().select(*COUNT_COLUMNS, "saved_bytes").collect()
    assert sorted(map(tuple, actual)) == [
        node[:-1] for node in compute_reference_nodes(conversations)
    ]
    assert trie.edges.count() < len(actual) / 2


def test_handles_nulls_duplicates_and_empty_conversations(spark):
    long_text = "word " * 1_000_000
    rows = [
        (1, 5, "user", None),
        (1, None, None, "first"),
        (2, 0, "", "first"),
        (2, 1, "user", ""),
        (2, 1, "user", ""),
        (3, 0, "f", "irst"),
        (4, 0, "user", long_text),
        (5, 0, "user", long_text),
        (None, 0, "user", "nobody's"),
        *((conv_id, 0, "user", "hello") for conv_id in range(10, 30_000, 7)),
    ]
    expected = {
        1: [("", "first"), ("user", "")],
        2: [("", "first"), ("user", ""), ("user", "")],
        3: [("f", "irst")],
        **dict.fromkeys((4, 5), [("user", long_text)]),
        **dict.fromkeys((0, 6), []),
        **dict.fromkeys(range(10, 30_000, 7), [("user", "hello")]),
    }
    nodes = reports.build_prefix_nodes(
        make_turns_df(spark, rows), spark.range(7).toDF("conv_id")
    )
    assert sorted(map(tuple, nodes.collect())) == compute_reference_nodes(expected)
    assert [dtype for _, dtype in nodes.dtypes] == ["bigint"] * 7 + ["string"]


def test_reloaded_trie_inserts_new_conversations_and_skips_existing_ids(
    spark, tmp_path
):
    conversations = make_branching_conversations(seed=2, count=24)
    first_batch = {
        conv_id: turns for conv_id, turns in conversations.items() if conv_id % 2
    }
    PrefixTrie(leg_turns=7).insert(
        conversations_to_df(spark, first_batch), batches=1
    ).save(str(tmp_path))

    trie = PrefixTrie.open(spark, str(tmp_path))
    retry_df = conversations_to_df(
        spark, {**conversations, 1: [("user", "another text under a used id")]}
    )
    actual = (
        trie.insert(retry_df, batches=1)
        .nodes()
        .select(*COUNT_COLUMNS, "saved_bytes")
        .collect()
    )
    assert trie.leg_turns == 7
    assert sorted(map(tuple, actual)) == [
        node[:-1] for node in compute_reference_nodes(conversations)
    ]


def test_new_trie_has_no_shared_prefixes_and_cannot_be_saved(spark, tmp_path):
    assert PrefixTrie().shared_prefixes(
        make_turns_df(spark, [(1, 0, "a", "b")])
    ).collect() == [(1, 0, 0)]
    with pytest.raises(ValueError, match="inserted"):
        PrefixTrie().save(str(tmp_path))


def test_empty_input_produces_no_nodes(spark):
    assert PrefixTrie().insert(make_turns_df(spark, []), batches=2).nodes().isEmpty()
