"""The prefix trie against one built from nested dictionaries.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from docweave.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string"


def nodes_of(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    below = {node: [n for n in members if n[:len(node)] == node] for node in members}
    children = {node: [n for n in below[node] if len(n) == len(node) + 1] for node in members}
    return {(
        convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children[node]),
        sum(not children[n] for n in below[node]),
        sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below[node] if n),
        hashlib.sha256(",".join(str(c) for c in convs if len(conversations[c]) == len(node)).encode()).hexdigest(),
    ) for node, convs in members.items()}


def turns_of(conversations):
    return [(conv, None if i == 0 else 10 * i, role or None, text or None)
            for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def found(spark, conversations, **more):
    rows = turns_of(conversations)
    random.Random(1).shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    result = prefixes.prefix_nodes(spark.createDataFrame(rows, SCHEMA).repartition(3), everyone, **more).collect()
    assert len(result) == len(set(map(tuple, result)))
    return set(map(tuple, result))


def made_up(seed: int, count: int) -> dict[int, list[tuple[str, str]]]:
    draw = random.Random(seed)
    return {c: [(draw.choice(["user", ""]), draw.choice(["", "hé", "no", "yes, yes"])) for _ in range(draw.randint(0, 4))]
            for c in draw.sample(range(1000), count)}


@pytest.mark.parametrize("seed", range(3))
def test_nodes_equal_those_of_nested_dictionaries(spark, seed):
    conversations = made_up(seed, 60)
    assert found(spark, conversations) == nodes_of(conversations)


def test_nodes_that_reach_over_many_shards(spark):
    # Shards of four: equal conversations and common beginnings fill several.
    conversations = made_up(9, 50) | {2000 + i: [("user", "same"), ("", "again")][:1 + i % 2] for i in range(30)}
    conversations |= {3000 + i: [] for i in range(9)} | {4000: [("user", "same")] + [("", str(i)) for i in range(70)]}
    assert found(spark, conversations, shard=4) == nodes_of(conversations)


def test_without_conversations_there_are_no_nodes(spark):
    assert found(spark, {}) == set()


def test_only_conversations_without_turns(spark):
    assert found(spark, {7: [], 5: []}) == nodes_of({7: [], 5: []})


def test_extra_columns_do_not_matter(spark):
    conversations = made_up(4, 20)
    turns = spark.createDataFrame([(*t, 1, "x") for t in turns_of(conversations)], SCHEMA + ", row long, path string")
    everyone = spark.createDataFrame([(c, 0) for c in conversations], "conv_id long, depth int")
    assert set(map(tuple, prefixes.prefix_nodes(turns, everyone).collect())) == nodes_of(conversations)


def test_slots_are_minimal_and_perfect():
    keys = np.random.default_rng(0).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    table = prefixes.SlotTable(keys)
    assert sorted(table.slots(keys)) == list(range(5000))
    with pytest.raises(ValueError):
        table.slots(keys + np.uint64(1))


def test_equal_digests_are_noticed():
    with pytest.raises(ValueError):
        prefixes.SlotTable(np.ones((2, 2), np.uint64))
