"""Prefix trie of conversations, with totals for every node.

Conversations that begin with the same turns share that work when a model
reads them.  Every distinct run of first turns is a node; its members are the
conversations that start with it.  The root has no turn and all conversations.

Turns are reduced to digests, so that a conversation travels as 24 bytes a
turn.  Conversations are sorted by their digests, which puts the members of
every node next to each other, and cut into shards of equal size.  A shard
lists its distinct prefixes, gives each a slot by a minimal perfect hash, and
checks that every prefix finds its own digest there.  Counts are scattered into
flat arrays by slot and summed up from the deepest nodes through an array of
parent slots.  Each total is a sum over members, so the few nodes that reach
from one shard into the next are added up afterwards, however many members
they have.

Turns are ordered by ``turn``, null first, and ties by content; a null role or
text is empty.  Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import numbered, saved

SHARD_CONVERSATIONS = 1024
DIGEST_BYTES = 16
# Odd numbers with well-spread bits, one for each half of a digest.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
NO_ENDS = hashlib.sha256().hexdigest()
NODE = ("node binary, above binary, part long, conv_id long, depth long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends binary, ends_sha256 string")
NODE_FIELDS = [(c.split()[0], {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[c.split()[1]])
               for c in NODE.split(", ")]


class SlotTable:
    """Minimal perfect hash: ``n`` distinct 128-bit keys get the slots 0 to ``n - 1``.

    Keys are thrown into a table twice their number; those that land alone stay,
    the others go on to the next table.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        rest, placed = keys, 0
        while len(rest):
            if len(self.levels) > 60:
                raise ValueError("two different prefixes have the same digest")
            at = self.place(rest, len(self.levels), 2 * len(rest) + 1)
            alone = np.bincount(at, minlength=2 * len(rest) + 1) == 1
            self.levels.append((alone, placed + np.cumsum(alone) - 1))
            placed += int(alone.sum())
            rest = rest[~alone[at]]
        self.digest = np.zeros((placed, 2), np.uint64)
        self.digest[self.find(keys)] = keys

    @staticmethod
    def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return ((keys[:, 0] + np.uint64(level) * keys[:, 1]) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        slots, rest = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, rank) in enumerate(self.levels):
            at = self.place(keys[rest], level, len(alone))
            hit = alone[at]
            slots[rest[hit]] = rank[at[hit]]
            rest = rest[~hit]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, which must be one of the table's."""
        slots = self.find(keys)
        if (slots < 0).any() or (self.digest[slots] != keys).any():
            raise ValueError("a prefix has no slot of its own")
        return slots


def prefix_digests(turns: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Digest of every prefix that ends at a turn, and how many turns each conversation shares with the one before it."""
    found, state = np.zeros_like(turns), np.tile(FACTORS, (len(length), 1))
    shared = np.zeros(len(length), np.int64)
    live, alike = np.flatnonzero(length > 0), np.arange(1, len(length))
    depth = 0
    while len(live):
        state[live] = state[live] * FACTORS + turns[first[live] + depth]
        state[live] ^= state[live] >> np.uint64(31)
        found[first[live] + depth] = state[live]
        alike = alike[(length[alike] > depth) & (length[alike - 1] > depth)]
        alike = alike[(turns[first[alike] + depth] == turns[first[alike - 1] + depth]).all(axis=1)]
        depth += 1
        shared[alike] = depth
        live = live[length[live] > depth]
    return found, shared


def shard_nodes(shard: pa.Table, conversations: int) -> pa.Table:
    """Nodes of one shard of so many sorted conversations, which comes with the ones before and after it.

    Nodes that reach into another shard have their digest in ``node`` and only this shard's part of each total.
    """
    shard = shard.sort_by("row")
    row, part = shard["row"].to_numpy(), int(shard["part"][0].as_py())
    own = np.flatnonzero(row // conversations == part)
    if not len(own):
        return pa.table([pa.array([], f.type) for f in pa.schema(NODE_FIELDS)], schema=pa.schema(NODE_FIELDS))
    conv, paths = shard["conv_id"].to_numpy(), shard["path"].to_pylist()
    length = np.array([len(p) for p in paths]) // DIGEST_BYTES
    first = np.cumsum(length) - length
    turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    size = shard["sizes"].combine_chunks().flatten().to_numpy()
    digests, shared = prefix_digests(turns, first, length)
    if row[0] == 0:
        shared[0] = -1
    follows = np.append(shared[1:], -1)

    # One entry for each conversation and depth, the root's first.
    who = np.repeat(own, length[own] + 1)
    starts = np.cumsum(length[own] + 1) - length[own] - 1
    depth = np.arange(len(who)) - np.repeat(starts, length[own] + 1)
    keys, tokens, below = np.tile(FACTORS, (len(who), 1)), np.zeros(len(who), np.int64), depth > 0
    at = (first[who] + depth - 1)[below]
    keys[below], tokens[below] = digests[at], size[at]
    new = (depth > shared[who]) | (who == own[0])
    table = SlotTable(keys[new])
    slot, nodes = table.slots(keys), len(table.digest)

    def scattered(values: np.ndarray, of: np.ndarray, by=np.add, start: int = 0) -> np.ndarray:
        total = np.full(nodes, start, np.int64)
        by.at(total, of, values)
        return total

    members = np.bincount(slot, minlength=nodes)
    least = scattered(conv[who], slot, np.minimum, np.iinfo(np.int64).max)
    level, parent = np.zeros(nodes, np.int64), np.full(nodes, -1)
    level[slot[new]] = depth[new]
    parent[slot[new & below]] = slot[np.flatnonzero(new & below) - 1]
    begins = (depth > shared[who]) & below
    children = scattered(1, slot[np.flatnonzero(begins) - 1])
    ends = starts + length[own]
    # The last member of a node without children has no turn beyond it.
    leaves = scattered(1, slot[ends[follows[own] < length[own]]])
    repeated = depth <= shared[who]
    saved_tokens = scattered(tokens[repeated], slot[repeated])
    order = np.argsort(-level, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(level[order])) + 1)[:-1]:
        np.add.at(leaves, parent[same], leaves[same])
        np.add.at(saved_tokens, parent[same], saved_tokens[same])

    is_open = np.zeros(nodes, bool)
    is_open[slot[(who == own[0]) & (depth <= shared[own[0]])]] = True
    is_open[slot[(who == own[-1]) & (depth <= follows[own[-1]])]] = True
    listed: list[bytes] = [b""] * nodes
    for node, run in groupby(zip(slot[ends].tolist(), conv[own].tolist()), key=lambda x: x[0]):
        listed[node] = ",".join(str(c) for _, c in run).encode()
    name = [d.tobytes() for d in table.digest]
    under_open = (parent >= 0) & is_open[parent]
    return pa.table([
        pa.array([name[i] if is_open[i] else None for i in range(nodes)], pa.binary()),
        pa.array([name[parent[i]] if under_open[i] else None for i in range(nodes)], pa.binary()),
        np.full(nodes, part), least, level,
        pa.array(least[parent], mask=(parent < 0) | under_open), members, children, leaves, saved_tokens,
        pa.array([listed[i] if is_open[i] else None for i in range(nodes)], pa.binary()),
        pa.array([None if is_open[i] else hashlib.sha256(listed[i]).hexdigest() for i in range(nodes)], pa.string()),
    ], schema=pa.schema(NODE_FIELDS))


def ends_digests(batches):
    """SHA-256 of each node's listed members; rows come sorted by node and part, so one hash is open at a time."""
    node, total = None, None
    for batch in batches:
        found = []
        for key, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != node:
                if total:
                    found.append((node, total.hexdigest()))
                node, total = key, hashlib.sha256(ends)
            else:
                total.update(b"," + ends)
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.binary(), pa.string()))],
                                         names=["node", "ends_sha256"])
    if total:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([total.hexdigest()])],
                                         names=["node", "ends_sha256"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (its turns' digests in a row) and ``sizes`` (UTF-8 bytes of each text)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    found = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
                         .alias("said"))
    if conversations is not None:
        found = found.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    said = F.sort_array(F.collect_list("said"))
    return found.groupBy("conv_id").agg(said.alias("said")).select(
        "conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.size").alias("sizes"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None,
                 shard: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` adds those without turns by their ``conv_id``.  Returns ``conv_id`` (the
    smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes in the subtree), ``saved_tokens`` (bytes of text that need no second
    reading, in the subtree) and ``ends_sha256`` (of the members that end here, in order).
    """
    rows = numbered(conversation_paths(turns, conversations), ["path", "conv_id"], "row")
    near = F.array_distinct(F.array(*[F.expr(f"(row + {step}) div {shard}") for step in (-1, 0, 1)]))
    nodes = saved(rows.withColumn("part", F.explode(near)).groupBy("part").applyInArrow(
        lambda rows: shard_nodes(rows, shard), NODE), "trie-nodes")

    parts = nodes.where("node is not null")
    digests = parts.where("length(ends) > 0").select("node", "ends", "part").repartition("node").sortWithinPartitions(
        "node", "part").mapInArrow(ends_digests, "node binary, ends_sha256 string")
    totals = parts.groupBy("node").agg(
        F.min("above").alias("above"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    shared = saved(totals.join(digests, "node", "left").na.fill(NO_ENDS, ["ends_sha256"]), "shared-nodes")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    whole = nodes.where("node is null").drop("node", "ends", "part", "parent_conv_id").unionByName(shared.drop("node"))
    parents = shared.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.where("node is null and above is null").select(columns).unionByName(
        whole.where("above is not null").join(parents, "above").select(columns)).unionByName(
        shared.where("above is null").withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
