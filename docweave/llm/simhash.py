"""Near-duplicate documents by SimHash, found through a Golay code.

A document's 64-bit fingerprint has a bit set where most of its word shingles'
hashes have it.  Documents whose fingerprints differ in few bits are linked,
and linked documents form groups.

To find the links without comparing all pairs, a fingerprint is split into
three segments.  Of up to four differing bits, at most two lie in some pair of
segments.  The perfect binary Golay code maps any 23 bits to one nearest
codeword, so a segment becomes a codeword's index.  For a pair of segments a
fingerprint is filed under the two indices it decodes to, and under those it
would decode to with any one bit flipped: two fingerprints at distance two have
a midpoint one flip from both, so they share a key.  Fingerprints under one
key are then compared bit by bit, and no link is missed.

Equal fingerprints are merged before the search.  Null texts and texts without
words have fingerprint zero and are linked like any other.  Rows that repeat a
``doc_id`` are one document: they stay or go together.
"""

from __future__ import annotations

import functools
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import saved
from docweave.llm.components import components

SHINGLE_WORDS = 4
# The most differing bits of a link; the split into segments relies on it.
MOST_BITS = 4
SEED = 42
# Lowest bit and number of bits of each segment.
SEGMENTS = [(0, 22), (22, 21), (43, 21)]
# Generator polynomial of the binary Golay code of 23 bits.
GOLAY = 0b101011100011


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, with A-Z taken as a-z."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                       for a, b in zip(starts, ends[shingle_words - 1:].tolist() or [len(joined)])], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint of the whole text as a signed number."""

    def run(batches):
        for batch in batches:
            found = [fingerprint(x.as_py() or "", shingle_words) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, bits long")


@functools.lru_cache(maxsize=1)
def nearest_codewords() -> np.ndarray:
    """Index of the one codeword within three bits of every 23-bit word."""
    index = np.arange(1 << 12, dtype=np.uint32)
    rest = index << 11
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, np.uint32(GOLAY << (bit - 11)), np.uint32(0))
    codewords = index << 11 | rest
    table = np.zeros(1 << 23, np.uint16)
    for errors in range(4):
        for bits in combinations(range(23), errors):
            table[codewords ^ np.uint32(sum(1 << b for b in bits))] = index
    return table


def keys_of(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Search keys of fingerprints: the row each belongs to, and the key."""
    table, segments = nearest_codewords(), []
    for low, size in SEGMENTS:
        part = (bits >> np.uint64(low) & np.uint64((1 << size) - 1)).astype(np.int64)
        flips = np.array([0] + [1 << b for b in range(size)])
        segments.append(table[part[:, None] ^ flips].astype(np.int32))
    rows, keys = [], []
    for pair, (a, b) in enumerate(combinations(segments, 2)):
        found = np.sort(np.hstack([a << 12 | b[:, :1], a[:, :1] << 12 | b[:, 1:]]), axis=1)
        new = np.ones(found.shape, bool)
        new[:, 1:] = found[:, 1:] != found[:, :-1]
        row, _ = np.nonzero(new)
        rows.append(row)
        keys.append(found[new] | pair << 24)
    return np.concatenate(rows), np.concatenate(keys)


def links_in_runs(key: np.ndarray, bits: np.ndarray, node: np.ndarray, most: int) -> np.ndarray:
    """Links that connect all fingerprints at distance ``most`` or less under one key.

    Rows are sorted by key.  Neighbours are compared at growing steps; a pair
    that is connected already gives no further link, so a run of n gives fewer
    than n links however alike its members are.
    """
    parent = np.arange(len(key))

    def roots(at: np.ndarray) -> np.ndarray:
        while True:
            up = parent[at]
            if (up == at).all():
                return at
            at = up

    found, step, at = [], 1, np.arange(len(key) - 1)
    while len(at):
        at = at[at + step < len(key)]
        at = at[key[at] == key[at + step]]
        near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= most]
        if len(near):
            near = near[roots(near) != roots(near + step)]
            for a, b in zip(near.tolist(), (near + step).tolist()):
                while parent[a] != a:
                    parent[a] = a = parent[parent[a]]
                while parent[b] != b:
                    parent[b] = b = parent[parent[b]]
                if a != b:
                    parent[max(a, b)] = min(a, b)
            found.append(np.stack([node[near], node[near + step]]))
        step += 1
    return np.unique(np.hstack(found), axis=1) if found else np.zeros((2, 0), np.int64)


def near_links(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links ``u``-``v`` between the nodes of close fingerprints (``node``, ``bits``)."""
    if most > MOST_BITS:
        raise ValueError(f"the search finds links of up to {MOST_BITS} bits")

    def file(batches):
        for batch in batches:
            node, bits = (batch.column(i).to_numpy() for i in (0, 1))
            for first in range(0, len(bits), 20_000):
                own = bits[first:first + 20_000]
                row, key = keys_of(own.view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key, pa.int32()), pa.array(own[row]), pa.array(node[first + row])],
                    names=["key", "bits", "node"])

    def compare(batches):
        held = [np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for batch in batches:
            held = [np.concatenate([a, batch.column(i).to_numpy()]) for i, a in enumerate(held)]
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if whole:  # the last key may go on in the next batch
                yield linked([a[:whole] for a in held])
                held = [a[whole:] for a in held]
        yield linked(held)

    def linked(rows):
        u, v = links_in_runs(rows[0], rows[1].view(np.uint64), rows[2], most)
        return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])

    filed = prints.select("node", "bits").mapInArrow(file, "key int, bits long, node long")
    return filed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "u long, v long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``, the least doc_id its links lead to."""
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node is not null"), "distinct")
    groups = components(near_links(distinct.repartition("bits"), most))
    named = distinct.join(groups, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits", "left").select("doc_id", "bits", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """The first document of every group, and all documents without one, as they are."""
    rest = near_duplicate_groups(docs, shingle_words, most).where("doc_id <> component_id")
    return docs.join(rest.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
