"""Document fingerprints that tell versions apart: invertible Bloom lookup sketches.

A text is cut into paragraphs, every paragraph becomes a 64-bit digest, and the
digest is added to three cells of a small table that hold a count, the XOR of
the digests and the XOR of their checks.  Subtracting the tables of two texts
cancels what they share.  Peeling recovers the rest: a cell left with one
digest gives it away, and taking that digest out of its other cells frees more.
When peeling stops short, both texts are sketched again with twice the cells.

The likeness of two texts is the share of their paragraphs that did not differ.
A paragraph is a line, or a sentence where a line has several; longer ones are
cut every ``PIECE_CHARS`` characters, so that a text of one line has parts to
compare too.  A paragraph that returns within a text counts as often as it occurs.  Null texts are empty;
two empty texts are alike.
"""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.common import compressed, expand, saved

# Cells in each of a sketch's three parts, and texts sketched together.
PART_CELLS = 8
PIECE_CHARS = 40
CHUNK_ROWS = 512
CHUNK_CHARS = 4_000_000
FINGERPRINTS = ("doc_id {0}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                "near_edited double, near_next double")


def paragraph_digests(text: str) -> list[int]:
    """A digest for each paragraph; the n-th copy of one has its own."""
    seen: dict[str, int] = defaultdict(int)
    found = []
    for part in text.replace(". ", ".\n").split("\n"):
        for at in range(0, len(part), PIECE_CHARS):
            piece = part[at:at + PIECE_CHARS]
            found.append(xxhash.xxh3_64_intdigest(piece, seen[piece]))
            seen[piece] += 1
    return found


def mixed(x: np.ndarray, seed: int) -> np.ndarray:
    """A second hash of 64-bit digests."""
    x = (x ^ np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(32)


class Sketches:
    """One table of ``3 * cells`` cells for each of ``rows`` texts."""

    def __init__(self, rows: int, cells: int):
        self.cells = cells
        self.count = np.zeros(rows * 3 * cells, np.int64)
        self.digest = np.zeros(rows * 3 * cells, np.uint64)
        self.check = np.zeros(rows * 3 * cells, np.uint64)

    def add(self, row: np.ndarray, digest: np.ndarray, sign: np.ndarray | int) -> None:
        check = mixed(digest, 0)
        for part in range(3):
            place = mixed(digest, 3 * self.cells + part + 1) % np.uint64(self.cells)
            at = (row * 3 + part) * self.cells + place.astype(np.int64)
            np.add.at(self.count, at, sign)
            np.bitwise_xor.at(self.digest, at, digest)
            np.bitwise_xor.at(self.check, at, check)

    def peel(self, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """How many digests each table gives up, and whether it is empty then."""
        found = np.zeros(rows, np.int64)
        while True:
            at = np.flatnonzero(np.abs(self.count) == 1)
            at = at[self.check[at] == mixed(self.digest[at], 0)]
            if not len(at):
                break
            row = at // (3 * self.cells)
            order = np.lexsort((self.digest[at], row))
            at, row = at[order], row[order]
            first = np.ones(len(at), bool)
            first[1:] = (row[1:] != row[:-1]) | (self.digest[at[1:]] != self.digest[at[:-1]])
            at, row = at[first], row[first]
            np.add.at(found, row, 1)
            self.add(row, self.digest[at], -self.count[at])
        left = (self.count != 0) | (self.digest != 0)
        return found, ~left.reshape(rows, -1).any(axis=1)

    def texts(self) -> list[str]:
        """Each table as text."""
        cells = np.rec.fromarrays([self.count.astype("<i4"), self.digest.astype("<u8"), self.check.astype("<u4")])
        size = 3 * self.cells * cells.itemsize
        flat = cells.tobytes()
        return [base64.b64encode(flat[i:i + size]).decode() for i in range(0, len(flat), size)]


def flattened(digests: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(d) for d in digests], np.int64)
    return np.repeat(np.arange(len(digests)), sizes), np.array([x for d in digests for x in d], np.uint64)


def likeness(left: list[list[int]], right: list[list[int]]) -> np.ndarray:
    """Share of paragraphs that two lists of texts have in common, pair by pair."""
    total = np.array([len(a) + len(b) for a, b in zip(left, right)])
    differing, open_rows, cells = np.zeros(len(total), np.int64), np.arange(len(total)), PART_CELLS
    while len(open_rows):
        table = Sketches(len(open_rows), cells)
        table.add(*flattened([left[i] for i in open_rows]), 1)
        table.add(*flattened([right[i] for i in open_rows]), -1)
        found, done = table.peel(len(open_rows))
        differing[open_rows[done]] = found[done]
        open_rows, cells = open_rows[~done], 2 * cells
    return 1 - differing / np.maximum(total, 1)


def fingerprint_rows(ids: pa.Array, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """Fingerprints of texts, of their edited versions and how near those are.

    The edited version ends with the start of the next text instead of its own second half.
    """
    halves = [len(t) // 2 for t in texts]
    edited = [t[:len(t) - h] + n[:h] for t, n, h in zip(texts, following, halves)]
    own, changed, after = ([paragraph_digests(t) for t in x] for x in (texts, edited, following))
    sketches = []
    for digests in (own, changed):
        table = Sketches(len(texts), PART_CELLS)
        table.add(*flattened(digests), 1)
        sketches.append(table.texts())
    return pa.RecordBatch.from_arrays(
        [ids, pa.array([len(t) for t in texts], pa.int64()),
         pa.array([hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited]),
         *map(pa.array, sketches), pa.array(likeness(own, changed)), pa.array(likeness(own, after))],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def chunks(sizes: np.ndarray):
    """Ranges of rows with a bounded number of rows and characters."""
    first, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > first and (i - first == CHUNK_ROWS or held + size > CHUNK_CHARS):
            yield first, i
            first, held = i, 0
        held += size
    if len(sizes) > first:
        yield first, len(sizes)


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Fingerprints of rows of ``doc_id``, ``text`` and ``next_text``."""

    def run(batches):
        for batch in batches:
            texts, following = (batch.column(i).fill_null("").to_pylist() for i in (1, 2))
            for a, b in chunks(np.array([len(t) + len(n) for t, n in zip(texts, following)])):
                yield fingerprint_rows(batch.column(0).slice(a, b - a), texts[a:b], following[a:b])

    return pairs.mapInArrow(run, FINGERPRINTS.format(pairs.schema["doc_id"].dataType.simpleString()))


def version_fingerprints(docs: DataFrame) -> DataFrame:
    """Compare every text with an edited version of itself and with the next document.

    Documents are range-partitioned by key and each task walks its sorted
    share; texts travel compressed.  The last document of a share has its successor in the next one, so
    the two texts at each border are set aside and joined afterwards.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def walk(batches):
        part, last = TaskContext.get().partitionId(), None
        blank = lambda n, *types: [pa.nulls(n, t) for t in types]
        names = [x.split()[0] for x in FINGERPRINTS.split(", ")] + ["part", "edge", "edge_text"]
        results = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
        border = lambda ids, edge, text: pa.RecordBatch.from_arrays(
            [ids, *blank(1, *results), pa.array([part], pa.int32()), pa.array([edge]), pa.array([text])], names=names)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0)
            texts = [expand(n, body).decode("utf-8", "replace") for n, body in zip(*(c.to_pylist() for c in batch.columns[1:]))]
            if last is None:
                yield border(ids.slice(0, 1), "first", texts[0])
            else:
                texts, ids = [last[1], *texts], pa.concat_arrays([last[0], ids])
            for a, b in chunks(np.array([len(t) for t in texts[:-1]])):
                rows = fingerprint_rows(ids.slice(a, b - a), texts[a:b], texts[a + 1:b + 1])
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *blank(b - a, pa.int32(), pa.string(), pa.string())], names=names)
            last = ids.slice(len(ids) - 1), texts[-1]
        if last is not None:
            yield border(last[0], "last", last[1])

    bodies = compressed(docs.select("doc_id", "text"))
    spread = bodies.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    walked = saved(spread.mapInArrow(walk, FINGERPRINTS.format(kind) + ", part int, edge string, edge_text string"),
                   "fingerprints")
    first = walked.where("edge = 'first'").select("part", F.col("edge_text").alias("next_text"))
    # One row per task: which share follows which, the last followed by the first.
    order = first.select("part").withColumn("after", F.lead("part").over(Window.orderBy("part"))).select(
        F.col("part").alias("own"), F.coalesce("after", F.min("part").over(Window.partitionBy())).alias("part"))
    last = walked.where("edge = 'last'").select(F.col("part").alias("own"), "doc_id", F.col("edge_text").alias("text"))
    borders = last.join(order, "own").join(first, "part").select("doc_id", "text", "next_text")
    return walked.where("edge is null").drop("part", "edge", "edge_text").unionByName(compare_pairs(borders))
