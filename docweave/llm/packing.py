"""Best-fit packing of documents into training sequences by exact complements.

Only the number of pieces of each length matters for packing, so the plan is
made on that histogram, whatever the size of the corpus: for the longest
length left, the gap it leaves is looked up among single lengths, pairs and
triples that fill it exactly, as often as the counts allow.  What has no exact
complement is completed best-fit: with the longest piece that fits, then with
an exact complement of the rest where there is one.  Each piece then finds its sequence by its
number among the pieces of its length.

Null texts are empty documents of one end token.  Only documents longer than a
sequence are cut; the first piece takes the remainder, the others are full.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm import bpe
from docweave.llm.common import saved

SEQUENCE_TOKENS = 1024
END_TOKEN = 2


def complement(gap: int, left: np.ndarray, parts: int) -> tuple[int, ...] | None:
    """Up to ``parts`` available lengths that sum to ``gap``, longest first."""
    if gap == 0:
        return ()
    if left[gap] > 0:
        return (gap,)
    if parts < 2:
        return None
    a = np.arange(gap - 1, (gap - 1) // 2, -1)
    fits = (left[a] > 0) & (left[gap - a] > (a == gap - a))
    if fits.any():
        longest = int(a[np.argmax(fits)])
        return longest, gap - longest
    if parts > 2:
        for longest in np.flatnonzero(left[:gap] > 0)[::-1].tolist():
            left[longest] -= 1
            rest = complement(gap - longest, left, parts - 1)
            left[longest] += 1
            if rest:
                return longest, *rest
    return None


def filling(length: int, left: np.ndarray, capacity: int) -> tuple[int, ...]:
    """A piece of ``length`` and those that share its sequence: an exact
    complement, or else the longest piece that fits and what completes both."""
    lengths, gap = [], capacity
    best: int | None = length
    while best is not None:
        lengths.append(best)
        left[best] -= 1
        gap -= best
        exact = complement(gap, left, 3)
        if exact is not None:
            break
        fits = np.flatnonzero(left[:gap + 1] > 0)
        best = int(fits[-1]) if len(fits) else None
    np.add.at(left, lengths, 1)
    return *lengths, *(exact or ())


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many sequences are filled so."""
    left = np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    plan = []
    for length in range(capacity, 0, -1):
        while left[length]:
            lengths = filling(length, left, capacity)
            times = min(int(left[x]) // lengths.count(x) for x in lengths)
            for x in lengths:
                left[x] -= times
            plan.append((lengths, times))
    return plan


def slots(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """The plan as runs: pieces ``first`` and on of ``length`` go to sequences
    ``sequence`` and on, at ``offset``.  As many rows as the plan has places."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_token: int) -> DataFrame:
    """Encode every document and cut those longer than ``capacity``.

    ``nth`` numbers the pieces of one length within ``part``, the task that made them.
    """

    def run(batches):
        coder, part = bpe.shared_coder(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        end = np.array([end_token], "<u4").tobytes()
        for batch in batches:
            for first, last, data, offsets in bpe.text_slices(batch.column(1)):
                ids, ends = coder.encode(data, offsets)
                flat, rows = ids.tobytes(), []
                for row, (a, b) in enumerate(zip(ends.tolist(), ends[1:].tolist()), first):
                    total = b - a + 1
                    tokens = flat[4 * a:4 * b] + end
                    start, piece = 0, 0
                    while start < total:
                        length = (total - start - 1) % capacity + 1
                        rows.append((row, piece, start, length, zlib.crc32(tokens[4 * start:4 * (start + length)]),
                                     seen[length]))
                        seen[length] += 1
                        start, piece = start + length, piece + 1
                row, piece, start, length, crc, nth = map(np.array, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array(nth, pa.int64()),
                     pa.array(np.full(len(rows), part), pa.int32())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "nth", "part"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, nth long, part int")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS,
                   end_token: int = END_TOKEN) -> DataFrame:
    """Place every document, encoded and ended by ``end_token``, in a sequence.

    One row per piece: ``doc_id``, ``piece``, ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` there.
    """
    pieces = saved(cut_pieces(docs, vocabulary, capacity, end_token), "pieces")
    made = saved(pieces.groupBy("length", "part").count(), "piece-counts")
    counts = {r["length"]: r["n"] for r in made.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = slots(plan_sequences(counts, capacity))
    place_key = places["length"].to_numpy() * (1 << 50) + places["first"].to_numpy()
    sequence, offset = places["sequence"].to_numpy(), places["offset"].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = length.to_numpy() * (1 << 50) + number.to_numpy()
        at = np.searchsorted(place_key, key, "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + key - place_key[at], "offset": offset[at]})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = made.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["length", "part"]).withColumn(
        "place", place("length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
