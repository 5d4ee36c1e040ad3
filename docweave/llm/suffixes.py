"""Removal of repeated passages of text, to the byte, by sorting suffixes.

A byte is removed if it lies in a string of ``PASSAGE_BYTES`` bytes that also
starts at an earlier place (a smaller ``doc_id``, or earlier in the document).

Sorting a suffix for every byte would move a hundred times the corpus.  Instead
suffixes start at anchors: in every passage-long window, the least hash among
its strings of ``ANCHOR_BYTES`` bytes.  Equal windows have equal anchors, so

1. anchors are brought together by the hash of their string.  Strings found
   once are done with.  Where the whole surroundings of an anchor (every window
   that holds it) are found again, all but the first place are repeats.
2. what remains are first places whose anchors have different surroundings.
   Their suffixes are sorted where they are, exchanged as front-coded runs and
   merged by loser trees that never compare a known prefix again.  The order
   and the lengths of shared prefixes tell how far two places agree after the
   anchor; with the bytes before it they decide every window.  Of a string that
   is at more places than one task should merge, the windows are grouped by hash.
3. the repeated stretches of each document are cut out.

Null texts are empty.  Texts shorter than a passage stay as they are, and so do
documents without a ``doc_id``, which have no place in the order.  Rows that share a
``doc_id`` are documents that follow each other: of a row stored twice one copy
stays whole.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.llm import merge
from docweave.llm.common import compressed, expand, numbered, saved

PASSAGE_BYTES = 100
ANCHOR_BYTES = 32
# Bytes before an anchor that a window around it can reach.
REACH = PASSAGE_BYTES - ANCHOR_BYTES
# Bytes of text hashed at once; longer texts are hashed in overlapping parts.
SLICE_BYTES = 1 << 20
POSITION_BITS = 21
# Suffixes that are merged together, and the most places of one string among them.
BUCKET_SUFFIXES = 100_000
MULTIPLIER = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=1)
def hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of the multiplier and of its inverse."""
    size = SLICE_BYTES + 2 * PASSAGE_BYTES + 1
    powers = [np.full(size, x, np.uint64) for x in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64))]
    for power in powers:
        power[0] = 1
        np.multiply.accumulate(power, out=power)
    return np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64), *powers


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of one text of at most SLICE_BYTES + PASSAGE_BYTES bytes: places,
    hashes of their strings and hashes of their surroundings."""
    if len(data) < PASSAGE_BYTES:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    of_byte, power, inverse = hash_tables()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(of_byte[data] * power[:len(data)], out=sums[1:])
    strings = mixed((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * inverse[:len(data) - ANCHOR_BYTES + 1])
    low = np.uint64(POSITION_BITS)
    least = strings >> low << low | np.arange(len(strings), dtype=np.uint64)
    held = 1
    while 2 * held <= REACH + 1:
        least = np.minimum(least[:-held], least[held:])
        held *= 2
    rest = REACH + 1 - held
    least = np.minimum(least[:len(least) - rest], least[rest:])
    place = least[np.flatnonzero(np.diff(least, prepend=~least[:1]))] & np.uint64((1 << POSITION_BITS) - 1)
    place = np.unique(place.astype(np.int64))
    start, end = np.maximum(place - REACH, 0), np.minimum(place + PASSAGE_BYTES, len(data))
    around = mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
    return place, strings[place], around


def all_anchors(docs: DataFrame) -> DataFrame:
    """Anchors of every text: ``string``, ``around``, ``doc_id``, the stretch ``start`` to
    ``stop`` around each and its ``place``.

    Surroundings that one batch of documents holds several times are sent on
    once; the later places are marked ``done`` and dealt out evenly.
    """

    def run(batches):
        for batch in batches:
            found = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else b""
                for first in range(0, max(1, len(data) - PASSAGE_BYTES + 1), SLICE_BYTES):
                    part = data[first:first + SLICE_BYTES + PASSAGE_BYTES - 1]
                    if len(part) >= PASSAGE_BYTES:
                        place, string, around = anchors(part)
                        found.append((np.full(len(place), doc), string.view(np.int64), around.view(np.int64),
                                      first + np.maximum(place - REACH, 0),
                                      first + np.minimum(place + PASSAGE_BYTES, len(part)), first + place))
            if not found:
                continue
            doc, string, around, start, stop, place = map(np.concatenate, zip(*found))
            order = np.lexsort((place, doc, around))
            done = np.zeros(len(doc), bool)
            done[order[1:]] = around[order[1:]] == around[order[:-1]]
            string = np.where(done, around ^ doc * 0x9E3779B1 ^ place, string)
            yield pa.RecordBatch.from_arrays(
                [pa.array(string), pa.array(around), pa.array(doc), pa.array(start.astype(np.int32)),
                 pa.array(stop.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(done)],
                names=["string", "around", "doc_id", "start", "stop", "place", "done"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        run, "string long, around long, doc_id long, start int, stop int, place int, done boolean")


def compared_anchors(docs: DataFrame) -> DataFrame:
    """Anchors that matter: repeats (``open`` false), and first places of surroundings that
    differ from others with the same anchor string (``open`` true)."""
    order = ["string", "around", "doc_id", "place"]

    def run(batches):
        # The row before, whether it began its string, and whether it was already sent on as open.
        last, alone, pending = None, True, None
        for batch in batches:
            if not batch.num_rows:
                continue
            string, around = (batch.column(i).to_numpy() for i in (0, 1))
            done = batch.column(6).to_numpy(zero_copy_only=False)
            before_string = np.concatenate([[string[0] if last is None else last[0]], string[:-1]])
            before_around = np.concatenate([[around[0] if last is None else last[1]], around[:-1]])
            same_string, same_around = string == before_string, around == before_around
            if last is None:
                same_string[0] = same_around[0] = False
            repeat = done | same_string & same_around
            # First places whose string has other surroundings before or after them.
            first = ~repeat
            other_before = first & same_string
            index = np.flatnonzero(first)
            follows = np.zeros(len(first), bool)
            follows[index[:-1]] = other_before[index[1:]]
            if pending is not None and len(index):
                if other_before[index[0]] and not pending[1]:
                    yield pending[0]
                pending = None
            is_open = first & (other_before | follows)
            if len(index):
                pending = batch_rows(batch, index[-1:], [True]), bool(is_open[index[-1]])
            send = np.flatnonzero(repeat | is_open)
            yield batch_rows(batch, send, is_open[send])
            last = string[-1], around[-1]

    def batch_rows(batch, rows, is_open):
        taken = batch.take(pa.array(rows))
        return pa.RecordBatch.from_arrays([*taken.columns[:1], *taken.columns[2:6], pa.array(is_open, pa.bool_())],
                                          names=["string", "doc_id", "start", "stop", "place", "open"])

    return all_anchors(docs).repartition("string").sortWithinPartitions(*order).mapInArrow(
        run, "string long, doc_id long, start int, stop int, place int, open boolean")


def with_places(bodies: DataFrame, places: DataFrame) -> DataFrame:
    """Each document that has any of ``places``, with the list of them as ``found``."""
    grouped = places.groupBy("doc_id").agg(F.collect_list(F.struct("string", "start", "stop", "place")).alias("found"))
    return bodies.join(grouped, "doc_id").select("doc_id", "n_bytes", "body", "found")


def sorted_runs(bodies: DataFrame, places: DataFrame, buckets: int) -> DataFrame:
    """Suffixes at open anchors as front-coded sorted runs, one for each batch and bucket."""

    def run(batches):
        for batch in batches:
            rows = []
            for doc, size, body, found in zip(*(c.to_pylist() for c in batch.columns)):
                text = expand(size, body)
                rows += [(x["string"] % buckets, text[x["place"]:x["stop"]], text[x["start"]:x["place"]], doc, x["place"])
                         for x in found]
            rows.sort()
            bounds = np.flatnonzero(np.diff([r[0] for r in rows], prepend=-1, append=-1)).tolist()
            for a, b in zip(bounds, bounds[1:]):
                bucket, suffixes, before, doc, place = zip(*rows[a:b])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[:1], pa.int32()), pa.array([merge.front_coded(suffixes)], pa.binary()),
                     *(pa.array([x], pa.list_(t)) for x, t in (
                         (before, pa.binary()), (doc, pa.int64()), (place, pa.int32())))],
                    names=["bucket", "run", "before", "doc_id", "place"])

    return with_places(bodies, places).mapInArrow(
        run, "bucket int, run binary, before array<binary>, doc_id array<long>, place array<int>")


def repeated_windows(shared: np.ndarray, sizes: np.ndarray, before: list[bytes], doc: np.ndarray,
                     place: np.ndarray) -> np.ndarray:
    """For suffixes in order: whether the window that starts ``i`` bytes before each anchor is a repeat.

    ``shared`` is the prefix length each suffix has in common with the one before it, ``sizes`` its length.
    """
    reach = np.array([len(b) for b in before])
    letters = np.frombuffer(b"".join(b[::-1].ljust(REACH, b"\0") for b in before), np.uint8).reshape(-1, REACH)
    by_place = np.lexsort((place, doc))
    out, left = np.zeros((len(doc), REACH + 1), bool), np.zeros(len(doc), np.uint64)
    of_byte, *_ = hash_tables()
    for i in range(REACH + 1):
        if i:
            left = (left + of_byte[letters[:, i - 1]]) * np.uint64(MULTIPLIER)
        # Suffixes that agree in the rest of the window stand together.
        block = np.cumsum(shared < PASSAGE_BYTES - i).astype(np.uint64)
        key = mixed(left + np.uint64(i)) + block * np.uint64(0xD6E8FEB86659FD93)
        whole = by_place[(reach[by_place] >= i) & (sizes[by_place] >= PASSAGE_BYTES - i)]
        order = whole[np.argsort(key[whole], kind="stable")]
        out[order[1:], i] = key[order[1:]] == key[order[:-1]]
    return out


def merged_repeats(runs: DataFrame) -> DataFrame:
    """Merge the runs of each bucket and return the repeated stretches around its anchors."""

    def resolve(table: pa.Table) -> pa.Table:
        columns = {c: table[c].to_pylist() for c in ("run", "before", "doc_id", "place")}
        at, order, shared = [0] * table.num_rows, [], []
        for run, prefix in merge.merged(columns["run"]):
            order.append((run, at[run]))
            shared.append(prefix)
            at[run] += 1
        before, doc, place = ([columns[c][r][i] for r, i in order] for c in ("before", "doc_id", "place"))
        lengths = [[len(s) for _, s in merge.decoded(run)] for run in columns["run"]]
        doc, place, sizes = np.array(doc), np.array(place), np.array([lengths[r][i] for r, i in order])
        found = repeated_windows(np.array(shared), sizes, before, doc, place)
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, first), (_, after) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        return pa.table({"doc_id": doc[row], "start": (place[row] - after + 1).astype(np.int32),
                         "stop": (place[row] - first + PASSAGE_BYTES).astype(np.int32)})

    return runs.groupBy("bucket").applyInArrow(resolve, "doc_id long, start int, stop int")


def frequent_repeats(bodies: DataFrame, places: DataFrame) -> DataFrame:
    """Repeated stretches around anchors whose string is too frequent for one task to merge.

    Every window that holds such an anchor is sent on by its hash, and its
    first place is found by a grouping that starts before the shuffle.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for doc, size, body, found in zip(*(c.to_pylist() for c in batch.columns)):
                text = expand(size, body)
                starts = {i for x in found for i in range(x["start"], x["stop"] - PASSAGE_BYTES + 1)}
                rows += [(xxhash.xxh3_64_intdigest(text[i:i + PASSAGE_BYTES]), doc, i) for i in starts]
            if rows:
                window, doc, start = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(window, np.uint64).view(np.int64)), pa.array(doc, pa.int64()),
                     pa.array(start, pa.int32())], names=["window", "doc_id", "start"])

    windows = saved(with_places(bodies, places).mapInArrow(run, "window long, doc_id long, start int"), "windows")
    place = F.struct("doc_id", "start")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return windows.join(first, "window").where(place > F.col("first")).select(
        "doc_id", "start", (F.col("start") + PASSAGE_BYTES).alias("stop"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """What ``compressed`` gives of every document, and ``stretches``: start and stop
    of what to cut, overlapping, null if there is nothing."""
    found = saved(compared_anchors(docs), "anchors")
    places = found.where("open")
    buckets = max(1, math.ceil(places.count() / BUCKET_SUFFIXES))
    frequent = saved(places.groupBy("string").count().where(F.col("count") > BUCKET_SUFFIXES), "frequent")
    merged = merged_repeats(sorted_runs(compressed(docs), places.join(frequent, "string", "left_anti"), buckets))
    if not frequent.isEmpty():
        merged = merged.union(frequent_repeats(compressed(docs), places.join(frequent, "string", "left_semi")))
    stretches = saved(found.where("not open").select("doc_id", "start", "stop").union(merged), "stretches")
    joined = stretches.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("stretches"))
    return compressed(docs).join(joined, "doc_id", "left")


def told_apart(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all columns as ``others``; rows that share a ``doc_id`` get new ones in the same order."""
    held = docs.select("doc_id", "text", F.struct(*docs.drop("text").columns).alias("others"))
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return held
    rows = numbered(held, ["doc_id"], "place")
    return rows.select(F.when(F.col("doc_id").isNotNull(), F.col("place")).alias("doc_id"), "text", "others")


def removed_mask(size: int, stretches: list[dict] | None) -> np.ndarray:
    """Which bytes of a text the stretches cover."""
    change = np.zeros(size + 1, np.int64)
    if stretches:
        np.add.at(change, [s["start"] for s in stretches], 1)
        np.add.at(change, [s["stop"] for s in stretches], -1)
    return np.cumsum(change)[:size] > 0


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (start and stop of each stretch cut out) and ``kept``, the other bytes."""

    def run(batches):
        for batch in batches:
            removed, kept = [], []
            for size, body, stretches in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                text, gone = np.frombuffer(expand(size, body), np.uint8), removed_mask(size, stretches)
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                removed.append([{"start": a, "stop": b} for a, b in edges.tolist()])
                kept.append(text[~gone].tobytes())
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(removed, kind),
                                              pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    return repeated_stretches(told_apart(docs.select("doc_id", "text"))).select(
        "others.doc_id", "n_bytes", "body", "stretches").mapInArrow(
        run, "doc_id long, n_bytes long, removed array<struct<start:int,stop:int>>, kept binary")


def whole_characters(text: np.ndarray, gone: np.ndarray) -> str:
    """What is left of a text; a character stays unless all its bytes go."""
    if not len(text):
        return ""
    starts = np.flatnonzero(text & 0xC0 != 0x80)
    gone = np.repeat(np.logical_and.reduceat(gone, starts), np.diff(starts, append=len(text)))
    return text[~gone].tobytes().decode("utf-8", "replace")


def cut_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; a text that is one whole repeat becomes empty."""
    held = told_apart(docs)

    def run(batches):
        for batch in batches:
            texts = []
            for size, body, stretches in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2))):
                texts.append(whole_characters(np.frombuffer(expand(size, body), np.uint8), removed_mask(size, stretches)))
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch.column(3)], names=["text", "others"])

    cut = repeated_stretches(held).select("n_bytes", "body", "stretches", "others").mapInArrow(
        run, T.StructType([T.StructField("text", T.StringType()), held.schema["others"]]))
    return cut.select(*[F.col(c) if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])
