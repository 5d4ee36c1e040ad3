"""Perplexity of texts under a Brown class-based bigram model.

Words are assigned to classes by exchange clustering: each word moves to the
class that raises the likelihood of the class bigrams most, until no move
helps.  The probability of a word is that of its class after the previous
word's class, times that of the word within its class; both are smoothed, so
unseen words and transitions have some.  The most frequent words are clustered
one by one.  Every other training word starts in the class of its last letters
and then moves to the class whose neighbours are most like its own over all
training documents; until then its neighbours see it in the class it started in.
Only words unseen in training keep the class of their last letters.

Everything is counted over all training documents.  The counts of the
``KNOWN_WORDS`` most frequent words, a bounded table, travel to the tasks; the
counts and classes of all rarer words are joined, and none of those is frequent enough to
unbalance the join.  Words are told apart by 64-bit hashes.  Once every word has
its class, a text is a string of classes, one byte a word: the transitions are
counted and the texts scored from those.

A null text is empty: its only token is the end.  Rows stored twice are scored
and counted as two texts.  Without training documents all counts are zero.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import saved

KNOWN_WORDS = 200_000
# Units that are clustered: the end of a text, frequent words, and word endings.
FREQUENT_WORDS = 767
ENDINGS = 256
UNITS = 1 + FREQUENT_WORDS + ENDINGS
CLASSES = 48
MOST_SWEEPS = 12
# How many transitions from each class are assumed beforehand, dealt out by how
# frequent the classes are: rare classes then fall back on that.
PRIOR = 50.0
# Marks the class of a word that is still to be looked up among the rarer words.
OPEN = 128
# The end of a text, which no word can equal.
END = np.uint64(xxhash.xxh3_64_intdigest(b"\n")).astype(np.int64)
# Texts are read together up to this many bytes; their words take about twenty times as much memory.
CHUNK_BYTES = 8 << 20
# The most rows of counts that leave a task in one batch.
BATCH_ROWS = 1 << 16


class Words(NamedTuple):
    """The tokens of some texts: ``place`` has each one's place among the distinct words; that of ends is 0."""

    hash: np.ndarray
    ending: np.ndarray
    place: np.ndarray
    sizes: np.ndarray


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, few enough at a time to hold their words."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // CHUNK_BYTES)) + 1
        for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
            if last > first:
                yield batch.slice(first, last - first)


def split_words(texts: pa.Array) -> Words:
    """The words of each text, A-Z as a-z, and its end."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten()
    # White space at either end of a text leaves an empty word there.
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    sizes = np.diff(before[split.offsets.to_numpy()])
    coded = words.filter(real).dictionary_encode()
    place = np.zeros(len(coded) + len(sizes), np.int64)
    place[np.arange(len(coded)) + np.repeat(np.arange(len(sizes)), sizes)] = coded.indices.to_numpy() + 1
    distinct = coded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)).view(np.int64)
    endings = np.fromiter((zlib.crc32(w[-3:]) for w in distinct), np.int64, len(distinct)) % ENDINGS
    return Words(np.append(END, hashes), np.append(0, 1 + FREQUENT_WORDS + endings), place, sizes + 1)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash), its ``ending`` unit and how often it occurs as ``n``, for every distinct word."""

    def run(batches):
        for chunk in chunks(batches):
            words = split_words(chunk["text"])
            n = np.bincount(words.place, minlength=len(words.hash))
            yield pa.RecordBatch.from_pydict({"word": words.hash, "ending": words.ending, "n": n})

    found = docs.select("text").mapInArrow(run, "word long, ending long, n long")
    return found.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


class Lexicon(NamedTuple):
    """Hashes of known words in order, their counts and units, and the unit of each ending for all other words."""

    known: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    endings: np.ndarray

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The unit and count of each distinct word; words that are not known have the count -1."""
        units, counts = self.endings[words.ending], np.full(len(words.hash), -1)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, words.hash), len(self.known) - 1)
            hit = self.known[at] == words.hash
            units[hit], counts[hit] = self.units[at[hit]], self.counts[at[hit]]
        return units, counts


def transitions(rows: DataFrame, columns: str, read, first: int, size: int) -> np.ndarray:
    """How often each of ``size`` units follows each other, in texts that ``read`` turns into units; one starts after ``first``."""

    def run(batches):
        total = np.zeros(size * size, np.int64)
        for units in read(batches):
            total += np.bincount(np.append(first, units[:-1]) * size + units, minlength=size * size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": at, "n": total[at]})

    found = rows.select(columns).mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(size, size)


def unit_transitions(docs: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """How often each unit follows each other; a text starts after an end."""

    def read(batches):
        for chunk in chunks(batches):
            words = split_words(chunk["text"])
            yield lexicon.look_up(words)[0][words.place]

    return transitions(docs, "text", read, 0, UNITS)


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = MOST_SWEEPS) -> np.ndarray:
    """The class of each unit, by exchange clustering of their bigram counts."""
    entropy = lambda x: x * np.log(np.maximum(x, 1))
    size = bigrams.sum(axis=1)
    order = np.argsort(-size, kind="stable")
    of = np.empty(len(bigrams), np.int64)
    of[order] = np.arange(len(order)) % classes
    member = np.eye(classes)[of]
    between = member.T @ bigrams @ member
    # Counts of each unit with each class after it and before it.
    after, before = bigrams @ member, bigrams.T @ member
    for _ in range(sweeps):
        moved = 0
        for unit in order:
            if not size[unit]:
                continue
            own, out, into, self_count = of[unit], after[unit].copy(), before[unit].copy(), bigrams[unit, unit]
            out[own] -= self_count
            into[own] -= self_count
            between[own] -= out
            between[:, own] -= into
            between[own, own] -= self_count
            # Sizes of the classes without the unit, whose neighbours still count.
            left, right = between.sum(axis=1) + into, between.sum(axis=0) + out
            # What the likelihood gains if the unit joins each class.
            gain = (entropy(between + out) - entropy(between)).sum(axis=1)
            gain += (entropy(between.T + into) - entropy(between.T)).sum(axis=1)
            inside = np.diag(between)
            gain += (entropy(inside + out + into + self_count) - entropy(inside + out) - entropy(inside + into)
                     + entropy(inside))
            gain -= entropy(left + size[unit]) - entropy(left) + entropy(right + size[unit]) - entropy(right)
            best = int(np.argmax(gain))
            if gain[best] <= gain[own] + 1e-6:
                best = own
            between[best] += out
            between[:, best] += into
            between[best, best] += self_count
            if best != own:
                moved, of[unit] = moved + 1, best
                after[:, own] -= bigrams[:, unit]
                after[:, best] += bigrams[:, unit]
                before[:, own] -= bigrams[unit]
                before[:, best] += bigrams[unit]
        if not moved:
            break
    return of


def neighbour_counts(batches: Iterator[pa.RecordBatch], lexicon: Lexicon, settled: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of ``neighbours`` for some texts, in small batches: Spark holds each batch as a whole."""
    for chunk in chunks(batches):
        words = split_words(chunk["text"])
        # A word's place and a slot fit into 32 bits unless a single text is huge.
        kind_of_int = np.int32 if len(words.hash) <= 1 << 23 else np.int64
        unit, place = lexicon.look_up(words)[0].astype(kind_of_int), np.append(0, words.place).astype(kind_of_int)
        movable = ~np.isin(words.hash, settled)[place]
        after = (place[:-1] << 8 | unit[place[1:]])[movable[:-1]]
        before = (place[1:] << 8 | unit[place[:-1]] + kind_of_int(CLASSES))[movable[1:]]
        code, n = np.unique(np.concatenate([after, before]), return_counts=True)
        for first in range(0, len(code), BATCH_ROWS):
            some = code[first:first + BATCH_ROWS]
            yield pa.RecordBatch.from_pydict(
                {"word": words.hash[some >> 8], "slot": (some & 255).astype(np.int64), "n": n[first:first + BATCH_ROWS]})


def neighbours(docs: DataFrame, lexicon: Lexicon, settled: np.ndarray) -> DataFrame:
    """How often each word but the ``settled`` has each class after it (``slot`` from 0) and before it (from ``CLASSES``)."""
    found = docs.select("text").mapInArrow(
        lambda batches: neighbour_counts(batches, lexicon, settled), "word long, slot long, n long")
    return found.groupBy("word", "slot").agg(F.sum("n").alias("n"))


def nearest_class(between: np.ndarray, endings: np.ndarray):
    """A function of words' slots, their counts and endings that gives the classes most like them."""
    table = np.hstack([between, between.T])
    share = np.hstack([between.sum(axis=0), between.sum(axis=1)]) + 1
    table += PRIOR * share / share.sum() * 2
    size = between.sum(axis=1) + PRIOR, between.sum(axis=0) + PRIOR
    total = np.repeat(np.stack(size, axis=1), CLASSES, axis=1)
    weight = np.log(table / total).T

    @F.arrow_udf("int")
    def choose(slots: pa.Array, counts: pa.Array, ending: pa.Array) -> pa.Array:
        sizes, own = slots.value_lengths().to_numpy(), endings[ending.to_numpy()]
        slot, n = slots.flatten().to_numpy(), counts.flatten().to_numpy()
        word, first = np.repeat(np.arange(len(own)), sizes), np.cumsum(sizes) - sizes
        score = np.add.reduceat(n[:, None] * weight[slot], first)
        # The present class is judged without the word itself.
        side = 2 * word + (slot >= CLASSES)
        among = np.bincount(side, n, 2 * len(own))[side]
        left = np.log((table[own[word], slot] - n) / (total[own[word], slot] - among))
        score[np.arange(len(own)), own] = np.add.reduceat(n * left, first)
        return pa.array(score.argmax(axis=1), pa.int32())

    return choose


def known_words(counts: DataFrame, most: int = KNOWN_WORDS) -> tuple[pd.DataFrame, Column]:
    """The most frequent words, and the condition that they meet: a count so high that no more than ``most`` have it.

    The end of a text is always among them.
    """
    sizes = counts.groupBy("n").count().orderBy(F.desc("n")).limit(most).toArrow().to_pandas()
    high = sizes["n"][sizes["count"].cumsum() <= most]
    chosen = (F.col("n") >= (int(high.min()) if len(high) else 1 << 62)) | (F.col("word") == int(END))
    return counts.where(chosen).toArrow().to_pandas(), chosen


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column, one after the other, and how many each row has."""
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    start = np.frombuffer(column.buffers()[1], np.int32)[column.offset] if len(column) else 0
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[start:start + sizes.sum()], sizes


def packed(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The binary column that ``flat`` takes apart."""
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values.astype(np.uint8))])


def class_strings(docs: DataFrame, lexicon: Lexicon, rarer: DataFrame) -> DataFrame:
    """Each text as its words' ``classes``, with ``n_known`` and ``known_part``: of words seen in training, how many
    there are and the sum of log10 of their counts plus one."""

    def read(batches):
        for chunk in chunks(batches):
            words = split_words(chunk["text"])
            unit, count = (x[words.place] for x in lexicon.look_up(words))
            first, is_open = np.cumsum(words.sizes) - words.sizes, count < 0
            total = lambda x: np.add.reduceat(x, first)
            waiting = np.append(0, np.cumsum(total(is_open.astype(np.int32)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(chunk[c] for c in ("row", "doc_id", "learnt")), packed(unit + OPEN * is_open, words.sizes),
                 pa.array(total((count > 0).astype(np.int64))), pa.array(total(np.log10(np.maximum(count, 0) + 1))),
                 pa.ListArray.from_arrays(waiting, words.hash[words.place[is_open]])],
                names=["row", "doc_id", "learnt", "classes", "n_known", "known_part", "open"])

    kept = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, learnt boolean, classes binary, n_known long, known_part double"
    # Rows have numbers of their own, since keys may repeat.
    texts = saved(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        read, f"row long, {kept}, open array<long>"), "open-classes")
    found = texts.select("row", F.posexplode("open").alias("at", "word")).join(rarer, "word").groupBy("row").agg(
        F.collect_list("at").alias("at"), F.collect_list("class").alias("class"), F.collect_list("n").alias("n"))

    def fill(batches):
        for batch in batches:
            codes, sizes = flat(batch["classes"])
            codes, first = codes.copy(), np.cumsum(sizes) - sizes
            number = pc.fill_null(pc.list_value_length(batch["at"]), 0).to_numpy(zero_copy_only=False)
            at, kind, n = (batch[c].flatten().to_numpy() for c in ("at", "class", "n"))
            row, gaps = np.repeat(np.arange(len(sizes)), number), np.flatnonzero(codes >= OPEN)
            codes[gaps[np.searchsorted(gaps, first)[row] + at]] = kind
            part = batch["known_part"].to_numpy() + np.bincount(row, np.log10(n + 1), len(sizes))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["learnt"], packed(codes % OPEN, sizes), pa.array(batch["n_known"].to_numpy() + number),
                 pa.array(part)], names=["doc_id", "learnt", "classes", "n_known", "known_part"])

    return saved(texts.drop("open").join(found, "row", "left").mapInArrow(fill, kept), "classes-of-texts")


def score_texts(docs: DataFrame, training: Column, most_known: int = KNOWN_WORDS) -> DataFrame:
    """Score every document with a model of those for which ``training`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (words alone, add-one) and ``score`` (the class model), both
    as log10 probabilities of the whole text, and its ``perplexity``.
    """
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("learnt"))
    learnt = docs.where("learnt")
    counts = saved(count_words(learnt), "word-counts")
    all_tokens, all_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known, is_known = known_words(counts, most_known)
    known = known.sort_values(["n", "word"], ascending=False, ignore_index=True)
    unit = known["ending"].to_numpy().copy()
    frequent = np.flatnonzero(known["word"] != END)[:FREQUENT_WORDS]
    unit[frequent] = np.arange(1, len(frequent) + 1)
    order = np.argsort(known["word"].to_numpy())
    hashes, n, unit = (x[order] for x in (known["word"].to_numpy(), known["n"].to_numpy(), unit))

    units = unit_transitions(learnt, Lexicon(hashes, n, unit, np.arange(UNITS)))
    of = exchange_classes(units)
    # Words clustered one by one stay in their classes.
    single = unit <= FREQUENT_WORDS
    settled = docs.sparkSession.createDataFrame(
        pd.DataFrame({"word": hashes[single], "class": of[unit[single]]}), "word long, class int")
    member = np.eye(CLASSES)[of]
    nearest = nearest_class(member.T @ units @ member, of)(F.col("near.slot"), F.col("near.n"), F.col("ending"))
    around = neighbours(learnt, Lexicon(hashes, n, of[unit], of), hashes[single]).groupBy("word").agg(
        F.collect_list(F.struct("slot", "n")).alias("near"))
    classes = saved(counts.join(around, "word").select("word", "n", nearest.alias("class")).unionByName(
        counts.join(F.broadcast(settled), "word").select("word", "n", "class")), "classes")
    table = classes.where(is_known).toArrow().to_pandas().sort_values("word")
    lexicon = Lexicon(*(table[c].to_numpy() for c in ("word", "n", "class")), of)

    texts = class_strings(docs, lexicon, classes.where(~is_known))
    end = int(of[0])
    between = transitions(texts.where("learnt"), "classes", lambda batches: (
        flat(b["classes"])[0].astype(np.int64) for b in batches if b.num_rows), end, CLASSES)
    sizes, words_of_class = np.zeros(CLASSES), np.zeros(CLASSES)
    types = classes.groupBy("class").agg(F.count("*").alias("words"), F.sum("n").alias("n")).toArrow().to_pandas()
    sizes[types["class"]], words_of_class[types["class"]] = types["n"], types["words"]
    share = (sizes + 1) / (sizes.sum() + CLASSES)
    follow = np.log10((between + PRIOR * share) / (between.sum(axis=1, keepdims=True) + PRIOR))
    step = follow - np.log10(sizes + words_of_class + 1)

    @F.arrow_udf("double")
    def path(classes: pa.Array) -> pa.Array:
        codes, sizes = flat(classes)
        return pa.array(np.add.reduceat(step[np.append(end, codes[:-1]), codes], np.cumsum(sizes) - sizes))

    n_tokens = F.octet_length("classes").cast("long")
    return texts.select(
        "doc_id", n_tokens.alias("n_tokens"), "n_known", F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("known_part") - n_tokens * float(np.log10(all_tokens + all_words + 1))).alias("base_score"),
        (F.col("known_part") + path("classes")).alias("score"),
    ).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
