"""Hard negatives: rows of another label that score just below an anchor's positives.

An anchor's positives are its highest-scoring other rows of the same label.  A
negative of a pair scores between two shares of what the positive scores.  The
score is the inner product.  Vectors of an integer type have integer scores, exact
up to 64 bits.

Both are searched by threshold joins over blocks.  Dimensions are indexed in
steps, each with the rows that have to be looked at there: a row's leading
dimensions are left out as long as their norm is too small to reach the
threshold with any anchor.  Partial scores are added up from the last step to the first, and a
row is dropped once the norms that remain can't lift it over any anchor's
threshold.  The first join asks for high scores only.  Where that finds too few
rows, the next asks for lower ones, until everything is full or the last join
has covered the whole range.

Rows with a null label, or with a vector that is null or holds null or
non-finite components, take no part.  Vectors are compared with those of equal
length.  Rows that repeat a ``vec_id`` count once, with the least vector.
Higher scores come first, then smaller ``vec_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.llm.blocks import compare_blocks, finite, first_of_each, matrices
from docweave.llm.common import saved

POSITIVES = 5
NEGATIVES = 5
# Least and greatest score of a negative, in per cent of its positive's.
RANGE = (80, 100)
# Dimensions that are indexed together.
STEP = 16
ANCHOR_ROWS = 256
# Thresholds of the joins before the last, as shares of what could be reached.
POSITIVE_THRESHOLDS = (0.5, 0.35)
NEGATIVE_THRESHOLDS = (0.95,)
# Sums in floating point may be this much off.
SLACK = 1 + 1e-12
# Pairs whose integer score a task computes at a time, and the range of such scores.
PAIRS = 50_000
LEAST, GREATEST = -2 ** 63 + 1, 2 ** 63 - 1


def leading_norms(vectors: np.ndarray) -> np.ndarray:
    """Norms of each vector's first steps: none, one, and so on."""
    steps = np.add.reduceat(vectors ** 2, np.arange(0, vectors.shape[1], STEP), axis=1)
    return np.sqrt(np.hstack([np.zeros((len(vectors), 1)), np.cumsum(steps, axis=1)])) * SLACK


def pairs_above(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs with a score of ``least`` (one per anchor) or more: anchor's place, row's place, score."""
    ahead, behind = leading_norms(anchors), leading_norms(rows)
    omitted = np.zeros(len(rows), int)
    if (least > 0).all():
        # A row's first steps can be left out while they would need a larger norm than this to matter.
        reach = (ahead / least[:, None]).max(axis=0)
        omitted = (behind[:, 1:] * reach[1:] < 1).cumprod(axis=1).sum(axis=1)
    scores = np.zeros((len(anchors), len(rows)))
    live, complete = np.arange(len(rows)), [np.zeros(0, int)]
    for step in range(ahead.shape[1] - 2, -1, -1):
        indexed = omitted[live] <= step
        listed, here = live[indexed], slice(step * STEP, (step + 1) * STEP)
        partial = scores[:, listed] + anchors[:, here] @ rows[listed, here].T
        scores[:, listed] = partial
        within_reach = (partial + np.outer(ahead[:, step], behind[listed, step]) >= least[:, None]).any(axis=0)
        listed = listed[within_reach]
        complete.append(listed[omitted[listed] == step])
        live = np.concatenate([listed[omitted[listed] < step], live[~indexed]])
    held = np.concatenate(complete)
    steps = omitted[held]
    anchor, at = np.nonzero(scores[:, held] + ahead[:, steps] * behind[held, steps] >= least[:, None])
    row = held[at]
    score = scores[anchor, row]
    for step in np.unique(steps[steps > 0]).tolist():
        of = np.flatnonzero(omitted[row] == step)
        score[of] += np.einsum("ij,ij->i", anchors[anchor[of], :step * STEP], rows[row[of], :step * STEP])
    enough = score >= least[anchor]
    return anchor[enough], row[enough], score[enough]


def integer_scores(a: np.ndarray, b: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Inner products of paired rows of integers, of which ``score`` has the rounded values.

    Sums that overflow on the way still end right.  Scores over 64 bits become the
    least or greatest number.
    """
    exact = np.einsum("ij,ij->i", a, b)
    return np.where(np.abs(score) < 2.0 ** 63, exact, np.where(score < 0, LEAST, GREATEST))


def best_in_ranges(asked: pa.Table, a: np.ndarray, held: pa.Table, b: np.ndarray, same_label: bool,
                   most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The first ``most`` rows of a block in each range of each anchor."""
    ids, row_ids = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy()
    labels, row_labels = (pc.dictionary_encode(pa.chunked_array([*asked["label"].chunks, *held["label"].chunks]))
                          .combine_chunks().indices.to_numpy()[part] for part in (slice(len(a)), slice(len(a), None)))
    ranges = asked["ranges"].combine_chunks()
    count = pc.list_value_length(ranges).to_numpy()
    key, low, high = (pc.struct_field(ranges.flatten(), i).to_numpy() for i in range(3))
    first = np.cumsum(count) - count
    norms, longest = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1).max()
    # Rounded scores may be this much too low.
    least = np.minimum.reduceat(low, first) - norms * longest * (SLACK - 1)
    whole = pa.types.is_integer(asked["vector"].type.value_type)
    if whole:
        c, d = (t["vector"].combine_chunks().flatten().to_numpy().reshape(m.shape) for t, m in ((asked, a), (held, b)))
    groups = [(labels == x, row_labels == x) for x in np.unique(labels)] if same_label else [
        (np.ones(len(a), bool), np.ones(len(b), bool))]
    for anchors_here, rows_here in ((np.flatnonzero(x), np.flatnonzero(y)) for x, y in groups):
        if not len(rows_here):
            continue
        for i in range(0, len(anchors_here), ANCHOR_ROWS):
            some = anchors_here[i:i + ANCHOR_ROWS]
            anchor, row, score = pairs_above(a[some], b[rows_here], least[some])
            anchor, row = some[anchor], rows_here[row]
            fits = (ids[anchor] != row_ids[row]) & ((labels[anchor] == row_labels[row]) == same_label)
            anchor, row, score = anchor[fits], row[fits], score[fits]
            if whole and norms.max() * longest < 2 ** 53:
                score = score.astype(np.int64)
            elif whole:
                score = np.concatenate([np.zeros(0, np.int64), *(
                    integer_scores(c[anchor[j:j + PAIRS]], d[row[j:j + PAIRS]], score[j:j + PAIRS])
                    for j in range(0, len(row), PAIRS))])
            for nth in range(int(count[some].max())):
                at = first[anchor] + np.minimum(nth, count[anchor] - 1)
                inside = np.flatnonzero((nth < count[anchor]) & (score >= low[at]) & (score <= high[at]))
                best = inside[first_of_each(anchor[inside], (-score[inside], row_ids[row[inside]]), most)]
                if whole and np.isin(score[best], (LEAST, GREATEST)).any():
                    raise OverflowError("a score does not fit into 64 bits")
                yield ids[anchor[best]], key[at[best]], row_ids[row[best]], score[best]


def score_type(rows: DataFrame) -> str:
    """The type of the scores of ``rows``: that of their components, widened."""
    return "long" if isinstance(rows.schema["vector"].dataType.elementType, T.IntegralType) else "double"


def share_of(score: str, percent: int, kind: str, rounded: Callable[[Column], Column]) -> Column:
    """So many per cent of a score; of an integer score ``rounded`` to an integer, without overflow."""
    if kind == "double":
        return F.col(score) * percent / 100
    return F.expr(f"{score} div 100 * {percent}") + rounded(F.col(score) % 100 * percent / 100).cast("long")


def first_in_ranges(rows: DataFrame, ranges: DataFrame, same_label: bool, most: int, thresholds: tuple) -> DataFrame:
    """The first ``most`` rows in each range of scores.

    ``ranges`` has ``vec_id`` (the anchor), ``key``, ``low``, ``high`` and ``reach``, of which
    ``thresholds`` are shares.  Returns ``anchor_id``, ``key``, ``vec_id``, ``score`` and ``rank``.
    """
    kind = score_type(rows)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.int64 if kind == "long" else float),)]
        for pair in matrices(left, right):
            found += best_in_ranges(*pair, same_label, most)
        return pa.table([np.concatenate(x) for x in zip(*found)], names=["anchor_id", "key", "vec_id", "score"])

    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    left, full = saved(ranges, "ranges"), []
    for share in (*thresholds, None):
        # Any threshold will do for the first joins, so it may be rounded and bounded.
        low = F.col("low") if share is None else F.greatest("low", F.least(F.col("reach") * share, F.lit(9e18)).cast(kind))
        asked = rows.join(left.groupBy("vec_id").agg(F.collect_list(F.struct("key", low.alias("low"), "high"))
                                                     .alias("ranges")), "vec_id")
        found = compare_blocks(saved(asked, "anchors"), rows, compare, f"anchor_id long, key long, vec_id long, score {kind}")
        found = saved(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most), "found")
        if share is None:
            full.append(found)
            break
        filled = found.where(F.col("rank") == most).select("anchor_id", "key")
        full.append(found.join(filled, ["anchor_id", "key"], "left_semi"))
        left = saved(left.join(filled.withColumnRenamed("anchor_id", "vec_id"), ["vec_id", "key"], "left_anti"), "ranges")
        if left.isEmpty():
            break
    everything = full[0]
    for more in full[1:]:
        everything = everything.unionByName(more)
    return everything


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   within: tuple[int, int] = RANGE) -> DataFrame:
    """Negatives of every positive of the rows of ``vectors`` (``vec_id``, ``label``, ``vector``) for which ``anchors`` holds.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    usable = vectors.where(finite("vector") & F.col("label").isNotNull())
    rows = saved(usable.groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("row"))
                 .select("vec_id", "row.label", "row.vector"), "vectors")
    kind = score_type(rows)
    ends = (LEAST, GREATEST) if kind == "long" else (float("-inf"), float("inf"))
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    every = rows.where(anchors).select(
        "vec_id", F.lit(0).cast("long").alias("key"), *(F.lit(end).alias(name) for end, name in zip(ends, ("low", "high"))),
        size.alias("reach"))
    pairs = saved(first_in_ranges(rows, every, True, positives, POSITIVE_THRESHOLDS).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = (share_of("positive_score", share, kind, rounded) for share, rounded in zip(within, (F.ceil, F.floor)))
    ranges = pairs.select(F.col("anchor_id").alias("vec_id"), F.col("positive_id").alias("key"), low.alias("low"),
                          high.alias("high"), F.col("positive_score").alias("reach")).where("low <= high")
    found = first_in_ranges(rows, ranges, False, negatives, NEGATIVE_THRESHOLDS)
    return found.select("anchor_id", F.col("key").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                        F.col("score").alias("negative_score")).join(pairs, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
