"""Removal of repeated runs of lines, found by winnowing line hashes.

The lines of a text that are not blank form a sequence.  Its windows are all
runs of ``RUN_LINES`` lines, and shorter runs of over ``LONG_WORDS`` words: a long
passage counts however few lines it fills, while short common lines stay.  In
every window the line with the least hash is its fingerprint, so two equal
windows always share a fingerprint.  Each line that is one is kept once, with the
hashes of the lines around it.  Only fingerprints found at two or more positions
are followed up: a match is extended to both sides, as far as the windows reach that
the line stands for.  Of equal runs all but the first (least ``doc_id``, then least
line) are deleted; overlapping ones join to runs of any length.

Exactly those lines go that lie in a window equal to an earlier one.  Blank
lines stay.  Null and empty texts, short texts with fewer lines and documents without
a ``doc_id``, which have no place in the order, stay as they are.
A text that is deleted whole becomes empty.  Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.common import WORD, saved

RUN_LINES = 3
LONG_WORDS = 50


def fingerprints(docs: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """The lines with the least hash of some window: ``doc_id``, ``line``, ``hash``, the ``lines`` and ``hashes``
    around it, itself in the middle, and ``reach``: how many lines before and after it those windows take in."""
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    hashed = lines.select("doc_id", "line", F.xxhash64("words").alias("hash"),
                          F.regexp_count("words", F.lit(WORD)).alias("n_words")).where("n_words > 0")
    order = Window.partitionBy("doc_id").orderBy("line")
    around = range(1 - run_lines, run_lines)

    def near(column: str) -> list[Column]:
        return [(F.lag(column, -i) if i < 0 else F.lead(column, i)).over(order) for i in around]

    rows = hashed.select("doc_id", "line", "hash", *[F.array(*near(c)).alias(f"{c}s") for c in ("line", "hash")],
                         *[c.alias(f"hash{i}") for i, c in zip(around, near("hash"))],
                         *[c.alias(f"n{i}") for i, c in zip(around, near("n_words"))])
    # Past the ends of a text all is null, and so is the comparison: no window.
    above = {i: F.lit(True) if i == 0 else (F.col(f"hash{i}") > F.col("hash")) if i < 0 else F.col(f"hash{i}") >= F.col("hash")
             for i in around}
    windows = []
    for before in range(run_lines):
        for after in range(run_lines - before):
            inside = range(-before, after + 1)
            fits = reduce(and_, (above[i] for i in inside))
            if len(inside) < run_lines:
                fits = fits & (sum((F.col(f"n{i}") for i in inside), F.lit(0)) > LONG_WORDS)
            windows.append(F.when(fits, F.struct(F.lit(before).alias("before"), F.lit(after).alias("after"))))
    return rows.select("doc_id", "line", "hash", "lines", "hashs", F.array_compact(F.array(*windows)).alias("reach")).where(
        F.size("reach") > 0).withColumnRenamed("hashs", "hashes")


def repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """``doc_id`` and ``repeated``, the numbers of the lines to delete, where there are any."""
    found = saved(fingerprints(docs, run_lines), "line-fingerprints")
    position = F.struct("doc_id", "line")
    shared = found.groupBy("hash").agg(F.min(position).alias("a"), F.max(position).alias("b")).where("a <> b")
    reached = found.join(shared.select("hash"), "hash", "left_semi").select("doc_id", "lines", "hashes", F.explode("reach").alias("r"))
    first, size = F.lit(run_lines) - F.col("r.before"), F.col("r.before") + F.col("r.after") + 1
    runs = reached.select("doc_id", F.slice("lines", first, size).alias("lines"), F.slice("hashes", first, size).alias("hashes"))
    start = F.struct("doc_id", F.col("lines")[0].alias("line"))
    originals = runs.groupBy("hashes").agg(F.min(start).alias("original"), F.count("*").alias("times"))
    later = runs.join(originals.where("times > 1"), "hashes").where(start != F.col("original"))
    return later.select("doc_id", F.explode("lines").alias("line")).groupBy("doc_id").agg(
        F.collect_set("line").alias("repeated"))


def without_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, deleted: str | None = None) -> DataFrame:
    """``docs`` with repeated runs cut from ``text``; ``deleted`` names a column for the number of lines cut."""
    repeated = repeated_lines(docs, run_lines).withColumnRenamed("doc_id", "doc")
    # Split before the join: its output is then a column, not computed again for every line.
    others = [c for c in docs.columns if c != "text"]
    split = docs.select(F.struct(*others).alias("row"), F.split("text", "\n").alias("lines"))
    joined = split.join(repeated, F.col("row.doc_id") == F.col("doc"), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "repeated")
    text = F.when(F.col("repeated").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n"))
    count = F.when(F.col("repeated").isNull(), 0).otherwise(F.size("repeated"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns],
                         *([count.alias(deleted)] if deleted else []))
