"""Generic relational operators over DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], payload: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, as ``keys + payload``.

    Written as ``max(struct(order..., payload...))`` so it aggregates
    partially before the shuffle: a key holding a third of all rows is
    reduced to one candidate per input partition instead of being sorted in
    a single task, and the same expression works as a streaming aggregate.
    Put ``col.isNotNull()`` before a nullable order column to rank nulls
    lowest explicitly.
    """
    ordered = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    best = F.max(F.struct(*ordered, *[F.col(c) for c in payload])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload])


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def nest_fragments(df: DataFrame, keys: list[str], order: list[str], fragment: str, out: str,
                   count: str | None = None) -> DataFrame:
    """Concatenate each group's rendered ``fragment`` values in ``order``.

    The (order, fragment) pairs aggregate partially before the shuffle; the
    group's list is sorted once, so the result ignores input order and
    partitioning.  ``count`` names a column for the number of fragments.
    """
    pairs = F.collect_list(F.struct(*[F.col(c) for c in order], F.col(fragment).alias("__frag")))
    counts = [F.count(F.lit(1)).alias(count)] if count else []
    return df.groupBy(*keys).agg(
        F.array_join(F.transform(F.array_sort(pairs), lambda p: p["__frag"]), "").alias(out), *counts)


# bitmap_construct_agg makes bitmaps of this many bits.  All bitmaps of one table of marks take 16 MB at most.
BITMAP_BITS, MOST_BITMAPS = 32_768, 4096


def likely_matches(df: DataFrame, key: str, wanted: DataFrame, expected: int) -> DataFrame:
    """The rows of ``df`` whose whole-number ``key`` is in ``wanted``, and a few others, without a shuffle of ``df``.

    Each wanted key sets the bit its hash names, and these bits are broadcast: eight
    for each of the ``expected`` keys of the whole table.  A row whose bit is set
    may still be another's, so this only spares the join that follows most rows that
    it would drop.
    """
    bitmaps = min(MOST_BITMAPS, 1 + 8 * expected // BITMAP_BITS)

    def spot(rows):
        at = F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(bitmaps * BITMAP_BITS))
        return rows.withColumn("__spot", at).selectExpr(
            "*", f"__spot div {BITMAP_BITS} AS __bitmap", f"__spot % {BITMAP_BITS} AS __bit")

    marks = spot(wanted.select(key)).groupBy("__bitmap").agg(F.bitmap_construct_agg("__bit").alias("__bits"))
    # The first character of a byte read as Latin-1 has the byte's value.
    marked = "getbit(ascii(decode(substring(__bits, int(__bit div 8) + 1, 1), 'ISO-8859-1')), int(__bit % 8)) = 1"
    return spot(df).join(F.broadcast(marks), "__bitmap").where(marked).select(*df.columns)


def median_of(df: DataFrame, keys: list[str], value: str, out: str, others: list[Column]) -> DataFrame:
    """The exact median of a non-negative ``value`` per group, nulls aside, next to the aggregates ``others``.

    Whole values are counted first.  That tells which of them the middle rows
    have, and only rows with these are put in order, so a group of any size is
    spread over all tasks but for its middle.
    """
    counted = df.groupBy(*keys, F.floor(value).alias("__step")).agg(F.count(value).alias("__n"))
    before = Window.partitionBy(*keys).orderBy("__step")
    steps = counted.where("__step is not null").withColumn("__before", F.sum("__n").over(before) - F.col("__n")).withColumn(
        "__all", F.sum("__n").over(Window.partitionBy(*keys)))
    # Of n rows the middle ones are at (n + 1) div 2 and n div 2 + 1.
    middle = steps.where("__before <= __all div 2 and __before + __n >= (__all + 1) div 2")
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in [*keys, "__step"]]
    near = df.withColumn("__step", F.floor(value)).alias("a").join(middle.alias("b"), same).select(
        *[f"a.{k}" for k in keys], F.col(f"a.{value}").alias("__v"), "__before", "__all", "a.__step")
    at = F.col("__before") + F.row_number().over(Window.partitionBy(*keys, "__step").orderBy("__v"))
    halves = near.withColumn("__at", at).where("__at in ((__all + 1) div 2, __all div 2 + 1)").groupBy(*keys).agg(
        F.avg("__v").alias(out))
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    groups = df.groupBy(*keys).agg(*others)
    return groups.alias("a").join(halves.alias("b"), same, "left").select("a.*", out)


# monotonically_increasing_id counts the rows of a partition in this many low bits.
ROW_BITS = 33


def ranked(df: DataFrame, keys: list[str], order: str, out: str, folder: str) -> DataFrame:
    """Add ``out``: each row's rank from 1 within its group, by ``order``, for groups of any size.

    Rows are put in one order over all tasks, each of which sorts its own range,
    and written under ``folder``.  A row's rank is how many rows of its group earlier
    ranges hold, plus its place in its own.
    """
    spread = df.repartitionByRange(*keys, order).sortWithinPartitions(*keys, order)
    spread.withColumn("__at", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered")
    rows = df.sparkSession.read.parquet(f"{folder}/ordered").withColumn("__part", F.shiftright("__at", ROW_BITS))
    held = rows.groupBy(*keys, "__part").agg(F.count("*").alias("__n"), F.min("__at").alias("__first"))
    earlier = F.sum("__n").over(Window.partitionBy(*keys).orderBy("__part")) - F.col("__n")
    starts = held.select(*keys, "__part", (earlier - F.col("__first") + 1).alias("__shift"))
    return rows.join(starts, [*keys, "__part"]).withColumn(out, (F.col("__at") + F.col("__shift")).cast("int")).select(*df.columns, out)
