"""Shards in Hilbert-curve order, for pruning files on several dimensions.

Every dimension is quantised to the same number of levels by its own
quantiles, the levels of a row become its place on a Hilbert curve, and the
rows in curve order are cut into runs of equal count.  Neighbours on the curve
are neighbours in every dimension, so a shard covers a narrow range of each
column and a filter on any of them can skip most shards.

Nulls and empty values take level 0; ties are ordered by key, and repeated rows
share a place on the curve.  An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.llm.common import numbered, saved

LEVEL_BITS = 5


def curve_index(levels: list[np.ndarray], bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points given as one array per dimension."""
    x = [np.array(v, np.int64) for v in levels]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            flip = (axis >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            if axis is not x[0]:
                axis ^= swap
    for before, axis in zip(x, x[1:]):
        axis ^= before
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | (axis ^ turn) >> bit & 1
    return index


def with_number(df: DataFrame, name: str) -> DataFrame:
    """Add a dimension as a number that keeps its order: for a text, how many rows have a lesser one."""
    if not isinstance(df.schema[name].dataType, T.StringType):
        return df.withColumn(f"_{name}", F.col(name).cast("double"))
    counts = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("_text")).agg(F.count("*").alias("_n"))
    spread = saved(counts.repartitionByRange("_text").withColumn("_part", F.spark_partition_id()), "text-values")
    before = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = spread.groupBy("_part").agg(F.sum("_n").alias("_n")).select(
        "_part", before(Window.orderBy("_part")).alias("_start"))
    inside = spread.withColumn("_inside", before(Window.partitionBy("_part").orderBy("_text")))
    ranks = inside.join(F.broadcast(starts), "_part").select(
        "_text", (F.col("_start") + F.col("_inside")).cast("double").alias(f"_{name}"))
    return df.join(ranks, df[name] == ranks["_text"], "left").drop("_text")


def hilbert_order(df: DataFrame, dimensions: list[str], key: str, bits: int = LEVEL_BITS) -> DataFrame:
    """Add ``curve`` (place on the curve) and ``position`` (row number in that order)."""
    points = df
    for dimension in dimensions:
        points = with_number(points, dimension)
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = points.agg(*[F.percentile_approx(f"_{d}", steps).alias(d) for d in dimensions]).first()
    # A value's level is how many of the quantiles lie below it, so few distinct values spread over all levels too.
    bounds = [np.array(found[d] or [], float) for d in dimensions]

    @F.pandas_udf("long")
    def curve(values: pd.DataFrame) -> pd.Series:
        levels = [np.where(values[c].isna(), 0, np.maximum(np.searchsorted(b, values[c]), 1))
                  for c, b in zip(values.columns, bounds)]
        return pd.Series(curve_index(levels, bits))

    placed = points.withColumn("curve", curve(F.struct(*[f"_{d}" for d in dimensions])))
    return numbered(placed.drop(*[f"_{d}" for d in dimensions]), ["curve", *dimensions, key], "position")


def hilbert_shards(df: DataFrame, dimensions: list[str], key: str, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard).

    The curve is cut into ``shards`` runs whose row counts differ by one at most.
    """
    placed = hilbert_order(df, dimensions, key)
    rows = F.lit(max(1, placed.count()))
    shard = F.expr("position * {0} div {1}".format(shards, "_rows"))
    first = F.expr("(shard * _rows + {0}) div {1}".format(shards - 1, shards))
    return (placed.withColumn("_rows", rows.cast("long")).withColumn("shard", shard)
            .withColumn("slot", F.col("position") - first)
            .withColumn("shard", F.col("shard").cast("int")).drop("_rows"))


def write_shards(df: DataFrame, shards: DataFrame, key: str, path: str) -> None:
    """Write ``df`` as one folder per shard, each file in curve order.

    ``shards`` has the ``shard`` and ``slot`` of every ``key``, which must be unique.  Columns of ``df`` with
    these names give way to them; ``slot`` is kept, so that the order can be told later.
    """
    places = shards.select(F.col(key).alias("_key"), "shard", "slot")
    placed = df.drop("shard", "slot").join(places, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Every document's shard by language, source and size, with its size and checksum.

    ``size`` is the UTF-8 length of the text plus one; a null text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = saved(docs.select("doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32")), "shard-points")
    placed = hilbert_shards(narrow, ["lang", "source", "size"], "doc_id", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")
