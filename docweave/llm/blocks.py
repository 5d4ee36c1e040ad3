"""Comparing a set of vectors with all others, block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def finite(vector: str) -> Column:
    """Whether a vector is there and has only finite components."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def compare_blocks(queries: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table],
                   schema: str, block: int = BLOCK_ROWS) -> DataFrame:
    """``compare`` of every block of ``queries`` with every block of ``rows``.

    Both tables are dealt into blocks by their unique ``vec_id``, so a task holds two
    blocks at a time whatever their contents.  Each row travels once for every block
    of the other table.
    """
    parts = [max(1, -(-df.count() // block)) for df in (queries, rows)]

    def dealt(df: DataFrame, own: int) -> DataFrame:
        names = ["_query_block", "_row_block"]
        # Equal numbers of different types hash apart, and their blocks would never meet.
        return df.withColumn(names[own], F.pmod(F.xxhash64("vec_id"), F.lit(parts[own])).cast("int")).withColumn(
            names[1 - own], F.explode(F.sequence(F.lit(0), F.lit(parts[1 - own] - 1)))).groupBy(*sorted(names))

    return dealt(queries, 0).cogroup(dealt(rows, 1)).applyInArrow(compare, schema)


def matrices(left: pa.Table, right: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, pa.Table, np.ndarray]]:
    """Rows of two tables with vectors of the same length, with the vectors as matrices."""
    sizes = [pc.list_value_length(t["vector"]).to_numpy() for t in (left, right)]
    for size in np.intersect1d(*sizes).tolist():
        found = []
        for table, of in zip((left, right), sizes):
            rows = table.filter(pa.array(of == size))
            values = rows["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
            found += [rows, values.reshape(-1, size)]
        yield tuple(found)


def first_of_each(group: np.ndarray, order: tuple[np.ndarray, ...], most: int) -> np.ndarray:
    """Places of the first ``most`` rows of every group, by ``order`` (the leading key first)."""
    at = np.lexsort((*order[::-1], group))
    runs = group[at]
    return at[np.arange(len(at)) - np.searchsorted(runs, runs) < most]
