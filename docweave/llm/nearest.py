"""Nearest neighbours by a block matrix join.

Every block of queries meets every block of rows.  Vectors are rounded to one
byte a component, and one matrix product of these gives all distances of a
block pair, each within a known bound.  A row stays if its least possible
distance is no more than the greatest possible one of the query's k-th nearest
row; for those pairs the distance is computed again from the vectors.  The k
nearest of every block pair are then merged through a heap, so the result is
that of a full comparison.

Vectors that are null, zero, or hold null or non-finite components take no
part.  Vectors are compared with those of equal length.  Rows that repeat a
``vec_id`` count once, with the least vector.  Ties go to the smaller ``vec_id``.
"""

from __future__ import annotations

import heapq
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.blocks import compare_blocks, finite, first_of_each, matrices
from docweave.llm.common import saved

NEIGHBOURS = 10
# Queries whose distances a task holds at a time, and pairs it computes again at a time.
QUERY_ROWS = 512
PAIRS = 50_000
FOUND = "query_id long, vec_id long, score double"


class Rounded:
    """Vectors as whole numbers of one byte times a scale, with what the rounding left out."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        self.codes = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        near = self.codes * self.scale[:, None]
        self.near_size = np.linalg.norm(near, axis=1)
        self.size = np.linalg.norm(vectors, axis=1)
        self.rest = np.linalg.norm(vectors - near, axis=1)

    def distances(self, rows: Rounded) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances to ``rows`` as the rounded vectors have them, and how far off each may be."""
        # Sums of products of bytes are whole numbers, which 24 bits hold for up to a thousand of them.
        exact = np.float32 if self.codes.shape[1] <= 1000 else np.float64
        product = (self.codes.astype(exact) @ rows.codes.T.astype(exact)).astype(np.float64)
        product *= self.scale[:, None]
        product *= rows.scale
        sizes = self.size[:, None] ** 2 + rows.size ** 2
        off = np.outer(self.near_size, rows.rest) + np.outer(self.rest, rows.size)
        return sizes - 2 * product, 2 * off + 1e-9 * sizes


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                     most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` nearest rows of each query but its own: query's place, row's place and distance."""
    near, off = Rounded(queries).distances(Rounded(rows))
    near[query_ids[:, None] == row_ids] = np.inf
    high = near + off
    limit = np.partition(high, most - 1, axis=1)[:, most - 1] if len(row_ids) > most else np.full(len(queries), np.inf)
    query, row = np.nonzero((near - off <= limit[:, None]) & np.isfinite(near))
    distance = np.concatenate([np.zeros(0), *(
        np.sqrt(((queries[query[i:i + PAIRS]] - rows[row[i:i + PAIRS]]) ** 2).sum(axis=1))
        for i in range(0, len(query), PAIRS))])
    best = first_of_each(query, (distance, row_ids[row]), most)
    return query[best], row[best], distance[best]


def nearest_rows(vectors: DataFrame, queries: Column, most: int = NEIGHBOURS) -> DataFrame:
    """The ``most`` nearest rows of every row of ``vectors`` (``vec_id``, ``vector``) for which ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance.
    """
    usable = vectors.where(finite("vector") & F.exists("vector", lambda x: x != 0))
    rows = saved(usable.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros((0,), np.int64)] * 2 + [np.zeros(0)]
        for asked, a, held, b in matrices(left, right):
            ids, row_ids = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy()
            for i in range(0, len(a), QUERY_ROWS):
                query, row, distance = nearest_in_block(a[i:i + QUERY_ROWS], ids[i:i + QUERY_ROWS], b, row_ids, most)
                found = [np.concatenate(x) for x in zip(found, (ids[i + query], row_ids[row], distance))]
        return pa.table(found, names=["query_id", "vec_id", "score"])

    def ranked(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for query, group in groupby(rows, key=lambda row: row[0]):
            best = heapq.nsmallest(most, ((score, vec_id) for _, vec_id, score in group))
            yield from ((query, rank, vec_id, score) for rank, (score, vec_id) in enumerate(best, 1))

    def merge(batches):
        for rows in batched(ranked(batches), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.int64(), pa.float64()))], names=["query_id", "rank", "vec_id", "score"])

    found = compare_blocks(rows.where(queries), rows, compare, FOUND)
    return found.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(
        merge, "query_id long, rank int, vec_id long, score double")
