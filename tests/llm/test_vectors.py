"""Nearest neighbours and hard negatives against full comparisons, on random vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docweave.llm import blocks, nearest, negatives

SCHEMA = "vec_id long, label int, vector array<float>, score string"


def made_up(rows: int, size: int, seed: int = 0, spread: float = 1.0) -> list[tuple]:
    draw = np.random.default_rng(seed)
    vectors = (draw.normal(size=(rows, size)) * spread).astype(np.float32)
    vectors[rows // 2:rows // 2 + rows // 5] = vectors[0]  # a large group of copies
    vectors[-rows // 10:] = vectors[1] + 1e-4 * vectors[-rows // 10:]  # and of near copies
    return [(i, int(x), v.tolist(), "x") for i, (x, v) in enumerate(zip(draw.integers(0, 3, rows), vectors))]


ODD = [(1000, 1, None, "x"), (1001, 1, [0.0] * 8, "x"), (1002, None, [1.0] * 8, "x"), (1003, 1, [1.0, None] * 4, "x"),
       (1004, 1, [math.nan] * 8, "x"), (1005, 1, [math.inf] * 8, "x"), (1006, 1, [], "x"), (1010, 1, [1.0, 2.0], "x"),
       (1007, 1, [2.0, 2.0], "x"), (1008, 2, [2.0, 1.0], "x"), (1020, 1, [5.0], "x"), (3, 1, [9.0] * 8, "x")]


def usable(rows, zero):
    kept = {}
    for vec_id, label, vector, _ in rows:
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector) and (zero or any(vector)):
            kept[vec_id] = min(kept.get(vec_id, (vector, label)), (vector, label), key=lambda x: x[0])
    return kept


@pytest.mark.parametrize("block", [50, 4096])
def test_every_block_meets_every_other_in_many_partitions(spark, monkeypatch, block):
    monkeypatch.setattr(blocks.compare_blocks, "__defaults__", (block,))
    rows = spark.range(300).selectExpr("id AS vec_id", "array(double(id)) AS vector")

    def met(left, right):
        return pa.table({"pairs": pa.array([len(left) * len(right)], pa.int64())})

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert sum(r.pairs for r in blocks.compare_blocks(rows, rows, met, "pairs long").collect()) == 300 * 300
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("block", [50, 4096])
def test_nearest_rows_equal_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(blocks.compare_blocks, "__defaults__", (block,))
    rows = [*made_up(300, 8), *ODD]
    kept = usable(rows, zero=False)
    want = {}
    for query, (a, _) in kept.items():
        if query % 10 == 0:
            near = sorted((math.dist(a, b), i) for i, (b, _) in kept.items() if i != query and len(b) == len(a))
            for rank, (score, i) in enumerate(near[:10], 1):
                want[query, rank] = (i, score)
    got = nearest.nearest_rows(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0).collect()
    assert {(r.query_id, r.rank): r.vec_id for r in got} == {k: i for k, (i, _) in want.items()}
    assert all(math.isclose(r.score, want[r.query_id, r.rank][1], abs_tol=1e-12) for r in got)


def test_rounded_distances_are_within_their_bounds():
    a, b = np.random.default_rng(0).normal(size=(2, 40, 64)) * [[[1]], [[30]]]
    near, off = nearest.Rounded(a).distances(nearest.Rounded(b))
    true = ((a[:, None] - b) ** 2).sum(axis=2)
    assert (np.abs(near - true) <= off).all() and (off < 0.2 * true).all()


@pytest.mark.parametrize("least", [-math.inf, 5, 300, 3000])
def test_threshold_join_finds_every_pair(least):
    a, b = np.random.default_rng(1).integers(-20, 20, (2, 90, 70)).astype(float)
    b[::3, :40] = 0
    b[::5] = np.sign(b[::5])
    anchor, row, score = negatives.pairs_above(a, b, np.full(len(a), float(least)))
    want = a @ b.T
    assert sorted(zip(anchor, row)) == list(zip(*np.nonzero(want >= least)))
    assert np.allclose(score, want[anchor, row])


@pytest.mark.parametrize("block", [50, 4096])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(blocks.compare_blocks, "__defaults__", (block,))
    rows = [(i, label, v and [None if x is None else float(np.floor(x)) if math.isfinite(x) else x for x in v], s)
            for i, label, v, s in [*made_up(300, 8, spread=3), *ODD]]
    kept = {i: x for i, x in usable(rows, zero=True).items() if x[1] is not None}
    want = set()
    for anchor, (a, label) in kept.items():
        if anchor % 10 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, (b, _) in kept.items() if i != anchor and len(a) == len(b))
            for positive, p in [x for x in scored if kept[x[1]][1] == label][:5]:
                fits = [(n, i) for n, i in scored if kept[i][1] != label and 80 * -positive <= 100 * -n <= 100 * -positive]
                want |= {(anchor, p, rank, i, -positive, -n) for rank, (n, i) in enumerate(fits[:5], 1)}
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


@pytest.mark.parametrize("size", [1000, 10 ** 9])
def test_integer_vectors_have_exact_scores(spark, size):
    draw = np.random.default_rng(4)
    rows = [(i, int(x), v.tolist()) for i, (x, v) in enumerate(zip(
        draw.integers(0, 2, 120), draw.integers(size // 2, size, (1, 8)) + draw.integers(0, 5, (120, 8))))]
    want = set()
    for anchor, label, a in rows[::10]:
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, other) for i, other, b in rows if i != anchor)
        for positive, p, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(n, i) for n, i, other in scored if other != label and 80 * positive >= 100 * n >= 100 * positive]
            want |= {(anchor, p, rank, i, -positive, -n) for rank, (n, i) in enumerate(fits[:5], 1)}
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert nearest.nearest_rows(none, F.lit(True)).collect() == []
    assert negatives.hard_negatives(none, F.lit(True)).collect() == []
