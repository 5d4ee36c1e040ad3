"""Code-list parsing and range folding: the worked cases and properties."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docweave.functions import codes

CASES = [
    ("1,2,3,7,8", [1, 2, 3, 7, 8], "1-3,7-8", False),
    ("3,1,2,2,,10", [3, 1, 2, 2, 10], "1-3,10", False),
    ("1,2 ,3 ,9", [1, 2, 3, 9], "1-3,9", False),
    ("007,8", [7, 8], "7-8", False),
    ("-2,-1,0,5", [-2, -1, 0, 5], "-2-0,5", False),
    ("", [], "", False),
    (None, None, None, False),
    ("1 , ,3", [1, 3], "1,3", False),
    ("1,x", None, None, True),
    ("1-3", None, None, True),
    ("5-8,1", None, None, True),
    ("1 2", None, None, True),
    (" ,,  ,", [], "", False),
    ("-0,0", [0, 0], "0", False),
    ("99999999999999999999", None, None, True),
]


def _parse(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    df = df.select("c", codes.parse_code_list(F.col("c")).alias("a"), codes.code_list_is_bad(F.col("c")).alias("bad"))
    return {r.c: r for r in codes.with_ranges(df, "a", "r").collect()}


def test_worked_cases(spark):
    got = _parse(spark, [c[0] for c in CASES])
    for text, ints, ranges, bad in CASES:
        row = got[text]
        assert row.a == ints, text
        assert row.r == ranges, text
        assert row.bad == bad, text


def test_bad_tokens_are_reported_trimmed(spark):
    df = spark.createDataFrame([("1, x12 ,5-8,x12",)], "c string")
    assert sorted(df.select(codes.bad_tokens(F.col("c"))).first()[0]) == ["5-8", "x12"]


def _expand(text):
    out = set()
    for piece in filter(None, text.split(",")):
        if piece.count("-") and piece.rfind("-") > 0:
            cut = piece.index("-", 1)
            lo, hi = int(piece[:cut]), int(piece[cut + 1:])
            out.update(range(lo, hi + 1))
        else:
            out.add(int(piece))
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.integers(-50, 400), max_size=30), min_size=1, max_size=8))
def test_ranges_expand_back_to_the_set(spark, lists):
    texts = [",".join(f" {v} " if i % 3 == 0 else str(v) for i, v in enumerate(x)) for x in lists]
    got = _parse(spark, texts)
    for text, values in zip(texts, lists):
        assert _expand(got[text].r) == set(values)
        assert got[text].bad is False
