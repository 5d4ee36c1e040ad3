"""Records of nested values as XML, elements added to stored documents, and payload text.

The documents and records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F
from docweave.operators import relational, splicing

NESTED = """id long, name string, born date, seen timestamp_ntz, tags array<string>, raw binary,
    box struct<w: int, inner: struct<deep: string>>, rows array<struct<a: int, b: array<int>>>, extra map<string, string>"""
WHEN = dt.datetime(2026, 1, 2, 3, 4, 5, 60)


@pytest.mark.parametrize("doc, path, want", [
    ("<r><a>1</a></r>", ["a"], "<r><a>1<n/></a></r>"),
    ("<?xml version='1.0'?>\n<r><a  x='/' /><a>2</a></r>\n<!-- end -->", ["a"], "<?xml version='1.0'?>\n<r><a  x='/' ><n/></a><a>2</a></r>\n<!-- end -->"),
    ("<r><b><a>é</a></b></r>", ["a"], "<r><b><a>é</a></b><n/></r>"),
    ("<r><b><a>é</a></b></r>", ["b", "a"], "<r><b><a>é<n/></a></b></r>"),
    ("<r/>", [], "<r><n/></r>"), ("<r><a>/></a></r>", ["a"], "<r><a>/><n/></a></r>"),
    ("<r><a><![CDATA[</a>]]></a ></r>", ["a"], "<r><a><![CDATA[</a>]]><n/></a ></r>"),
    ("<r><a></r>", ["a"], None), ("<!DOCTYPE r><r/>", [], None)])
def test_new_elements_leave_the_rest_as_stored(doc, path, want):
    assert splicing.insert_last_child(doc, path, "<n/>") == want


def test_medians_of_groups(spark):
    draw = random.Random(3)
    rows = [(draw.choice("ab") if i else None, None if i % 7 == 0 else round(draw.expovariate(0.2), 2)) for i in range(400)] + [("c", None)]
    got = relational.median_of(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", "m", [F.count("*").alias("n")]).collect()
    for r in got:
        values = sorted(v for k, v in rows if k == r.k and v is not None)
        half = len(values) // 2
        want = None if not values else values[half] if len(values) % 2 else (values[half - 1] + values[half]) / 2
        assert (r.m is None and want is None) or abs(r.m - want) < 1e-9
