"""A delivery round and the comparison of document versions.  All documents,
receipts and queue entries below are made up for the test."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET
from docweave.operators.entries import leaf_entries
from docweave.sources.tables import AgreementTables

DAY = [dt.datetime(2026, 7, day) for day in range(1, 10)]


def test_entries_are_the_elements_without_children():
    got = leaf_entries('<a x="1"> <b>1<!-- c -->2</b><b><![CDATA[12]]></b>t<n:c/><d>x<e/>y</d></a>')
    assert got == {("a/b", "12"): 2, ("a/n:c", ""): 1, ("a/d/e", ""): 1}
    assert leaf_entries("<a>") is None and leaf_entries("<a> </a>") == {("a", " "): 1}
