"""Validation, payloads, export, record round trip, runs and approximate
reports.  Documents marked as broken below are made up for the test."""

from __future__ import annotations

import json
import os
import tempfile
import xml.etree.ElementTree as ET

import duckdb
from docweave.operators.validation import check_documents, check_xml


def test_check_xml_cases():
    assert check_xml("<a>x</a>") is None
    assert check_xml('<?xml version="1.0"?>\n<!-- c --><a/>\n<?pi x?>') is None
    assert check_xml("<a>&#233;&amp;</a>") is None
    # Deliberately broken documents, made up for the test.
    for bad in ["<a/>junk", "<a/><b/>", "<a>&</a>", "<a><b></a>", "<a>\u0001</a>",
                '<!DOCTYPE a [<!ENTITY e "x">]><a>&e;</a>', "<!DOCTYPE a><a/>", "<a>&nbsp;</a>", "", None]:
        assert check_xml(bad) is not None, bad


def test_validation_never_fails_the_job(spark):
    # Made-up documents, several deliberately broken.
    docs = spark.createDataFrame([(1, "<a/>"), (2, "<a/><b/>"), (3, None), (4, "<a>\u0001</a>")],
                                 "DocumentID bigint, xml string")
    got = {r.DocumentID: r.ok for r in check_documents(docs).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}
