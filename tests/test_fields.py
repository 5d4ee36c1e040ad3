"""Field rules: owners, regions, classification segment, pricing cleanup,
rebate label, dates and document names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from docweave.functions import fields


def _one(spark, expr, schema, *values):
    df = spark.createDataFrame([values], schema)
    return df.select(expr).first()[0]


def test_owner_names(spark):
    schema = "a string, b string, c string"
    expr = fields.join_names([F.col("a"), F.col("b"), F.col("c")])
    assert _one(spark, expr, schema, "A", None, None) == "A"
    assert _one(spark, expr, schema, "A", "NA", "C") == "A; C"
    assert _one(spark, expr, schema, None, None, None) == ""
    assert _one(spark, expr, schema, "A", "", "C") == "A; C"
    assert _one(spark, expr, schema, "A", "NASH", "") == "A; NASH"
    assert _one(spark, expr, schema, "None", " ", "NA Partners") == " ; NA Partners"


def test_sales_region_label(spark):
    expr = fields.labelled_regions(F.col("a"), F.col("b"))
    assert _one(spark, expr, "a string, b string", "E", "W") == "Ind: E, EM: W"
    assert _one(spark, expr, "a string, b string", None, "W") == "Ind: W"
    assert _one(spark, expr, "a string, b string", None, None) == "Ind: "


def test_classification_segment(spark):
    cases = {"A/Premier/Z": "Premier", "Plain": "Plain", "A/": "", "A\\/B/C\\/D/E": "C\\/D", None: None}
    for value, want in cases.items():
        assert _one(spark, fields.path_segment(F.col("a")), "a string", value) == want


def test_classification_segment_on_very_long_value(spark):
    value = "Tier/" + "x" * 20000 + "/end"
    assert _one(spark, fields.path_segment(F.col("a")), "a string", value) == "x" * 20000


def test_pricing_cleanup(spark):
    cases = {"Tier 1/Premier": "Premier", "Tier 10/X": "Tier 10/X", "Tier 1": "Tier 1", "No": "-",
             "North": "-rth", None: "-"}
    for value, want in cases.items():
        assert _one(spark, fields.clean_term(F.col("a")), "a string", value) == want


def test_rebate_label(spark):
    for value, want in {1: "Yes - See Group Program Detail", 0: "-", None: "-"}.items():
        assert _one(spark, fields.flag_label(F.col("a")), "a int", value) == want


def test_dates(spark):
    assert _one(spark, fields.us_date(F.col("a")), "a date", dt.date(2024, 1, 2)) == "01/02/2024"
    ts = dt.datetime(2026, 7, 1, 8, 5, 3)
    assert _one(spark, fields.iso_timestamp(F.col("a")), "a timestamp_ntz", ts) == "2026-07-01T08:05:03"
    ts = dt.datetime(2026, 7, 1, 8, 5, 3, 120)
    assert _one(spark, fields.iso_timestamp(F.col("a")), "a timestamp_ntz", ts) == "2026-07-01T08:05:03.000120"


def test_document_names(spark):
    cases = {"PFG_EU_17.xml": ("PFG_EU", 17), "PFG_.xml": (None, None), "PFG_5.xml.bak": (None, None),
             "pfg_5.xml": ("pfg", 5), "_5.xml": (None, None), "A_1_b.xml": (None, None)}
    for name, (group, key) in cases.items():
        assert _one(spark, fields.name_group(F.col("a")), "a string", name) == group
        assert _one(spark, fields.name_key(F.col("a")), "a string", name) == key
    assert _one(spark, fields.document_name(F.col("a"), F.lit(7)), "a string", "PFG") == "PFG_7.xml"
    assert _one(spark, fields.document_name(F.col("a"), F.lit(7)), "a string", None) is None


def test_family_routing(spark):
    cases = {"Stanadyne X": "Stanadyne", "STANADYNE": "Stanadyne", "baldwin y": "Baldwin",
             " Stanadyne Spare": "General", "IGFG Balston N2": "General", None: None}
    for value, want in cases.items():
        assert _one(spark, fields.family_of(F.col("a")), "a string", value) == want
