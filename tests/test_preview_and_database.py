"""Optional rules, previews, open trade areas and tables in a database file.  Small tables are made up for the tests."""

from __future__ import annotations

import sqlite3

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of_spark, rows_of_sql
from docweave import schemas
from docweave.functions import codes
from docweave.plans import coverage, header, preview, products
from docweave.sources import database
from docweave.sources.tables import OPTIONS, tables

SHOWN = "(SELECT LocationID FROM profile_locations WHERE HideLocFromContract IS DISTINCT FROM 1)"
LAST = "(SELECT * FROM profile_locations WHERE LocationID IN (SELECT max(LocationID) FROM profile_locations WHERE HideLocFromContract = 0 GROUP BY ProfileID))"
RANGES = ("CASE WHEN {c} IS NULL OR {bad} THEN NULL ELSE coalesce((SELECT " + codes.duck_ranges("s")
          + " FROM (SELECT list_sort(list_distinct({ints})) AS s)), '') END AS {name}")


def ranges(column, name):
    return RANGES.format(c=column, name=name, bad=codes.DUCK_BAD.format(c=column), ints=codes.DUCK_INTS.format(c=column))


# Each part's statement, and what an option changes in it.
CHANGES = {
    "visibility": (header.PLATFORM_LABEL_SQL, [
        ("SELECT lp.ProfileID,", "SELECT lp.ProfileID, lp.LocationID,"), ("FROM pa GROUP BY", f"FROM pa WHERE LocationID IN {SHOWN} GROUP BY")]),
    "last": (coverage.BALSTON_FLAG_SQL, [("FROM profile_locations l", f"FROM {LAST} l")]),
    "whole_value": (products.TIERED_PRICING_SECTION_SQL, []),
    "region_labels": (header.TERRITORY_REGIONS_SQL, [
        ("'Ind: ' || ", "CASE WHEN t.INDRegion IS NULL AND t.EMRegion IS NOT NULL THEN 'EM: ' ELSE 'Ind: ' END || ")]),
    "rebate_flag": (products.REBATE_SECTION_SQL, [
        ("GroupRebate IS NOT NULL AS Show", "held AS Show"), ("SELECT *,", "SELECT * EXCLUDE (held),"),
        ("MonthlyRebate\n      FROM rep", "MonthlyRebate, GroupRebate IS NOT NULL AS held\n      FROM rep")]),
    "summarize_all": (coverage.COVERAGE_SUMMARY_SQL, [
        ("ELSE TAEXCTradeAreaCodes END AS ExclusiveTradeAreas", "ELSE ex END AS ExclusiveTradeAreas"),
        ("ELSE TANonEXCTradeAreaCodes END AS NonExclusiveTradeAreas", "ELSE nonex END AS NonExclusiveTradeAreas"),
        ("AS s_gen FROM j)", f"AS s_gen, {ranges('TAEXCTradeAreaCodes', 'ex')}, {ranges('TANonEXCTradeAreaCodes', 'nonex')} FROM j)")]),
}


def changed_statement(option):
    sql, changes = CHANGES[option]
    if option == "whole_value":
        for column in ("ProdDivPrint", "Category", "Pricing", "PromotionalAccess"):
            plain = f"regexp_replace({column}, 'Tier.\\d\\D', '', 'g')"
            changes = [*changes, (f"replace({plain}, 'No', '-')", f"CASE WHEN {plain} = 'No' THEN '-' ELSE {plain} END")]
    for old, new in changes:
        assert old in sql, old
        sql = sql.replace(old, new)
    return sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_options_change_what_they_say(spark, request, folder):
    source = request.getfixturevalue(folder)
    want = set()
    for option, part in preview.CHANGED_PARTS.items():
        sql = changed_statement(option)
        assert_same_rows(part(spark, source, option), source, sql)
        before, after = ({(r[0], str(r)) for r in rows_of_sql(source, s)} for s in (CHANGES[option][0], sql))
        want |= {(option, profile) for profile, _ in before ^ after}
    got = rows_of_spark(preview.option_impact(spark, source))
    assert len(got) == len(set(got)) and set(got) == want and set(OPTIONS) == set(preview.CHANGED_PARTS)


def test_options_reach_the_documents(spark, sf001):
    with pytest.raises(ValueError):
        tables(spark, sf001, "no_such_option")
    t = tables(spark, sf001, "region_labels", "last")
    flags = {r.ProfileID: r.BalstonSelected for r in coverage.balston_flags(t).collect()}
    seen = coverage.coverage_section_of(t).select("ProfileID", F.regexp_extract("xml", "<BalstonSelected>(.*?)<", 1).alias("flag")).collect()
    assert seen and all(r.flag == str(flags[r.ProfileID]).lower() for r in seen)


def test_ranges_of_large_groups_equal_those_of_arrays(spark):
    edge = codes.BLOCK_VALUES
    values = {"a": [-edge - 1, -edge, -1, 0, 1, edge - 1, edge, edge + 1, 3 * edge], "b": range(-5, 3 * edge + 2), "c": [7, 7, 7], None: [1, 3]}
    pairs = spark.createDataFrame([(k, int(v)) for k, vs in values.items() for v in vs], "k string, v long")
    arrays = codes.with_ranges(pairs.groupBy("k").agg(F.collect_list("v").alias("vs")), "vs", "text").select("k", "text")
    assert sorted(map(str, codes.grouped_ranges(pairs, ["k"], "v", "text").collect())) == sorted(map(str, arrays.collect()))


def test_database_tables_come_back_exactly(spark, tmp_path):
    path = str(tmp_path / "agree ments?.sqlite")
    rows = [(1, 10, None, "", "x\x01\r\n é " + "y" * 20_000, None, None), (2, None, "v", None, "\x00", "2026-01-02 03:04:05.000060", None)]
    names = ["QueueID", "ProfileID", "BusinessGroup", "Status", "other", "CreatedOn", "more"]
    with sqlite3.connect(path) as db:
        db.execute(f"CREATE TABLE work_queue ({', '.join(names)})")
        db.executemany("INSERT INTO work_queue VALUES (?, ?, ?, ?, ?, ?, ?)", [*rows, *[(i, i % 9, "g", "s", None, None, None) for i in range(3, 900)]])
    df = database.read_database_table(spark, path, "work_queue", rows=100)
    assert df.schema == schemas.TABLES["work_queue"] and df.rdd.getNumPartitions() == 9 and df.count() == 899
    first, second = df.where("QueueID < 3").orderBy("QueueID").collect()
    assert (first.ProfileID, first.BusinessGroup, first.Status, first.CreatedOn) == (10, None, "", None)
    assert (second.ProfileID, second.Status, second.CreatedOn.microsecond) == (None, None, 60)
    some = database.read_database_table(spark, path, "work_queue", "ProfileID = 3 OR ProfileID IS NULL", rows=100)
    assert some.count() == 101 and df.count() == 899
    assert database.read_database_table(spark, path, "work_queue", "ProfileID = 77").count() == 0


def test_a_database_must_be_a_mounted_file():
    with pytest.raises(ValueError):
        database.local_path("hdfs://store/x.sqlite")
    assert database.local_path("file:/a%20b/c") == "/a b/c"
