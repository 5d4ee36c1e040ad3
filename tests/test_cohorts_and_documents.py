"""Cohort grouping, product sections and whole documents on small tables
built here (names and numbers are made up for the test)."""

from __future__ import annotations

import random
import xml.etree.ElementTree as ET

from conftest import data_dir
from docweave.operators.relational import ranked
from docweave.plans import products
from docweave.sources.tables import AgreementTables, tables
from helpers import authorization, location, make_tables, profile

CODES = [(2, "General Two", 1, "Industrial", "Team B"), (10, "General Ten", 1, "Engine Mobile", "Team A"),
         (20, "Stanadyne Pumps", 1, "Engine Mobile", "Team A"), (30, "Baldwin Filters", 0, "Industrial", None),
         (31, "Baldwin Kits", 1, "Industrial", None)]
PRODUCTS = [(2, "C002", "Two", "Division 1"), (10, "C010", "Ten", "Division 1"),
            (10, "C011", "Ten b", "Engine Mobile Aftermarket"), (20, "S1", "Pump", "Tier 1/North"),
            (20, "S2", "Pump b", "Tier 1/North"), (30, "B1", "Filter", "Div B"), (30, "B2", "Filter b", "Div B")]


def _tables(spark):
    locs = [location(1, 100, "N1", hq=1), location(2, 100, "N2"), location(3, 100, "N3"),
            location(4, 100, None, hidden=1), location(5, 100, "N5", hidden=None)]
    auths = [authorization(100, 1, 2), authorization(100, 1, 10), authorization(100, 2, 10),
             authorization(100, 2, 2), authorization(100, 3, 2), authorization(100, 1, 20, pricing="Tier 1/North"),
             authorization(100, 2, 20, pricing="Tier 1/North"), authorization(100, 3, 30, rebate=1, pricing="P"),
             authorization(100, 4, 2), authorization(100, 5, 2)]
    return make_tables(spark, agreement_profiles=[profile(100)], profile_locations=locs,
                       location_products=auths, auth_codes=CODES, product_codes=PRODUCTS,
                       group_master=[(1, "Group One", "G1")], territories=[("00001", "East", "West")])


def test_equal_code_sets_form_one_cohort(spark, tmp_path):
    t = _tables(spark)
    got = {(r.family, r.signature): r for r in products.cohorts_of(t).collect()}
    general = got[("General", "2,10")]
    assert general.member_ids == [1, 2] and general.representative == 1 and general.CustomerNumber == "N1,N2"
    assert got[("General", "2")].member_ids == [3]
    ranks = ranked(products.cohorts_of(t), ["ProfileID", "family"], "representative", "cohort_rank", str(tmp_path)).collect()
    assert {r.signature: r.cohort_rank for r in ranks if r.family == "General"}["2"] == 2
    assert got[("Stanadyne", "20")].member_ids == [1, 2]
    assert got[("Baldwin", "30")].member_ids == [3]
    assert all(4 not in r.member_ids and 5 not in r.member_ids for r in got.values())


def test_details_follow_family_rules(spark):
    t = _tables(spark)
    general = products.general_details_of(t).collect()
    assert {(r.AuthCodeID, r.Division) for r in general} == {(2, "Division 1"), (10, "Division 1")}
    assert all(r.Classification == "-" and r.Pricing == "-" for r in general)
    tiered = products.tiered_details_of(t).collect()
    assert [(r.Division, r.Pricing, r.PromotionalAccess) for r in tiered] == [("-rth", "-rth", "-")]
    rebate = products.rebate_details_of(t).collect()
    assert [(r.GroupRebate, r.Show_Pricing_Column, r.Show_PromotionalAccess_Column, r.Show_GroupRebate_Column)
            for r in rebate] == [("Yes - See Group Program Detail", True, False, True)]


def test_cohorts_partition_signed_locations(spark):
    for folder in ("sf0.01", "odd"):
        source = data_dir(folder)
        sig = {(r.ProfileID, r.family, r.LocationID): r.signature
               for r in products.location_signatures(spark, source).collect()}
        seen = {}
        for c in products.cohorts(spark, source).collect():
            assert c.members == len(c.member_ids) and c.representative == min(c.member_ids)
            assert c.member_ids == sorted(c.member_ids)
            for loc in c.member_ids:
                key = (c.ProfileID, c.family, loc)
                assert key not in seen, key
                assert sig[key] == c.signature
                seen[key] = c.signature
        assert set(seen) == set(sig)


def test_coverage_xml_parses_back_to_the_flat_summary(spark):
    from docweave.plans import coverage
    source = data_dir("odd")
    flat = {}
    for r in coverage.coverage_summary(spark, source).collect():
        if r.bad_code_list:
            continue
        fields = (r.ProductAuthorizationName or "", r.TradeAreas or "", r.GeneralTradeAreas or "",
                  r.ExclusiveTradeAreas, r.NonExclusiveTradeAreas)
        flat.setdefault((r.ProfileID, r.Number or ""), []).append(fields)
    rendered = {}
    for r in coverage.coverage_section_xml(spark, source).collect():
        if r.bad_code_list or not r.ok:
            flat = {k: v for k, v in flat.items() if k[0] != r.ProfileID}
            continue
        root = ET.fromstring(r.xml)
        for loc in root.findall("SummaryofAuthorizationsandCoverage"):
            number = loc.findtext("DistributorLocationNumber") or ""
            for a in loc.findall("ProductAuthorizations/ProductAuthorization"):
                rendered.setdefault((r.ProfileID, number), []).append((
                    a.findtext("ProductAuthorizationName") or "", a.findtext("TradeAreas") or "",
                    a.findtext("GeneralTradeAreas") or "", a.findtext("ExclusiveTradeAreas"),
                    a.findtext("NonExclusiveTradeAreas")))
    assert {k: sorted(v, key=str) for k, v in rendered.items() if k in flat} == \
        {k: sorted(v, key=str) for k, v in flat.items() if k in rendered}
    assert set(flat) <= set(rendered)
