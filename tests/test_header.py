"""The assembled header agrees with every header part computed on its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from docweave.plans import header
from docweave.sources.tables import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_header_fields_equal_their_parts(spark, folder):
    source = data_dir(folder)
    t = tables(spark, source)
    h = {r.ProfileKey: r for r in header.contract_header_of(t).collect()}
    assert len(h) == t.profiles.count()

    def check(df, pairs):
        for r in df.collect():
            if r.ProfileID not in h:
                continue
            row = h[r.ProfileID]
            for part, field in pairs:
                assert getattr(row, field) == getattr(r, part), (r.ProfileID, field)

    check(header.contract_subtype(spark, source), [("ContractSubType", "ContractSubType")])
    check(header.platform_label(spark, source), [("Platform", "Platform")])
    check(header.technology_teams(spark, source), [("Technology", "Technology")])
    check(header.renewal_dates(spark, source), [("EffectiveDate", "EffectiveDate"), ("ExpiryDate", "ExpiryDate")])
    check(header.all_trade_areas(spark, source), [("AllTradeAreas", "AllTradeAreas")])
    check(header.group_names(spark, source), [("GroupName", "GroupName"),
                                              ("GroupNameAbbreviated", "GroupNameAbbreviated")])
    latest = header.latest_request(spark, source)
    check(latest, [("AgreementRequestSummary", "AgreementRequestSummary")])
    single = header.headquarters_address(spark, source).groupBy("ProfileID").agg(
        F.count(F.lit(1)).alias("n"), F.first("StreetAddress").alias("StreetAddress"),
        F.first("ParentDistributorName").alias("ParentDistributorName")).filter("n = 1")
    check(single, [("StreetAddress", "ParentDistributorStreetAddress"),
                   ("ParentDistributorName", "ParentDistributorName")])
    owners = {r.ProfileID: r.DistributorShareholders for r in header.owner_names(spark, source).collect()}
    for r in single.collect():
        assert h[r.ProfileID].DistributorShareholders == owners[r.ProfileID]
    problems = {r.ProfileID: r.problem for r in header.header_cardinality(spark, source).collect()}
    for key, row in h.items():
        p = problems.get(key)
        if p == "several_headquarters":
            assert row.problem == "several_headquarters"
        elif p == "several_territories":
            assert row.problem == "duplicate_territory"
        elif p == "no_headquarters":
            assert row.ParentDistributorName is None and row.EffectiveDate == ""
