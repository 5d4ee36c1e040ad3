"""Loading under declared schemas and the size check before broadcasts."""

from __future__ import annotations

from conftest import data_dir
from docweave import schemas
from docweave.sources import tables as sources


def test_master_table_broadcast_only_within_bound(spark, monkeypatch):
    t = sources.AgreementTables(spark, data_dir("odd"))
    t.small("auth_codes")
    assert t._small_ok["auth_codes"] is True
    monkeypatch.setitem(schemas.MASTER_TABLE_ROW_BOUND, "group_master", 2)
    t.small("group_master")
    assert t._small_ok["group_master"] is False
    assert "broadcast" not in t.small("group_master")._jdf.queryExecution().logical().toString().lower()


def test_conform_casts_and_fills_missing_columns(spark):
    df = spark.createDataFrame([("7", "A", True)], "groupid string, FullName string, extra boolean")
    out = sources.conform(df, "group_master")
    assert out.schema == schemas.GROUP_MASTER
    assert out.first() == (7, "A", None)


def test_load_agreement_sources_counts_every_table(spark):
    rows = {r.table: r.rows for r in sources.load_agreement_sources(spark, data_dir("sf0.001")).collect()}
    assert set(rows) == set(sources.SOURCE_TABLES)
    assert all(n >= 0 for n in rows.values()) and rows["agreement_profiles"] > 0
