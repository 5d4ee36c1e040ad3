"""Building small in-memory source tables for tests."""

from __future__ import annotations

from docweave import schemas
from docweave.sources.tables import AgreementTables


def make_tables(spark, **rows) -> AgreementTables:
    """AgreementTables over rows given per table name (tuples in schema
    order); tables not given are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), schema)
              for name, schema in schemas.TABLES.items()}
    return AgreementTables(spark, "memory", reader=lambda name: frames[name])


def location(loc_id, profile, number=None, hidden=0, hq=0, name="Site", zip_code="00001"):
    return (loc_id, profile, number, name, "1 Main St", None, "Town", "State", zip_code, "US", hq, hidden)


def authorization(profile, loc_id, code, trade="1,2", **terms):
    return (profile, loc_id, code, trade, terms.get("exc"), terms.get("nonexc"), terms.get("exc_states"),
            terms.get("nonexc_states"), terms.get("classification"), terms.get("discount"), terms.get("pricing"),
            terms.get("access"), terms.get("rebate"), terms.get("monthly"))


def profile(pid, group=1, number="D1", owners=(None, None, None), **kw):
    import datetime as dt
    return (pid, group, kw.get("name", "Dist"), number, *owners, "NA", "Direct",
            kw.get("effective", dt.date(2024, 1, 2)), kw.get("expiry", dt.date(2027, 1, 2)),
            "Signer", "Owner", "s@example.com")
