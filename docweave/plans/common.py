"""Derived frames shared by several agreement jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.functions import fields
from docweave.sources.tables import AgreementTables


def shown_locations(t: AgreementTables) -> DataFrame:
    """Locations the coverage and product sections show: HideLocFromContract = 0
    (null hides)."""
    return t.locations.filter(F.col("HideLocFromContract") == 0)


def headquarters(t: AgreementTables) -> DataFrame:
    """Locations flagged IsHeadQuarterLocation = 1 (null is not)."""
    return t.locations.filter(F.col("IsHeadQuarterLocation") == 1)


def codes_by_id(t: AgreementTables) -> DataFrame:
    """Code master keyed by ``AuthCodeID`` (the authorization table's spelling),
    with each code's product family; broadcast when within its size bound."""
    return (t.small("auth_codes").withColumnRenamed("AuthCodeId", "AuthCodeID")
            .withColumn("family", fields.family_of(F.col("Category"))))


def profile_authorizations(t: AgreementTables, require_location: bool = True) -> DataFrame:
    """Authorization rows of profiles that have at least one location, with
    their code's attributes (null for unknown codes).

    Authorizations are matched to a profile by ProfileID, once each however
    many locations the profile has; duplicates count as stored.
    """
    auths = t.auths
    if "visibility" in t.options:
        seen = t.locations.where(~F.col("HideLocFromContract").eqNullSafe(1)).select("LocationID", F.lit(True).alias("seen")).distinct()
        auths = auths.join(seen, "LocationID", "left")
    if require_location:
        auths = auths.join(t.locations.select("ProfileID").distinct(), "ProfileID", "left_semi")
    return auths.join(codes_by_id(t), "AuthCodeID", "left")


def profile_code_rollup(t: AgreementTables, require_location: bool = True) -> DataFrame:
    """One aggregate per profile feeding subtype, platform, technology and
    the simplicity counts, so the four header parts share one shuffle.
    ``require_location=False`` leaves the location condition to the caller."""
    a = profile_authorizations(t, require_location)
    plat = F.lower(F.rtrim(F.col("AuthPlatform")))
    if "visibility" in t.options:
        plat = F.when(F.col("seen"), plat)
    return a.groupBy("ProfileID").agg(
        F.sum(F.when(F.col("AuthSimple") == 0, 1)).cast("bigint").alias("total_0"),
        F.sum(F.when(F.col("AuthSimple") == 1, 1)).cast("bigint").alias("total_1"),
        F.sum(F.when(F.col("AuthSimple").isNull(), 1)).cast("bigint").alias("total_null"),
        F.bool_or(F.coalesce(F.col("AuthSimple") == 0, F.lit(True))).alias("any_main"),
        F.bool_or(F.coalesce(plat == "engine mobile", F.lit(False))).alias("has_engine_mobile"),
        F.bool_or(F.coalesce(plat == "industrial", F.lit(False))).alias("has_industrial"),
        F.collect_set("TechnologyTeam").alias("teams"))


def latest_requests(t: AgreementTables) -> DataFrame:
    """Newest request per profile: greatest CreatedOn (null lowest), then
    greatest InstanceID.  Exact copies share an InstanceID, so they cannot
    change the pick."""
    from docweave.operators.relational import latest_per_key
    h = t.history
    return latest_per_key(
        h, ["ProfileID"],
        [F.col("CreatedOn").isNotNull(), F.col("CreatedOn"), F.col("InstanceID")],
        ["InstanceID", "CreatedOn", "RequestType", "AgreementReqSummary"],
    ).withColumnRenamed("AgreementReqSummary", "AgreementRequestSummary")
