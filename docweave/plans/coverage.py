"""Summary of authorizations and coverages.

Each shown location of a profile is listed with its product authorizations
and their trade areas folded into ranges.  Code lists are parsed with
JVM-side array functions; the section is rendered by nesting pre-rendered
fragments (authorization -> location -> profile) with sorted partial
aggregations, so no row of a document is ever sent to Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions import codes, xml
from docweave.operators.relational import nest_fragments
from docweave.plans import common
from docweave.schemas import CODE_LIST_COLUMNS
from docweave.sources.tables import tables

# Exact categories that make a profile "Balston selected".
BALSTON_CATEGORIES = ["IGFG Balston Filtration", "IGFG Balston N2"]


# ------------------------------------------------------------ code lists

def parse_code_lists(spark: SparkSession, source: str) -> DataFrame:
    """Each authorization's TradeAreaCodes as integers, with a flag for
    lists that cannot be read."""
    a = tables(spark, source).auths
    c = F.col("TradeAreaCodes")
    return a.select("ProfileID", "LocationID", "AuthCodeID", codes.parse_code_list(c).alias("codes"),
                    codes.code_list_is_bad(c).alias("bad"))


PARSE_CODE_LISTS_SQL = f"""
SELECT ProfileID, LocationID, AuthCodeID,
  CASE WHEN NOT {codes.DUCK_BAD.format(c='TradeAreaCodes')} THEN {codes.DUCK_INTS.format(c='TradeAreaCodes')} END AS codes,
  {codes.DUCK_BAD.format(c='TradeAreaCodes')} AS bad
FROM location_products
"""


def bad_code_list_rows(t) -> DataFrame:
    """Every distinct unreadable token of every code-list column, with the
    authorization it sits on."""
    def tagged(c):
        return F.transform(codes.bad_tokens(F.col(c)),
                           lambda tok: F.struct(F.lit(c).alias("column"), tok.alias("token")))

    per_column = [tagged(c) for c in CODE_LIST_COLUMNS]
    bad = F.flatten(F.array(*[F.coalesce(p, F.array().cast("array<struct<column:string,token:string>>"))
                               for p in per_column]))
    return (t.auths.select("ProfileID", "LocationID", "AuthCodeID", F.explode(bad).alias("b"))
            .select("ProfileID", "LocationID", "AuthCodeID", "b.column", "b.token").distinct())


def bad_code_lists(spark: SparkSession, source: str) -> DataFrame:
    """Quarantine report of unreadable code-list tokens; their keys are
    rejected as bad_code_list by the document build."""
    return bad_code_list_rows(tables(spark, source))


BAD_CODE_LISTS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    f"""SELECT ProfileID, LocationID, AuthCodeID, '{c}' AS "column", UNNEST(list_filter(
        {codes.DUCK_TOKENS.format(c=c)}, lambda t: NOT regexp_full_match(t, '-?[0-9]+'))) AS token
      FROM location_products""" for c in CODE_LIST_COLUMNS) + ")"


def trade_area_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Range text of each distinct TradeAreaCodes value (parsed once per value)."""
    a = tables(spark, source).auths
    d = a.select("TradeAreaCodes").filter(F.col("TradeAreaCodes").isNotNull()).distinct()
    d = d.select("TradeAreaCodes", codes.parse_code_list(F.col("TradeAreaCodes")).alias("ints"),
                 codes.code_list_is_bad(F.col("TradeAreaCodes")).alias("bad"))
    return codes.with_ranges(d, "ints", "ranges").select("TradeAreaCodes", "ranges", "bad")


TRADE_AREA_RANGES_SQL = f"""
WITH d AS (SELECT DISTINCT TradeAreaCodes FROM location_products WHERE TradeAreaCodes IS NOT NULL),
p AS (SELECT TradeAreaCodes, {codes.DUCK_BAD.format(c='TradeAreaCodes')} AS bad,
        list_sort(list_distinct({codes.DUCK_INTS.format(c='TradeAreaCodes')})) AS s
      FROM d WHERE NOT {codes.DUCK_BAD.format(c='TradeAreaCodes')}
      UNION ALL SELECT TradeAreaCodes, true, NULL FROM d WHERE {codes.DUCK_BAD.format(c='TradeAreaCodes')})
SELECT TradeAreaCodes, CASE WHEN bad THEN NULL ELSE coalesce({codes.duck_ranges('s')}, '') END AS ranges, bad FROM p
"""


# -------------------------------------------------------- coverage summary

def coverage_rows(t) -> DataFrame:
    """One row per authorization at a shown location, plus one placeholder
    row per shown location without any (see ``coverage_summary``)."""
    shown = common.shown_locations(t).select("ProfileID", "LocationID", "ShipDistNumber", "ShipName")
    trade = F.col("TradeAreaCodes")
    joined = codes.concat_code_lists(trade, F.col("TAEXCStateIDS"), F.col("TANonEXCStateIDS"))
    # Lists are judged before the joins: who only asks for bad ones doesn't send them through.
    auths = (t.location_auths.drop("ProfileID").withColumn("bad", codes.code_list_is_bad(joined))
             .join(common.codes_by_id(t).select("AuthCodeID", "Category"), "AuthCodeID", "left"))
    j = shown.join(auths, "LocationID", "left")
    j = j.select("ProfileID", "LocationID", "ShipDistNumber", "ShipName", "AuthCodeID", "Category",
                 codes.parse_code_list(joined).alias("all_ints"),
                 codes.parse_code_list(trade).alias("general_ints"),
                 "TAEXCTradeAreaCodes", "TANonEXCTradeAreaCodes", "bad")
    j = codes.with_ranges(j, "all_ints", "TradeAreas")
    j = codes.with_ranges(j, "general_ints", "GeneralTradeAreas")
    if "summarize_all" in t.options:
        for name in ("TAEXCTradeAreaCodes", "TANonEXCTradeAreaCodes"):
            j = codes.with_ranges(j.withColumn(name, codes.parse_code_list(F.col(name))), name, name)
    none = F.col("AuthCodeID").isNull()
    blank = F.lit("")
    return j.select(
        "ProfileID", "LocationID", F.col("ShipDistNumber").alias("Number"), F.col("ShipName").alias("Name"),
        "AuthCodeID",
        F.when(none, blank).otherwise(F.col("Category")).alias("ProductAuthorizationName"),
        F.when(none, blank).otherwise(F.col("TradeAreas")).alias("TradeAreas"),
        F.when(none, blank).otherwise(F.col("GeneralTradeAreas")).alias("GeneralTradeAreas"),
        F.when(none, blank).otherwise(F.col("TAEXCTradeAreaCodes")).alias("ExclusiveTradeAreas"),
        F.when(none, blank).otherwise(F.col("TANonEXCTradeAreaCodes")).alias("NonExclusiveTradeAreas"),
        F.when(none, F.lit(False)).otherwise(F.col("bad")).alias("bad_code_list"))


def coverage_summary(spark: SparkSession, source: str, *options: str) -> DataFrame:
    """Each shown location with each of its product authorizations and their
    trade-area ranges, flattened."""
    return coverage_rows(tables(spark, source, *options))


_JOINED = "concat_ws(',', lp.TradeAreaCodes, lp.TAEXCStateIDS, lp.TANonEXCStateIDS)"
COVERAGE_SUMMARY_SQL = f"""
WITH shown AS (SELECT * FROM profile_locations WHERE HideLocFromContract = 0),
j AS (SELECT l.ProfileID, l.LocationID, l.ShipDistNumber, l.ShipName, lp.AuthCodeID, c.Category,
        lp.TradeAreaCodes, lp.TAEXCTradeAreaCodes, lp.TANonEXCTradeAreaCodes,
        {_JOINED} AS joined
      FROM shown l LEFT JOIN location_products lp ON l.LocationID = lp.LocationID
      LEFT JOIN auth_codes c ON lp.AuthCodeID = c.AuthCodeId),
k AS (SELECT *, {codes.DUCK_BAD.format(c='joined')} AS bad_all, {codes.DUCK_BAD.format(c='TradeAreaCodes')} AS bad_gen,
        list_sort(list_distinct({codes.DUCK_INTS.format(c='joined')})) AS s_all,
        list_sort(list_distinct({codes.DUCK_INTS.format(c='TradeAreaCodes')})) AS s_gen FROM j)
SELECT ProfileID, LocationID, ShipDistNumber AS Number, ShipName AS Name, AuthCodeID,
  CASE WHEN AuthCodeID IS NULL THEN '' ELSE Category END AS ProductAuthorizationName,
  CASE WHEN AuthCodeID IS NULL THEN '' WHEN bad_all THEN NULL ELSE coalesce({codes.duck_ranges('s_all')}, '') END AS TradeAreas,
  CASE WHEN AuthCodeID IS NULL THEN '' WHEN bad_gen OR TradeAreaCodes IS NULL THEN NULL
       ELSE coalesce({codes.duck_ranges('s_gen')}, '') END AS GeneralTradeAreas,
  CASE WHEN AuthCodeID IS NULL THEN '' ELSE TAEXCTradeAreaCodes END AS ExclusiveTradeAreas,
  CASE WHEN AuthCodeID IS NULL THEN '' ELSE TANonEXCTradeAreaCodes END AS NonExclusiveTradeAreas,
  CASE WHEN AuthCodeID IS NULL THEN false ELSE bad_all END AS bad_code_list
FROM k
"""


# ------------------------------------------------------------ Balston flag

def flag_locations(t) -> DataFrame:
    """The locations that decide a profile's Balston flag: all shown ones, or the last of them."""
    shown = common.shown_locations(t)
    if "last" in t.options:
        return shown.groupBy("ProfileID").agg(F.max("LocationID").alias("LocationID"))
    return shown.select("ProfileID", "LocationID")


def balston_flags(t) -> DataFrame:
    shown = flag_locations(t)
    flagged = (t.location_auths.select("LocationID", "AuthCodeID")
               .join(common.codes_by_id(t).select("AuthCodeID", "Category"), "AuthCodeID", "inner")
               .select("LocationID", F.col("Category").isin(*BALSTON_CATEGORIES).alias("hit")))
    return (shown.join(flagged, "LocationID", "left").groupBy("ProfileID")
            .agg(F.coalesce(F.bool_or("hit"), F.lit(False)).alias("BalstonSelected")))


def balston_flag(spark: SparkSession, source: str, *options: str) -> DataFrame:
    """Whether any shown location of a profile holds a Balston filtration or
    nitrogen authorization (exact category match)."""
    return balston_flags(tables(spark, source, *options))


BALSTON_FLAG_SQL = """
SELECT l.ProfileID, coalesce(bool_or(c.Category IN ('IGFG Balston Filtration', 'IGFG Balston N2')), false)
  AS BalstonSelected
FROM profile_locations l LEFT JOIN location_products lp ON l.LocationID = lp.LocationID
LEFT JOIN auth_codes c ON lp.AuthCodeID = c.AuthCodeId
WHERE l.HideLocFromContract = 0
GROUP BY l.ProfileID
"""


# -------------------------------------------------------- visible locations

def visible_locations(spark: SparkSession, source: str) -> DataFrame:
    """Per profile: locations, those shown in sections, those shown for the
    platform rule, and those claiming to be headquarters."""
    loc = tables(spark, source).locations
    return loc.groupBy("ProfileID").agg(
        F.count(F.lit(1)).alias("locations"),
        F.count(F.when(F.col("HideLocFromContract") == 0, 1)).alias("shown_in_sections"),
        F.count(F.when(~F.col("HideLocFromContract").eqNullSafe(1), 1)).alias("shown_for_platform"),
        F.count(F.when(F.col("IsHeadQuarterLocation") == 1, 1)).alias("headquarters"))


VISIBLE_LOCATIONS_SQL = """
SELECT ProfileID, count(*) AS locations,
  count(*) FILTER (WHERE HideLocFromContract = 0) AS shown_in_sections,
  count(*) FILTER (WHERE HideLocFromContract IS DISTINCT FROM 1) AS shown_for_platform,
  count(*) FILTER (WHERE IsHeadQuarterLocation = 1) AS headquarters
FROM profile_locations GROUP BY ProfileID
"""


# ------------------------------------------------------------- rendering

# Tags, each after ``DistributorLocation``, and the columns they hold.
LOCATION_FIELDS = [("Number", "ShipDistNumber"), ("Name", "ShipName"), ("StreetAddress", "ShipStreet1"),
                   ("StreetAddress2", "ShipStreet2"), ("City", "ShipCity"), ("State", "ShipStateName"),
                   ("ZipCode", "ShipPostalCode"), ("Country", "ShipCountry")]


def coverage_fragments(t) -> DataFrame:
    """One rendered ``ProductAuthorization`` fragment per coverage row."""
    return t.derived("coverage_fragments", lambda: _coverage_fragments(t))


def _coverage_fragments(t) -> DataFrame:
    rows = coverage_rows(t)
    auth_xml = xml.element("ProductAuthorization", xml.seq(
        xml.text("ProductAuthorizationName", F.col("ProductAuthorizationName"), empty_if_null=True),
        xml.text("TradeAreas", F.col("TradeAreas"), empty_if_null=True),
        xml.text("GeneralTradeAreas", F.col("GeneralTradeAreas"), empty_if_null=True),
        xml.text("ExclusiveTradeAreas", F.col("ExclusiveTradeAreas")),
        xml.text("NonExclusiveTradeAreas", F.col("NonExclusiveTradeAreas"))))
    return rows.select("ProfileID", "LocationID", F.coalesce("AuthCodeID", F.lit(-1)).alias("code"),
                       auth_xml.alias("frag"), "bad_code_list",
                       F.coalesce(F.col("ProductAuthorizationName").isin(*BALSTON_CATEGORIES), F.lit(False))
                       .alias("balston"))


def coverage_location_parts(t) -> tuple[DataFrame, DataFrame]:
    """Rendered ``SummaryofAuthorizationsandCoverage`` fragment per shown
    location, and per profile its ``bad_code_list`` and Balston flags.

    A location's group holds only its own authorizations, so it is small;
    the per-profile step is left to ``render_coverage``.
    """
    rows = coverage_fragments(t)
    per_location = nest_fragments(rows, ["ProfileID", "LocationID"], ["code", "frag"], "frag", "auths")
    flags = rows.groupBy("ProfileID", "LocationID").agg(
        F.bool_or("bad_code_list").alias("bad_code_list"), F.bool_or("balston").alias("balston"))
    balston = F.max(F.struct("LocationID", "balston"))["balston"] if "last" in t.options else F.bool_or("balston")
    flags = flags.groupBy("ProfileID").agg(F.bool_or("bad_code_list").alias("bad_code_list"), balston.alias("BalstonSelected"))
    loc = common.shown_locations(t)
    address = [xml.text(f"DistributorLocation{tag}", F.col(src), empty_if_null=True) for tag, src in LOCATION_FIELDS]
    located = t.derived("coverage_locations", lambda: (
        per_location.join(loc.drop("ProfileID"), "LocationID", "inner")
        .select("ProfileID", "LocationID", xml.element(
            "SummaryofAuthorizationsandCoverage",
            xml.seq(*address, xml.element("ProductAuthorizations", F.col("auths")))).alias("frag"))))
    return located, flags


def render_coverage(located: DataFrame, flags: DataFrame) -> DataFrame:
    """Per profile: the coverage section from its location fragments."""
    per_profile = nest_fragments(located, ["ProfileID"], ["LocationID"], "frag", "locations")
    return (per_profile.join(flags, "ProfileID", "left").select(
        "ProfileID",
        xml.element("table_SummaryofAuthorizationsandCoverages", xml.seq(
            xml.text("BalstonSelected", F.col("BalstonSelected")), F.col("locations"))).alias("xml"),
        F.coalesce("bad_code_list", F.lit(False)).alias("bad_code_list")))


def coverage_section_of(t) -> DataFrame:
    """Per profile with a shown location: ``xml`` of the coverage section and
    ``bad_code_list`` when one of its lists could not be read."""
    return render_coverage(*coverage_location_parts(t))


def coverage_section_xml(spark: SparkSession, source: str) -> DataFrame:
    """The coverage section as XML per profile: shown locations with nested
    product authorizations, the Balston flag and blank placeholders.  ``ok``
    is false, and ``xml`` null, when the text holds characters XML cannot
    carry."""
    out = coverage_section_of(tables(spark, source))
    ok = xml.xml_safe(F.col("xml"))
    return out.select("ProfileID", F.when(ok, F.col("xml")).alias("xml"), "bad_code_list", ok.alias("ok"))
