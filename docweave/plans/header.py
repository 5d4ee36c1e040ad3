"""Contract information and signer sections.

The header of an agreement document carries 25 fields per profile.  Each
part below is its own job (and its own test), and ``contract_header``
joins them on the profile key.  Parts that aggregate authorizations share
one rollup, and the small master tables are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions import codes, fields
from docweave.plans import common
from docweave.schemas import CODE_LIST_COLUMNS
from docweave.sources.tables import tables

# Fixed contract values printed on every agreement.
CONTRACT_TYPE = "Distribution Agreement"
CONTRACT_TERM = "3 years"
CUSTOMER_TYPE = "Indirect Customer"

# Header element names, in document order.
HEADER_FIELDS = [
    "GroupName", "ProfileID", "GroupNameAbbreviated", "ParentDistributorName",
    "ParentDistributorNumber", "ParentDistributorStreetAddress", "ParentDistributorStreetAddress2",
    "ParentDistributorCity", "ParentDistributorState", "DistributorShareholders",
    "ParentDistributorZipCode", "ParentDistributorCountry", "ParentDistributorGeographicRegion",
    "ParentDistributorSalesRegion", "ContractType", "ContractSubType", "EffectiveDate",
    "ContractTerm", "ExpiryDate", "Platform", "Technology", "ReportingType", "CustomerType",
    "AllTradeAreas", "AgreementRequestSummary",
]


# ---------------------------------------------------------------- group names

def group_names_of(t) -> DataFrame:
    g = t.small("group_master").select(F.col("GroupId").alias("GroupID"), F.col("FullName"),
                                       F.col("GroupName").alias("GroupNameAbbreviated"))
    return (t.profiles.join(g, "GroupID", "inner")
            .select("ProfileID", F.col("FullName").alias("GroupName"), "GroupNameAbbreviated"))


def group_names(spark: SparkSession, source: str) -> DataFrame:
    """Full and abbreviated business-group name of each profile with a known group."""
    return group_names_of(tables(spark, source))


GROUP_NAMES_SQL = """
SELECT p.ProfileID, g.FullName AS GroupName, g.GroupName AS GroupNameAbbreviated
FROM agreement_profiles p JOIN group_master g ON p.GroupID = g.GroupId
"""


# ------------------------------------------------------ headquarters address

def headquarters_address_of(t) -> DataFrame:
    hq = common.headquarters(t)
    return (t.profiles.join(hq, "ProfileID", "inner").select(
        "ProfileID", "LocationID",
        F.col("DistParentName").alias("ParentDistributorName"),
        F.col("DistParentNumber").alias("ParentDistributorNumber"),
        F.col("ShipStreet1").alias("StreetAddress"), F.col("ShipStreet2").alias("StreetAddress2"),
        F.col("ShipCity").alias("City"), F.col("ShipStateName").alias("State"),
        F.col("ShipPostalCode").alias("ZipCode"), F.col("ShipCountry").alias("Country"),
        F.col("GlobalRegion").alias("ParentDistributorGeographicRegion"), "ReportingType",
        F.lit(CONTRACT_TYPE).alias("ContractType"), F.lit(CONTRACT_TERM).alias("ContractTerm"),
        F.lit(CUSTOMER_TYPE).alias("CustomerType")))


def headquarters_address(spark: SparkSession, source: str) -> DataFrame:
    """Each profile with its headquarters address, regions and contract constants
    (one row per headquarters location)."""
    return headquarters_address_of(tables(spark, source))


HEADQUARTERS_ADDRESS_SQL = f"""
SELECT p.ProfileID, l.LocationID, p.DistParentName AS ParentDistributorName,
  p.DistParentNumber AS ParentDistributorNumber, l.ShipStreet1 AS StreetAddress,
  l.ShipStreet2 AS StreetAddress2, l.ShipCity AS City, l.ShipStateName AS State,
  l.ShipPostalCode AS ZipCode, l.ShipCountry AS Country,
  p.GlobalRegion AS ParentDistributorGeographicRegion, p.ReportingType,
  '{CONTRACT_TYPE}' AS ContractType, '{CONTRACT_TERM}' AS ContractTerm, '{CUSTOMER_TYPE}' AS CustomerType
FROM agreement_profiles p JOIN profile_locations l ON p.ProfileID = l.ProfileID
WHERE l.IsHeadQuarterLocation = 1
"""


# ---------------------------------------------------------- territory regions

def territory_regions_of(t) -> DataFrame:
    hq = common.headquarters(t).select("ProfileID", "LocationID", "ShipPostalCode")
    terr = t.small("territories")
    return (hq.join(terr, F.col("ShipPostalCode") == F.col("ZipCode"), "inner")
            .select("ProfileID", "LocationID", "ZipCode", "INDRegion", "EMRegion",
                    fields.labelled_regions(F.col("INDRegion"), F.col("EMRegion"), "region_labels" in t.options)
                    .alias("ParentDistributorSalesRegion")))


def territory_regions(spark: SparkSession, source: str, *options: str) -> DataFrame:
    """Sales regions of each headquarters postal code, labelled as on the contract."""
    return territory_regions_of(tables(spark, source, *options))


TERRITORY_REGIONS_SQL = """
SELECT l.ProfileID, l.LocationID, t.ZipCode, t.INDRegion, t.EMRegion,
  'Ind: ' || concat_ws(', EM: ', t.INDRegion, t.EMRegion) AS ParentDistributorSalesRegion
FROM profile_locations l JOIN territories t ON l.ShipPostalCode = t.ZipCode
WHERE l.IsHeadQuarterLocation = 1
"""


# --------------------------------------------------------------- owner names

def owner_line(df: DataFrame) -> DataFrame:
    return df.select("ProfileID", fields.join_names(
        [F.col("DistOwnerInfo1"), F.col("DistOwnerInfo2"), F.col("DistOwnerInfo3")])
        .alias("DistributorShareholders"))


def owner_names(spark: SparkSession, source: str) -> DataFrame:
    """Distributor shareholders line: owners joined by '; ' without placeholders."""
    return owner_line(tables(spark, source).profiles)


OWNER_NAMES_SQL = """
SELECT ProfileID, coalesce(array_to_string(list_filter([DistOwnerInfo1, DistOwnerInfo2, DistOwnerInfo3],
  lambda v: v IS NOT NULL AND v <> '' AND v NOT IN ('Null', 'NA', 'None')), '; '), '') AS DistributorShareholders
FROM agreement_profiles
"""


# ------------------------------------------------ authorization-based parts

def authorization_counts(spark: SparkSession, source: str) -> DataFrame:
    """Per profile with a parent number: authorizations whose code is simple (1),
    not simple (0) or unknown (null); a count of none is null."""
    t = tables(spark, source)
    roll = common.profile_code_rollup(t)
    return (t.profiles.filter(F.col("DistParentNumber").isNotNull()).select("ProfileID")
            .join(roll, "ProfileID", "left").select("ProfileID", "total_0", "total_1", "total_null"))


_PROFILE_AUTHS_SQL = """
pa AS (
  SELECT lp.ProfileID, c.AuthSimple, c.AuthPlatform, c.TechnologyTeam
  FROM location_products lp LEFT JOIN auth_codes c ON lp.AuthCodeID = c.AuthCodeId
  WHERE lp.ProfileID IN (SELECT ProfileID FROM profile_locations)
)"""

AUTHORIZATION_COUNTS_SQL = f"""
WITH {_PROFILE_AUTHS_SQL},
agg AS (
  SELECT ProfileID,
    CAST(sum(CASE WHEN AuthSimple = 0 THEN 1 END) AS BIGINT) AS total_0,
    CAST(sum(CASE WHEN AuthSimple = 1 THEN 1 END) AS BIGINT) AS total_1,
    CAST(sum(CASE WHEN AuthSimple IS NULL THEN 1 END) AS BIGINT) AS total_null
  FROM pa GROUP BY ProfileID)
SELECT p.ProfileID, a.total_0, a.total_1, a.total_null
FROM agreement_profiles p LEFT JOIN agg a ON p.ProfileID = a.ProfileID
WHERE p.DistParentNumber IS NOT NULL
"""


def subtype_column(roll_any_main, has_parent):
    return (F.when(~has_parent, F.lit(None).cast("string"))
             .when(F.coalesce(roll_any_main, F.lit(True)), F.lit("Omni Main"))
             .otherwise(F.lit("Omni Simplified")))


def contract_subtype(spark: SparkSession, source: str) -> DataFrame:
    """'Omni Main' unless every authorization of the profile is simple."""
    t = tables(spark, source)
    roll = common.profile_code_rollup(t)
    return (t.profiles.join(roll, "ProfileID", "left").select(
        "ProfileID", subtype_column(F.col("any_main"), F.col("DistParentNumber").isNotNull())
        .alias("ContractSubType")))


CONTRACT_SUBTYPE_SQL = f"""
WITH {_PROFILE_AUTHS_SQL},
agg AS (SELECT ProfileID, bool_or(AuthSimple IS NULL OR AuthSimple = 0) AS any_main FROM pa GROUP BY ProfileID)
SELECT p.ProfileID,
  CASE WHEN p.DistParentNumber IS NULL THEN NULL
       WHEN coalesce(a.any_main, true) THEN 'Omni Main' ELSE 'Omni Simplified' END AS ContractSubType
FROM agreement_profiles p LEFT JOIN agg a ON p.ProfileID = a.ProfileID
"""


def _platform_visible(t) -> DataFrame:
    """Profiles with a location not hidden from the platform rule (null shows)."""
    return (t.locations.filter(~F.col("HideLocFromContract").eqNullSafe(1))
            .select("ProfileID").distinct().withColumn("platform_visible", F.lit(True)))


def platform_column(em, ind, has_parent, visible):
    em = F.coalesce(em, F.lit(False))
    ind = F.coalesce(ind, F.lit(False))
    label = (F.when(em & ind, F.lit("Engine Mobile, Industrial"))
              .when(em, F.lit("Engine Mobile")).when(ind, F.lit("Industrial")))
    return F.when(has_parent & F.coalesce(visible, F.lit(False)), label)


def platform_label(spark: SparkSession, source: str, *options: str) -> DataFrame:
    """Engine Mobile, Industrial, both or none, from the profile's code platforms."""
    return platform_label_of(tables(spark, source, *options))


def platform_label_of(t) -> DataFrame:
    roll = common.profile_code_rollup(t)
    return (t.profiles.join(roll, "ProfileID", "left").join(_platform_visible(t), "ProfileID", "left")
            .select("ProfileID", platform_column(F.col("has_engine_mobile"), F.col("has_industrial"),
                                                 F.col("DistParentNumber").isNotNull(),
                                                 F.col("platform_visible")).alias("Platform")))


PLATFORM_LABEL_SQL = f"""
WITH {_PROFILE_AUTHS_SQL},
agg AS (SELECT ProfileID,
    coalesce(bool_or(lower(rtrim(AuthPlatform)) = 'engine mobile'), false) AS em,
    coalesce(bool_or(lower(rtrim(AuthPlatform)) = 'industrial'), false) AS ind
  FROM pa GROUP BY ProfileID),
vis AS (SELECT DISTINCT ProfileID FROM profile_locations WHERE HideLocFromContract IS DISTINCT FROM 1)
SELECT p.ProfileID,
  CASE WHEN p.DistParentNumber IS NULL OR p.ProfileID NOT IN (SELECT ProfileID FROM vis) THEN NULL
       WHEN a.em AND a.ind THEN 'Engine Mobile, Industrial'
       WHEN a.em THEN 'Engine Mobile' WHEN a.ind THEN 'Industrial' END AS Platform
FROM agreement_profiles p LEFT JOIN agg a ON p.ProfileID = a.ProfileID
"""


def technology_column(teams, has_parent):
    return F.when(has_parent & (F.size(teams) > 0), F.array_join(F.array_sort(teams), "; "))


def technology_teams(spark: SparkSession, source: str) -> DataFrame:
    """Distinct technology teams of the profile's codes, sorted, joined by '; '."""
    t = tables(spark, source)
    roll = common.profile_code_rollup(t)
    return (t.profiles.join(roll, "ProfileID", "left").select(
        "ProfileID", technology_column(F.col("teams"), F.col("DistParentNumber").isNotNull())
        .alias("Technology")))


TECHNOLOGY_TEAMS_SQL = f"""
WITH {_PROFILE_AUTHS_SQL},
agg AS (SELECT ProfileID, string_agg(DISTINCT TechnologyTeam, '; ' ORDER BY TechnologyTeam) AS teams
        FROM pa WHERE TechnologyTeam IS NOT NULL GROUP BY ProfileID)
SELECT p.ProfileID, CASE WHEN p.DistParentNumber IS NOT NULL THEN a.teams END AS Technology
FROM agreement_profiles p LEFT JOIN agg a ON p.ProfileID = a.ProfileID
"""


# ------------------------------------------------------------ request history

def latest_request(spark: SparkSession, source: str) -> DataFrame:
    """Newest request of each profile in the history, with its type and summary."""
    return common.latest_requests(tables(spark, source)).select(
        "ProfileID", "InstanceID", "CreatedOn", "RequestType", "AgreementRequestSummary")


LATEST_REQUEST_SQL = """
SELECT ProfileID, InstanceID, CreatedOn, RequestType, AgreementReqSummary AS AgreementRequestSummary
FROM (SELECT *, row_number() OVER (PARTITION BY ProfileID
        ORDER BY CreatedOn DESC NULLS LAST, InstanceID DESC) AS rn FROM request_history)
WHERE rn = 1
"""


def renewal_dates_of(t) -> DataFrame:
    latest = common.latest_requests(t).select("ProfileID", "RequestType")
    has_hq = common.headquarters(t).select("ProfileID").distinct().withColumn("has_hq", F.lit(True))
    show = (F.col("RequestType").isNotNull() & ~F.col("RequestType").contains("Agreement Renewal")
            & F.coalesce(F.col("has_hq"), F.lit(False)))
    return (t.profiles.join(latest, "ProfileID", "left").join(has_hq, "ProfileID", "left").select(
        "ProfileID",
        F.when(show, F.coalesce(fields.us_date(F.col("EffectiveDate")), F.lit(""))).otherwise(F.lit(""))
        .alias("EffectiveDate"),
        F.when(show, F.coalesce(fields.us_date(F.col("AgreementExpDate")), F.lit(""))).otherwise(F.lit(""))
        .alias("ExpiryDate")))


def renewal_dates(spark: SparkSession, source: str) -> DataFrame:
    """Contract dates as MM/dd/yyyy, blanked for renewals, for profiles without
    history and for profiles without a headquarters."""
    return renewal_dates_of(tables(spark, source))


RENEWAL_DATES_SQL = f"""
WITH latest AS ({LATEST_REQUEST_SQL}),
hq AS (SELECT DISTINCT ProfileID FROM profile_locations WHERE IsHeadQuarterLocation = 1),
x AS (SELECT p.*, l.RequestType,
        (l.RequestType IS NOT NULL AND NOT contains(l.RequestType, 'Agreement Renewal')
         AND p.ProfileID IN (SELECT ProfileID FROM hq)) AS show_dates
      FROM agreement_profiles p LEFT JOIN latest l ON p.ProfileID = l.ProfileID)
SELECT ProfileID,
  CASE WHEN show_dates THEN coalesce(strftime(EffectiveDate, '%m/%d/%Y'), '') ELSE '' END AS EffectiveDate,
  CASE WHEN show_dates THEN coalesce(strftime(AgreementExpDate, '%m/%d/%Y'), '') ELSE '' END AS ExpiryDate
FROM x
"""


def format_request_times(spark: SparkSession, source: str) -> DataFrame:
    """Request times as ISO 8601 text (fractional seconds only when present)
    and as MM/dd/yyyy, once per request."""
    h = tables(spark, source).history
    return (h.groupBy("InstanceID").agg(F.max("CreatedOn").alias("CreatedOn")).select(
        "InstanceID", fields.iso_timestamp(F.col("CreatedOn")).alias("created_iso"),
        fields.us_date(F.col("CreatedOn")).alias("created_us")))


FORMAT_REQUEST_TIMES_SQL = """
SELECT InstanceID,
  CASE WHEN microsecond(CreatedOn) % 1000000 = 0 THEN strftime(CreatedOn, '%Y-%m-%dT%H:%M:%S')
       ELSE strftime(CreatedOn, '%Y-%m-%dT%H:%M:%S.%f') END AS created_iso,
  strftime(CreatedOn, '%m/%d/%Y') AS created_us
FROM (SELECT InstanceID, max(CreatedOn) AS CreatedOn FROM request_history GROUP BY InstanceID)
"""


# --------------------------------------------------------------- trade areas

def pooled_trade_areas(t) -> DataFrame:
    """Per profile: the ``ranges`` of its three trade-area lists over all its
    authorizations, and whether any of those lists, or any list at all, is bad.
    The three lists of a row are pooled by joining them with ',' (null lists add
    nothing; the joined list is bad exactly when one of them is).

    Distinct (profile, integer) pairs are combined on the map side and folded into
    runs, so no row ever holds all integers of a profile.
    """
    pooled = codes.concat_code_lists(F.col("TradeAreaCodes"), F.col("TAEXCTradeAreaCodes"),
                                     F.col("TANonEXCTradeAreaCodes"))
    every_list = codes.concat_code_lists(*[F.col(c) for c in CODE_LIST_COLUMNS])
    rows = t.auths.select("ProfileID", codes.parse_code_list(pooled).alias("ints"),
                          codes.code_list_is_bad(pooled).alias("bad"),
                          codes.code_list_is_bad(every_list).alias("bad_any"))
    # Lists are read once: both results start from these pairs.
    pairs = (rows.select("ProfileID", "bad", "bad_any", F.explode_outer("ints").alias("code"))
             .groupBy("ProfileID", "code").agg(F.bool_or("bad").alias("bad"), F.bool_or("bad_any").alias("bad_any")))
    flags = pairs.groupBy("ProfileID").agg(F.bool_or("bad").alias("bad"), F.bool_or("bad_any").alias("bad_any"))
    return flags.join(codes.grouped_ranges(pairs, ["ProfileID"], "code", "ranges"), "ProfileID", "left")


def all_trade_areas_of(t) -> DataFrame:
    out = t.profiles.select("ProfileID").join(pooled_trade_areas(t), "ProfileID", "left")
    bad = F.coalesce(F.col("bad"), F.lit(False))
    return out.select("ProfileID", F.when(~bad, F.coalesce(F.col("ranges"), F.lit(""))).alias("AllTradeAreas"),
                      bad.alias("bad_code_list"))


def all_trade_areas(spark: SparkSession, source: str) -> DataFrame:
    """Every trade area of a profile, pooled from its three trade-area lists
    and folded into ranges."""
    return all_trade_areas_of(tables(spark, source))


_POOLED_SQL = "(" + " || ".join(
    f"coalesce(CASE WHEN NOT {codes.DUCK_BAD.format(c=c)} THEN {codes.DUCK_INTS.format(c=c)} END, [])"
    for c in ["TradeAreaCodes", "TAEXCTradeAreaCodes", "TANonEXCTradeAreaCodes"]) + ")"
_POOLED_BAD_SQL = " OR ".join(codes.DUCK_BAD.format(c=c)
                              for c in ["TradeAreaCodes", "TAEXCTradeAreaCodes", "TANonEXCTradeAreaCodes"])

ALL_TRADE_AREAS_SQL = f"""
WITH rows AS (SELECT ProfileID, {_POOLED_SQL} AS ints, ({_POOLED_BAD_SQL}) AS bad FROM location_products),
agg AS (SELECT ProfileID, bool_or(bad) AS bad,
          list_sort(list_distinct(flatten(list(ints)))) AS s FROM rows GROUP BY ProfileID)
SELECT p.ProfileID,
  CASE WHEN coalesce(a.bad, false) THEN NULL ELSE coalesce({codes.duck_ranges('a.s')}, '') END AS AllTradeAreas,
  coalesce(a.bad, false) AS bad_code_list
FROM agreement_profiles p LEFT JOIN agg a ON p.ProfileID = a.ProfileID
"""


# ----------------------------------------------------------------- signer

def signer_block_of(t, issuer_name: str, issuer_title: str, issuer_email: str) -> DataFrame:
    return t.profiles.select("ProfileID", "SignerName", "SignerTitle", "SignerEmail",
                             F.lit(issuer_name).alias("IssuerName"),
                             F.lit(issuer_title).alias("IssuerTitle"),
                             F.lit(issuer_email).alias("IssuerEmail"))


# Default signer of the issuing company; deployments pass their own.
DEFAULT_ISSUER = ("Contract Administrator", "Director, Distribution", "contracts@example.com")


def signer_block(spark: SparkSession, source: str, issuer_name: str = DEFAULT_ISSUER[0],
                 issuer_title: str = DEFAULT_ISSUER[1], issuer_email: str = DEFAULT_ISSUER[2]) -> DataFrame:
    """Distributor signer fields and the issuing company's signer parameters."""
    return signer_block_of(tables(spark, source), issuer_name, issuer_title, issuer_email)


SIGNER_BLOCK_SQL = f"""
SELECT ProfileID, SignerName, SignerTitle, SignerEmail, '{DEFAULT_ISSUER[0]}' AS IssuerName,
  '{DEFAULT_ISSUER[1]}' AS IssuerTitle, '{DEFAULT_ISSUER[2]}' AS IssuerEmail
FROM agreement_profiles
"""


# --------------------------------------------------------- header cardinality

def header_cardinality_of(t) -> DataFrame:
    hq = common.headquarters(t).select("ProfileID", "ShipPostalCode")
    terr = t.small("territories").select("ZipCode")
    hq_rows = hq.groupBy("ProfileID").agg(F.count(F.lit(1)).alias("hq_rows"))
    terr_rows = (hq.join(terr, F.col("ShipPostalCode") == F.col("ZipCode"), "inner")
                 .groupBy("ProfileID").agg(F.count(F.lit(1)).alias("territory_rows")))
    out = (t.profiles.select("ProfileID").join(hq_rows, "ProfileID", "left")
           .join(terr_rows, "ProfileID", "left")
           .select("ProfileID", F.coalesce("hq_rows", F.lit(0)).cast("bigint").alias("hq_rows"),
                   F.coalesce("territory_rows", F.lit(0)).cast("bigint").alias("territory_rows")))
    return (out.filter((F.col("hq_rows") != 1) | (F.col("territory_rows") > 1))
            .withColumn("problem", F.when(F.col("hq_rows") == 0, "no_headquarters")
                        .when(F.col("hq_rows") > 1, "several_headquarters")
                        .otherwise("several_territories")))


def header_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Profiles whose header would not be exactly one row, with the reason."""
    return header_cardinality_of(tables(spark, source))


HEADER_CARDINALITY_SQL = """
WITH hq AS (SELECT ProfileID, ShipPostalCode FROM profile_locations WHERE IsHeadQuarterLocation = 1),
c AS (SELECT p.ProfileID,
        (SELECT count(*) FROM hq WHERE hq.ProfileID = p.ProfileID) AS hq_rows,
        (SELECT count(*) FROM hq JOIN territories t ON hq.ShipPostalCode = t.ZipCode
          WHERE hq.ProfileID = p.ProfileID) AS territory_rows
      FROM agreement_profiles p)
SELECT ProfileID, CAST(hq_rows AS BIGINT) AS hq_rows, CAST(territory_rows AS BIGINT) AS territory_rows,
  CASE WHEN hq_rows = 0 THEN 'no_headquarters' WHEN hq_rows > 1 THEN 'several_headquarters'
       ELSE 'several_territories' END AS problem
FROM c WHERE hq_rows <> 1 OR territory_rows > 1
"""


# ------------------------------------------------------------ whole header

def location_facts(t) -> DataFrame:
    """One row per profile with a location: count, platform visibility,
    headquarters count and the headquarters with the lowest LocationID.
    One shuffle of the locations serves every header part that reads them."""
    loc = t.locations
    hq = F.col("IsHeadQuarterLocation") == 1
    address = F.struct("LocationID", "ShipStreet1", "ShipStreet2", "ShipCity", "ShipStateName", "ShipPostalCode",
                       "ShipCountry")
    return loc.groupBy("ProfileID").agg(
        F.count(F.lit(1)).alias("locations"),
        F.bool_or(~F.col("HideLocFromContract").eqNullSafe(1)).alias("platform_visible"),
        F.count(F.when(hq, 1)).alias("hq_rows"),
        F.min(F.when(hq, address)).alias("hq"))


def authorization_facts(t) -> DataFrame:
    """Per profile over all its authorization rows: the code rollup
    (simplicity counts, platforms, teams) joined with the pooled trade-area
    ranges and their bad flags.  Two lean aggregations -- one over rows,
    one over exploded integers -- each combined map-side."""
    roll = common.profile_code_rollup(t, require_location=False)
    return roll.join(pooled_trade_areas(t), "ProfileID", "full")


def territory_by_zip(t) -> DataFrame:
    """Per postal code of the territory master: its rows and region label."""
    return t.territories.groupBy("ZipCode").agg(
        F.count(F.lit(1)).alias("territory_rows"),
        F.min(fields.labelled_regions(F.col("INDRegion"), F.col("EMRegion"), "region_labels" in t.options))
        .alias("ParentDistributorSalesRegion"))


def contract_header_of(t) -> DataFrame:
    """One row per profile: ``ProfileKey``, the 25 header fields (text, null
    where a part is missing), ``problem`` naming why the header is not
    exactly one row (null when it is), and ``bad_code_list`` when any code
    list of the profile's authorizations cannot be read.

    Built from three per-profile aggregates -- locations, authorizations,
    latest request -- joined on ProfileID with the broadcast master tables,
    so the plan shuffles each large table once.
    """
    g = t.small("group_master").select(F.col("GroupId").alias("GroupID"), F.col("FullName").alias("GroupName"),
                                       F.col("GroupName").alias("GroupNameAbbreviated"))
    latest = common.latest_requests(t).select("ProfileID", "RequestType", "AgreementRequestSummary")
    p = t.profiles
    j = (p.join(g, "GroupID", "left").join(location_facts(t), "ProfileID", "left")
         .join(authorization_facts(t), "ProfileID", "left").join(latest, "ProfileID", "left"))
    j = j.join(territory_by_zip(t), F.col("hq.ShipPostalCode") == F.col("ZipCode"), "left")
    has_parent = F.col("DistParentNumber").isNotNull()
    hq_rows = F.coalesce(F.col("hq_rows"), F.lit(0))
    on_hq = hq_rows > 0
    with_locations = F.col("locations").isNotNull()
    owners = fields.join_names([F.col("DistOwnerInfo1"), F.col("DistOwnerInfo2"), F.col("DistOwnerInfo3")])
    show_dates = (F.col("RequestType").isNotNull() & ~F.col("RequestType").contains("Agreement Renewal") & on_hq)
    bad = F.coalesce(F.col("bad"), F.lit(False))

    def from_hq(value):
        return F.when(on_hq, value)

    def date_text(c):
        return F.when(show_dates, F.coalesce(fields.us_date(F.col(c)), F.lit(""))).otherwise(F.lit(""))

    cols = {
        "GroupName": F.col("GroupName"),
        "ProfileID": F.col("ProfileID").cast("string"),
        "GroupNameAbbreviated": F.col("GroupNameAbbreviated"),
        "ParentDistributorName": from_hq(F.col("DistParentName")),
        "ParentDistributorNumber": from_hq(F.col("DistParentNumber")),
        "ParentDistributorStreetAddress": from_hq(F.col("hq.ShipStreet1")),
        "ParentDistributorStreetAddress2": from_hq(F.col("hq.ShipStreet2")),
        "ParentDistributorCity": from_hq(F.col("hq.ShipCity")),
        "ParentDistributorState": from_hq(F.col("hq.ShipStateName")),
        "DistributorShareholders": from_hq(owners),
        "ParentDistributorZipCode": from_hq(F.col("hq.ShipPostalCode")),
        "ParentDistributorCountry": from_hq(F.col("hq.ShipCountry")),
        "ParentDistributorGeographicRegion": from_hq(F.col("GlobalRegion")),
        "ParentDistributorSalesRegion": F.col("ParentDistributorSalesRegion"),
        "ContractType": from_hq(F.lit(CONTRACT_TYPE)),
        "ContractSubType": subtype_column(F.when(with_locations, F.col("any_main")), has_parent),
        "EffectiveDate": date_text("EffectiveDate"),
        "ContractTerm": from_hq(F.lit(CONTRACT_TERM)),
        "ExpiryDate": date_text("AgreementExpDate"),
        "Platform": platform_column(F.col("has_engine_mobile"), F.col("has_industrial"), has_parent,
                                    F.col("platform_visible")),
        "Technology": technology_column(F.when(with_locations, F.col("teams")), has_parent),
        "ReportingType": from_hq(F.col("ReportingType")),
        "CustomerType": from_hq(F.lit(CUSTOMER_TYPE)),
        "AllTradeAreas": F.when(~bad, F.coalesce(F.col("ranges"), F.lit(""))),
        "AgreementRequestSummary": F.col("AgreementRequestSummary"),
    }
    problem = (F.when(hq_rows > 1, F.lit("several_headquarters"))
                .when(F.coalesce(F.col("territory_rows"), F.lit(0)) > 1, F.lit("duplicate_territory"))
                .when(bad, F.lit("bad_code_list")))
    return j.select(F.col("ProfileID").alias("ProfileKey"), *[c.alias(n) for n, c in cols.items()],
                    problem.alias("problem"),
                    F.coalesce(F.col("bad_any"), F.lit(False)).alias("bad_code_list"))


def contract_header(spark: SparkSession, source: str) -> DataFrame:
    """The 25-field contract information section per profile, with ``problem``
    set for profiles whose header cannot be built as one row."""
    return contract_header_of(tables(spark, source))
