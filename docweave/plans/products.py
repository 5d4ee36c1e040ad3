"""Product-family sections: Addendum II (General), Stanadyne and Baldwin.

Shown locations of a profile that hold the same list of codes of one family
form a cohort; the cohort's lowest LocationID represents it, and the
representative's terms are printed once for the whole cohort.  The plan:

1. authorizations x code master (broadcast) -> family per row;
2. x shown locations (shuffle on LocationID) -> per (location, family) the
   numerically sorted code list, repeats kept (the signature);
3. group by (profile, family, signature) -> cohorts with members and
   customer numbers (partial aggregation, so a giant profile is combined
   map-side);
4. representative's own authorization rows x the distinct divisions of
   each code -> detail rows.  Divisions are taken distinct per code from
   the product master first, so the product fan-out (up to hundreds of
   products per code) never multiplies the authorization rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.functions import fields
from docweave.operators.relational import ranked
from docweave.plans import common
from docweave.session import new_work_dir
from docweave.sources.tables import tables

FAMILIES = ["General", "Stanadyne", "Baldwin"]
# Addendum II leaves out this division (trailing blanks and case ignored).
EXCLUDED_DIVISION = "engine mobile aftermarket"


# ------------------------------------------------------------ routing

def family_routing(spark: SparkSession, source: str) -> DataFrame:
    """Product family section of each authorization code."""
    return common.codes_by_id(tables(spark, source)).select(
        F.col("AuthCodeID").alias("AuthCodeId"), "Category", "family")


_FAMILY_SQL = """CASE WHEN {c} IS NULL THEN NULL
  WHEN starts_with(lower({c}), 'stanadyne') THEN 'Stanadyne'
  WHEN starts_with(lower({c}), 'baldwin') THEN 'Baldwin' ELSE 'General' END"""

FAMILY_ROUTING_SQL = f"SELECT AuthCodeId, Category, {_FAMILY_SQL.format(c='Category')} AS family FROM auth_codes"


# ------------------------------------------------------------ signatures

def family_authorizations(t) -> DataFrame:
    """Authorization rows with a known code of some family."""
    c = common.codes_by_id(t).filter(F.col("family").isNotNull()).select("AuthCodeID", "Category", "family")
    return t.location_auths.join(c, "AuthCodeID", "inner")


def signatures_of(t) -> DataFrame:
    """Per (shown location, family): ProfileID of the location, ShipDistNumber,
    the sorted code list as array and as text."""
    shown = common.shown_locations(t).select("LocationID", "ProfileID", "ShipDistNumber")
    fa = family_authorizations(t).select("LocationID", "AuthCodeID", "family")
    return (fa.join(shown, "LocationID", "inner")
            .groupBy("LocationID", "family")
            .agg(F.first("ProfileID").alias("ProfileID"), F.first("ShipDistNumber").alias("ShipDistNumber"),
                 F.array_sort(F.collect_list("AuthCodeID")).alias("codes"))
            .withColumn("signature", F.array_join(F.col("codes"), ",")))


def location_signatures(spark: SparkSession, source: str) -> DataFrame:
    """Per shown location and family, the ordered list of codes it holds."""
    return signatures_of(tables(spark, source)).select("ProfileID", "LocationID", "family", "signature")


_SIGNATURES_SQL = f"""
fam AS (SELECT AuthCodeId, Category, {_FAMILY_SQL.format(c='Category')} AS family FROM auth_codes),
sig AS (SELECT l.ProfileID, l.LocationID, l.ShipDistNumber, f.family,
          string_agg(CAST(lp.AuthCodeID AS VARCHAR), ',' ORDER BY lp.AuthCodeID) AS signature
        FROM profile_locations l JOIN location_products lp ON l.LocationID = lp.LocationID
        JOIN fam f ON lp.AuthCodeID = f.AuthCodeId
        WHERE l.HideLocFromContract = 0 AND f.family IS NOT NULL
        GROUP BY l.ProfileID, l.LocationID, l.ShipDistNumber, f.family)"""

LOCATION_SIGNATURES_SQL = f"WITH {_SIGNATURES_SQL} SELECT ProfileID, LocationID, family, signature FROM sig"


# ---------------------------------------------------------------- cohorts

def cohorts_of(t) -> DataFrame:
    """One row per (ProfileID, family, signature): representative, members,
    member_ids, CustomerNumber and the signature's codes."""
    return t.derived("cohorts", lambda: _cohorts(t))


def _cohorts(t) -> DataFrame:
    sig = signatures_of(t)
    members = F.array_sort(F.collect_list(F.struct("LocationID", "ShipDistNumber")))
    c = (sig.groupBy("ProfileID", "family", "signature")
         .agg(F.min("LocationID").alias("representative"), F.count(F.lit(1)).alias("members"),
              members.alias("m"), F.first("codes").alias("codes")))
    return c.select("ProfileID", "family", "signature", "representative", "members",
                    F.transform("m", lambda x: x["LocationID"]).alias("member_ids"),
                    F.array_join(F.transform("m", lambda x: x["ShipDistNumber"]), ",").alias("CustomerNumber"), "codes")


def cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Cohorts: a profile's shown locations holding the same codes of one family,
    ranked by their representatives."""
    found = cohorts_of(tables(spark, source)).drop("codes")
    return ranked(found, ["ProfileID", "family"], "representative", "cohort_rank", new_work_dir(spark, "cohorts"))


_COHORTS_SQL = _SIGNATURES_SQL + """,
coh AS (SELECT ProfileID, family, signature, min(LocationID) AS representative, count(*) AS members,
          list(LocationID ORDER BY LocationID) AS member_ids,
          coalesce(string_agg(ShipDistNumber, ',' ORDER BY LocationID), '') AS CustomerNumber
        FROM sig GROUP BY ProfileID, family, signature),
cohr AS (SELECT *, CAST(row_number() OVER (PARTITION BY ProfileID, family ORDER BY representative) AS INTEGER)
           AS cohort_rank FROM coh)"""

COHORTS_SQL = f"WITH {_COHORTS_SQL} SELECT * FROM cohr"


def cohort_size_distribution(spark: SparkSession, source: str) -> DataFrame:
    """How many cohorts of each size every family forms."""
    c = cohorts_of(tables(spark, source))
    return (c.groupBy("family", "members").agg(F.count(F.lit(1)).alias("cohorts"))
            .withColumn("locations", F.col("cohorts") * F.col("members")))


COHORT_SIZE_DISTRIBUTION_SQL = f"""
WITH {_COHORTS_SQL}
SELECT family, members, count(*) AS cohorts, count(*) * members AS locations FROM coh GROUP BY family, members
"""


def section_presence(spark: SparkSession, source: str) -> DataFrame:
    """Which product sections each profile with a shown location will carry."""
    t = tables(spark, source)
    shown = common.shown_locations(t).select("ProfileID", "LocationID")
    fam = common.codes_by_id(t).select("AuthCodeID", "family")
    per_loc = (t.auths.select("LocationID", "AuthCodeID").join(fam, "AuthCodeID", "inner")
               .groupBy("LocationID").agg(
                   F.bool_or(F.col("family") == "General").alias("g"),
                   F.bool_or(F.col("family") == "Stanadyne").alias("s"),
                   F.bool_or(F.col("family") == "Baldwin").alias("b")))
    return (shown.join(per_loc, "LocationID", "left").groupBy("ProfileID").agg(
        F.count(F.lit(1)).alias("shown_locations"),
        F.coalesce(F.bool_or("g"), F.lit(False)).alias("general"),
        F.coalesce(F.bool_or("s"), F.lit(False)).alias("stanadyne"),
        F.coalesce(F.bool_or("b"), F.lit(False)).alias("baldwin")))


SECTION_PRESENCE_SQL = f"""
WITH fam AS (SELECT AuthCodeId, {_FAMILY_SQL.format(c='Category')} AS family FROM auth_codes),
per_loc AS (SELECT lp.LocationID, bool_or(f.family = 'General') AS g, bool_or(f.family = 'Stanadyne') AS s,
              bool_or(f.family = 'Baldwin') AS b
            FROM location_products lp JOIN fam f ON lp.AuthCodeID = f.AuthCodeId GROUP BY lp.LocationID)
SELECT l.ProfileID, count(*) AS shown_locations, coalesce(bool_or(g), false) AS general,
  coalesce(bool_or(s), false) AS stanadyne, coalesce(bool_or(b), false) AS baldwin
FROM profile_locations l LEFT JOIN per_loc p ON l.LocationID = p.LocationID
WHERE l.HideLocFromContract = 0 GROUP BY l.ProfileID
"""


# ------------------------------------------------------------- products

def expand_products(spark: SparkSession, source: str) -> DataFrame:
    """Every authorization paired with every product of its code.

    The product master is broadcast (size checked), so the heavily skewed
    fan-out of the busiest code happens map-side with no shuffle at all.
    """
    t = tables(spark, source)
    p = t.small("product_codes").withColumnRenamed("ProdAuthID", "AuthCodeID")
    return (t.auths.select("ProfileID", "LocationID", "AuthCodeID").join(p, "AuthCodeID", "inner")
            .select("ProfileID", "LocationID", "AuthCodeID", "ProdCode", "ProdName", "ProdDivPrint"))


EXPAND_PRODUCTS_SQL = """
SELECT lp.ProfileID, lp.LocationID, lp.AuthCodeID, p.ProdCode, p.ProdName, p.ProdDivPrint
FROM location_products lp JOIN product_codes p ON p.ProdAuthID = lp.AuthCodeID
"""


def code_divisions(t) -> DataFrame:
    """Distinct divisions per code of the product master (a code without
    products has no row)."""
    return (t.small("product_codes").select(F.col("ProdAuthID").alias("AuthCodeID"), "ProdDivPrint")
            .distinct())


def prints_in_addendum(division: Column) -> Column:
    """Whether Addendum II lists products of a division."""
    return division.isNotNull() & (F.lower(F.rtrim(division)) != EXCLUDED_DIVISION)


def detail_rows(t) -> DataFrame:
    """Detail rows of every family at once, one row per distinct printed detail.

    The representative's authorization rows (those carrying the cohort's
    ProfileID) are joined with the distinct divisions of their code, and the
    family's field rules are applied by a ``family`` switch, so the three
    sections share one cohort plan and one pass over the authorizations:

    * General: division not null and not Engine Mobile Aftermarket;
      classification is the second path segment; nulls print as '-'.
    * Stanadyne: division, category, pricing and access cleaned of tier
      prefixes and 'No'; nulls print as '-'.
    * Baldwin: values as stored; the group rebate flag becomes text.
    """
    return t.derived("details", lambda: _detail_rows(t))


def _detail_rows(t) -> DataFrame:
    c = cohorts_of(t).select("ProfileID", "family", F.col("representative").alias("LocationID"),
                             "representative", "CustomerNumber")
    rows = (family_authorizations(t).join(c, ["ProfileID", "LocationID", "family"], "inner")
            .join(code_divisions(t), "AuthCodeID", "inner"))
    fam, div = F.col("family"), F.col("ProdDivPrint")
    general, stan = fam == "General", fam == "Stanadyne"
    rows = rows.filter(~general | prints_in_addendum(div))
    cat = F.col("Category")
    whole = "whole_value" in t.options
    # The printed text of a group rebate is never null.
    rebate_shown = (fam != "Baldwin") | F.col("GroupRebate").isNotNull() if "rebate_flag" in t.options else F.lit(True)
    return rows.select(
        "ProfileID", "family", "representative", "CustomerNumber", "AuthCodeID",
        F.when(general, fields.dash_if_null(div)).when(stan, fields.clean_term(div, whole)).otherwise(div)
        .alias("Division"),
        F.when(general, fields.dash_if_null(cat)).when(stan, fields.clean_term(cat, whole)).otherwise(cat)
        .alias("ProductAuthorizations"), *printed_terms(whole), rebate_shown.alias("rebate_shown")).distinct()


def printed_terms(whole_value: bool = False) -> list[Column]:
    """The terms of an authorization row as the section of its ``family`` prints them."""
    general, stan, bald = (F.col("family") == f for f in FAMILIES)
    return [
        F.when(general, fields.dash_if_null(fields.path_segment(F.col("Classfication")))).alias("Classification"),
        F.when(general, fields.dash_if_null(F.col("DiscountLevel")))
        .when(stan, fields.clean_term(F.col("Pricing"), whole_value)).otherwise(F.col("Pricing")).alias("Pricing"),
        F.when(stan, fields.clean_term(F.col("PromotionalAccess"), whole_value)).when(bald, F.col("PromotionalAccess"))
        .alias("PromotionalAccess"),
        F.when(bald, fields.flag_label(F.col("GroupRebate"))).alias("GroupRebate"),
        F.when(bald, F.col("MonthlyRebate")).alias("MonthlyRebate")]


def general_details_of(t) -> DataFrame:
    return detail_rows(t).filter(F.col("family") == "General").select(
        "ProfileID", "representative", "CustomerNumber", "AuthCodeID", "Division",
        "ProductAuthorizations", "Classification", "Pricing")


def general_addendum(spark: SparkSession, source: str) -> DataFrame:
    """Addendum II details per General-family cohort and code."""
    return general_details_of(tables(spark, source))


_REP_SQL = _COHORTS_SQL + """,
fam_lp AS (SELECT lp.*, f.Category, f.family FROM location_products lp JOIN fam f ON lp.AuthCodeID = f.AuthCodeId),
rep AS (SELECT c.ProfileID, c.family, c.representative, c.CustomerNumber, lp.AuthCodeID, lp.Category,
          lp.Classfication, lp.DiscountLevel, lp.Pricing, lp.PromotionalAccess, lp.GroupRebate, lp.MonthlyRebate,
          d.ProdDivPrint
        FROM coh c JOIN fam_lp lp ON lp.LocationID = c.representative AND lp.ProfileID = c.ProfileID
          AND lp.family = c.family
        JOIN (SELECT DISTINCT ProdAuthID, ProdDivPrint FROM product_codes) d ON d.ProdAuthID = lp.AuthCodeID)"""

_SEGMENT_SQL = r"""CASE WHEN regexp_matches(Classfication, '^(?:[^/\\]|\\.)*/', 's')
  THEN regexp_extract(Classfication, '^(?:[^/\\]|\\.)*/((?:[^/\\]|\\.)*\\?)', 1, 's') ELSE Classfication END"""

_GENERAL_SQL = _REP_SQL + f""",
gen AS (SELECT DISTINCT ProfileID, representative, CustomerNumber, AuthCodeID,
          coalesce(ProdDivPrint, '-') AS Division, coalesce(Category, '-') AS ProductAuthorizations,
          coalesce({_SEGMENT_SQL}, '-') AS Classification, coalesce(DiscountLevel, '-') AS Pricing
        FROM rep WHERE family = 'General' AND ProdDivPrint IS NOT NULL
          AND lower(rtrim(ProdDivPrint)) <> '{EXCLUDED_DIVISION}')"""

GENERAL_ADDENDUM_SQL = f"WITH {_GENERAL_SQL} SELECT * FROM gen"


def general_products_of(t) -> DataFrame:
    keys = general_details_of(t).select("ProfileID", "representative", "AuthCodeID").distinct()
    p = t.small("product_codes").withColumnRenamed("ProdAuthID", "AuthCodeID")
    return keys.join(p, "AuthCodeID", "inner").select(
        "ProfileID", "representative", "AuthCodeID", F.col("ProdCode").alias("ProductCode"),
        F.col("ProdName").alias("ProductCodeDescription"))


def general_addendum_products(spark: SparkSession, source: str) -> DataFrame:
    """Products listed under each General-family cohort code of Addendum II."""
    return general_products_of(tables(spark, source))


GENERAL_ADDENDUM_PRODUCTS_SQL = f"""
WITH {_GENERAL_SQL}
SELECT k.ProfileID, k.representative, k.AuthCodeID, p.ProdCode AS ProductCode, p.ProdName AS ProductCodeDescription
FROM (SELECT DISTINCT ProfileID, representative, AuthCodeID FROM gen) k
JOIN product_codes p ON p.ProdAuthID = k.AuthCodeID
"""


def tiered_details_of(t) -> DataFrame:
    return detail_rows(t).filter(F.col("family") == "Stanadyne").select(
        "ProfileID", "representative", "CustomerNumber", "AuthCodeID", "Division",
        "ProductAuthorizations", "Pricing", "PromotionalAccess")


def tiered_pricing_section(spark: SparkSession, source: str, *options: str) -> DataFrame:
    """Stanadyne details per cohort and code, with cleaned pricing text."""
    return tiered_details_of(tables(spark, source, *options))


def _clean_sql(c):
    return f"coalesce(replace(regexp_replace({c}, 'Tier.\\d\\D', '', 'g'), 'No', '-'), '-')"


TIERED_PRICING_SECTION_SQL = f"""
WITH {_REP_SQL}
SELECT DISTINCT ProfileID, representative, CustomerNumber, AuthCodeID,
  {_clean_sql('ProdDivPrint')} AS Division, {_clean_sql('Category')} AS ProductAuthorizations,
  {_clean_sql('Pricing')} AS Pricing, {_clean_sql('PromotionalAccess')} AS PromotionalAccess
FROM rep WHERE family = 'Stanadyne'
"""


def with_display_flags(d: DataFrame) -> DataFrame:
    """Baldwin column-display flags, judged on the printed values."""
    return d.select("*", F.col("Pricing").isNotNull().alias("Show_Pricing_Column"),
                    F.col("PromotionalAccess").isNotNull().alias("Show_PromotionalAccess_Column"),
                    F.col("rebate_shown").alias("Show_GroupRebate_Column")).drop("rebate_shown")


def rebate_details_of(t) -> DataFrame:
    return with_display_flags(detail_rows(t).filter(F.col("family") == "Baldwin").select(
        "ProfileID", "representative", "CustomerNumber", "AuthCodeID", "Division",
        "ProductAuthorizations", "Pricing", "PromotionalAccess", "GroupRebate", "MonthlyRebate", "rebate_shown"))


def rebate_section(spark: SparkSession, source: str, *options: str) -> DataFrame:
    """Baldwin details per cohort and code, with rebates and display flags."""
    return rebate_details_of(tables(spark, source, *options))


REBATE_SECTION_SQL = f"""
WITH {_REP_SQL}
SELECT *, Pricing IS NOT NULL AS Show_Pricing_Column, PromotionalAccess IS NOT NULL AS Show_PromotionalAccess_Column,
  GroupRebate IS NOT NULL AS Show_GroupRebate_Column
FROM (SELECT DISTINCT ProfileID, representative, CustomerNumber, AuthCodeID, ProdDivPrint AS Division,
        Category AS ProductAuthorizations, Pricing, PromotionalAccess,
        CASE WHEN GroupRebate = 1 THEN 'Yes - See Group Program Detail' ELSE '-' END AS GroupRebate, MonthlyRebate
      FROM rep WHERE family = 'Baldwin')
"""


def cohort_term_mismatches_of(t) -> DataFrame:
    """Members of a cohort whose terms for a code differ from the representative's.

    Divisions and category belong to the code, so two locations print the same
    details exactly when their sets of printed terms are equal; codes that print
    nothing are left out first.  Each location is compared with its representative
    only, never with the other members.
    """
    signatures = signatures_of(t)
    cohort = ["ProfileID", "family", "signature"]
    heads = signatures.groupBy(*cohort).agg(F.min("LocationID").alias("representative"),
                                            F.count("*").alias("members")).where("members > 1").drop("members")
    members = signatures.select(*cohort, "LocationID").join(heads, cohort).drop("signature")
    printed = code_divisions(t).groupBy("AuthCodeID").agg(
        F.coalesce(F.bool_or(prints_in_addendum(F.col("ProdDivPrint"))), F.lit(False)).alias("in_addendum"))
    rows = (family_authorizations(t).withColumnRenamed("ProfileID", "holder").join(printed, "AuthCodeID")
            .where((F.col("family") != "General") | F.col("in_addendum")))
    # Only rows that name the location's own profile are printed.
    own = F.when(F.col("holder") == F.col("ProfileID"), F.struct(*printed_terms()))
    terms = (members.join(rows, ["LocationID", "family"])
             .groupBy("ProfileID", "family", "representative", "LocationID", "AuthCodeID")
             .agg(F.array_sort(F.collect_set(own)).alias("terms")))
    first = terms.where("LocationID = representative").select(
        "representative", "family", "AuthCodeID", F.col("terms").alias("expected"))
    return (terms.where("LocationID <> representative").join(first, ["representative", "family", "AuthCodeID"])
            .where("terms <> expected")
            .select("ProfileID", "family", "representative", "LocationID", "AuthCodeID"))


def cohort_term_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Locations whose document states wrong terms, as it prints their representative's."""
    return cohort_term_mismatches_of(tables(spark, source))


COHORT_TERM_MISMATCHES_SQL = f"""
WITH {_COHORTS_SQL},
member AS (SELECT s.ProfileID, s.family, c.representative, s.LocationID
           FROM sig s JOIN coh c ON s.ProfileID = c.ProfileID AND s.family = c.family AND s.signature = c.signature),
held AS (SELECT DISTINCT m.*, lp.AuthCodeID FROM member m JOIN location_products lp ON lp.LocationID = m.LocationID
         JOIN fam f ON f.AuthCodeId = lp.AuthCodeID AND f.family = m.family),
detail AS (SELECT DISTINCT m.LocationID, m.family, lp.AuthCodeID, CASE m.family
             WHEN 'General' THEN CAST([ProdDivPrint, coalesce({_SEGMENT_SQL}, '-'), coalesce(DiscountLevel, '-')] AS VARCHAR[])
             WHEN 'Stanadyne' THEN [{_clean_sql('ProdDivPrint')}, {_clean_sql('Pricing')}, {_clean_sql('PromotionalAccess')}]
             ELSE [ProdDivPrint, Pricing, PromotionalAccess, CAST(coalesce(GroupRebate = 1, false) AS VARCHAR), MonthlyRebate]
             END AS printed
           FROM member m JOIN location_products lp ON lp.LocationID = m.LocationID AND lp.ProfileID = m.ProfileID
           JOIN fam f ON f.AuthCodeId = lp.AuthCodeID AND f.family = m.family
           JOIN product_codes p ON p.ProdAuthID = lp.AuthCodeID
           WHERE m.family <> 'General' OR (ProdDivPrint IS NOT NULL AND lower(rtrim(ProdDivPrint)) <> '{EXCLUDED_DIVISION}')),
printed AS (SELECT LocationID, family, AuthCodeID, list(printed ORDER BY CAST(printed AS VARCHAR)) AS details
            FROM detail GROUP BY LocationID, family, AuthCodeID)
SELECT h.ProfileID, h.family, h.representative, h.LocationID, h.AuthCodeID FROM held h
LEFT JOIN printed a ON a.LocationID = h.LocationID AND a.family = h.family AND a.AuthCodeID = h.AuthCodeID
LEFT JOIN printed b ON b.LocationID = h.representative AND b.family = h.family AND b.AuthCodeID = h.AuthCodeID
WHERE h.LocationID <> h.representative AND CAST(a.details AS VARCHAR) IS DISTINCT FROM CAST(b.details AS VARCHAR)
"""
