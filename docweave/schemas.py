"""Declared schemas of the agreement source tables.

Jobs read every table under these schemas instead of inferring types, so a
database extract, a Parquet folder and a record file all yield the same
columns.  Postal codes and distributor numbers stay strings (they carry
letters and leading zeros).
"""

from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, T = StringType(), IntegerType(), LongType(), DateType(), TimestampNTZType()

GROUP_MASTER = _schema(("GroupId", I), ("FullName", S), ("GroupName", S))

AUTH_CODES = _schema(("AuthCodeId", I), ("Category", S), ("AuthSimple", I),
                     ("AuthPlatform", S), ("TechnologyTeam", S))

PRODUCT_CODES = _schema(("ProdAuthID", I), ("ProdCode", S), ("ProdName", S), ("ProdDivPrint", S))

TERRITORIES = _schema(("ZipCode", S), ("INDRegion", S), ("EMRegion", S))

AGREEMENT_PROFILES = _schema(
    ("ProfileID", L), ("GroupID", I), ("DistParentName", S), ("DistParentNumber", S),
    ("DistOwnerInfo1", S), ("DistOwnerInfo2", S), ("DistOwnerInfo3", S), ("GlobalRegion", S),
    ("ReportingType", S), ("EffectiveDate", D), ("AgreementExpDate", D), ("SignerName", S),
    ("SignerTitle", S), ("SignerEmail", S))

PROFILE_LOCATIONS = _schema(
    ("LocationID", L), ("ProfileID", L), ("ShipDistNumber", S), ("ShipName", S),
    ("ShipStreet1", S), ("ShipStreet2", S), ("ShipCity", S), ("ShipStateName", S),
    ("ShipPostalCode", S), ("ShipCountry", S), ("IsHeadQuarterLocation", I),
    ("HideLocFromContract", I))

# Comma-separated integer code lists carried by each authorization.
CODE_LIST_COLUMNS = ["TradeAreaCodes", "TAEXCTradeAreaCodes", "TANonEXCTradeAreaCodes",
                     "TAEXCStateIDS", "TANonEXCStateIDS"]

LOCATION_PRODUCTS = _schema(
    ("ProfileID", L), ("LocationID", L), ("AuthCodeID", I),
    *[(c, S) for c in CODE_LIST_COLUMNS],
    ("Classfication", S), ("DiscountLevel", S), ("Pricing", S), ("PromotionalAccess", S),
    ("GroupRebate", I), ("MonthlyRebate", S))

REQUEST_HISTORY = _schema(("InstanceID", L), ("ProfileID", L), ("CreatedOn", T),
                          ("RequestType", S), ("AgreementReqSummary", S))

WORK_QUEUE = _schema(("QueueID", L), ("ProfileID", L), ("BusinessGroup", S), ("Status", S),
                     ("CreatedOn", T))

DELIVERY_RECEIPTS = _schema(("ReceiptID", L), ("ProfileID", L), ("FileName", S),
                            ("http_status", I), ("reason", S), ("body", S), ("ReceivedAt", T))

DOCUMENT_ARCHIVE = _schema(("DocumentID", L), ("file_name", S), ("xml", S), ("written_at", T),
                           ("run_id", S))

TABLES = {
    "group_master": GROUP_MASTER,
    "auth_codes": AUTH_CODES,
    "product_codes": PRODUCT_CODES,
    "territories": TERRITORIES,
    "agreement_profiles": AGREEMENT_PROFILES,
    "profile_locations": PROFILE_LOCATIONS,
    "location_products": LOCATION_PRODUCTS,
    "request_history": REQUEST_HISTORY,
    "work_queue": WORK_QUEUE,
    "delivery_receipts": DELIVERY_RECEIPTS,
    "document_archive": DOCUMENT_ARCHIVE,
}

# Master tables keep their size whatever the volume of agreements; both bounds
# are checked before any of them is broadcast.
MASTER_TABLE_BYTE_BOUND = 100_000_000
MASTER_TABLE_ROW_BOUND = {
    "group_master": 10_000,
    "auth_codes": 100_000,
    "product_codes": 1_000_000,
    "territories": 1_000_000,
}
