"""Load the agreement source tables under their declared schemas.

``AgreementTables`` is the one place jobs get their inputs from.  Each table
is read once per job plan (lazily, so Catalyst prunes columns and pushes
filters into the scan), and the small master tables are broadcast only after
their row count has been checked against a bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave import schemas


def read_parquet_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<source>/<name>.parquet`` under the declared schema of ``name``."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{source.rstrip('/')}/{name}.parquet")


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    dbtable: str | None = None) -> DataFrame:
    """Read a table from a database and cast it to the declared schema.

    Give ``partition_column`` (a numeric key such as ``ProfileID``) with its
    bounds so the read is split into ``num_partitions`` parallel range
    queries instead of one connection pulling the whole table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable or name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    return conform(reader.load(), name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast ``df``'s columns to the declared schema of table ``name``.

    Missing columns become typed nulls, so an extract lacking an optional
    column still feeds the jobs.  Flags that arrive as booleans become 0/1.
    """
    schema = schemas.TABLES[name]
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return df.select(*cols)


# Optional rules, all off unless given.  Each changes what agreements print.
OPTIONS = {
    "visibility": "the platform counts only authorizations at locations that aren't hidden",
    "last": "the Balston flag looks only at the shown location with the greatest LocationID",
    "whole_value": "'No' becomes '-' only where it is a whole Stanadyne value, not inside words",
    "region_labels": "a sales region keeps its own label when it is the only one",
    "rebate_flag": "the group-rebate column is shown only where a group rebate is stored",
    "summarize_all": "exclusive and non-exclusive trade areas are written as ranges too",
}


class AgreementTables:
    """Lazy accessors for every source table of the agreement jobs, and the options in force (see ``OPTIONS``)."""

    def __init__(self, spark: SparkSession, source: str, reader=None, options: frozenset[str] | set[str] = frozenset()):
        unknown = set(options) - set(OPTIONS)
        if unknown:
            raise ValueError(f"no such option: {', '.join(sorted(unknown))}")
        self.options = frozenset(options)
        self.spark = spark
        self.source = source
        self._reader = reader or (lambda name: read_parquet_table(spark, source, name))
        self._frames: dict[str, DataFrame] = {}
        self._small_ok: dict[str, bool] = {}
        self._derived: dict[str, DataFrame] = {}

    def derived(self, name: str, build) -> DataFrame:
        """A derived frame shared by several parts of one plan, built once
        per table set so every consumer holds the same plan."""
        if name not in self._derived:
            self._derived[name] = build()
        return self._derived[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._reader(name)
        return self._frames[name]

    def is_small(self, name: str) -> bool:
        """Whether a master table's rows and bytes are within bound, by one cheap ``limit`` query per table and session."""
        df = self.table(name)
        if name not in self._small_ok:
            bound = schemas.MASTER_TABLE_ROW_BOUND.get(name, 0)
            rows, size = df.limit(bound + 1).agg(
                F.count("*"), F.coalesce(F.sum(F.octet_length(F.concat_ws("", *df.columns))), F.lit(0))).first()
            self._small_ok[name] = rows <= bound and size <= schemas.MASTER_TABLE_BYTE_BOUND
        return self._small_ok[name]

    def small(self, name: str) -> DataFrame:
        """A master table, marked for broadcast when its size is within bound and joined by the usual shuffle otherwise."""
        df = self.table(name)
        return F.broadcast(df) if self.is_small(name) else df

    def fresh(self) -> AgreementTables:
        """The same tables with their files listed anew."""
        return AgreementTables(self.spark, self.source, self._reader, self.options)

    # Authorizations as the sections read them: by location, whatever profile they name.
    location_auths = property(lambda self: self.auths)
    profiles = property(lambda self: self.table("agreement_profiles"))
    groups = property(lambda self: self.table("group_master"))
    locations = property(lambda self: self.table("profile_locations"))
    auths = property(lambda self: self.table("location_products"))
    codes = property(lambda self: self.table("auth_codes"))
    products = property(lambda self: self.table("product_codes"))
    territories = property(lambda self: self.table("territories"))
    history = property(lambda self: self.table("request_history"))
    queue = property(lambda self: self.table("work_queue"))
    receipts = property(lambda self: self.table("delivery_receipts"))
    archive = property(lambda self: self.table("document_archive"))


def tables(spark: SparkSession, source: str, *options: str) -> AgreementTables:
    """The source tables of a folder, as its files are now, with the named options on."""
    return AgreementTables(spark, source, options=set(options))


SOURCE_TABLES = ["agreement_profiles", "group_master", "profile_locations", "location_products",
                 "auth_codes", "product_codes", "territories", "request_history", "work_queue"]


def load_agreement_sources(spark: SparkSession, source: str) -> DataFrame:
    """Load every source table of the document jobs and report what was read.

    One row per table: its name, rows read, number of declared columns and
    the declared schema.  All counts run as one distributed job.
    """
    t = tables(spark, source)
    parts = []
    for name in SOURCE_TABLES:
        schema = schemas.TABLES[name]
        parts.append(t.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.col("rows"),
            F.lit(len(schema.fields)).cast("int").alias("columns"),
            F.lit(schema.simpleString()).alias("schema")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
