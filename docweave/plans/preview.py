"""Looking ahead: what agreements would say under other rules or with today's data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions import fields
from docweave.operators.entries import document_entries
from docweave.operators.relational import union_all
from docweave.plans import coverage, documents, header, products
from docweave.plans.delivery import latest_versions
from docweave.session import new_work_dir
from docweave.sources.tables import AgreementTables, tables

# The part of the agreement that each option changes.
CHANGED_PARTS = {
    "visibility": header.platform_label,
    "last": coverage.balston_flag,
    "whole_value": products.tiered_pricing_section,
    "region_labels": header.territory_regions,
    "rebate_flag": products.rebate_section,
    "summarize_all": coverage.coverage_summary,
}


def option_impact(spark: SparkSession, source: str) -> DataFrame:
    """Profiles whose agreements would change under each option, were it switched on alone.

    Rows of the changed part with and without the option are grouped by all their
    values; a group that has only one side is a change.
    """
    found = []
    for option, part in CHANGED_PARTS.items():
        before, after = part(spark, source), part(spark, source, option)
        sides = before.withColumn("__on", F.lit(False)).unionByName(after.withColumn("__on", F.lit(True)))
        changed = sides.groupBy(*before.columns).agg(F.min("__on").alias("least"), F.max("__on").alias("most")).where("least = most")
        found.append(changed.select(F.lit(option).alias("option"), "ProfileID").distinct())
    return union_all(found)


def preview_of(t: AgreementTables, folder: str) -> DataFrame:
    """Values that occur a different number of times in a stored document and in one built now.

    Only documents that are stored under a name the builder gives are built.
    """
    latest = latest_versions(t.archive).select("file_name", "DocumentID", "xml")
    keys = latest.select(fields.name_key(F.col("file_name")).alias("ProfileID")).where("ProfileID is not null").distinct()
    built = documents.selected_documents(t, keys).join(latest.select("file_name", "DocumentID"), "file_name")
    entries = document_entries(latest.select("DocumentID", "xml")).select("*", F.lit(False).alias("new")).unionByName(
        document_entries(built.select("DocumentID", "xml")).select("*", F.lit(True).alias("new")))
    entries.write.parquet(f"{folder}/entries")
    entries = t.spark.read.parquet(f"{folder}/entries")
    # A document can be compared when both its versions have been read.
    both = entries.groupBy("DocumentID").agg(F.min("new").alias("least"), F.max("new").alias("most")).where("least <> most")
    issuer = [f"{documents.ROOT_TAG}/SignerInformation/{documents.ISSUER_TAG_PREFIX}ContractSigner{part}"
              for part in ("Name", "Title", "Email")]

    def times(new: bool):
        return F.coalesce(F.sum(F.when(F.col("new") == new, F.col("times"))), F.lit(0)).cast("bigint")

    return (entries.where(~F.col("path").isin(issuer)).join(both.select("DocumentID"), "DocumentID", "left_semi")
            .groupBy("DocumentID", "path", "value").agg(times(False).alias("stored"), times(True).alias("current"))
            .where("stored <> current").join(latest.select("file_name", "DocumentID"), "DocumentID")
            .select("file_name", "path", "value", "stored", "current"))


def reissue_preview(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Every value by which a stored agreement differs from one built from today's data."""
    return preview_of(tables(spark, source), folder or new_work_dir(spark, "reissue-preview"))
