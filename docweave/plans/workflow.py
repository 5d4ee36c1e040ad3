"""Document work queue: pending work, routing, reconciliation, run report
and the status transitions after a build.

A queue row is pending when its status, trailing blanks removed, reads
``new`` in any case.  Status changes never update the queue in place: each
job returns a new snapshot, and ``write_snapshot`` stores it beside the one
being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions import fields
from docweave.session import new_work_dir
from docweave.sources.tables import tables

NEW = "new"
BUILT = "XML Format Completed"
SENT = "Sent to DocuSign"
ERROR = "Error"

# Business groups that have a document builder.
BUILDERS = ["PFG"]


def pending_rows(queue: DataFrame) -> DataFrame:
    return queue.filter(fields.status_is(F.col("Status"), NEW))


def pending_work_of(queue: DataFrame) -> DataFrame:
    """One row per distinct (BusinessGroup, ProfileID) among pending entries."""
    return (pending_rows(queue).groupBy("BusinessGroup", "ProfileID")
            .agg(F.count(F.lit(1)).alias("entries"), F.min("CreatedOn").alias("first_queued"))
            .select("ProfileID", "BusinessGroup",
                    fields.document_name(F.col("BusinessGroup"), F.col("ProfileID")).alias("file_name"),
                    "entries", "first_queued"))


def pending_work(spark: SparkSession, source: str) -> DataFrame:
    """Pending document requests, one per business group and profile."""
    return pending_work_of(tables(spark, source).queue)


_PENDING_SQL = "pend AS (SELECT * FROM work_queue WHERE lower(rtrim(Status)) = 'new')"

PENDING_WORK_SQL = f"""
WITH {_PENDING_SQL}
SELECT ProfileID, BusinessGroup, BusinessGroup || '_' || CAST(ProfileID AS VARCHAR) || '.xml' AS file_name,
  count(*) AS entries, min(CreatedOn) AS first_queued
FROM pend GROUP BY BusinessGroup, ProfileID
"""


def route_by_group(spark: SparkSession, source: str) -> DataFrame:
    """Pending keys per business group and whether the group has a builder."""
    q = pending_rows(tables(spark, source).queue)
    return (q.groupBy("BusinessGroup").agg(F.countDistinct("ProfileID").alias("pending_keys"))
            .withColumn("has_builder", F.coalesce(F.col("BusinessGroup").isin(*BUILDERS), F.lit(False))))


ROUTE_BY_GROUP_SQL = f"""
WITH {_PENDING_SQL}
SELECT BusinessGroup, count(DISTINCT ProfileID) AS pending_keys, coalesce(BusinessGroup = 'PFG', false) AS has_builder
FROM pend GROUP BY BusinessGroup
"""


def missing_documents_of(work: DataFrame, documents: DataFrame) -> DataFrame:
    """Pending pairs whose expected document name is absent from ``documents``
    (a frame with ``file_name``); a null group is always missing."""
    names = documents.select("file_name").distinct()
    keys = work.select("ProfileID", "BusinessGroup", "file_name")
    return keys.join(names, "file_name", "left_anti").select("ProfileID", "BusinessGroup", "file_name")


def missing_documents(spark: SparkSession, source: str) -> DataFrame:
    """Reconciliation: pending keys with no document in the store."""
    t = tables(spark, source)
    return missing_documents_of(pending_work_of(t.queue), t.archive)


MISSING_DOCUMENTS_SQL = f"""
WITH {_PENDING_SQL},
k AS (SELECT DISTINCT ProfileID, BusinessGroup, BusinessGroup || '_' || CAST(ProfileID AS VARCHAR) || '.xml' AS file_name
      FROM pend)
SELECT * FROM k WHERE file_name IS NULL OR file_name NOT IN (SELECT file_name FROM document_archive)
"""


def run_report_of(work: DataFrame, documents: DataFrame) -> DataFrame:
    """Exactly one row: pending, built and missing keys, and success.

    Only counts travel to the single result row; the names of missing
    documents stay a distributed table (``missing_documents_of``) that a
    run writes beside its report.
    """
    names = documents.select("file_name").distinct().withColumn("built", F.lit(True))
    k = work.select("ProfileID", "BusinessGroup", "file_name").join(names, "file_name", "left")
    built = F.coalesce(F.col("built"), F.lit(False))
    agg = k.agg(F.count(F.lit(1)).alias("pending_keys"), F.count(F.when(built, 1)).alias("built_keys"))
    return agg.select("pending_keys", "built_keys",
                      (F.col("pending_keys") - F.col("built_keys")).alias("missing_keys"),
                      (F.col("pending_keys") == F.col("built_keys")).alias("success"))


def run_report(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """One-row summary of a run against the document store.  The names of
    missing documents are written beside it as the table ``missing``."""
    t = tables(spark, source)
    folder, work = folder or new_work_dir(spark, "run-report"), pending_work_of(t.queue)
    write_snapshot(missing_documents_of(work, t.archive), f"{folder}/missing")
    return run_report_of(work, t.archive)


RUN_REPORT_SQL = f"""
WITH {_PENDING_SQL},
k AS (SELECT DISTINCT ProfileID, BusinessGroup, BusinessGroup || '_' || CAST(ProfileID AS VARCHAR) || '.xml' AS file_name
      FROM pend),
b AS (SELECT count(*) AS pending_keys,
        count(*) FILTER (WHERE file_name IN (SELECT file_name FROM document_archive)) AS built_keys FROM k)
SELECT pending_keys, built_keys, pending_keys - built_keys AS missing_keys, pending_keys = built_keys AS success FROM b
"""


def built_profiles(documents: DataFrame) -> DataFrame:
    """Profile keys that have a written document (any group), from file names."""
    return (documents.select(fields.built_key(F.col("file_name")).alias("ProfileID"))
            .filter(F.col("ProfileID").isNotNull()).distinct())


def mark_built_status_of(queue: DataFrame, documents: DataFrame) -> DataFrame:
    built = built_profiles(documents).withColumn("built", F.lit(True))
    j = queue.join(built, "ProfileID", "left")
    change = F.coalesce(F.col("built"), F.lit(False)) & F.coalesce(fields.status_is(F.col("Status"), NEW),
                                                                    F.lit(False))
    return j.select("QueueID", "ProfileID", "BusinessGroup",
                    F.when(change, F.lit(BUILT)).otherwise(F.col("Status")).alias("Status"),
                    change.alias("changed"))


def mark_built_status(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """New queue snapshot: pending entries of profiles with a written
    document become 'XML Format Completed'.  Written as the table ``queue``."""
    t = tables(spark, source)
    folder = folder or new_work_dir(spark, "built-status")
    return spark.read.parquet(write_snapshot(mark_built_status_of(t.queue, t.archive), f"{folder}/queue"))


MARK_BUILT_STATUS_SQL = """
WITH built AS (SELECT DISTINCT TRY_CAST(regexp_extract(file_name, '_([0-9]+)\\.xml\\z', 1) AS BIGINT) AS ProfileID
               FROM document_archive WHERE regexp_matches(file_name, '_([0-9]+)\\.xml\\z'))
SELECT QueueID, ProfileID, BusinessGroup,
  CASE WHEN ProfileID IN (SELECT ProfileID FROM built) AND lower(rtrim(Status)) = 'new'
       THEN 'XML Format Completed' ELSE Status END AS Status,
  coalesce(ProfileID IN (SELECT ProfileID FROM built) AND lower(rtrim(Status)) = 'new', false) AS changed
FROM work_queue
"""


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write a queue snapshot as a new table; never over the one being read."""
    df.write.mode("errorifexists").parquet(path)
    return path
