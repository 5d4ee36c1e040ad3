"""Streaming form of the queue run.

Queue entries arrive as a stream.  Each micro-batch takes the keys of its
pending entries plus the keys that earlier batches could not build and that are
due again, builds their documents, and writes documents, rejects and the
still-pending keys under its batch id.  A key waits longer after each failure, so
documents that can't be built don't slow down every batch.  The
queue stream itself carries no aggregation state; the pending set is the
written table of the previous batch, so a restart from the checkpoint
resumes exactly where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from docweave import schemas
from docweave.plans import documents, workflow
from docweave.sources.tables import AgreementTables, tables
from docweave.streaming import store

KEYS = StructType([StructField("ProfileID", LongType()), StructField("BusinessGroup", StringType())])
PENDING = StructType([*KEYS, StructField("failures", IntegerType()), StructField("due", LongType())])
# The wait stops growing here.
MOST_FAILURES = 8
DOCS = StructType([StructField("ProfileID", LongType()), StructField("BusinessGroup", StringType()),
                   StructField("file_name", StringType()), StructField("xml", StringType())])


def start_queue_documents(queue_stream: DataFrame, t: AgreementTables, state: str,
                          checkpoint: str, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    spark = t.spark

    def sink(batch: DataFrame, batch_id: int) -> None:
        new_keys = (workflow.pending_rows(batch).filter(F.col("BusinessGroup").isin(*workflow.BUILDERS))
                    .select("ProfileID", "BusinessGroup"))
        # A replayed batch starts from what was pending before it, as the first time.
        pending = store.read_between(spark, f"{state}/pending", PENDING, batch_id - 1, batch_id - 1)
        due = F.col("due") <= batch_id
        asked = new_keys.withColumn("failures", F.lit(0)).unionByName(pending.where(due).drop("due"))
        keys = asked.groupBy("ProfileID", "BusinessGroup").agg(F.max("failures").alias("failures"))
        store.write_batch(keys, f"{state}/keys", batch_id)
        keys = spark.read.parquet(store.batch_path(f"{state}/keys", batch_id))
        cand = documents.document_candidates(documents.KeyedTables(t.fresh(), keys=keys), keys)
        store.write_batch(cand, f"{state}/candidates", batch_id)
        cand = spark.read.parquet(store.batch_path(f"{state}/candidates", batch_id))
        store.write_batch(cand.filter(F.size("reasons") == 0).drop("reasons"), f"{state}/documents", batch_id)
        # A key waits one batch after its first failure, then two, four and so on, unless it is asked for again.
        failures = F.least(F.col("failures") + 1, F.lit(MOST_FAILURES))
        failed = cand.where(F.size("reasons") > 0).join(keys, ["ProfileID", "BusinessGroup"]).select(
            "ProfileID", "BusinessGroup", failures.alias("failures"),
            (F.lit(batch_id) + F.pow(F.lit(2), failures - 1)).cast("long").alias("due"))
        waiting = pending.where(~due).join(keys, ["ProfileID", "BusinessGroup"], "left_anti")
        store.write_batch(failed.unionByName(waiting), f"{state}/pending", batch_id)

    writer = queue_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_built_documents(spark: SparkSession, state: str) -> DataFrame:
    """Latest built document per file name across all batches."""
    docs = store.read_batches(spark, f"{state}/documents", DOCS)
    best = F.max(F.struct(store.BATCH_COLUMN, "ProfileID", "BusinessGroup", "xml")).alias("d")
    return docs.groupBy("file_name").agg(best).select(
        "d.ProfileID", "d.BusinessGroup", "file_name", "d.xml", F.col(f"d.{store.BATCH_COLUMN}").alias("batch_id"))


def queue_stream_documents(spark: SparkSession, source: str, work_dir: str | None = None) -> DataFrame:
    """Documents built by streaming the work queue of ``source`` to completion."""
    checkpoint, state = store.stream_dirs(spark, "queue-stream", work_dir)
    stream = store.read_table_stream(spark, source, "work_queue", schemas.WORK_QUEUE)
    start_queue_documents(stream, tables(spark, source), state, checkpoint).awaitTermination()
    return read_built_documents(spark, state)
