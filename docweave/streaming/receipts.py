"""Delivery status kept current from a stream of receipts.

The streaming aggregation keeps each profile's latest receipt (greatest
ReceivedAt, then ReceiptID) in the state store.  Every micro-batch writes the
profiles whose latest receipt it changed.  The queue's status follows from those
and the queue as it is when read, so entries added since then count, and no batch
rewrites the queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampNTZType

from docweave import schemas
from docweave.plans.delivery import apply_receipts, latest_receipts
from docweave.sources.tables import tables
from docweave.streaming import store

RECEIPT_STATE = StructType([StructField("ProfileID", LongType()), StructField("ReceiptID", LongType()),
                            StructField("ReceivedAt", TimestampNTZType()), StructField("http_status", IntegerType())])


def start_latest_receipts(receipt_stream: DataFrame, checkpoint: str, state: str, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Keep each profile's latest receipt under ``state``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        store.write_changes(batch, state, RECEIPT_STATE, latest_receipts, batch_id)

    writer = (latest_receipts(receipt_stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_status(spark: SparkSession, state: str, queue: DataFrame) -> DataFrame:
    """Every entry of ``queue`` with its status after the receipts so far; unchanged where there are none."""
    return apply_receipts(queue, store.state_after(spark, state, RECEIPT_STATE, latest_receipts))


def receipts_stream_status(spark: SparkSession, source: str, work_dir: str | None = None) -> DataFrame:
    """Status of the queue after streaming every receipt of ``source``."""
    checkpoint, state = store.stream_dirs(spark, "receipts-stream", work_dir)
    stream = store.read_table_stream(spark, source, "delivery_receipts", schemas.DELIVERY_RECEIPTS)
    start_latest_receipts(stream, checkpoint, state).awaitTermination()
    return current_status(spark, state, tables(spark, source).queue)
