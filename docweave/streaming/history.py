"""Latest request per profile, maintained over the request history read as
a stream.

State lives in the streaming aggregation (``max`` of an ordered struct per
profile, kept in the checkpointed state store); each micro-batch writes the
profiles it changed, and readers merge the changes since the last whole state.
Because the merge is a max, a late row with an older CreatedOn can never
replace a newer one, replayed copies change nothing, and a restart from the
checkpoint continues with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (LongType, StringType, StructField, StructType, TimestampNTZType)

from docweave import schemas
from docweave.operators.relational import latest_per_key
from docweave.streaming import store


def order():
    """Newest first: a known CreatedOn, then the time, then InstanceID."""
    return [F.col("CreatedOn").isNotNull(), F.col("CreatedOn"), F.col("InstanceID")]


PAYLOAD = ["InstanceID", "CreatedOn", "RequestType", "AgreementReqSummary"]
LATEST = ["InstanceID", "CreatedOn", "RequestType", "AgreementRequestSummary"]

LATEST_SCHEMA = StructType([
    StructField("ProfileID", LongType()), StructField("InstanceID", LongType()),
    StructField("CreatedOn", TimestampNTZType()), StructField("RequestType", StringType()),
    StructField("AgreementRequestSummary", StringType())])


def latest_updates(history_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: the current latest request of every profile."""
    return latest_per_key(history_stream, ["ProfileID"], order(), PAYLOAD).withColumnRenamed(
        "AgreementReqSummary", "AgreementRequestSummary")


def merged(changes: DataFrame) -> DataFrame:
    """The latest of each profile's rows."""
    return latest_per_key(changes, ["ProfileID"], order(), LATEST)


def start_latest_requests(history_stream: DataFrame, checkpoint: str, state: str,
                          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; ``read_latest_requests`` reads what it keeps under ``state``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        store.write_changes(batch, state, LATEST_SCHEMA, merged, batch_id)

    writer = (latest_updates(history_stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_latest_requests(spark: SparkSession, state: str) -> DataFrame:
    """Current latest request per profile: the state after the last batch."""
    return store.state_after(spark, state, LATEST_SCHEMA, merged)


def history_stream_latest(spark: SparkSession, source: str, work_dir: str | None = None) -> DataFrame:
    """Latest request per profile, computed by streaming the request history
    of ``source`` to completion (``availableNow``) and reading the state."""
    checkpoint, state = store.stream_dirs(spark, "history-stream", work_dir)
    stream = store.read_table_stream(spark, source, "request_history", schemas.REQUEST_HISTORY)
    start_latest_requests(stream, checkpoint, state).awaitTermination()
    return read_latest_requests(spark, state)
