"""Streaming jobs equal their batch forms, across restarts, late rows and
replayed batches."""

from __future__ import annotations

import os
import tempfile

from conftest import assert_same_rows, data_dir
from docweave import schemas
from docweave.plans import header, workflow
from docweave.sources.tables import tables
from docweave.streaming import history, queue, store


def _drop(spark, df, folder, table, part):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}-{part}.dir")
    src = [f for f in os.listdir(f"{folder}/{table}-{part}.dir") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/{table}-{part}.dir/{src}", f"{folder}/{table}{part}.parquet")


def test_history_stream_survives_restart_late_rows_and_replays(spark):
    work = tempfile.mkdtemp(prefix="hist-")
    incoming = f"{work}/incoming"
    os.makedirs(incoming)
    t = tables(spark, data_dir("odd"))
    h = t.history
    early = h.filter("InstanceID % 2 = 0")
    late = h.filter("InstanceID % 2 = 1")
    _drop(spark, early, incoming, "request_history", "-1")
    stream = store.read_table_stream(spark, incoming, "request_history", schemas.REQUEST_HISTORY)
    checkpoint, state = f"{work}/cp", f"{work}/state"
    history.start_latest_requests(stream, checkpoint, state).awaitTermination()
    # A stop and restart, then the odd rows arrive late together with a
    # replayed copy of the first file.
    _drop(spark, late, incoming, "request_history", "-2")
    _drop(spark, early, incoming, "request_history", "-3")
    stream = store.read_table_stream(spark, incoming, "request_history", schemas.REQUEST_HISTORY)
    history.start_latest_requests(stream, checkpoint, state).awaitTermination()
    got = history.read_latest_requests(spark, state)
    assert_same_rows(got, data_dir("odd"), header.LATEST_REQUEST_SQL)


def test_queue_stream_builds_pending_keys(spark):
    source = data_dir("odd")
    work = tempfile.mkdtemp(prefix="queue-")
    got = queue.queue_stream_documents(spark, source, work_dir=work)
    names = {r.file_name for r in got.collect()}
    pending = workflow.pending_work_of(tables(spark, source).queue).filter("BusinessGroup = 'PFG'")
    expected = {r.file_name for r in pending.collect()}
    assert names and names <= expected
