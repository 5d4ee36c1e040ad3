"""Cases that go wrong easily: very long lists, odd names, times that clocks
skip, replayed and restarted streams, and what runs write.  All values are
made up for the tests."""

from __future__ import annotations

import json
import os
import shutil
import tempfile
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from docweave import schemas
from docweave.functions import codes, fields
from docweave.plans import  header
from docweave.sources.tables import AgreementTables, tables
from docweave.streaming import history, queue, store


def one(spark, column, **values):
    return spark.createDataFrame([tuple(values.values())], list(values)).select(column).first()[0]


def test_code_lists_of_any_length(spark):
    long = ",".join(map(str, range(100_000)))
    rows = spark.createDataFrame([(1, long), (2, long + ",x")], "id int, codes string")
    parsed = codes.with_ranges(rows.select("id", codes.parse_code_list(F.col("codes")).alias("ints")), "ints", "ranges")
    assert {r.id: (r.ints and len(r.ints), r.ranges) for r in parsed.collect()} == {1: (100_000, "0-99999"), 2: (None, None)}


@pytest.mark.parametrize("text, bad", [
    ("1,2", False), (" 1 , -2 ,,03 ", False), ("", False), (" ", False), ("1,2\n", True), ("5-8", True), ("5 -8", True),
    ("--5", True), ("- 5", True), ("1 2", True), ("-", True), ("x12", True), ("1,\t2", True)])
def test_unreadable_lists(spark, text, bad):
    assert one(spark, codes.code_list_is_bad(F.col("c")), c=text) is bad


def test_document_names(spark):
    rows = spark.createDataFrame([("_5.xml",), ("A_B_6.xml",), ("A_7.xml\n",), ("A_x.xml",)], "n string")
    got = rows.select(fields.name_key(F.col("n")), fields.built_key(F.col("n"))).collect()
    assert [tuple(r) for r in got] == [(None, 5), (6, 6), (None, None), (None, None)]


def test_times_are_not_moved_by_a_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00' AS a, timestamp_ntz'2024-03-10 02:30:00.05' AS b")
        got = rows.select(fields.iso_timestamp(F.col("a")), fields.iso_timestamp(F.col("b"))).first()
        assert tuple(got) == ("2024-03-10T02:30:00", "2024-03-10T02:30:00.050000")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_lone_empty_team_is_a_team(spark):
    rows = spark.createDataFrame([([""],), ([],), (None,)], "t array<string>")
    assert [r[0] for r in rows.select(header.technology_column(F.col("t"), F.lit(True))).collect()] == ["", None, None]


def folder_of_parts(spark, source, *names):
    """The tables of ``source``, those named as folders of several part files."""
    folder = tempfile.mkdtemp(prefix="parts-")
    for file in os.listdir(source):
        if file.removesuffix(".parquet") in names:
            spark.read.parquet(f"{source}/{file}").repartition(3).write.parquet(f"{folder}/{file}")
        else:
            os.symlink(f"{source}/{file}", f"{folder}/{file}")
    return folder


def test_queue_stream_keeps_pending_keys_over_a_replay_and_sees_new_rows(spark):
    work = tempfile.mkdtemp(prefix="queue-")
    source = folder_of_parts(spark, data_dir("odd"), "agreement_profiles")
    t = tables(spark, source)
    profile = queue.read_built_documents(spark, built_once(spark, data_dir("odd"))).first().ProfileID
    others = t.profiles.filter(F.col("ProfileID") != profile)
    others.write.parquet(f"{source}/others")
    shutil.move(f"{source}/agreement_profiles.parquet", f"{source}/held-back")
    shutil.move(f"{source}/others", f"{source}/agreement_profiles.parquet")
    incoming, state, checkpoint = f"{work}/in", f"{work}/state", f"{work}/checkpoint"

    def arrive(number, key):
        row = t.queue.limit(1).select(F.lit(number).cast("bigint").alias("QueueID"), F.lit(key).cast("bigint").alias("ProfileID"),
                                      F.lit("PFG").alias("BusinessGroup"), F.lit("New").alias("Status"), "CreatedOn")
        row.coalesce(1).write.parquet(f"{incoming}/work_queue{number}.parquet")
        stream = store.read_table_stream(spark, incoming, "work_queue", schemas.WORK_QUEUE)
        queue.start_queue_documents(stream, t, state, checkpoint).awaitTermination()
        return {r.ProfileID for r in store.newest_batch(spark, f"{state}/pending", queue.KEYS).collect()}

    assert arrive(1, profile) == {profile}
    assert arrive(2, -1) == {profile, -1}
    os.remove(f"{checkpoint}/commits/1")  # as if the second batch had failed just before its end
    os.path.exists(f"{checkpoint}/commits/.1.crc") and os.remove(f"{checkpoint}/commits/.1.crc")
    assert arrive(3, -2) == {profile, -1, -2}
    t.fresh().profiles.sparkSession.read.parquet(f"{source}/held-back").filter(F.col("ProfileID") == profile).write.mode(
        "append").parquet(f"{source}/agreement_profiles.parquet")
    assert arrive(4, -3) == {-1, -2, -3}
    assert profile in {r.ProfileID for r in queue.read_built_documents(spark, state).collect()}


def built_once(spark, source):
    work = tempfile.mkdtemp(prefix="queue-")
    queue.queue_stream_documents(spark, source, work_dir=work)
    return f"{work}/state"
