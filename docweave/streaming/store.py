"""Batch-keyed tables written from ``foreachBatch``.

``foreachBatch`` runs at least once per batch id, so every write goes to
the folder of its batch id and overwrites only that folder: a replayed
batch rewrites the same rows instead of adding copies.  Readers combine the
batch folders with an order-insensitive merge (a max per key), so the
result does not depend on how rows were split into batches.

A state of one row per key grows by changes: each batch writes only the keys it
changed, and every ``MERGE_EVERY``-th one writes the whole state.  So a batch costs
what it changes, and no reader needs more than the last ``MERGE_EVERY`` batches.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docweave.session import new_work_dir, text_writer

BATCH_COLUMN = "batch_id"
MERGE_EVERY = 32


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    text_writer(df).mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batch folders under ``root`` with a ``batch_id`` column; empty when
    nothing was written yet."""
    from pyspark.sql.types import LongType, StructField
    full = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType(), True)])
    try:
        return spark.read.schema(full).parquet(root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def last_batch(spark: SparkSession, root: str, schema: StructType) -> int:
    """The number of the latest batch under ``root``; -1 if there is none.

    Batches are told by their files, so one that wrote no rows counts too.
    """
    files = read_batches(spark, root, schema).inputFiles()
    return max((int(x) for file in files for x in re.findall(rf"{BATCH_COLUMN}=(\d+)", file)), default=-1)


def read_between(spark: SparkSession, root: str, schema: StructType, first: int, last: int) -> DataFrame:
    """The rows of the batches ``first`` to ``last``; no other folder is looked at."""
    paths = [batch_path(root, i) for i in range(max(first, 0), last + 1)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def newest_batch(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The rows of the latest batch."""
    last = last_batch(spark, root, schema)
    return read_between(spark, root, schema, last, last)


def state_after(spark: SparkSession, root: str, schema: StructType, merge: Callable[[DataFrame], DataFrame],
                batch_id: int | None = None) -> DataFrame:
    """The state after ``batch_id``, or after the latest batch: the last whole state with all changes since.

    ``merge`` keeps one row for each key, whatever the order of its rows.
    """
    last = last_batch(spark, root, schema) if batch_id is None else batch_id
    return merge(read_between(spark, root, schema, last - last % MERGE_EVERY if last > 0 else 0, last))


def write_changes(changes: DataFrame, root: str, schema: StructType, merge: Callable[[DataFrame], DataFrame],
                  batch_id: int) -> None:
    """Write the keys that a batch changed, or the whole state where it is due."""
    if batch_id % MERGE_EVERY == 0:
        before = state_after(changes.sparkSession, root, schema, merge, batch_id - 1)
        changes = merge(before.unionByName(changes))
    write_batch(changes, root, batch_id)


def stream_dirs(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    """(checkpoint folder, state folder) of a stream under ``work_dir`` or a
    fresh folder under the shared checkpoint root."""
    root = work_dir or new_work_dir(spark, name)
    return f"{root}/checkpoint", f"{root}/state"


def read_table_stream(spark: SparkSession, folder: str, table: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table: ``<folder>/<table>.parquet``, a
    file or a folder of part files, and others named ``<table>*.parquet`` that
    are added to ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")
