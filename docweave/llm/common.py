"""Helpers the corpus operators share: written intermediates, row numbers and compressed texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.session import new_work_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# monotonically_increasing_id holds the partition above this many bits.
ROW_BITS = 33


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{source.rstrip('/')}/documents.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files every executor can reach: nothing is
    computed twice, and a lost executor costs only the tasks it was running.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name``: each row's position from 0 in the order of ``order``.

    Rows are range-partitioned and sorted where they land, so no task sees
    more than its share; only one count per partition is gathered.
    """
    spread = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = saved(spread.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumn("_part", F.shiftright("_at", ROW_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    position = F.col("_start") + F.col("_at").bitwiseAND((1 << ROW_BITS) - 1)
    return rows.join(F.broadcast(starts), "_part").withColumn(name, position).drop("_part", "_start", "_at")


def compressed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``body`` (the compressed text: less to shuffle) and ``others`` if ``docs`` has it."""
    keep = [c for c in docs.columns if c == "others"]

    def run(batches):
        for batch in batches:
            texts = [x.as_buffer() if x.is_valid else pa.py_buffer(b"") for x in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([t.size for t in texts], pa.int64()),
                 pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary()), *batch.columns[2:]],
                names=["doc_id", "n_bytes", "body", *keep])

    schema = T.StructType().add("doc_id", "long").add("n_bytes", "long").add("body", "binary")
    return docs.select("doc_id", "text", *keep).mapInArrow(
        run, T.StructType([*schema.fields, *[docs.schema[c] for c in keep]]))


def expand(size: int, body: bytes) -> bytes:
    """The bytes of a compressed text."""
    return pa.decompress(body, size, "zstd", asbytes=True) if size else b""
