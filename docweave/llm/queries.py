"""The corpus operators applied to the whole tables of a folder.

Every function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm import bpe, classlm, hilbert, lines, nearest, packing, rules, simhash, sketch, suffixes
from docweave.llm.common import read_documents


def curve_shards(spark: SparkSession, source: str) -> DataFrame:
    """Documents in eight shards cut from a Hilbert curve over language, source and size."""
    return hilbert.document_shards(read_documents(spark, source))


def token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Token count of each document and digests of its ids and of their decoding."""
    return bpe.round_trip_digests(read_documents(spark, source), bpe.read_vocabulary())


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Every document's place in the training sequences."""
    return packing.pack_documents(read_documents(spark, source), bpe.read_vocabulary())


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Counts of each document and whether the quality rules keep it."""
    return rules.quality_verdicts(read_documents(spark, source))


def edited_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Sketch fingerprints of each document, compared with an edited version and with the next document."""
    return sketch.version_fingerprints(read_documents(spark, source))


def repeated_line_runs(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the runs of lines that an earlier place has."""
    return lines.without_repeated_lines(read_documents(spark, source), deleted="n_deleted")


def class_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Probability of each document under a class model; a seventh of the documents is held out from it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = classlm.score_texts(read_documents(spark, source), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Each document's fingerprint and the first document of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, source))
    hexadecimal = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return groups.select("doc_id", hexadecimal.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What is left of each document without the passages that an earlier place has."""
    cut = suffixes.without_repeats(read_documents(spark, source))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["start"])
    return cut.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding."""
    vectors = spark.read.parquet(f"{source.rstrip('/')}/embeddings.parquet").withColumnRenamed("embedding", "vector")
    return nearest.nearest_rows(vectors, F.col("vec_id") % 100 == 0)
