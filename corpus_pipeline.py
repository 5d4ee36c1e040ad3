"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, as written to the shared folder,
and all but the last return documents with the same columns:

1. quality rules drop poor documents,
2. runs of lines that an earlier place has are cut,
3. of near-duplicate documents the first stays,
4. passages that an earlier place has are cut; a text with nothing left goes,
5. the rest is encoded and packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm import bpe, lines, packing, rules, simhash, suffixes
from docweave.llm.common import read_documents, saved


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_poor(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    return rules.keep_good(docs)


def cut_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    return sized(lines.without_repeated_lines(docs).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    return simhash.keep_one_of_each(docs, shingle_words=4, most=4)


def cut_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    return sized(suffixes.cut_texts(docs)).where("n_chars > 0")


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    return packing.pack_documents(docs, bpe.read_vocabulary())


STAGES = [
    ("quality rules", drop_poor),
    ("line dedup", cut_lines),
    ("near-duplicates", drop_near_duplicates),
    ("passage dedup", cut_passages),
    ("packing", pack),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = read_documents(spark, source)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source), name.replace(" ", "-"))
    return docs
