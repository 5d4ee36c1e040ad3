"""The whole pipeline on small documents that are made up for the test."""

from __future__ import annotations

import os
import sys

from pyspark.sql import functions as F

from corpus import documents, prose

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_clean_documents_are_packed_once_and_repeats_are_not(spark, tmp_path):
    clean = [prose(i, 150 + i, 5) for i in range(40)]
    passage = prose(99, 70)
    found = clean + clean[:10] + ["junk " * 80, "", None] + [prose(200 + i, 90, 4) + "\n" + passage for i in range(3)]
    documents(spark, found).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {3 * i for i in [*range(40), *range(53, 56)]}
    assert all(r.length > 1 for r in pieces)
    lengths = {r.doc_id: r.length for r in pieces}
    assert lengths[3 * 54] < lengths[3 * 53] and lengths[3 * 55] < lengths[3 * 53]
    sequences = {}
    for r in pieces:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        ends = [a + n for a, n in sorted(placed)]
        assert [a for a, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 1024
