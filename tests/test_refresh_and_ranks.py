"""What a changed master row touches, and ranks of groups that are spread over tasks."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from docweave.operators import relational
from docweave.sources.tables import AgreementTables


def test_ranks_equal_those_of_a_window(spark):
    rows = spark.range(0, 5000, 1, 7).select(
        F.when(F.col("id") % 3 > 0, "large").otherwise(F.concat(F.lit("g"), F.col("id") % 50)).alias("k"), F.hash("id").alias("v"))
    folder = tempfile.mkdtemp(prefix="ranks-")
    got = relational.ranked(rows, ["k"], "v", "rank", f"{folder}/r").collect()
    groups: dict[str, list[int]] = {}
    for r in rows.collect():
        groups.setdefault(r.k, []).append(r.v)
    want = {(k, v, i) for k, vs in groups.items() for i, v in enumerate(sorted(vs), 1)}
    assert len(got) == 5000 and set(map(tuple, got)) == want
