"""Quality rules with robust multivariate outliers per language and source.

A document first has to pass two plain rules: enough words, and not mostly
repetition.  Of those that pass, five transformed statistics form a vector, and
a document is rejected when its vector lies far from the others of its
language and source.  Centre and spread are minimum-covariance-determinant
estimates: starting from medians and quartiles, mean and covariance are taken
again and again over the half of the group that is nearest so far, until the
determinant no longer falls.  Junk in a group, as long as it is under half,
thus cannot widen the estimate that judges it.  All documents take part, as
sums and quantiles per group.

Null and empty texts have no words and fail the plain rules.  Null languages
and sources form groups like any value.  Every group is judged by its own
estimate alone.  Groups with fewer than ``LEAST_GROUP`` documents that pass the
plain rules have none: those documents are kept, without a distance.  Repeated
rows each get a row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import saved
from docweave.llm.statistics import text_statistics

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# From this size, half of a group has more documents than a vector has
# statistics; a covariance needs that many.
LEAST_GROUP = 12
# Spread every statistic is granted: most clean texts have no symbols at all,
# and a variance of nothing would make the first one an outlier.
FLOOR = 0.1
# Squared distance that one in a million normal vectors exceeds: beyond it a
# document is rejected. And the median of that
# distance in a normal group. Both are chi-square values for five statistics.
CUT = 35.9
MEDIAN_DISTANCE = 4.351
MOST_STEPS = 10
# Facts about groups, some hundred bytes each, are broadcast if there are no more groups than this.
FEW_GROUPS = 20_000
VECTOR = ["symbols", "capitals", "marks", "repeats", "word_length"]


def transformed() -> list[Column]:
    """Shares as square roots, which evens out their variance, and a logarithm."""
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return [share("n_symbols", "n_words").alias("symbols"), share("n_capitals", "n_chars").alias("capitals"),
            share("n_marks", "n_words").alias("marks"), share("n_repeat_words", "n_words").alias("repeats"),
            F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)).alias("word_length")]


def inverted(flat: Column) -> Column:
    """Inverse and log-determinant of a covariance matrix given as a flat array."""
    size = len(VECTOR)

    def invert(rows: pd.Series) -> pd.DataFrame:
        matrices = np.stack(rows.to_numpy()).reshape(-1, size, size) + np.eye(size) * FLOOR ** 2
        return pd.DataFrame({"precision": list(np.linalg.inv(matrices).reshape(-1, size * size)),
                             "logdet": np.linalg.slogdet(matrices)[1]})

    return F.pandas_udf(invert, "precision array<double>, logdet double")(flat)


def with_facts(rows: DataFrame, facts: DataFrame, few: bool, how: str = "inner") -> DataFrame:
    """Add the facts about each row's group.

    With ``few`` groups the rows stay where they are, so it doesn't matter how many of them one group has.
    """
    return rows.join(F.broadcast(facts) if few else facts, "pool", how)


def with_distance(rows: DataFrame, estimates: DataFrame, few: bool) -> DataFrame:
    """Add ``distance``: the squared Mahalanobis distance to the row's group."""
    off = [F.col(v) - F.col("centre")[i] for i, v in enumerate(VECTOR)]
    terms = [F.col("precision")[i * len(VECTOR) + j] * a * b for i, a in enumerate(off) for j, b in enumerate(off)]
    return with_facts(rows, estimates, few).withColumn("distance", sum(terms[1:], terms[0]))


def estimates_of(rows: DataFrame, factor: Column) -> DataFrame:
    """Centre and inverse covariance of every group, the covariance times ``factor``."""
    cells = [F.covar_pop(a, b) * factor for a in VECTOR for b in VECTOR]
    found = rows.groupBy("pool").agg(F.array(*[F.avg(v) for v in VECTOR]).alias("centre"), F.array(*cells).alias("c"))
    return found.select("pool", "centre", inverted(F.col("c")).alias("i")).select("pool", "centre", "i.*")


def robust_estimates(rows: DataFrame, few: bool) -> DataFrame:
    """Minimum-covariance-determinant centre and spread of every group."""
    quartiles = rows.groupBy("pool").agg(*[F.percentile_approx(v, [0.25, 0.5, 0.75]).alias(v) for v in VECTOR])
    spread = [F.pow((F.col(v)[2] - F.col(v)[0]) / 1.349, 2) if v == w else F.lit(0.0) for v in VECTOR for w in VECTOR]
    start = quartiles.select("pool", F.array(*[F.col(v)[1] for v in VECTOR]).alias("centre"),
                             inverted(F.array(*spread)).alias("i")).select("pool", "centre", "i.*")
    estimates = saved(start, "spread")
    for step in range(MOST_STEPS):
        placed = with_distance(rows, estimates, few)
        middle = placed.groupBy("pool").agg(F.percentile_approx("distance", 0.5).alias("middle"))
        near = with_facts(placed, middle, few).where("distance <= middle")
        after = saved(estimates_of(near, F.lit(1.0)), "spread")
        fall = estimates.select("pool", F.col("logdet").alias("before")).join(after, "pool").agg(
            F.max(F.col("before") - F.col("logdet"))).first()[0]
        estimates = after
        if step and (fall is None or fall < 0.01):
            break
    # The nearest half has too small a spread; scale it by the median distance.
    middle = with_distance(rows, estimates, few).groupBy("pool").agg(
        (F.greatest(F.percentile_approx("distance", 0.5) / MEDIAN_DISTANCE, F.lit(1.0))).alias("factor"))
    scaled = F.transform("precision", lambda x: x / F.col("factor"))
    return saved(estimates.join(middle, "pool").select("pool", "centre", scaled.alias("precision")), "spread")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The counts of every document, ``base_failed``, its ``distance`` and whether it is ``kept``."""
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    counted = saved(text_statistics(docs, ["doc_id", "lang", "source"])
                    .withColumn("base_failed", failed).select("*", *transformed()), "statistics")
    group = F.to_json(F.struct("lang", "source"))
    large = saved(counted.where("not base_failed").groupBy("lang", "source").count().where(F.col("count") >= LEAST_GROUP)
                  .select(group.alias("pool"), F.lit(True).alias("large")), "groups")
    few = large.count() <= FEW_GROUPS
    rows = with_facts(counted.withColumn("pool", group), large, few, "left")
    judged = rows.where("not base_failed and large")
    estimates = robust_estimates(judged, few).select("pool", "centre", "precision")
    passed = with_distance(judged, estimates, few).withColumn("kept", F.col("distance") <= CUT)
    out = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return passed.select(*out, "kept", "distance").unionByName(
        rows.where("base_failed or large is null").select(
            *out, (~F.col("base_failed")).alias("kept"), F.lit(None).cast("double").alias("distance")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they are."""
    kept = quality_verdicts(docs).where("kept").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")
