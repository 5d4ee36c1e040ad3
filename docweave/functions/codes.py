"""Comma-separated integer code lists: parsing, validation and range folding.

A list such as ``'3,1, 2,2,,10'`` is split at commas; tokens that are empty
after trimming blanks are skipped; every other token must be an optional
``-`` followed by ASCII digits.  Any other token (``x12``, ``5-8``) makes
the whole list bad.  Ranges fold sorted distinct integers into maximal
consecutive runs: ``1,2,3,7,8`` -> ``1-3,7-8``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOKEN_PATTERN = r"\A-?[0-9]+\z"
# What makes a list unreadable: a character no integer has, a '-' that starts
# none or follows a digit, or a blank between digits.  No group repeats, so the
# match needs no stack however long the list is.
BAD_LIST_PATTERN = r"[^0-9, -]|-(?![0-9])|[0-9] *-|[0-9] +[0-9]"
# Digit runs this long may not fit a 64-bit integer; such lists are checked
# token by token.
LONG_NUMBER = r"[0-9]{19}"


def code_tokens(col: Column) -> Column:
    """Trimmed, non-empty tokens of a code list (null for a null list)."""
    return F.filter(F.transform(F.split(col, ","), lambda t: F.trim(t)), lambda t: t != F.lit(""))


def is_bad_token(token: Column) -> Column:
    return ~token.rlike(TOKEN_PATTERN) | token.try_cast("bigint").isNull()


def code_list_is_bad(col: Column) -> Column:
    """True when some token is not an integer; false for a null or empty list.

    One regular expression over the whole list decides the usual case inside
    generated code; only lists holding a 19-digit run are checked per token
    for 64-bit overflow.
    """
    per_token = F.exists(code_tokens(col), is_bad_token)
    return F.coalesce(F.when(col.rlike(BAD_LIST_PATTERN), F.lit(True))
                      .when(col.rlike(LONG_NUMBER), per_token)
                      .otherwise(F.lit(False)), F.lit(False))


def parse_code_list(col: Column) -> Column:
    """Integers of a code list in order of appearance, repeats kept.

    Null for a null list and for a bad list; ``[]`` for an empty one.  A
    readable list has no blanks inside a token, so dropping every blank,
    splitting at commas and removing the empty tokens leaves exactly its
    integers -- all built-in expressions, no per-element lambdas.
    """
    ints = F.array_remove(F.split(F.regexp_replace(col, " ", ""), ","), "").cast("array<bigint>")
    return F.when(~code_list_is_bad(col), ints)


def bad_tokens(col: Column) -> Column:
    """The distinct unreadable tokens of a list, trimmed."""
    return F.array_distinct(F.filter(code_tokens(col), is_bad_token))


def ranges_of_sorted(s: Column) -> Column:
    """Range text of an already sorted, distinct integer array.

    ``s`` should be a column reference (not a fresh expression), since it is
    indexed once per element; ``with_ranges`` takes care of that.
    """
    starts = F.filter(s, lambda x, i: (i == 0) | (F.get(s, i - 1) != x - 1))
    ends = F.filter(s, lambda x, i: (i == F.size(s) - 1) | (F.get(s, i + 1) != x + 1))
    pieces = F.zip_with(starts, ends, lambda a, b: F.when(a == b, a.cast("string"))
                        .otherwise(F.concat(a.cast("string"), F.lit("-"), b.cast("string"))))
    return F.array_join(pieces, ",")


def with_ranges(df: DataFrame, array_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the range text of integer array ``array_col``.

    Null arrays give null; empty arrays give ``''``.  The sorted distinct
    array is materialized in its own projection so the per-element lookups
    index a value instead of re-sorting.
    """
    tmp = f"__sorted_{out_col}"
    return (df.withColumn(tmp, F.array_sort(F.array_distinct(F.col(array_col))))
              .withColumn(out_col, ranges_of_sorted(F.col(tmp)))
              .drop(tmp))


def concat_code_lists(*cols: Column) -> Column:
    """Join several list columns with ',', skipping nulls ('' when all are null)."""
    return F.concat_ws(",", *cols)


# DuckDB forms of the same rules, used by the SQL statements that state what
# the code-list jobs return.
DUCK_TOKENS = "list_filter(list_transform(string_split({c}, ','), lambda t: trim(t)), lambda t: t <> '')"
DUCK_BAD = ("coalesce(len(list_filter(" + DUCK_TOKENS +
            ", lambda t: NOT regexp_full_match(t, '-?[0-9]+'))) > 0, false)")
DUCK_INTS = "list_transform(" + DUCK_TOKENS + ", lambda t: TRY_CAST(t AS BIGINT))"
# Range text of a sorted distinct BIGINT list named {s}.
DUCK_RANGES = (
    "array_to_string(list_transform("
    "list_filter({s}, lambda x, i: i = 1 OR {s}[i - 1] <> x - 1), "
    "lambda a, i: CASE WHEN a = list_filter({s}, lambda x, j: j = len({s}) OR {s}[j + 1] <> x + 1)[i] "
    "THEN CAST(a AS VARCHAR) ELSE CAST(a AS VARCHAR) || '-' || "
    "CAST(list_filter({s}, lambda x, j: j = len({s}) OR {s}[j + 1] <> x + 1)[i] AS VARCHAR) END), ',')")


def duck_ranges(sorted_list_sql: str) -> str:
    return DUCK_RANGES.format(s=sorted_list_sql)


# Values that are folded together before the runs of a whole group are joined.
BLOCK_VALUES = 4096


def grouped_ranges(values: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """``keys`` and the range text of each group's distinct integers, nulls aside, for groups of any size.

    Consecutive integers have the same difference to their row number.  Runs are
    found in blocks of near values first, so a large group is spread over many
    tasks, and only the ends of its runs are ever brought together.
    """
    block = F.floor(F.col(value) / BLOCK_VALUES)
    number = F.row_number().over(Window.partitionBy(*keys, "__block").orderBy(value))
    runs = (values.where(F.col(value).isNotNull()).select(*keys, value).distinct().withColumn("__block", block).withColumn("__run", F.col(value) - number)
            .groupBy(*keys, "__block", "__run").agg(F.min(value).alias("lo"), F.max(value).alias("hi")))
    order = Window.partitionBy(*keys).orderBy("lo")
    starts = F.coalesce(F.lag("hi").over(order) != F.col("lo") - 1, F.lit(True)).cast("int")
    whole = (runs.withColumn("__starts", starts).withColumn("__run", F.sum("__starts").over(order))
             .groupBy(*keys, "__run").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))
    text = F.when(F.col("lo") == F.col("hi"), F.col("lo").cast("string")).otherwise(F.concat_ws("-", "lo", "hi"))
    pieces = F.array_sort(F.collect_list(F.struct("lo", text.alias("text"))))
    return whole.groupBy(*keys).agg(F.array_join(pieces["text"], ",").alias(out))
