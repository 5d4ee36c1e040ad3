"""Counts that describe a whole text: the raw material of quality decisions."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docweave.llm.common import WORD

SYMBOLS = "#*$%&|<>"
MARKS = "!?.,;:\"'()-"
COUNTS = ["n_chars", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_distinct_words", "n_capitals", "n_marks", "n_digits"]


def repeat_words(words: list[str]) -> int:
    """How many words lie in a three-word window that the text has twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    inside = bytearray(len(words))
    for i, window in enumerate(windows):
        if times[window] > 1:
            inside[i:i + 3] = b"\1\1\1"
    return sum(inside)


def describe(text: str) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    words = re.findall(WORD, text)
    of_byte = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=128)
    total = lambda letters: int(of_byte[list(letters.encode())].sum())
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(text), len(words), sum(map(len, words)), total(SYMBOLS), len(lines) - len(set(lines)),
            repeat_words(words), len(lines), len(set(words)), int(of_byte[65:91].sum()), total(MARKS),
            int(of_byte[48:58].sum()))


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``COUNTS`` of each whole text; a null text counts as empty."""

    def run(batches):
        for batch in batches:
            rows = [describe(x.as_py() or "") for x in batch.column(len(keep))]
            counts = np.array(rows, np.int64).reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, counts)], names=[*keep, *COUNTS])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    return docs.select(*keep, "text").mapInArrow(run, ", ".join(kinds + [f"{c} long" for c in COUNTS]))
