"""Small made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, lines: int = 1) -> str:
    """Random words, alike for equal seeds."""
    draw = random.Random(seed)
    parts = ["th", "er", "on", "an", "ré", "he", "in", "ed", "nd", "ha"]
    text = ["".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(words)]
    step = max(1, words // lines)
    return "\n".join(" ".join(text[i:i + step]).capitalize() + "." for i in range(0, words, step))


def texts() -> list[str | None]:
    """Plain, equal, nearly equal, overlapping, empty, null and long texts."""
    base, other, shared = prose(1, 120, 8), prose(2, 90, 6), prose(3, 60)
    return [base, base, base.replace(" ", "  ", 1), base + " More.", other, None, "", " \n\t ", "x", "ab " * 70,
            prose(4, 30) + " " + shared + " " + prose(5, 30), shared, prose(6, 5) + "é" + shared[3:-2],
            "\n".join([*base.split("\n")[2:7], "One line."]), "A\nB\nC\nA\nB\nC\nA\nB", "a b c d", "a b c d",
            "<|endoftext|> it's  　x\n\n'll", prose(7, 30_000, 900), "\U0001f600" * 60, other[:-9] + "\n" + other]


def documents(spark, found=None):
    found = texts() if found is None else found
    rows = [(3 * i, t, [None, "en", "de"][i % 3], f"s{i % 2}", len(t or "")) for i, t in enumerate(found)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ordered(df) -> list[tuple[int, str]]:
    return sorted((r.doc_id, r.text or "") for r in df.select("doc_id", "text").collect())
