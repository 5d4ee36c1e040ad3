"""Counts of neighbouring words leave a task in small batches, and are all there."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

from docweave.llm import classlm


def test_neighbours_are_counted_in_small_batches():
    # Made up for the test: many different words, and one that is settled.
    texts = [" ".join(f"w{(i * 9_000 + j) % 50_000} the" for j in range(20_000)) for i in range(5)]
    hashes = np.sort(classlm.split_words(pa.array(["the"])).hash)
    lexicon = classlm.Lexicon(hashes, np.ones(len(hashes), np.int64), np.array([1, 2]), np.arange(classlm.UNITS) % classlm.CLASSES)
    batches = list(classlm.neighbour_counts(iter([pa.RecordBatch.from_pydict({"text": texts})]), lexicon, hashes))
    assert len(batches) > 1 and max(b.num_rows for b in batches) <= classlm.BATCH_ROWS

    got = Counter()
    for b in batches:
        for word, slot, n in zip(*(b[c].to_pylist() for c in ("word", "slot", "n"))):
            got[word, slot] += n
    distinct = sorted({w for t in texts for w in t.split()} - {"the"})
    known = dict(zip(distinct, classlm.split_words(pa.array([" ".join(distinct)])).hash[1:].tolist()))
    the, end = (int(lexicon.units[np.flatnonzero(hashes == h)[0]]) for h in (
        classlm.split_words(pa.array(["the"])).hash[1], classlm.END))
    want = Counter()
    for text in texts:
        for j, word in enumerate(text.split()[::2]):
            want[known[word], the] += 1
            want[known[word], classlm.CLASSES + (the if j else end)] += 1
    assert got == want
