"""Byte-pair encoding and decoding of whole texts by forced-boundary splitting.

A byte pair that occurs inside no token of the vocabulary can never be merged,
so the tokens on its two sides are independent.  A text is cut at such pairs,
every fragment is encoded on its own, and the ids are concatenated.  Most
fragments are single words that return again and again, so the tokenizer
library sees each distinct word about once per task and everything else is a
dictionary lookup.

Only pairs at which the tokenizer's own word splitting cannot notice the cut
are used (see ``certain_cuts``), and the texts of special tokens in a document
become their ids, so the ids equal those of the ``tokenizers`` library with
``add_special_tokens=False``.

Null texts count as empty and encode to no ids; rows are never dropped, and
columns besides the key and the text are ignored.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

VOCABULARY_FILE = "byte_bpe_50k.json"
# Bytes of text cut and looked up at once; longer documents are taken alone.
SLICE_BYTES = 1 << 20
# Distinct fragments a task remembers, and the longest one worth remembering.
MEMORY_ENTRIES = 400_000
MEMORY_LENGTH = 48
WHITE = b" \t\n\r\x0b\x0c"
# The word splitting of the byte-level vocabularies.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str | None = None) -> str:
    """Text of a tokenizer file; ``path`` defaults to the vocabulary in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """A 256 x 256 table: whether a text may be cut between two adjacent bytes.

    The pair must be inside no token.  Word splitting looks ahead only after
    white space and treats an apostrophe specially at the start of a word, so
    of those pairs the table keeps the ones whose second byte is white space,
    and those between two ASCII-led characters that are neither white space
    nor followed by an apostrophe.
    """
    inside = np.zeros((256, 256), bool)
    for token in tokens:
        code = np.frombuffer(token, np.uint8)
        inside[code[:-1], code[1:]] = True
    white = np.isin(np.arange(256), list(WHITE))
    starts = (np.arange(256) < 128) | (np.arange(256) >= 192)
    after = (np.arange(256) < 128) & ~white
    before = starts & ~white & (np.arange(256) != ord("'"))
    return ~inside & (white[None, :] | (after[:, None] & before[None, :]))


@functools.lru_cache(maxsize=1)
def token_texts(vocabulary: str) -> dict[int, bytes]:
    """The bytes that each id stands for; all that decoding needs."""
    spec, letters = json.loads(vocabulary), byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    plain = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items() if t not in special}
    return plain | {i: t.encode() for t, i in special.items()}


def decode(ids: list[int], tokens: dict[int, bytes]) -> str:
    """The text of ``ids``; special tokens are kept, broken characters become U+FFFD."""
    return b"".join(map(tokens.__getitem__, ids)).decode("utf-8", "replace")


class FragmentCoder:
    """Encodes with a byte-level vocabulary, fragment by fragment."""

    def __init__(self, vocabulary: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        spec, tokens = json.loads(vocabulary), token_texts(vocabulary)
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        plain = {i: t for i, t in tokens.items() if t not in self.special}
        self.cuts = certain_cuts(list(plain.values()))
        self.known: dict[bytes, bytes] = {}
        # Where ids rise in the order of the merges, they serve as merge ranks.
        merged = [spec["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)]
                  for m in spec["model"]["merges"]]
        self.ranked = merged == sorted(merged) and Encoding(
            "ranks", pat_str=WORD_PATTERN, mergeable_ranks={t: i for i, t in plain.items()}, special_tokens={})
        self.lengths = np.zeros(max(tokens) + 1, np.int64)
        self.lengths[list(tokens)] = [len(t) for t in tokens.values()]

    def learn(self, fragments: list[bytes]) -> dict[bytes, bytes]:
        """Encode fragments: the ids of each as little-endian 32-bit numbers.

        Fragments that are one word after a space are joined, encoded in one
        call and told apart again by the lengths of their tokens: their
        borders are certain cuts.
        """
        words = [f for f in fragments if f[:1] == b" " and f[-1:] not in WHITE and f not in self.special]
        out: dict[bytes, bytes] = {}
        if self.ranked and words:
            ids = np.array(self.ranked.encode_ordinary(b"".join(words).decode()), "<u4")
            ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(w) for w in words])) + 1
            flat, ends = ids.tobytes(), [0, *(4 * ends).tolist()]
            out = dict(zip(words, map(flat.__getitem__, map(slice, ends, ends[1:]))))
        rest = [f for f in fragments if f not in out]
        for fragment, encoded in zip(rest, self.tokenizer.encode_batch([f.decode() for f in rest],
                                                                       add_special_tokens=False)):
            out[fragment] = np.array(encoded.ids, "<u4").tobytes()
        if len(self.known) + len(out) > MEMORY_ENTRIES:
            self.known.clear()
        self.known.update((f, ids) for f, ids in out.items() if len(f) <= MEMORY_LENGTH)
        return out

    def encode(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of adjacent texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``.

        Returns all ids in order and the offsets of each text's ids.
        """
        if not data:
            return np.zeros(0, "<u4"), np.zeros(len(offsets), np.int64)
        code = np.frombuffer(data, np.uint8)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = self.cuts[code[:-1], code[1:]]
        for text in self.special:
            at = data.find(text)
            while at >= 0:
                cut[at:at + len(text) + 1] = False
                cut[[at, at + len(text)]] = True
                at = data.find(text, at + len(text))
        cut[offsets] = True
        at = np.flatnonzero(cut)
        ends = at.tolist()
        fragments = list(map(data.__getitem__, map(slice, ends, ends[1:])))
        found = list(map(self.known.get, fragments))
        if None in found:
            new = self.learn(list({f for f, ids in zip(fragments, found) if ids is None}))
            found = [new[f] if ids is None else ids for f, ids in zip(fragments, found)]
        ids = np.frombuffer(b"".join(found), "<u4")
        counts = np.zeros(len(at), np.int64)
        np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4, out=counts[1:])
        return ids, counts[np.searchsorted(at, offsets)]


@functools.lru_cache(maxsize=1)
def shared_coder(vocabulary: str) -> FragmentCoder:
    """One coder per worker process, so later tasks start with a filled memory."""
    return FragmentCoder(vocabulary)


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Runs of rows of a text column, each of about SLICE_BYTES: first row, last
    row, their bytes and the offsets of each text.  Null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data, first = column.buffers()[2], 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(column))
        a, b = int(offsets[first]), int(offsets[last])
        yield first, last, data[a:b].to_pybytes() if b > a else b"", offsets[first:last + 1] - a
        first = last


def encode_texts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (array of int): the token ids of every whole text."""

    def run(batches):
        coder = shared_coder(vocabulary)
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                ids, ends = coder.encode(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))],
                    names=[key, "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``ids`` and ``text``: the text that every array of ids stands for."""

    def run(batches):
        tokens = token_texts(vocabulary)
        for batch in batches:
            ends = batch.column(1).offsets.to_pylist()
            ids = batch.column(1).values
            texts = [decode(ids.slice(a, b - a).to_numpy().tolist(), tokens) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[key, "ids", "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, "ids").mapInArrow(run, f"`{key}` {kind}, ids array<int>, text string")


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token counts and digests of encoding and decoding every document.

    One task encodes and decodes a text and keeps only the digests, so neither
    ids nor decoded texts leave it.
    """

    def run(batches):
        coder, tokens = shared_coder(vocabulary), token_texts(vocabulary)
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                ids, ends = coder.encode(data, offsets)
                rows = []
                for a, b in zip(ends.tolist(), ends[1:].tolist()):
                    own = ids[a:b].tolist()
                    rows.append((b - a, sha256(",".join(map(str, own)).encode()).hexdigest(),
                                 sha256(decode(own, tokens).encode()).hexdigest()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), *map(pa.array, zip(*rows))],
                                                 names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
