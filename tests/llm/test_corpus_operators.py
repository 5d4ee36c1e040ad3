"""The corpus operators against brute-force versions, round trips and held-out
rows, on small documents that are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from corpus import SCHEMA, WORD, documents, ordered, prose, texts
from docweave.llm import bpe, classlm, components, hilbert, lines, merge, packing, queries, rules, simhash, sketch
from docweave.llm import suffixes


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def ascii_lower(text):
    return text.encode().lower().decode()


def test_curve_visits_neighbours():
    grid = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1)
    order = np.argsort(hilbert.curve_index(list(grid), 3))
    assert (np.abs(np.diff(grid[:, order])).sum(axis=0) == 1).all()


def test_texts_that_differ_late_are_apart_on_the_curve(spark):
    sources = ["commoncrawl-2023", "commoncrawl-2024", "wikipedia", None]
    rows = spark.createDataFrame([(i, "x", "en", sources[i % 4], 1) for i in range(40)], SCHEMA)
    placed = hilbert.hilbert_order(rows, ["source", "n_chars"], "doc_id").collect()
    assert len(placed) == 40 and len({(r.source, r.curve) for r in placed}) == len({r.curve for r in placed}) == 4


@pytest.mark.parametrize("shards", [1, 4, 8])
def test_shards_are_even_and_gapless(spark, shards):
    rows = hilbert.document_shards(documents(spark), shards).collect()
    assert len(rows) == len(texts())
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == set(range(shards))
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sizes[shard]))
    for doc, text in ordered(documents(spark)):
        row = next(r for r in rows if r.doc_id == doc)
        assert (row.size, row.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))


def test_coding_equals_the_library_and_goes_back(spark):
    from tokenizers import Tokenizer
    vocabulary = bpe.read_vocabulary()
    library = Tokenizer.from_str(vocabulary)
    draw = random.Random(1)
    bits = ["a", "é", " ", "  ", "\n", "'", "'s", "'ll", "1", "§", "字", " ", "　", "!", "<|endoftext|>", "\t", "re"]
    found = texts() + ["".join(draw.choices(bits, k=draw.randint(1, 12))) for _ in range(3000)]
    encoded = bpe.encode_texts(documents(spark, found), vocabulary)
    decoded = by_id(bpe.decode_ids(encoded, vocabulary))
    for i, text in enumerate(found):
        assert decoded[3 * i].ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded[3 * i].text == (text or "")
    digests = by_id(bpe.round_trip_digests(documents(spark, found), vocabulary))
    for i, row in decoded.items():
        sums = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, row.ids)), row.text)]
        assert [digests[i].n_tokens, digests[i].ids_sha256, digests[i].decoded_sha256] == [len(row.ids), *sums]


def test_rules_count_and_judge(spark):
    clean = [prose(i, 150, 5) for i in range(60)]
    junk = [clean[i].upper().replace(" ", "!! ") for i in range(5)] + [clean[i].replace(" ", "%% ") for i in range(5)]
    found = by_id(rules.quality_verdicts(documents(spark, clean + junk + texts())))
    assert all(found[3 * i].kept for i in range(60)) and not any(found[3 * i].kept for i in range(60, 70))
    for i, text in enumerate(texts(), 70):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        own = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = found[3 * i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), len("".join(words)), len(repeated))
        assert row.n_dup_lines == len(own) - len(set(own))
        assert row.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_small_groups_are_judged_by_themselves(spark):
    short = [prose(i, 120) for i in range(150)]
    # Made-up texts with words as long as where no spaces are written.
    long = ["".join(w + " " * (j % 8 == 7) for j, w in enumerate(prose(i, 960).split())) for i in range(200, 240)]
    junk = [long[i].replace(" ", " %% ") for i in range(3)]
    rows = [(i, text, kind, "s", len(text)) for i, (text, kind) in enumerate(
        [*((t, "short") for t in short), *((t, "long") for t in long + junk), *((t, "few") for t in long[:5] + short[:5])])]
    found = by_id(rules.quality_verdicts(spark.createDataFrame(rows, SCHEMA)))
    assert {i for i in found if not found[i].kept} == {190, 191, 192}
    assert {i for i in found if found[i].distance is None} == set(range(193, 203))


def repeated_by_hand(found, run_lines):
    seen, out = set(), []
    for text in found:
        own = [(i, x) for i, x in enumerate((text or "").split("\n")) if WORD.search(x)]
        gone = set()
        for j, size in ((j, size) for j in range(len(own)) for size in range(1, min(run_lines, len(own) - j) + 1)):
            window = tuple(x for _, x in own[j:j + size])
            if size == run_lines or len(WORD.findall(" ".join(window))) > 50:
                gone |= {i for i, _ in own[j:j + size]} if window in seen else set()
                seen.add(window)
        out.append(text and "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone))
    return out


@pytest.mark.parametrize("run_lines", [1, 2, 3])
def test_repeated_runs_of_lines_go(spark, run_lines):
    got = by_id(lines.without_repeated_lines(documents(spark), run_lines))
    assert [got[3 * i].text for i in range(len(got))] == repeated_by_hand(texts(), run_lines)


def test_long_passages_go_however_few_lines_they_fill(spark):
    one, two, short = prose(40, 51), prose(41, 52, 2), prose(42, 50)
    found = [one, two, short, one, two, short, f"New.\n{one}\n\nEnd.", f"{two}\nEnd.", f"New.\n{short}"]
    got = by_id(lines.without_repeated_lines(documents(spark, found)))
    assert [got[3 * i].text for i in range(9)] == [one, two, short, "", "", short, "New.\n\nEnd.", "End.", f"New.\n{short}"]
    assert [got[3 * i].text for i in range(9)] == repeated_by_hand(found, 3)


def test_fewer_fingerprints_than_lines_stand_for_all_windows(spark):
    draw = random.Random(8)
    found = ["\n".join(str(draw.random()) for _ in range(300)) for _ in range(4)]
    rows = lines.fingerprints(documents(spark, found)).collect()
    assert len(rows) < 0.75 * 1200
    assert len({(r.doc_id, r.lines[2 - x.before]) for r in rows for x in r.reach}) == sum(len(r.reach) for r in rows) == 4 * 298


def simhash_by_hand(text):
    words = WORD.findall(ascii_lower(text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_the_components_of_close_fingerprints(spark):
    bits = [simhash_by_hand(t) for t in texts()]
    group = list(range(len(bits)))
    for i in range(len(bits)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = by_id(simhash.near_duplicate_groups(documents(spark)))
    for i, want in enumerate(group):
        assert got[3 * i].bits % (1 << 64) == bits[i] and got[3 * i].component_id == 3 * want


def test_no_link_of_four_bits_is_missed():
    draw = np.random.default_rng(5)
    base = draw.integers(0, 1 << 63, 300, np.uint64)
    for x in base:
        flips = np.bitwise_xor.reduce(np.uint64(1) << draw.choice(64, draw.integers(1, 5), replace=False).astype(np.uint64))
        row, key = simhash.keys_of(np.array([x, x ^ flips]))
        assert set(key[row == 0]) & set(key[row == 1])


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(60, 50), (50, 60), (70, 70)]
    got = dict(tuple(r) for r in components.components(spark.createDataFrame(links, "u long, v long")).collect())
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}, 50: 50, 60: 50}


def test_fingerprints_tell_versions_apart(spark):
    got, found = by_id(sketch.version_fingerprints(documents(spark))), [t or "" for t in texts()]
    for i, text in enumerate(found):
        after, half = found[(i + 1) % len(found)], len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        row = got[3 * i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        digests = [Counter(sketch.paragraph_digests(t)) for t in (text, edited, after)]
        for near, other in ((row.near_edited, digests[1]), (row.near_next, digests[2])):
            total = (digests[0] + other).total()
            assert near == pytest.approx(1 - ((digests[0] - other) + (other - digests[0])).total() / max(1, total))
        assert all((row.fingerprint == got[3 * j].fingerprint) == (sorted(digests[0]) == sorted(sketch.paragraph_digests(t)))
                   for j, t in enumerate(found))


def test_merging_keeps_order_and_prefixes():
    draw = random.Random(3)
    strings = [bytes(draw.choices(b"ab\0", k=draw.randint(0, 9))) for _ in range(400)]
    for count in (1, 2, 7):
        runs = [sorted(strings[i::count]) for i in range(count)]
        assert [s for _, s in merge.decoded(merge.front_coded(runs[0]))] == runs[0]
        left = [iter(r) for r in runs]
        got = [(next(left[run]), shared) for run, shared in merge.merged([merge.front_coded(r) for r in runs])]
        assert [s for s, _ in got] == sorted(strings)
        assert [n for _, n in got[1:]] == [len(os.path.commonprefix([a, b])) for (a, _), (b, _) in zip(got, got[1:])]


def passages_by_hand(found, size):
    seen, out = set(), []
    for text in found:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - size + 1):
            gone[i:i + size] |= data[i:i + size] in seen
            seen.add(data[i:i + size])
        out.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
    return out


@pytest.mark.parametrize("slice_bytes, together", [(1 << 20, 100_000), (700, 100_000), (1 << 20, 2)])
def test_repeated_passages_go_to_the_byte(spark, monkeypatch, slice_bytes, together):
    monkeypatch.setattr(suffixes, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(suffixes, "BUCKET_SUFFIXES", together)
    found = [t if not t or len(t) < 50_000 else t[:9000] for t in texts()]
    got = by_id(suffixes.without_repeats(documents(spark, found)))
    assert [bytes(got[3 * i].kept) for i in range(len(found))] == passages_by_hand(found, 100)
    for row in got.values():
        assert row.n_bytes - sum(s.stop - s.start for s in row.removed) == len(row.kept)


def test_cut_texts_keep_whole_characters(spark):
    cut = by_id(suffixes.cut_texts(documents(spark)))
    assert all("�" not in r.text for r in cut.values())
    assert cut[3].text == "" and cut[0].text == texts()[0]


def test_sequences_are_full_and_hold_every_token(spark):
    vocabulary, found = bpe.read_vocabulary(), texts() + [prose(i, 20 + 7 * i % 400) for i in range(200)]
    docs = documents(spark, found)
    pieces = packing.pack_documents(docs, vocabulary).collect()
    ids = by_id(bpe.encode_texts(docs, vocabulary))
    places = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        tokens = np.array([*ids[p.doc_id].ids, 2], "<u4")
        assert zlib.crc32(tokens[p.start:p.start + p.length].tobytes()) == p.ids_crc32
        assert p.length == 1024 or p.piece == 0
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for place in places.values():
        at = 0
        for offset, length in sorted(place):
            assert offset == at
            at += length
        assert at <= 1024
    total = sum(len(r.ids) + 1 for r in ids.values())
    assert sum(p.length for p in pieces) == total and len(places) <= math.ceil(total / 1024) + 1


def test_class_model_counts_and_predicts(spark):
    english, german = (["".join(p) for p in zip(x, x[1:])] for x in ("abcdefghijk", "nopqrstuvwx"))
    draw = random.Random(2)
    found = [" ".join(draw.choices((english, german)[i // 2 % 2], k=60)) for i in range(400)] + texts()
    learnt = F.col("doc_id") % 2 == 0
    got = by_id(classlm.score_texts(documents(spark, found), learnt))
    tokens = [[*ascii_lower(t or "").encode().split(), b"\n"] for t in found]
    counts = Counter(w for i, t in enumerate(tokens) if 3 * i % 2 == 0 for w in t)
    whole = counts.total() + len(counts) + 1
    for i, words in enumerate(tokens):
        row = got[3 * i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), counts.total())
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / whole) for w in words))
    unseen = [got[3 * i] for i in range(400) if 3 * i % 2]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 1000


def test_no_exchange_of_one_word_makes_the_classes_likelier():
    draw, counts = np.random.default_rng(5), np.zeros((30, 30))
    # Words of four kinds take turns, most of the time, in a text without end.
    kinds = (np.arange(4000) + draw.integers(0, 2, 4000) * draw.integers(0, 2, 4000)) % 4
    text = 4 * draw.integers(0, 7, 4000) + kinds
    np.add.at(counts, (text, np.roll(text, -1)), 1)

    def likelihood(classes):
        member = np.eye(5)[classes]
        between = member.T @ counts @ member
        known = between[between > 0]
        return sum(known * np.log(known)) - sum(x @ np.log(np.maximum(x, 1)) for x in (between.sum(axis=0), between.sum(axis=1)))

    found = classlm.exchange_classes(counts, 5, 50)
    best = likelihood(found)
    for word in range(30):
        for other in range(5):
            moved = found.copy()
            moved[word] = other
            assert likelihood(moved) <= best + 1e-6


def test_rare_words_join_the_class_of_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(classlm, "FREQUENT_WORDS", 2)
    draw = random.Random(3)
    kinds = [["".join(draw.choices("abcdefgh", k=7)) for _ in range(150)] for _ in range(2)]
    write = lambda first, second: " ".join(f"left {draw.choice(first)} right {draw.choice(second)}" for _ in range(20))
    found = [write(*kinds) for _ in range(200)] + [write(*kinds[::-1]) for _ in range(20)]
    whole, small = (by_id(classlm.score_texts(documents(spark, found), F.col("doc_id") < 540, *most)) for most in ([], [40]))
    right, swapped = ([whole[3 * i].perplexity for i in x] for x in (range(180, 200), range(200, 220)))
    assert max(right) * 1.5 < min(swapped)
    # Words beyond the table that travels to the tasks count alike.
    assert all(small[i].score == pytest.approx(whole[i].score) and small[i].n_known == whole[i].n_known for i in whole)


def test_written_shards_can_be_skipped(spark, tmp_path):
    langs, sources = ["de", "en", "fr", "it"], ["news", "web", "wiki", "talk"]
    docs = spark.createDataFrame(
        [(i, "x" * (i % 50), langs[i % 4], sources[i // 4 % 4], "mine") for i in range(800)],
        "doc_id long, text string, lang string, source string, slot string").repartition(5)
    shards = hilbert.document_shards(docs, 16)
    hilbert.write_shards(docs, shards, "doc_id", str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert {(r.doc_id, r.shard, r.slot) for r in written.collect()} == {(r.doc_id, r.shard, r.slot) for r in shards.collect()}
    # On average, a filter on either column can skip half of the shards.
    for column in ("lang", "source"):
        spread = written.groupBy(column).agg(F.count_distinct("shard").alias("n")).collect()
        assert len(spread) == 4 and sum(r.n for r in spread) / 4 <= 8, spread


def test_verdicts_are_the_same_with_many_groups(spark, monkeypatch):
    docs = documents(spark, [prose(i, 80 + i % 9, 4) for i in range(150)] + ["#$% " * 10 + prose(9, 70)] + texts())
    verdicts = lambda: {r.doc_id: (r.kept, r.n_words) for r in rules.quality_verdicts(docs).collect()}
    few = verdicts()
    monkeypatch.setattr(rules, "FEW_GROUPS", 0)
    assert verdicts() == few


def test_a_row_stored_twice_keeps_one_copy(spark):
    found = [prose(60, 80), prose(61, 70), prose(62, 90) + prose(60, 80)]
    docs = documents(spark, found)
    twice = docs.union(docs.where("doc_id <> 3")).union(docs.select(F.lit(None).cast("long").alias("doc_id"), *docs.columns[1:]))
    for cut in (suffixes.cut_texts(twice).select("doc_id", "text"),
                suffixes.without_repeats(twice).select("doc_id", F.col("kept").cast("string").alias("text"))):
        rows = Counter((r.doc_id, r.text) for r in cut.collect())
        assert rows[0, found[0]] == rows[3, found[1]] == rows[0, ""] == rows[6, prose(62, 90)] == rows[6, ""] == 1
        assert all(rows[None, t] == 1 for t in found) and rows.total() == 8


STAGES = [rules.keep_good, lines.without_repeated_lines, simhash.keep_one_of_each, suffixes.cut_texts]


@pytest.mark.parametrize("stage", STAGES)
def test_stages_keep_columns_whatever_their_names(spark, stage):
    names = ["lines", "repeated", "row", "doc", "body", "others", "stretches", "n_bytes", "node", "bits", "kept", "pool"]
    docs = documents(spark, texts() + [prose(i, 100, 3) for i in range(9)]).withColumns(
        {n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names})
    got = stage(docs)
    assert got.columns == docs.columns
    rows = got.collect()
    assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
