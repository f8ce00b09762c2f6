"""Near-duplicates, repeated strings and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetpulse.llm import queries, simhash, suffix_dedup, winnowing


@pytest.mark.parametrize("distance, most_together", [(0, 9), (1, 1 << 20), (2, 1 << 20), (3, 1 << 20), (5, 1 << 20), (2, 3), (3, 5)])
def test_links_tie_all_near_fingerprints(spark, distance, most_together):
    """The small sizes make most keys longer, some of them several times."""
    rnd = random.Random(distance)
    prints = {0, 2**64 - 1}
    for _ in range(30):
        at = rnd.getrandbits(64)
        for _ in range(12):
            at ^= sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, distance + 2)))
            prints.add(at)
    prints = sorted(prints)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "p long"), distance, most_together).collect()
    near = [(a, b) for i, a in enumerate(prints) for b in prints[i + 1 :] if (a ^ b).bit_count() <= distance]
    assert groups(signed, [tuple(r) for r in links]) == groups(signed, [tuple(p - 2**64 if p >= 2**63 else p for p in n) for n in near])


def groups(nodes, links):
    of = {n: {n} for n in nodes}
    for a, b in links:
        if of[a] is not of[b]:
            both = of[a] | of[b]
            for n in both:
                of[n] = both
    return {frozenset(g) for g in of.values()}


def test_a_crowded_key_gives_the_same_links():
    ring = simhash.Ring(2)
    free = [b for b in range(64) if not ring.keys[0] >> b & 1]
    rnd = random.Random(3)
    prints = np.array(sorted({sum(1 << b for b in free if rnd.random() < 0.3) for _ in range(6000)}), np.uint64)
    pairs = sum(int((np.bitwise_count(prints[i + 1 :] ^ p) <= 2).sum()) for i, p in enumerate(prints))
    assert len({frozenset(p) for p in zip(*(x.tolist() for x in ring.links(0, prints)), strict=True)}) == pairs


def plain_fingerprint(text: str, shingle: int = 3) -> int:
    """Bit by bit, in plain Python."""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text.translate({c: c + 32 for c in range(65, 91)})) if w]
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_bit_by_bit():
    rnd = random.Random(7)
    texts = ["", " \n", "One", "one TWO", "ÄÖ\u00a0x İ\x0by z", *(" ".join(rnd.choices(["a", "B", "ç", "漢字", "\t"], k=n)) for n in range(3, 40))]
    for text in texts:
        assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_near_duplicates_of_odd_rows(spark, docs):
    of = {r.doc_id: r.component for r in simhash.near_duplicates(docs).collect()}
    assert of == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 8}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_merge_of_runs():
    rnd = random.Random(1)
    for _ in range(100):
        runs = [sorted(bytes(rnd.choice(b"ab") for _ in range(rnd.randint(0, 12))) for _ in range(rnd.randint(0, 9))) for _ in range(5)]
        merged = list(suffix_dedup.merge_runs([suffix_dedup.front_coded(r) for r in runs]))
        assert [m[3] for m in merged] == sorted(s for r in runs for s in r)
        assert all(suffix_dedup.common_prefix(a[3], b[3]) == b[2] for a, b in zip(merged, merged[1:]))


@pytest.mark.parametrize("merged_bytes", [suffix_dedup.MERGED_BYTES, 5000])
def test_repeats_against_all_strings(spark, monkeypatch, merged_bytes):
    """The smaller size splits all anchors with more than 19 different stretches."""
    monkeypatch.setattr(suffix_dedup, "MERGED_BYTES", merged_bytes)
    length, rnd = 130, random.Random(2)
    passages = [bytes(rnd.choice(b"abcdefgh ") for _ in range(700)) for _ in range(6)]
    texts = [b"a" * 500, b"ab" * 300, b"", b"q" * 129, b"abc" * 100]
    for _ in range(150):
        text = b""
        for _ in range(rnd.randint(0, 4)):
            start = rnd.randint(0, 600)
            text += rnd.choice(passages)[start : start + rnd.randint(60, 400)] + bytes(rnd.choice(b"xyz") for _ in range(rnd.randint(0, 40)))
        texts.append(text)
    texts += [texts[7], *(bytes(rnd.choice(b"xyz") for _ in range(90)) + passages[0][200:420] + bytes(rnd.choice(b"xyz") for _ in range(90)) for _ in range(60))]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    df = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in suffix_dedup.remove_repeats(df.repartition(5), length=length).collect():
        text = texts[row.doc_id]
        gone = {b for i in range(len(text) - length + 1) if seen[text[i : i + length]] > 1 for b in range(i, i + length)}
        assert {b for r in row.removed for b in range(r.start, r.end)} == gone
        assert bytes(row.kept) == bytes(c for i, c in enumerate(text) if i not in gone)


def test_repeats_in_a_document_without_key(spark):
    passage = "".join(random.Random(4).choices("abcdefgh ", k=500))
    df = spark.createDataFrame([(None, f"ONE{passage}TWO"), (1, f"SIX{passage}ELF")], "doc_id long, text string")
    assert {bytes(r.kept) for r in suffix_dedup.remove_repeats(df).collect()} == {b"ONETWO", b"SIXELF"}


def test_repeats_of_odd_rows(spark, docs):
    rows = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    assert len(rows) == 8 and bytes(rows[7].kept) == b"" and bytes(rows[3].kept) == b""
    assert suffix_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_winnowing_keeps_the_rightmost_minimum_of_each_window(spark):
    texts = ["", " ", "one", "a b c d e f g h i j k l m n o p", "la " * 40, "漢字かな交じり文" * 6]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    hashes = winnowing._run_hashes(F.regexp_extract_all("text", F.lit(winnowing.TOKEN), F.lit(0)))
    for r in df.select("text", hashes.alias("h"), winnowing.winnow(F.col("text")).alias("kept")).collect():
        windows = [r.h[i : i + winnowing.WINDOW] for i in range(max(1, len(r.h) - winnowing.WINDOW + 1))]
        assert r.kept == (list(dict.fromkeys(map(min, windows))) if r.text.strip() else [])
    last = df.where("text like 'la%'").select(winnowing.kept_positions(winnowing.winnow(F.col("text"))).alias("p")).first().p
    assert last == list(range(winnowing.WINDOW - 1, 36))


def test_hashes_roll_along_the_text(spark):
    """One token at a time: turn by a bit, take the old token out, put the new one in."""
    turn = lambda h, n: (h << n | h >> (64 - n)) % 2**64
    df = spark.createDataFrame([("a b c a a a a a a d e f g",), ("one two",)], "text string").withColumn("t", F.split("text", " "))
    k, low = winnowing.K_TOKENS, winnowing._POSITIONS
    for r in df.select(F.transform("t", lambda t: F.xxhash64(t)).alias("t"), winnowing._run_hashes(F.col("t")).alias("h")).collect():
        tokens = [t % 2**64 for t in r.t] + [0] * (k - len(r.t))
        rolled = [0]
        for n, t in enumerate(tokens):
            rolled.append(turn(rolled[-1], 1) ^ t ^ (turn(tokens[n - k], k) if n >= k else 0))
        assert [h % 2**64 & ~low for h in r.h] == [h & ~low for h in rolled[k:]]
        assert [low - (h & low) for h in r.h] == list(range(len(r.h)))


def test_fingerprints_beside_the_next_document(spark, tmp_path):
    rnd = random.Random(5)
    texts = {n: " ".join(rnd.choices(["ab", "c", "dé", "漢字"], k=rnd.randint(1, 60))) for n in range(3, 60, 2)}
    texts |= {4: None, 6: "", 8: texts[7], 10: "x", 61: "last one of all " * 9}
    rows = spark.createDataFrame([(n, t, "clash", 1) for n, t in texts.items()], "doc_id long, text string, range string, is_copy int")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted(texts)
    assert sorted(found) == order
    hashes = lambda printed: {h.split("@")[0] for h in printed.split(",") if h}
    alike = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    for n, after in zip(order, order[1:] + order[:1]):
        text, following, r = texts[n] or "", texts[after] or "", found[n]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_edited == pytest.approx(alike(hashes(r.fingerprint), hashes(r.edited_fingerprint)))
        assert r.near_next == pytest.approx(alike(hashes(r.fingerprint), hashes(found[after].fingerprint)))
    assert found[7].fingerprint == found[8].fingerprint and found[7].near_next == 1.0
    none = spark.createDataFrame([], rows.schema)
    none.write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert queries.document_fingerprints(spark, f"{tmp_path}/empty").count() == 0
