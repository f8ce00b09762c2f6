"""Pieces against the tokenizer itself, and packing against its capacities."""

from __future__ import annotations

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
VOCABULARY = packing.Vocabulary(PATH)
ENCODE = VOCABULARY.encoder()
WHOLE = Tokenizer.from_file(PATH)
PARTS = st.sampled_from([" ", "\n", "\t", "\xa0", "\x00", "\x1c", "'s", "the", "Ab", "é", "漢", "12", "½", "!?", "_", "<|endoftext|>", "\U0001f600"])


@settings(max_examples=500, deadline=None)
@given(st.lists(PARTS, max_size=20).map("".join) | st.text())
def test_ids_are_the_tokenizers(text):
    assert ENCODE(text).tolist() == WHOLE.encode(text, add_special_tokens=False).ids


def test_pieces_make_up_the_documents(spark, docs):
    found = packing.pieces(docs.withColumn("piece", F.lit("clash")), VOCABULARY, length=100)
    packed = packing.pack(found, length=100)
    whole = {r.doc_id: [*WHOLE.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    rows = packed.collect()
    assert {r.doc_id for r in rows} == set(whole) and packed.groupBy("doc_id").agg(F.sum("length")).where("doc_id = 6").first()[1] == 2 * len(whole[6])
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == whole[r.doc_id][r.start : r.start + r.length] and r.length == (len(whole[r.doc_id]) - 1) % 100 + 1 if r.piece == 0 else 100
    joined = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.sequences(packed).collect()}
    assert sum(map(len, joined.values())) == sum(r.length for r in rows) and max(map(len, joined.values())) <= 100
    assert all(joined[r.sequence_id][r.offset : r.offset + r.length] == np.frombuffer(r.ids, "<u4").tolist() for r in rows)
    assert packing.pack(packing.pieces(docs.limit(0), VOCABULARY)).count() == 0


def used(lengths, bins):
    return [np.bincount(bins, weights=w) for w in (lengths, np.ones(len(lengths)), lengths.astype(float) ** 2)]


def test_best_fit():
    rng = np.random.default_rng(0)
    lengths = np.minimum(rng.geometric(1 / 300, 6000), 2048)
    for capacity, excess in (([2048, 2048, 2048**2], 1.001), ([2048, 5, 2048**2], 1.2), ([2048, 6, 2e6], 1.2)):
        small = lengths[lengths**2 <= capacity[2]]
        bins, offsets = packing.best_fit(small, np.array(capacity, float))
        totals = used(small, bins)
        assert all((t <= c + 1e-6).all() for t, c in zip(totals, capacity, strict=True))
        assert bins.max() + 1 <= excess * max(t.sum() / c for t, c in zip(totals, capacity, strict=True)) + 1
        order = np.lexsort((offsets, bins))
        ends = (offsets + small)[order]
        assert (np.where(np.diff(bins[order], prepend=-1) == 0, np.roll(ends, 1), 0) == offsets[order]).all()


def test_many_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 100)
    packed = packing.pack(spark.range(1000).select("id", (F.col("id") % 37 + 1).alias("length")), length=64)
    sizes = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert packed.count() == 1000 and sizes.where("n > 64").count() == 0 and sizes.count() <= packed.agg(F.sum("length")).first()[0] / 64 * 1.1 + 11
