"""Byte-level BPE against the reference library, with tiny leaves so that every join is exercised."""

from __future__ import annotations

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm import bpe

RANKS = bpe.read_ranks()
WHOLE = tiktoken.Encoding("whole", pat_str=bpe.PATTERN, mergeable_ranks=RANKS, special_tokens={})
CODECS = [bpe.BytePairCodec(RANKS, leaf_chars=chars, leaf_bytes=size) for chars, size in ((1, 1), (3, 4), (7, 16), (8192, 64))]
LETTERS = st.one_of(st.sampled_from(" \n\t'srevlaAtheing.,1²é\xa0\x1c_"), st.characters(codec="utf-8"))


def expected(text: str) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in WHOLE.encode_ordinary(text))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=LETTERS, max_size=60))
def test_any_split_gives_the_same_tokens(text):
    for codec in CODECS:
        assert codec.encode(text) == expected(text)
        assert codec.decode(expected(text)) == text.encode()


@pytest.mark.parametrize("text", ["a" * 9000, "ab" * 7000, "né " * 5000, " " * 9000 + "x", "<|endoftext|>" * 900])
def test_long_texts(text):
    assert CODECS[-1].encode(text) == expected(text)


def test_ordinary_documents_are_joined_from_parts(monkeypatch):
    parts = []
    leaf = bpe.BytePairCodec._leaf
    monkeypatch.setattr(bpe.BytePairCodec, "_leaf", lambda self, text: parts.append(text) or leaf(self, text))
    text = "The quick brown fox, it's said, jumps over 12 lazy dogs.\n" * 50
    assert bpe.BytePairCodec(RANKS).encode(text) == expected(text)
    assert len(parts) > 8 and max(map(len, parts)) <= 512


def test_documents(spark, docs):
    shared = bpe.share_ranks(spark, RANKS)
    rows = bpe.decode(bpe.encode(docs, shared), shared).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert bytes(r.token_ids) == expected(r.text or "") and bytes(r.decoded).decode() == (r.text or "")
    assert bpe.encode(docs.limit(0), shared).count() == 0
