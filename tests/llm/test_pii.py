"""Personal data: plain patterns against a direct search, disguises, positions and odd rows. All identifiers are made up."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm import pii


def direct(text: str) -> set[tuple[str, int, int]]:
    """The plain patterns searched one by one, as they read."""
    found = {("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)}
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.add(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            found.add(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.add(("phone", *m.span()))
    return found


@settings(max_examples=1000, deadline=None)
@given(st.text(alphabet="a0123456789@.+- (é", max_size=40))
def test_plain_spans(text):
    assert set(pii.detect(text)) == direct(text)


@pytest.mark.parametrize(
    ("text", "kind", "found"),
    [
        ("mail john (at) example (dot) com now", "email", "john (at) example (dot) com"),
        ("john at example dot com", "email", "john at example dot com"),
        ("an jоhn@ехample.com an", "email", "jоhn@ехample.com"),
        ("call plus one four eight seven five five five one two one two", "phone", "plus one four eight seven five five five one two one two"),
        ("four five three two 0151 1283 0366", "card", "four five three two 0151 1283 0366"),
        ("plus 49 151 23456789", "phone", "plus 49 151 23456789"),
        ("4111 1111 1111 11 one one", "card", "4111 1111 1111 11 one one"),
        ("joe@examplº.com", "email", "joe@examplº.com"),
        ("at one nine two dot one six eight dot one dot one", "ip", "one nine two dot one six eight dot one dot one"),
    ],
)
def test_disguises(text, kind, found):
    plain, hidden = pii.find(text)
    assert not plain
    assert [(k, text[a:b]) for k, a, b in hidden] == [(kind, found)]


PIECES = [
    *"  @.-+()[1", "49", "1234", "192.168", "one", "Two", "fİve", "fünf", "un", "plus", "at", "dot", "joe", "com", "º", "\n", "\u200b",
    " one two three", " 4111 1111", "plus 4", " (at) ", " dot ", " nine.", ", ",
]


@settings(max_examples=5000, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_texts_passed_over_hold_nothing_in_disguise(text):
    found = pii.find(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pii, "disguised", lambda _: True)
        assert pii.find(text) == found


@pytest.mark.parametrize("text", ["look at example.com for more", "one or two at most, dot the i", "un deux trois quatre", "(a) at [b]"])
def test_clean_texts_stay(text):
    assert pii.find(text) == ([], [])


def test_long_runs_take_no_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" * 100_000, "a@" * 100_000):
        pii.find(text)


def test_documents(spark, docs):
    rows = pii.find_spans(docs.withColumn("text", docs["text"])).collect()
    assert len(rows) == 9 and all(r.pii_spans == "" and r.pii_redacted == (r.text or "") for r in rows)
    one = pii.find_spans(spark.createDataFrame([("to a@b.org or c at d dot org",)], "text string")).first()
    assert (one.pii_plain, one.pii_redacted) == ("email:3:10", "to <email> or <email>")
