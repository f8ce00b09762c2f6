"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from fleetpulse.llm import lexical_search


def terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", folded)


def ranked(docs, items, k):
    """(item, rank, key, score) of the k best by the formula itself."""
    held = [(key, Counter(terms(text))) for key, text in docs if terms(text)]
    n_docs, total = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for key, c in held:
            m = 75 + 25 * c.total() * n_docs // total
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in terms(text)}
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score:
                scored.append((-score, key is not None, key))
        out += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scored)[:k], 1)]
    return out


def test_equals_scoring_everything(spark, monkeypatch):
    rnd = random.Random(3)
    words = ["Ab", "ab", "é1", "x2", "the", "zeta", "ÀB", "don't", "a_b", "q"]
    text = lambda n: rnd.choice([" ", ", ", "\n"]).join(rnd.choices(words, range(1, 11), k=n))
    docs = [(i, text(rnd.choice([1, 3, 3, 9, 40]))) for i in range(600)]
    docs += [(1000 + i, "the zeta q") for i in range(300)] + [(2000, None), (2001, ""), (2002, "?!"), (None, "zeta ab"), (5, "ab ab")]
    items = [(i, text(rnd.choice([1, 4, 12]))) for i in range(30)] + [(40, "zeta zeta zeta the"), (41, None), (42, ""), (43, "unheard"), (None, "q q")]
    expected = sorted(ranked(docs, items, 7), key=str)
    d, q = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string")
    for postings in (lexical_search.SHARD_POSTINGS, 50):
        monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", postings)
        got = [tuple(r) for r in lexical_search.search(d, q.union(q.limit(3)), k=7).collect()]
        assert sorted(got, key=str) == expected
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 200)
    assert sorted([tuple(r) for r in lexical_search.search(d, q, k=7).collect()], key=str) == expected


def test_odd_tables(spark, docs):
    rows = [("a", "Fox fox wörter"), ("b", "über word")]
    items = spark.createDataFrame(rows, "item_id string, text string")
    found = lexical_search.search(docs.withColumnRenamed("source", "score"), items)
    expected = ranked([(r.doc_id, r.text) for r in docs.collect()], rows, 20)
    assert sorted(tuple(r) for r in found.collect()) == expected and len(expected) == 5
    assert lexical_search.search(docs.limit(0), items).count() == lexical_search.search(docs, items.limit(0)).count() == 0
