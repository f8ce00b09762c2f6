"""Tables for the tests of training-data operators."""

from __future__ import annotations

import pytest


@pytest.fixture()
def docs(spark):
    """Made-up documents with odd rows: null and empty texts, repeated rows, columns that clash with those added."""
    rows = [
        (1, "the quick brown fox jumps over the lazy dog and runs away", "en", "a"),
        (2, "the quick brown fox jumps over the lazy dog and runs away", "en", "b"),
        (3, None, None, None),
        (4, "", "en", None),
        (5, " \n\t ", None, "b"),
        (6, "der schnelle braune Fuchs springt über den faulen Hund und läuft davon", "de", "a"),
        (6, "der schnelle braune Fuchs springt über den faulen Hund und läuft davon", "de", "a"),
        (7, "x" * 20_000, None, "c"),
        (8, "word " * 5_000, "en", "c"),
    ]
    return spark.createDataFrame(
        [(*r, 0, "clash") for r in rows], "doc_id long, text string, lang string, source string, n_chars long, token_ids string"
    )
