"""Personal data in texts, written plainly or in disguise, by source position.

Plain identifiers are found in the text as it stands. Then transducers rewrite
the usual disguises (look-alike letters and digits, spelled digits, "at" and
"dot" in words or brackets, invisible characters), the same detectors run over
the rewritten text, and what they find is mapped back to the source characters.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetpulse.llm.batches import extended, map_slices, texts

KINDS = ("email", "ip", "card", "phone")

# The part of an address before the "@" is taken leftwards from it; so no run of letters is tried twice.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SOME_DIGIT = re.compile("[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m",
    "п": "n", "о": "o", "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "ԝ": "w", "х": "x", "у": "y",
    "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "Ј": "J", "К": "K", "М": "M", "О": "O", "Р": "P",
    "Ѕ": "S", "Т": "T", "Х": "X", "У": "Y",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "γ": "y",
    "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P",
    "Τ": "T", "Υ": "Y", "Χ": "X", "ı": "i", "İ": "I", "ɑ": "a", "ɡ": "g", "\u2024": ".", "\u3002": ".", "\u2010": "-", "\u2011": "-",
    "\u2013": "-", "\u2212": "-", "\u00a0": " ", "\u2007": " ", "\u2009": " ", "\u202f": " ",
}
# Digits as words, in the languages of the corpus.
SPELLED_DIGITS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
    "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "zwo": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6",
    "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7",
    "ocho": "8", "nueve": "9",
}
AT_WORDS = ("at", "arroba", "arobase", "ät")
DOT_WORDS = ("dot", "punkt", "point", "punto")

_INVISIBLE = "\\u00ad\\u200b\\u200c\\u200d\\u2060\\ufeff"
_DIGIT = "|".join(sorted(SPELLED_DIGITS, key=len, reverse=True))
_AT, _DOT = "|".join(AT_WORDS), "|".join(DOT_WORDS)
_OPEN, _CLOSE = r"\s?[(\[{<]\s?", r"\s?[)\]}>]\s?"
_HIDDEN_DOT = rf"(?:{_OPEN}(?:{_DOT}|\.){_CLOSE}|\s(?:{_DOT})\s)"
# What the transducer rewrites; the group's name says to what. The bare word "at" counts only before a
# domain whose dot is in disguise too: "look at example.com" is no address.
_DISGUISE = re.compile(
    rf"(?P<gone>[{_INVISIBLE}]+)"
    rf"|(?P<at>{_OPEN}(?:{_AT}|@){_CLOSE}"
    rf"|(?<=[A-Za-z0-9])\s(?:{_AT})\s(?=[A-Za-z0-9.-]+{_HIDDEN_DOT}[A-Za-z0-9])"
    rf"|(?<=[A-Za-z0-9])\s?@\s?(?=[A-Za-z0-9]))"
    rf"|(?P<dot>{_OPEN}(?:{_DOT}|\.){_CLOSE}|(?<=[A-Za-z0-9])\s(?:{_DOT})\s(?=[A-Za-z0-9]))"
    rf"|(?P<plus>\bplus\s(?=(?:{_DIGIT}|[0-9]+)\b))"
    rf"|(?P<digit>\b(?:{_DIGIT})\b)",
    re.IGNORECASE,
)
_BRACKETED = re.compile(rf"{_OPEN}(?:{_AT}|{_DOT}|@|\.){_CLOSE}", re.IGNORECASE)
# A spelled digit beside another digit with nothing between that an identifier can't hold, or "plus" before a digit.
_SPELLED_NUMBER = re.compile(
    rf"\b(?:{_DIGIT})[\s().+-]+(?:(?:{_DIGIT})\b|[0-9])|[0-9][\s().+-]+(?:{_DIGIT})\b|\bplus\s(?:(?:{_DIGIT})\b|[0-9])"
)


def _plain_char(char: str) -> str:
    """The ASCII character that one looks like, or itself."""
    if char in LOOKALIKES:
        return LOOKALIKES[char]
    digit = unicodedata.digit(char, None)
    if digit is not None:
        return str(digit)
    wide = unicodedata.normalize("NFKC", char)
    return wide if len(wide) == 1 and wide.isascii() else char


# Latin characters that stand for themselves.
_LATIN = frozenset(c for c in map(chr, range(0x250)) if _plain_char(c) == c) - {"\u00ad"}


def disguised(text: str) -> bool:
    """Whether a text may hold an identifier that only the transducer brings out; if not, there is none."""
    if not text.isascii() and not _LATIN.issuperset(text):
        return True
    low = text.lower()
    if "@" in low or any(word in low for word in DOT_WORDS):
        return True
    if any(bracket in low for bracket in "([{<") and _BRACKETED.search(low):
        return True
    return bool(_SPELLED_NUMBER.search(low))


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def detect(text: str) -> list[tuple[str, int, int]]:
    """Plain identifiers: for each kind the leftmost matches that don't overlap, without those that fail its test."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = start < at and _DOMAIN.match(text, at)
        if match:
            done = match.end()
            found.append(("email", start, done))
        else:
            done = at + 1
        at = text.find("@", done)
    if not _SOME_DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if 12 <= len(m[0]) <= 37 and 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


class Rewritten:
    """A text with its disguises undone, and the source span of every part of it."""

    def __init__(self, source: str):
        if not source.isascii():
            source = source.translate({ord(c): _plain_char(c) for c in set(source) if not c.isascii()})
        parts, self.starts, self.spans, at, made = [], [], [], 0, 0

        def put(new: str, start: int, end: int) -> None:
            nonlocal made
            if new:
                self.starts.append(made)
                self.spans.append((start, end, len(new) == end - start))
                parts.append(new)
                made += len(new)

        digit_end = -1
        for m in _DISGUISE.finditer(source):
            start, end = m.span()
            gap = source[at:start]
            # Spelled digits in a row stand without the blanks between them.
            put("" if m.lastgroup == "digit" and at == digit_end and gap.isspace() else gap, at, start)
            new = {"gone": "", "at": "@", "dot": ".", "plus": "+"}.get(m.lastgroup)
            put(SPELLED_DIGITS[m[0].lower()] if new is None else new, start, end)
            at = end
            digit_end = end if m.lastgroup == "digit" else -1
        put(source[at:], at, len(source))
        self.text = "".join(parts)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        i, j = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        (a, _, even), (c, d, even_end) = self.spans[i], self.spans[j]
        return a + (start - self.starts[i]) * even, c + end - self.starts[j] if even_end else d


def find(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain spans, and spans in disguise that overlap none of the same kind; ends are exclusive."""
    plain = detect(text)
    if not disguised(text):
        return plain, []
    rewritten = Rewritten(text)
    hidden = []
    for kind, start, end in detect(rewritten.text):
        a, b = rewritten.source_span(start, end)
        if text[a:b] != rewritten.text[start:end] and not any(k == kind and s < b and a < e for k, s, e in plain):
            hidden.append((kind, a, b))
    return plain, hidden


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2])))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Each span replaced by its kind in angle brackets; of overlapping ones, the first and what it reaches."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_spans(df: DataFrame, text: str = "text") -> DataFrame:
    """Add pii_plain, pii_spans (both "kind:start:end", comma-joined, by start) and pii_redacted.

    pii_plain holds the identifiers written plainly and pii_spans those in
    disguise as well. Positions count characters of the text. Null and empty
    texts have no spans. Other columns pass through; columns of these names are
    replaced.
    """
    names = ["pii_plain", "pii_spans", "pii_redacted"]
    df = df.drop(*names)
    schema = extended(df, **dict.fromkeys(names, "string"))

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            columns: list[list[str]] = [[], [], []]
            for t in texts(batch, text):
                plain, hidden = find(t)
                both = plain + hidden
                for column, value in zip(columns, (_joined(plain), _joined(both), redact(t, both)), strict=True):
                    column.append(value)
            return pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, pa.string()) for c in columns)], [*batch.schema.names, *names]
            )

        return work

    return map_slices(df, make, schema)
