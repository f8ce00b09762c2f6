"""Text quality by gradient-boosted trees over document statistics.

The trees are grown on histograms: every statistic is cut into bins once, and a
split needs only the sums of gradients by bin. All trees have the same depth
and lie flattened in arrays, so a batch of texts goes through them level by
level with numpy.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fleetpulse.llm.batches import extended, map_slices, texts

_KINDS = {
    "upper": lambda c: chr(c).isupper() and c < 128,
    "letter": lambda c: c >= 128 or chr(c).isalpha(),
    "digit": lambda c: chr(c).isdigit() and c < 128,
    "stop": lambda c: chr(c) in ".,;:?'\"-()",
    "exclaim": lambda c: c == ord("!"),
    "bar": lambda c: c == ord("|"),
    "line": lambda c: c == ord("\n"),
    "space": lambda c: chr(c).isspace() and c < 128,
}
_CLASSES = np.array([[float(is_kind(c)) for is_kind in _KINDS.values()] for c in range(256)])
STATISTICS = ("log_bytes", *_KINDS, "symbol", "word_length", "distinct_words", "repeated_next", "words_a_line", "repeated_lines")


def statistics(text: str) -> list[float]:
    """One figure for each of STATISTICS; an empty text has zeros."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    words, lines = text.split(), text.split("\n")
    size, n = max(1, len(raw)), max(1, len(words))
    shares = np.bincount(raw, minlength=256) @ _CLASSES / size
    symbols = len(raw) / size - shares[[1, 2, 3, 4, 5, 7]].sum()
    again = sum(map(operator.eq, words, words[1:]))
    return [
        float(np.log1p(len(raw))),
        *shares.tolist(),
        float(symbols),
        len(text) / n,
        len(set(words)) / n,
        again / n,
        n / len(lines),
        1 - len(set(lines)) / len(lines),
    ]


@dataclass(frozen=True)
class Trees:
    """Node i of a tree has the children 2i+1 and 2i+2; leaf values come after the last level."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    limit: np.ndarray  # go right if above
    value: np.ndarray  # trees x leaves

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row."""
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, limit, value in zip(self.feature, self.limit, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64) -> Trees:
    """Boost trees for the logistic loss; x holds a row of statistics for each label of y."""
    rate_of_ones = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    n_features, inner = x.shape[1], 2**depth - 1
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) if len(y) else np.zeros(1) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)], axis=1)
    offsets = np.arange(n_features) * bins
    total = np.full(len(y), base)
    feature, limit, value = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            slots = ((node - first)[:, None] * n_features * bins + offsets + binned).ravel()
            g, h = (
                np.bincount(slots, np.repeat(v, n_features), width * n_features * bins).reshape(width, n_features, bins).cumsum(2)
                for v in (gradient, weight)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain[(h < 1) | (all_h - h < 1)] = 0
            for i in range(width):
                f, b = divmod(int(gain[i].argmax()), bins)
                if gain[i, f, b] > 1e-6 and b < len(cuts[f]):
                    feature[t, first + i], limit[t, first + i] = f, cuts[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > limit[t, node])
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, weight, inner + 1)
        value[t] = rate * g / (h + 1)
        total += value[t, leaf]
    return Trees(base, feature, limit, value)


def _with_statistics(df: DataFrame, text: str) -> DataFrame:
    def make():
        return lambda batch: pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([statistics(t) for t in texts(batch, text)], pa.list_(pa.float64()))],
            [*batch.schema.names, "statistics"],
        )

    return map_slices(df, make, extended(df, statistics=ArrayType(DoubleType())))


def fit(docs: DataFrame, labels: DataFrame, label: str, text: str = "text", key: str = "doc_id", most: int = 20_000) -> Trees:
    """Learn from about ``most`` labelled rows at most, picked by a hash of ``key``.

    Rows with a null label or key are left out; without labels every score is one half.
    """
    labels = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, F.col(label).cast("double").alias("label"))
    share = most / max(1, labels.count())
    picked = labels.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000))
    # The ids and labels picked are bounded by ``most``, so they may go to every task.
    sample = _with_statistics(docs.select(key, text).join(F.broadcast(picked), key), text)
    rows = sample.select(key, "label", "statistics").collect()
    rows.sort(key=lambda r: (r[0], r.label, r.statistics))
    x = np.array([r.statistics for r in rows]).reshape(-1, len(STATISTICS))
    return grow(x, np.array([r.label for r in rows]))


def score(df: DataFrame, trees: Trees, text: str = "text", out: str = "quality_score") -> DataFrame:
    """Add the probability that a text is good, 0 to 1; null counts as an empty text, which is scored as well.

    Other columns pass through; one named ``out`` is replaced.
    """
    df = df.drop(out)
    shared = df.sparkSession.sparkContext.broadcast(trees)  # as large as the number of trees makes it

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            x = np.array([statistics(t) for t in texts(batch, text)]).reshape(-1, len(STATISTICS))
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.scores(x))], [*batch.schema.names, out])

        return work

    return map_slices(df, make, extended(df, **{out: "double"}))
