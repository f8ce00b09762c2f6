"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte trigrams, weighted by TF-IDF and scaled to
length one. Each language is described by a few centroids, found by clustering
labelled texts, since one language holds several registers. A text takes the
language of its nearest centroid by cosine. It is rejected where even that one
is much further away than the language's own texts of that length usually are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.batches import extended, map_slices, texts

DIMENSIONS = 4096
UNKNOWN = "und"
# ASCII characters other than letters separate words.
_FOLD = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """idf by dimension; a centroid and a language for each row of ``centroids``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    nearness: list[float]  # the least cosine to each centroid, for a text of SETTLED trigrams or more


# A text's cosine grows with its length up to about so many trigrams.
SETTLED = 200
# A text may be this much less near than all but a twentieth of its language's texts. A few odd labelled texts
# hardly move that quantile; the margin keeps clean texts of unusual content.
MARGIN = 3


def trigrams(text: str) -> np.ndarray:
    """Counts of hashed byte trigrams of the lower-cased words."""
    words = text.lower().encode("utf-8", "replace").translate(_FOLD).split()
    b = np.frombuffer(b" %s " % b" ".join(words), np.uint8).astype(np.uint32)
    codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(20)
    return np.bincount(codes, minlength=DIMENSIONS)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def vectors(batch: list[str], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF vectors of length one, and how many trigrams each text has."""
    counts = np.stack([trigrams(t) for t in batch]) if batch else np.zeros((0, DIMENSIONS))
    weighted = np.log1p(counts).astype(np.float32) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9), counts.sum(axis=1)


def cluster(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means; starts from the point nearest the mean, then from points far from those chosen."""
    chosen = [int(np.argmax(points @ points.mean(axis=0)))]
    while len(chosen) < min(k, len(points)):
        chosen.append(int(np.argmin((points @ points[chosen].T).max(axis=1))))
    centroids = points[chosen]
    for _ in range(rounds):
        nearest = np.argmax(points @ centroids.T, axis=1)
        means = np.stack([points[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
        centroids = means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-9)
    return centroids


def nearness(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Each point's cosine to the nearest centroid, where its own doesn't count the point itself."""
    cosines = points @ centroids.T
    own = cosines.argmax(axis=1)
    others = np.stack([points[own == i].sum(axis=0) for i in range(len(centroids))])[own] - points
    cosines[np.arange(len(points)), own] = (points * others).sum(axis=1) / np.maximum(np.linalg.norm(others, axis=1), 1e-3)
    return cosines.max(axis=1)


def fit(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = 500, clusters: int = 4
) -> LanguageModel:
    """Learn from the labelled rows.

    Document frequencies come from all of them; centroids from about
    ``per_language`` rows of each language, picked by a hash of ``key``. Rows
    without a language or text are left out; without any, every text is
    predicted UNKNOWN.
    """
    labelled = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(key, text, lang)

    def frequencies(batches):
        total, seen = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for t in texts(batch, text):
                total += trigrams(t) > 0
                seen += 1
        yield pa.RecordBatch.from_pydict({"gram": [*range(DIMENSIONS), -1], "n": [*total.tolist(), seen]})

    counts = dict(
        map(tuple, labelled.select(text).mapInArrow(frequencies, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect())
    )
    n = counts.get(-1, 0)
    idf = np.log((1 + n) / (1 + np.array([counts.get(i, 0) for i in range(DIMENSIONS)]))).astype(np.float32) + 0.1

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        points, sizes = vectors([t for t in group[text].sort_values() if has_letter(t)], idf)
        if not len(points):
            return pd.DataFrame({"lang": [], "centroid": [], "nearness": []})
        found = cluster(points, clusters)
        near = nearness(points, found) / np.minimum(1, np.sqrt(sizes / SETTLED))
        return pd.DataFrame({"lang": group[lang].iloc[0], "centroid": list(found), "nearness": float(np.quantile(near, 0.05)) / MARGIN})

    shares = F.broadcast(labelled.groupBy(lang).agg((F.lit(per_language) / F.count("*")).alias("share")))
    picked = (F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000) < F.col("share")
    rows = (
        labelled.join(shares, lang)
        .where(picked)
        .groupBy(lang)
        .applyInPandas(centroids, "lang string, centroid array<float>, nearness double")
        .collect()
    )
    rows.sort(key=lambda r: (r.lang, r.centroid))
    return LanguageModel(
        idf,
        np.array([r.centroid for r in rows], np.float32).reshape(-1, DIMENSIONS),
        [r.lang for r in rows],
        [r.nearness for r in rows],
    )


def predict(batch: list[str], model: LanguageModel) -> tuple[list[str], list[float], list[bool]]:
    """Language, confidence and whether the text is rejected."""
    names = sorted(set(model.languages))
    if not names:
        return [UNKNOWN] * len(batch), [0.0] * len(batch), [not has_letter(t) for t in batch]
    points, sizes = vectors(batch, model.idf)
    near = points @ model.centroids.T
    best = np.stack([near[:, [x == name for x in model.languages]].max(axis=1) for name in names], axis=1)
    odds = np.exp(20 * (best - best.max(axis=1, keepdims=True)))
    score, top = 1 / odds.sum(axis=1), best.argmax(axis=1)
    least = np.array([model.nearness[model.languages.index(name)] for name in names])
    far = best.max(axis=1) < least[top] * np.minimum(1, np.sqrt(sizes / SETTLED))
    known = [has_letter(t) for t in batch]
    return (
        [names[i] if ok else UNKNOWN for i, ok in zip(top, known, strict=True)],
        [float(s) if ok else 0.0 for s, ok in zip(score, known, strict=True)],
        [bool(f) or not ok for f, ok in zip(far, known, strict=True)],
    )


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred, lang_score (0 to 1) and lang_rejected.

    A text that is null or has no letter is UNKNOWN, scores 0 and is rejected. A
    rejected text still names its nearest language. A model without languages calls
    every text UNKNOWN and rejects only those without a letter. Other columns pass through;
    columns of these names are replaced.
    """
    names = ["lang_pred", "lang_score", "lang_rejected"]
    df = df.drop(*names)
    schema = extended(df, lang_pred="string", lang_score="double", lang_rejected="boolean")
    shared = df.sparkSession.sparkContext.broadcast(model)  # a few centroids per language

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            langs, scores, rejected = predict(texts(batch, text), shared.value)
            added = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())]
            return pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *names])

        return work

    return map_slices(df, make, schema)
