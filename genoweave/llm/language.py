"""Language identification by the nearest centroid.

A text becomes a TF-IDF vector of hashed letter pairs and triples.  Each
language has several centroids, found by clustering its training vectors, and
a text takes the language of the centroid with the largest cosine.  A text
whose cosine is far below what training texts of its length reach is rejected:
it is none of the known languages.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoweave.llm.tables import stored

UNDETERMINED = "und"
BITS = 12
LENGTH_CLASSES = 24
RESULT = "lang_pred string, score double, rejected boolean"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, int]:
    """Counts of the hashed letter pairs and triples of a whole text, and its number of letters.

    Runs of other characters count as one space.
    """
    size = 1 << BITS
    if not text:
        return np.zeros(size), 0
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    n_letters = int(letter.sum())
    if not n_letters:
        return np.zeros(size), 0
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes = np.where(letter, codes, np.uint32(32))[keep]
    codes = np.concatenate(([np.uint32(32)], codes, [np.uint32(32)]))
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    triples = (pairs[:-1] ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA6B) + codes[2:]
    counts = np.zeros(size)
    for grams in (pairs, triples):
        counts += np.bincount((grams * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BITS), minlength=size)
    return counts, n_letters


@dataclass
class LanguageModel:
    """Centroids (one row each), the language of each, term weights, and the least cosine by length class."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    limits: np.ndarray = field(default_factory=lambda: np.zeros(LENGTH_CLASSES))

    def vector(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.idf
        return weighted / max(np.linalg.norm(weighted), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        counts, n_letters = ngram_counts(text)
        if not n_letters or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = self.centroids @ self.vector(counts)
        best = int(cosines.argmax())
        score = float(min(max(cosines[best], 0.0), 1.0))
        return self.languages[best], score, score < self.limits[_length_class(n_letters)]


def _length_class(n_letters: int) -> int:
    return min(n_letters.bit_length(), LENGTH_CLASSES - 1)


def _cluster(vectors: np.ndarray, k: int, steps: int = 15) -> np.ndarray:
    """Spherical k-means, seeded with the vectors farthest from those already taken."""
    seeds = [0]
    nearest = vectors @ vectors[0]
    while len(seeds) < min(k, len(vectors)):
        seeds.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[seeds[-1]])
    centroids = vectors[seeds]
    for _ in range(steps):
        of = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[of == c].sum(axis=0) if (of == c).any() else centroids[c]
                         for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def fit_languages(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  sample_per_language: int = 400, centroids_per_language: int = 4, slack: float = 0.35) -> LanguageModel:
    """Fit centroids on a bounded sample: about ``sample_per_language`` whole texts of each language.

    The sample is taken by a hash of the id, so a rerun takes the same rows.
    Each language's texts are clustered in a task of their own; only sums and
    centroids reach the driver.  Rows without a language, or without letters,
    teach nothing.  ``slack`` times the first percentile of the cosines of
    training texts of like length is the least that is accepted later.
    """
    size = 1 << BITS
    labelled = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    # Stored, the shares of the languages are known to be few, and no text is moved to be joined with them.
    shares = stored(labelled.groupBy("lang").agg((F.lit(1e6 * sample_per_language) / F.count("*")).alias("share")), "language-shares")
    features = F.pandas_udf(lambda texts: pd.Series([ngram_counts(t)[0].astype("<u4").tobytes() for t in texts]), "binary")
    rows = stored(labelled.join(shares, "lang").where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.col("share"))
                  .select("lang", features("text").alias("counts")), "language-samples")

    def matrix(held: pd.DataFrame) -> np.ndarray:
        raw = np.stack([np.frombuffer(c, dtype="<u4") for c in sorted(held["counts"])]).astype(np.float64)
        return raw[raw.sum(axis=1) > 0]

    def frequencies(held: pd.DataFrame) -> pd.DataFrame:
        raw = matrix(held)
        return pd.DataFrame({"n": [len(raw)], "having": [(raw > 0).sum(axis=0).astype("<i8").tobytes()]})

    n_texts, having = 0, np.zeros(size)
    for n, part in rows.groupBy("lang").applyInPandas(frequencies, "n long, having binary").toLocalIterator():
        n_texts, having = n_texts + n, having + np.frombuffer(part, dtype="<i8")
    model = LanguageModel([], np.zeros((0, size)), np.log((1 + n_texts) / (1 + having)) + 0.1)
    if not n_texts:
        return model

    def clusters(held: pd.DataFrame) -> pd.DataFrame:
        raw = matrix(held)
        found = _cluster(np.stack([model.vector(c) for c in raw]), centroids_per_language) if len(raw) else []
        return pd.DataFrame({"lang": held["lang"].iloc[0], "number": range(len(found)), "centroid": [c.tobytes() for c in found]})

    found = rows.groupBy("lang").applyInPandas(clusters, "lang string, number int, centroid binary").orderBy("lang", "number").collect()
    fitted = LanguageModel([r["lang"] for r in found], np.stack([np.frombuffer(r["centroid"]) for r in found]), model.idf)

    def cosines(held: pd.DataFrame) -> pd.DataFrame:
        raw = matrix(held)
        return pd.DataFrame({"length": [_length_class(int(n) // 2) for n in raw.sum(axis=1)],
                             "cosine": [float((fitted.centroids @ fitted.vector(c)).max()) for c in raw]})

    by_length = (rows.groupBy("lang").applyInPandas(cosines, "length int, cosine double").groupBy("length")
                 .agg(F.count("*").alias("n"), F.percentile("cosine", 0.01).alias("low")).collect())
    low = {r["length"]: r["low"] for r in by_length if r["n"] >= 5}
    shortest, least = min(r["length"] for r in by_length), 1.0
    for c in range(LENGTH_CLASSES - 1, -1, -1):
        least = min(least, low.get(c, least))
        fitted.limits[c] = least * slack if c >= shortest else 0.0
    return fitted


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct of the predicted language, its cosine (0 to 1) and whether the text is rejected.

    Null texts and texts without letters are ``und``, score 0, rejected.
    """
    @F.pandas_udf(RESULT)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    return predict(text)
