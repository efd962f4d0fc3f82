"""Language identification by rank-order profiles.

A profile lists the most frequent character n-grams (one to three letters,
word ends included) of a language in order.  A text is compared with every
profile by out-of-place distance: how far each of its own most frequent
n-grams stands from its place in the profile, absent ones counting the full
profile length.  The nearest profile names the language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import bounded_sample

UNDETERMINED = "und"
PROFILE_SIZE = 300
SLICE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """True at the code points that are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the whole text as 64-bit codes, with their counts; long texts are counted in slices."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    points = np.concatenate(([1], np.where(_letters()[points], points, 1), [1, 1]))
    parts = []
    for start in range(0, len(points) - 2, SLICE):
        a = points[start : start + SLICE + 2]
        a, b, c = a[:-2], a[1:-1], a[2:]
        middle = b > 1
        codes = np.concatenate((b[middle], ((a << 21) | b)[(a > 1) | middle], ((a << 42) | (b << 21) | c)[middle]))
        parts.append(np.unique(codes, return_counts=True))
    if len(parts) == 1:
        return parts[0]
    codes, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(where, np.concatenate([p[1] for p in parts])).astype(np.int64)


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranks of the profiles' n-grams: one row for each code, one column for each language."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, text: str | None) -> tuple[str, float]:
        """Language and closeness (1: the same order of n-grams, 0: nothing in common); ties go to the first name."""
        if not text or not self.languages:
            return UNDETERMINED, 0.0
        codes, counts = gram_counts(text)
        if codes.size == 0:
            return UNDETERMINED, 0.0
        order = np.argsort(-counts, kind="stable")[: self.size]
        codes, falling = codes[order], -counts[order]
        # n-grams of equal count share the middle of their places
        place = (np.searchsorted(falling, falling, "left") + np.searchsorted(falling, falling, "right") - 1) / 2
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        ranks = np.where((self.codes[at] == codes)[:, None], self.ranks[at], self.size)
        away = np.where(ranks >= self.size, self.size, np.abs(ranks - place[:, None])).sum(axis=0)
        best = int(np.argmin(away))
        return self.languages[best], float(1 - away[best] / (self.size * len(codes)))


def fit_profiles(
    documents: DataFrame,
    text: str = "text",
    language: str = "lang",
    key: str = "doc_id",
    size: int = PROFILE_SIZE,
    rows_per_language: int = 2000,
) -> LanguageProfiles:
    """Learn the profiles from about ``rows_per_language`` labelled texts of every language.

    N-grams are counted on the executors; the driver gets ``size`` of them per language.
    """
    sample = bounded_sample(
        documents.select(key, F.col(text).alias("text"), F.col(language).alias("language")).where(F.col("text").isNotNull()),
        "language",
        key,
        rows_per_language,
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("language")["text"]:
                codes, counts = gram_counts(" ".join(texts))
                yield pd.DataFrame({"language": name, "gram": codes, "n": counts})

    counted = (
        sample.select("language", "text")
        .mapInPandas(count, "language string, gram long, n long")
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
    )
    ranked = counted.withColumn(
        "rank", F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram"))
    ).where(F.col("rank") <= size)
    rows = ranked.select("language", "gram", "rank").collect()
    languages = sorted({r.language for r in rows})
    codes = np.unique(np.array([r.gram for r in rows], dtype=np.int64))
    ranks = np.full((len(codes), len(languages)), size, dtype=np.int64)
    for r in rows:
        ranks[np.searchsorted(codes, r.gram), languages.index(r.language)] = r.rank - 1
    return LanguageProfiles(languages, codes, ranks, size)


def language_of(profiles: LanguageProfiles):
    """Column function text -> struct(language, score) over whole texts.

    Null texts and texts without letters are ``und`` with score 0.
    """

    @F.pandas_udf("language string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.nearest(t) for t in texts], columns=["language", "score"])

    return identify
