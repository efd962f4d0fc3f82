"""Quality rules over texts: plain word counts and how well public vocabularies fit.

A vocabulary cuts ordinary text of a script into pieces of a typical length, has
a piece for nearly every character and uses many different pieces.  Noise,
wrongly decoded bytes and endless repetition don't look like that.  The typical
values are the medians of all texts of the same script, and a text may differ
from them by a fixed factor.
"""

from __future__ import annotations

import base64
import string
import unicodedata
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import stored

LEAST_WORDS = 50
REPEATED_SHARE = 0.5  # of the words, inside repeated windows
REPEAT_WORDS = 3  # words of a window
BAND = 1.5  # factor by which characters per token and entropy may differ from the script's median
SYMBOLS = b"#*$%&|<>"
SPACES = " \t\n\v\f\r"
LETTERS = string.ascii_letters.encode()
# How the byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Vocabulary:
    encode: Callable[[str], Sequence[int]]
    partial: np.ndarray  # by id: True if the token holds no whole character


@cache
def read_vocabulary(path: str) -> Vocabulary:
    """A sentencepiece model (``.model``) or a file of ranked byte strings (``.tiktoken``)."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return Vocabulary(model.encode, np.array([model.is_byte(i) for i in range(len(model))]))
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    partial = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        partial[rank] = not token.decode("utf-8", "ignore")
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(encoding.encode_to_numpy, partial)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of REPEAT_WORDS words that occur at least twice, their first occurrence included."""
    if len(words) <= REPEAT_WORDS:
        return 0
    numbers: dict[bytes, int] = {}
    word = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    window = word
    for k in range(1, REPEAT_WORDS):
        _, window = np.unique(window[:-1] * len(numbers) + word[k:], return_inverse=True)
    again = np.flatnonzero(np.bincount(window)[window] > 1)
    inside = np.zeros(len(words), bool)
    for k in range(REPEAT_WORDS):
        inside[again + k] = True
    return int(inside.sum())


def word_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated windows; words end at ASCII white space."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


@cache
def _script_of_letter(letter: str) -> str | None:
    return unicodedata.name(letter, "").split(" ")[0] or None if letter.isalpha() else None


def script_of(text: str) -> str | None:
    """Script of most letters (the first word of their Unicode names), the earlier in the alphabet if equal."""
    data = text.encode("utf-8", "surrogatepass")
    plain = len(data) - len(data.translate(None, LETTERS))
    if 2 * plain > len(text):
        return "LATIN"
    scripts: Counter = Counter()
    for letter, n in Counter(text).items():
        scripts[_script_of_letter(letter)] += n
    del scripts[None]
    return min(scripts, key=lambda s: (-scripts[s], s), default=None)


def fertility(text: str, vocabulary: Vocabulary) -> tuple[float, float, float] | None:
    """Characters per token, share of tokens without a whole character, and entropy of the tokens in bits."""
    ids = np.asarray(vocabulary.encode(text), np.int32)
    if not len(ids):
        return None
    partial = np.count_nonzero(vocabulary.partial[ids]) / len(ids)
    ids = np.sort(ids)
    ends = np.flatnonzero(np.concatenate((ids[1:] != ids[:-1], [True])))
    share = np.diff(ends, prepend=-1) / len(ids)
    return len(text) / len(ids), partial, max(0.0, float(-(share * np.log2(share)).sum()))


def measures_of(vocabularies: list[str]):
    """Column function text -> its word counts, script and one fertility for each vocabulary file.

    Executors read the files under the same paths.  A null text counts as empty.
    """
    counts = "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint"
    fits = "array<struct<chars_per_token:double,partial_share:double,entropy:double>>"

    @F.pandas_udf(f"struct<{counts},script:string,fits:{fits}>")
    def measure(texts: pd.Series) -> pd.DataFrame:
        read = [read_vocabulary(path) for path in vocabularies]
        names = ("chars_per_token", "partial_share", "entropy")
        rows = []
        for text in texts:
            text = text or ""
            fits = [fertility(text, v) for v in read]
            rows.append((*word_counts(text), script_of(text), [dict(zip(names, f)) for f in fits if f]))
        return pd.DataFrame(rows, columns=[*(c.split(":")[0] for c in counts.split(",")), "script", "fits"])

    return measure


def _within(fit: Column, usual: Column) -> Column:
    """A fit inside the band around the usual one; tokens without a whole character may fill half of the way to 1."""
    return (
        fit["chars_per_token"].between(usual["chars_per_token"] / BAND, usual["chars_per_token"] * BAND)
        & fit["entropy"].between(usual["entropy"] / BAND, usual["entropy"] * BAND)
        & (fit["partial_share"] <= (1 + usual["partial_share"]) / 2)
    )


def quality_rules(
    spark: SparkSession, documents: DataFrame, vocabularies: list[str], text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Every row's ``key`` with its measures, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than LEAST_WORDS words or more than
    REPEATED_SHARE of them inside repeated windows; null and empty texts so fail.
    The others are kept if each vocabulary fits them about as well as the median
    text of their script; a text without letters is compared with its like.
    Equal rows get equal verdicts, an empty table gives none, and other columns
    of ``documents`` are not looked at.
    """
    rows = documents.select(F.col(key).alias("key"), measures_of(vocabularies)(F.col(text)).alias("found"))
    rows = stored(spark, rows.select("key", "found.*"), "measures")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > REPEATED_SHARE * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).withColumn("script", F.coalesce("script", F.lit("")))

    def median(k: int, measure: str) -> Column:
        # rounded, so that an exact median only has to count a few thousand values
        return F.percentile(F.round(F.get("fits", F.lit(k))[measure], 3), 0.5).alias(measure)

    usual = F.array(
        *[F.struct(median(k, "chars_per_token"), median(k, "partial_share"), median(k, "entropy")) for k in range(len(vocabularies))]
    )
    # one row for each script
    scripts = rows.where(~F.col("base_failed")).groupBy("script").agg(usual.alias("usual"))
    fits = F.forall(F.zip_with("fits", "usual", _within), lambda ok: ok)
    return rows.join(F.broadcast(scripts), "script", "left").select(
        F.col("key").alias(key),
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"],
        (~F.col("base_failed") & F.coalesce(fits, F.lit(False))).alias("kept"),
        "script",
        "fits",
    )
