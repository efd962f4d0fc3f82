"""Token counts under a unigram vocabulary, without making the tokens.

White space becomes the mark U+2581 and every word begins with one, as in the
tokenizer.  An Aho-Corasick automaton lists all vocabulary pieces inside a word;
along the word, the best score up to each place and the number of pieces on the
way to it are carried on.  Of equally good ways the one whose last piece is the
longest wins, which is the tokenizer's own rule.
"""

from __future__ import annotations

import os
from functools import cache

import pandas as pd
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0  # below the worst piece
WORDS_KEPT = 600_000
WORD_LETTERS = 40


class PieceCounter(dict):
    """Number of pieces by word, found when first asked for.

    A letter that no piece covers falls back to one token for each of its bytes.
    """

    def __init__(self, pieces: dict[str, float]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        marked = SPACE + word
        best, count = [0.0] + [float("-inf")] * len(marked), [0] * (len(marked) + 1)
        matches: list[list[tuple[int, float]]] = [[] for _ in marked]
        for end, piece in self.automaton.iter(marked):
            matches[end].append(piece)
        for end, found in enumerate(matches, 1):
            for length, score in sorted(found, reverse=True):
                if best[end - length] + score > best[end]:
                    best[end], count[end] = best[end - length] + score, count[end - length] + 1
            if not any(length == 1 for length, _ in found) and best[end - 1] + self.unknown > best[end]:
                best[end] = best[end - 1] + self.unknown
                count[end] = count[end - 1] + len(marked[end - 1].encode("utf-8", "surrogatepass"))
        if len(self) >= WORDS_KEPT:
            self.clear()
        if len(word) <= WORD_LETTERS:
            self[word] = count[-1]
        return count[-1]

    def count(self, text: str | None) -> int:
        """Tokens of the whole text; null and empty texts have none."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        return sum(map(self.__getitem__, text.removeprefix(" ").split(" ")))


def read_pieces(path: str) -> dict[str, float]:
    """Pieces and scores of a sentencepiece model, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {model.id_to_piece(i): model.get_score(i) for i in ids}


@cache
def _counter(path: str) -> PieceCounter:
    return PieceCounter(read_pieces(path))


def token_count_of(path: str):
    """Column function text -> number of tokens, over whole texts.

    ``path`` names a sentencepiece model that every executor can read; its
    scores are taken as unigram scores.
    """
    path = os.fspath(path)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(path)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count
