"""Packing tokenised documents into training sequences of balanced attention cost.

A piece of n tokens costs n + n^2 / length to train on: a linear part and the
quadratic part of attention.  Pieces are taken in descending size and each goes
to the sequence of least cost so far that still has room for it.  Where no
sequence has room for a whole piece, the piece is cut, so that all sequences of
a block but the last are full.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 1024
# Distinct words whose ids a Python worker keeps; beyond this it starts afresh.
WORDS_KEPT = 600_000
WORD_LETTERS = 40
# Tokens packed together: bounds the memory of a task.
BLOCK_TOKENS = 1_000_000

# The split rule of the byte-level vocabulary: contractions, letters, digits, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves, then from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class _OddSpace(Exception):
    pass


class _Words(dict):
    """Ids of a word after a space, found when first asked for."""

    def __init__(self, by_rank):
        self.by_rank = by_rank

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _OddSpace
        if len(self) >= WORDS_KEPT:
            self.clear()
        ids = array("I", self.by_rank.encode_ordinary(" " + word)).tobytes()
        if len(word) <= WORD_LETTERS:
            self[word] = ids
        return ids


class WordEncoder:
    """Byte-level BPE ids of whole texts, as little-endian 32-bit bytes, from remembered words.

    The vocabulary never joins text across a single space between two other
    characters, so the ids of a text are those of its words one after another.
    Words not seen before are merged by rank.  Texts with a special token's
    string or unusual white space go through the tokenizer itself.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            written = f.read()
        self.tokenizer = Tokenizer.from_str(written)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        letters = _byte_letters()
        ranks = {
            bytes(letters[c] for c in piece): i
            for piece, i in json.loads(written)["model"]["vocab"].items()
            if piece not in self.specials
        }
        self.by_rank = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.known = _Words(self.by_rank)

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if not first[-1:].isspace() and not any(s in text for s in self.specials):
            try:
                return array("I", self.by_rank.encode_ordinary(first)).tobytes() + b"".join(
                    map(self.known.__getitem__, words)
                )
            except _OddSpace:
                pass
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def pack_lengths(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Cut and place documents of the given token counts: (document, start, length, sequence, offset) of every piece.

    Sequences are numbered from 0 and hold ``capacity`` tokens, the last one the rest.
    """
    placed = []
    pieces = []  # what is left of each document after its full sequences
    sequences = 0
    for document, tokens in enumerate(lengths.tolist()):
        full, rest = divmod(tokens, capacity)
        placed += [(document, k * capacity, capacity, sequences + k, 0) for k in range(full)]
        sequences += full
        if rest:
            pieces.append((-rest, document, full * capacity))
    heapq.heapify(pieces)
    total = -sum(p[0] for p in pieces)
    size = np.full(-(-total // capacity), capacity)
    if total % capacity:
        size[-1] = total % capacity
    room, cost = size.copy(), np.zeros(len(size))
    while pieces:
        tokens, document, start = heapq.heappop(pieces)
        tokens = -tokens
        to = int(np.where(room >= tokens, cost, np.inf).argmin())
        if room[to] < tokens:  # no sequence has room for all of it: fill the roomiest and go on with the rest
            to = int(room.argmax())
            heapq.heappush(pieces, (int(room[to]) - tokens, document, start + int(room[to])))
            tokens = int(room[to])
        placed.append((document, start, tokens, sequences + to, int(size[to] - room[to])))
        room[to] -= tokens
        cost[to] += tokens + tokens * tokens / capacity
    return placed


PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, tokens binary"


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_token: int = 0,
    capacity: int = SEQUENCE_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Pack every document, ended by ``end_token``, into sequences of ``capacity`` tokens.

    One row per piece: the document and its token count, where the piece starts
    in it, the sequence and the place there, and the token ids
    (little-endian, 32 bits each).  A null text
    counts as empty and leaves its end token; repeated rows are packed each for
    itself.  Every task packs what it reads, in blocks of about
    ``block_tokens``, so nothing is shuffled; only the last sequence of a block
    can be shorter.  ``tokenizer`` is the path of a byte-level BPE file that
    every executor can read.
    """
    ending = array("I", [end_token]).tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer)
        sequences = TaskContext.get().partitionId() << 40
        keys, held, size = [], [], 0

        def block() -> pd.DataFrame:
            lengths = np.array([len(t) // 4 for t in held])
            rows = pack_lengths(lengths, capacity)
            return pd.DataFrame(
                [
                    (keys[d], start, lengths[d], sequences + s, offset, held[d][4 * start : 4 * (start + n)])
                    for d, start, n, s, offset in rows
                ],
                columns=["doc_id", "start", "doc_tokens", "sequence_id", "offset", "tokens"],
            )

        for batch in batches:
            for k, t in zip(batch["key"], batch["text"]):
                keys.append(k)
                held.append(encoder.encode(t or "") + ending)
                size += len(held[-1]) // 4
                if size >= block_tokens:
                    yield (packed := block())
                    sequences = int(packed["sequence_id"].max()) + 1
                    keys, held, size = [], [], 0
        if held:
            yield block()

    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(pack, PIECES)
