"""Toxicity scores from a lexicon matched with spelling errors and read in context.

The lexicon holds words and word stems that labelled toxic texts use and clean
ones do not.  It is kept as a trie, and the Levenshtein automaton of distance
one is run along it: the states reached together form one automaton that reads
each word once and accepts it if it is a term, an inflected stem or a
misspelling.  What stands around a hit then tells abuse from quotation:
quotation marks and words of report lower its weight.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+(?:['’][^\W_]+)*")
# Labelled texts of each class that the model is fitted on.
SAMPLE_PER_CLASS = 2000
SAMPLE_BYTES = 32 << 20  # fewer texts are sampled where they hold more
STEM_LETTERS = 4
# Shorter terms must be spelled exactly: one edit of so short a word is mostly another word.
FUZZY_LETTERS = 4
# Words to either side of a hit that are searched for quotation.
CONTEXT_LETTERS = 60
QUOTE_OPEN = re.compile(r'["“„«][^"“”„«»\n]*$')
QUOTE_CLOSE = re.compile(r'^[^"“”„«»\n]*["“”»]')
# Words that announce someone else's words.
REPORTING = frozenset("said says called quoted wrote term word slur insult dit appelé sagte nannte dijo llamó".split())
QUOTED_WEIGHT = 0.2
# Clean words a Python worker remembers.
WORDS_KEPT = 500_000


@dataclass(frozen=True)
class Term:
    """``stem``: any ending may follow; ``fuzzy``: one letter may be wrong, missing, or added."""

    letters: str
    stem: bool
    fuzzy: bool


class LexiconAutomaton:
    """Deterministic automaton of all terms with their allowed edits; its states are made when first reached.

    A state is a set of (trie node, edits so far).
    """

    def __init__(self, terms: list[Term]):
        self.terms = terms
        self.trie: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.fuzzy: set[int] = set()  # trie nodes on the way to a term that allows an edit
        for number, term in enumerate(terms):
            node, path = 0, [0]
            for letter in term.letters:
                if letter not in self.trie[node]:
                    self.trie[node][letter] = len(self.trie)
                    self.trie.append({})
                node = self.trie[node][letter]
                path.append(node)
            self.ends[node] = number
            if term.fuzzy:
                self.fuzzy.update(path)
        self.numbers: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.word_end: list[int] = []  # term of a word that ends in the state, or -1
        self.stem_end: list[int] = []  # term whose stem has been read in the state, or -1
        self.dead = self._number(frozenset())
        self.start = self._number(frozenset({(0, 0)}))

    def _ended(self, nodes: frozenset, stem: bool) -> int:
        ends = [(edits, self.ends[node]) for node, edits in nodes if node in self.ends]
        ends = [e for e in ends if self.terms[e[1]].stem >= stem and (self.terms[e[1]].fuzzy or not e[0])]
        return min(ends)[1] if ends else -1

    def _number(self, nodes: frozenset) -> int:
        if nodes not in self.numbers:
            self.numbers[nodes] = len(self.members)
            self.members.append(nodes)
            self.steps.append({})
            self.word_end.append(self._ended(nodes, False))
            self.stem_end.append(self._ended(nodes, True))
        return self.numbers[nodes]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.members[state]:
            if letter in self.trie[node]:
                reached.add((self.trie[node][letter], edits))
            if edits == 0 and node in self.fuzzy and node:  # the first letter is never wrong
                reached.add((node, 1))  # a letter too many
                reached.update((to, 1) for to in self.trie[node].values() if to in self.fuzzy)  # another letter
        for node, edits in list(reached):
            if edits == 0 and node in self.fuzzy:  # the next letter left out
                reached.update((to, 1) for to in self.trie[node].values() if to in self.fuzzy)
        self.steps[state][letter] = self._number(frozenset(reached))
        return self.steps[state][letter]

    def match(self, word: str) -> int:
        """Number of the term that the word is a form of, or -1."""
        state = self.start
        for letter in word:
            to = self.steps[state].get(letter)
            state = self._step(state, letter) if to is None else to
            if state == self.dead or self.stem_end[state] >= 0:
                return self.stem_end[state]
        return self.word_end[state]


def learn_terms(texts: list[str], toxic: list[int]) -> list[Term]:
    """Words and stems that mark toxic texts: often in them, hardly ever in clean ones, and not by chance."""
    words: dict[int, Counter] = {0: Counter(), 1: Counter()}
    held: Counter = Counter()
    for text, label in set(zip(texts, toxic)):
        found = Counter(WORD.findall(text.lower()))
        words[label].update({w: min(n, 5) for w, n in found.items()})
        if label:
            held.update({w[:k] for w in found for k in range(STEM_LETTERS, len(w) + 1)})
            held.update({w + "$" for w in found})
    counts = {}
    for label, found in words.items():
        counts[label] = Counter()
        for w, n in found.items():
            for form in [w + "$", *(w[:k] for k in range(STEM_LETTERS, len(w) + 1))]:
                if held[form] > 2:
                    counts[label][form] += n
    share = sum(words[1].values()) / max(1, sum(words[0].values()) + sum(words[1].values()))
    if not 0 < share < 1:
        return []
    least = math.log(100 * max(1, len(counts[1]))) / -math.log(share)
    chosen: list[str] = []
    for form, n in sorted(counts[1].items(), key=lambda x: (-x[1], -len(x[0]), x[0])):
        if n < least:
            break
        if counts[0][form] <= 0.01 * n and not any(form.startswith(c) or c.startswith(form) for c in chosen):
            chosen.append(form)
    terms = [Term(c.rstrip("$"), c[-1] != "$", len(c.rstrip("$")) >= FUZZY_LETTERS) for c in chosen]
    # terms whose misspellings are words of clean texts must be spelled exactly
    automaton = LexiconAutomaton(terms)
    mistaken = {automaton.match(w) for w in words[0]}
    return [Term(t.letters, t.stem, t.fuzzy and i not in mistaken) for i, t in enumerate(terms)]


class ToxicityModel:
    """Lexicon and the weights that turn its hits into a probability."""

    def __init__(self, terms: list[Term], weights: np.ndarray):
        self.terms, self.weights = terms, weights
        self.automaton: LexiconAutomaton | None = None
        self.clean: set[str] = set()

    def __reduce__(self):  # what was remembered stays in its process
        return ToxicityModel, (self.terms, self.weights)

    def evidence(self, text: str | None) -> list[float]:
        """Constant, weight of all hits and their weight per hundred words (both as logarithms)."""
        self.automaton = self.automaton or LexiconAutomaton(self.terms)
        text = (text or "").lower()
        words = WORD.findall(text)
        found = set()
        for word in set(words).difference(self.clean):
            if self.automaton.match(word) >= 0:
                found.add(word)
            elif len(self.clean) < WORDS_KEPT:
                self.clean.add(word)
            else:
                self.clean.clear()
        if not found:
            return [1.0, 0.0, 0.0]
        total = sum(in_context(text, m.start(), m.end()) for m in WORD.finditer(text) if m.group() in found)
        return [1.0, math.log1p(total), math.log1p(100 * total / len(words))]

    def score(self, text: str | None) -> float:
        return float(1 / (1 + math.exp(-float(np.dot(self.weights, self.evidence(text))))))


def in_context(text: str, start: int, end: int) -> float:
    """Weight of a hit: full as abuse, little inside quotation marks or after a word of report."""
    before, after = text[max(0, start - CONTEXT_LETTERS) : start], text[end : end + CONTEXT_LETTERS]
    quoted = QUOTE_OPEN.search(before) and QUOTE_CLOSE.search(after)
    reported = not REPORTING.isdisjoint(WORD.findall(before)[-3:])
    return QUOTED_WEIGHT if quoted or reported else 1.0


def fit_toxicity(sample: pd.DataFrame, rounds: int = 30) -> ToxicityModel:
    """Learn lexicon and weights from a labelled sample (columns ``text`` and ``label``, 1: toxic).

    Without toxic examples nothing can be learned and every score is close to 0.
    """
    texts, labels = sample["text"].fillna("").tolist(), sample["label"].astype(int).tolist()
    model = ToxicityModel(learn_terms(texts, labels), np.array([-5.0, 0.0, 0.0]))
    if not model.terms:
        return model
    x, y = np.array([model.evidence(t) for t in texts]), np.array(labels, float)
    w = np.zeros(3)
    for _ in range(rounds):  # Newton steps of a ridge logistic regression
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) + 0.1 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return ToxicityModel(model.terms, w)


def toxicity_of(model: ToxicityModel):
    """Column function text -> probability of toxicity, over whole texts; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return score
