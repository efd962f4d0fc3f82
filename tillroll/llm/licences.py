"""Finding licence notices in single lines and in paragraphs wrapped over several lines.

A logistic regression over single words and word pairs names the licence family
of a paragraph or "unknown".  Its probability must reach a level that, in
calibration, ordinary paragraphs don't reach, and the paragraph must share most
of a known notice of that family, with no word that belongs to a stricter or freer
licence of its kind.  A licence that is said not to apply is none.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import HASH_STEPS

# Usual notices of each licence family.
NOTICES = {
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC BY-NC-ND": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "CC BY-NC-SA": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}
UNKNOWN = "unknown"
# Words that tell licences of one kind apart: a notice holds the same ones as the text it confirms.
TELLING = frozenset("affero lesser library lgpl agpl gpl sa nd nc sharealike noderivatives noderivs noncommercial isc mit".split())
# What a licence that does not apply is called.
DENIED = frozenset(f"not {word}" for word in "licensed released distributed available covered under published subject".split())
LONGEST_LINE = 2000  # letters of an ordinary paragraph to learn from
WORD = re.compile(r"[^\W_]+")
VARIANTS = 60  # altered copies of each notice to learn from
ORDINARY = 3000  # paragraphs of the texts themselves to learn "unknown" from
SHARED = 0.6  # part of a notice's n-grams that a confirmed paragraph holds
LONGEST = max(len(WORD.findall(n)) for texts in NOTICES.values() for n in texts)  # words of a notice


def grams_of(words: list[str]) -> list[str]:
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def grams(paragraph: str) -> list[str]:
    return grams_of(WORD.findall(paragraph.lower()))


@dataclass(frozen=True)
class LicenceModel:
    families: list[str]  # the last one is "unknown"
    index: dict[str, int]  # n-grams of the notices
    weights: np.ndarray  # a row for each n-gram and one for the constant
    level: float
    notices: dict[str, list[frozenset]]

    def probabilities(self, found: list[int]) -> np.ndarray:
        z = self.weights[sorted(set(found))].sum(axis=0) + self.weights[-1]
        e = np.exp(z - z.max())
        return e / e.sum()

    def classify(self, paragraph: str) -> tuple[str, float, float] | None:
        """Family, probability and shared part of the nearest notice, or None for an ordinary paragraph."""
        return self.classify_words(WORD.findall(paragraph.lower()))

    def classify_words(self, words: list[str]) -> tuple[str, float, float] | None:
        present = grams_of(words)
        found = [self.index[g] for g in present if g in self.index]
        if not found:
            return None
        p = self.probabilities(found)
        best = int(p.argmax())
        if self.families[best] == UNKNOWN or p[best] < self.level:
            return None
        held = set(present)
        if held & DENIED:
            return None
        shared = max((len(held & n) / len(n), held & TELLING <= n) for n in self.notices[self.families[best]])
        return (self.families[best], float(p[best]), shared[0]) if shared[0] >= SHARED and shared[1] else None

    def notices_in(self, text: str) -> list[tuple[int, str, float, float]]:
        """Line, family, probability and shared part of every notice, by line.

        Neighbouring lines that hold words but no notice of their own are read
        on as one paragraph; comment signs are no words.
        """
        found, run = [], []
        for at, line in enumerate(text.split("\n")):
            words = WORD.findall(line.lower())
            hit = self.classify_words(words)
            if hit:
                found.append((at, *hit))
            if words and not hit:
                run.append((at, words))
            else:
                found += self._wrapped(run)
                run = []
        return sorted(found + self._wrapped(run))

    def _wrapped(self, run: list[tuple[int, list[str]]]) -> list[tuple[int, str, float, float]]:
        """Notices that go over several lines; windows overlap so far that one of them holds each notice whole."""
        if len(run) < 2:
            return []
        words = [w for _, line in run for w in line]
        held = set(grams_of(words))
        if not any(len(n & held) >= SHARED * len(n) for notices in self.notices.values() for n in notices):
            return []
        lines = [at for at, line in run for _ in line]
        found: list[tuple[int, int, tuple[str, float, float]]] = []  # first word, end, hit
        for start in range(0, max(1, len(words) - LONGEST), LONGEST // 2):
            part = words[start : start + 2 * LONGEST]
            if not (hit := self.classify_words(part)):
                continue
            first, end = self._place(part, hit[0])
            first, end = start + first, start + end
            if found and found[-1][2][0] == hit[0] and first < found[-1][1]:  # the same notice again
                if hit[2] <= found[-1][2][2]:
                    continue
                found.pop()
            found.append((first, end, hit))
        return [(lines[first], *hit) for first, _, hit in found]

    def _place(self, words: list[str], family: str) -> tuple[int, int]:
        """First word and end of the family's notice that the words share most of."""
        held = set(grams_of(words))
        notice = max(self.notices[family], key=lambda n: len(held & n) / len(n))
        length = (len(notice) + 1) // 2
        pairs = np.array([f"{a} {b}" in notice for a, b in zip(words, words[1:])], int)
        sums = np.concatenate(([0], np.cumsum(pairs)))
        inside = [sums[min(i + length, len(pairs))] - sums[i] for i in range(len(pairs))]
        first = len(inside) - 1 - int(np.argmax(inside[::-1]))
        return first, min(first + length, len(words))


def fit_licences(documents: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 5) -> LicenceModel:
    """Learn from altered notices and about ORDINARY paragraphs of the documents.

    Paragraphs that hold most of a notice are left out of the ordinary ones.
    Half of those only calibrate the level.
    """
    count = max(1, documents.count())
    draw = F.pmod(F.xxhash64(F.lit("licence"), F.col(key)), F.lit(HASH_STEPS))
    lines = F.filter(F.split(text, "\n"), lambda p: (F.length(F.trim(p)) > 0) & (F.length(p) <= LONGEST_LINE))
    some = documents.where(draw < int(HASH_STEPS * min(1.0, ORDINARY / count))).select(lines.alias("lines")).select(
        F.get("lines", F.lit(0)).alias("first"), F.get("lines", F.size("lines") - 1).alias("last")
    )
    rng = np.random.default_rng(seed)
    notices = {f: [frozenset(grams(n)) for n in texts] for f, texts in NOTICES.items()}
    known = [n for texts in notices.values() for n in texts]
    ordinary = [grams(p) for row in some.toPandas().itertuples(index=False) for p in row if p]
    ordinary = [g for g in ordinary if max(len(n.intersection(g)) / len(n) for n in known) < SHARED / 2]
    index = {g: i for i, g in enumerate(sorted(set().union(*known)))}
    families = [*sorted(NOTICES), UNKNOWN]
    fillers = [w for g in ordinary[:500] for w in g if " " not in w] or ["text"]

    def altered(notice: str) -> str:
        words = [w for w in notice.split() if rng.random() > 0.1]
        for _ in range(int(rng.integers(0, 8))):
            words.insert(int(rng.integers(0, len(words) + 1)), fillers[int(rng.integers(len(fillers)))])
        return " ".join(words)

    examples = [(grams(t), k) for k, f in enumerate(families[:-1]) for n in NOTICES[f] for t in [n] * 5 + [altered(n) for _ in range(VARIANTS)]]
    examples += [(g, len(families) - 1) for g in ordinary[::2]] + [([], len(families) - 1)] * 20
    x = np.zeros((len(examples), len(index) + 1), np.float32)
    for row, (found, _) in enumerate(examples):
        x[row, [index[g] for g in found if g in index]] = 1
    x[:, -1] = 1
    y = np.eye(len(families), dtype=np.float32)[[k for _, k in examples]]
    weights = np.zeros((x.shape[1], len(families)), np.float32)
    speed = np.zeros_like(weights)
    for _ in range(300):
        z = x @ weights
        e = np.exp(z - z.max(axis=1, keepdims=True))
        slope = x.T @ (e / e.sum(axis=1, keepdims=True) - y) / len(x) + 1e-4 * weights
        speed = 0.9 * speed - 0.5 * slope
        weights = weights + speed
    model = LicenceModel(families, index, weights, 0.0, notices)
    unseen = [model.probabilities([index[g] for g in found if g in index])[:-1].max() for found in ordinary[1::2]]
    level = float(np.clip(np.quantile(unseen, 0.999) if unseen else 0.5, 0.5, 0.9))
    return LicenceModel(families, index, weights, level, notices)


def licences_of(model: LicenceModel):
    """Column function text -> array of struct(paragraph, licence, probability, shared), over whole texts.

    A paragraph is named by the line it begins in, from 0; null and empty texts give an empty array.
    """

    @F.pandas_udf("array<struct<paragraph:int,licence:string,probability:double,shared:double>>")
    def scan(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> list[dict]:
            return [dict(zip(("paragraph", "licence", "probability", "shared"), hit)) for hit in model.notices_in(text or "")]

        return pd.Series([one(t) for t in texts])

    return scan
