"""Text quality by a small convolutional network over bytes, trained and run with numpy.

Learned filters slide over the bytes of the whole text.  The text is cut into
overlapping chunks; in each the strongest answer of every filter is kept, and a
hidden layer turns these into the chunk's evidence of junk.  The worst chunk
decides the text's probability of being good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

# Labelled texts of each class that the network is trained on.
SAMPLE_PER_CLASS = 1500
SAMPLE_BYTES = 16 << 20  # fewer texts are sampled where they hold more
WIDTH = 6  # bytes under a filter
FILTERS = 24
HIDDEN = 16
HALF = 128  # chunks are two halves long and start at every half
SLICE_HALVES = 64  # halves in work at once: bounds memory for long texts
SCANS = 20  # times that training reads the whole of a long text


def _padded(data: bytes) -> np.ndarray:
    """Bytes filled up with zeros to whole halves, with room for the last filter."""
    halves = -(-(len(data) + WIDTH) // HALF)
    return np.frombuffer(data.ljust(halves * HALF + WIDTH - 1, b"\0"), np.uint8)


@dataclass
class QualityNet:
    """``tables[j, b]`` is what byte b at place j adds to every filter, so a convolution is a sum of table rows."""

    tables: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @staticmethod
    def fresh(seed: int = 7) -> QualityNet:
        draw = np.random.default_rng(seed)
        shapes = [(WIDTH, 256, FILTERS), (FILTERS,), (FILTERS, HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]
        scales = [0.3, 0, 0.3, 0, 0.3, 0]
        return QualityNet(*[(draw.normal(size=s) * k).astype(np.float32) for s, k in zip(shapes, scales)])

    def parameters(self) -> list[np.ndarray]:
        return [self.tables, self.filter_bias, self.hidden, self.hidden_bias, self.out, self.out_bias]

    def halves(self, data: np.ndarray, places: bool = False):
        """Strongest answer of every filter in every half, and where it is."""
        count = (len(data) - WIDTH + 1) // HALF
        peaks, where = np.empty((count, FILTERS), np.float32), []
        for at in range(0, count, SLICE_HALVES):
            n = min(SLICE_HALVES, count - at) * HALF
            part = data[at * HALF : at * HALF + n + WIDTH - 1]
            answers = self.tables[0].take(part[:n], axis=0)
            for j in range(1, WIDTH):
                answers += self.tables[j].take(part[j : j + n], axis=0)
            answers = answers.reshape(-1, HALF, FILTERS)
            peaks[at : at + SLICE_HALVES] = answers.max(axis=1)
            if places:
                where.append(answers.argmax(axis=1))
        return (peaks, np.concatenate(where)) if places else peaks

    def junk(self, peaks: np.ndarray) -> np.ndarray:
        """Evidence of junk of every chunk."""
        chunks = np.maximum(peaks[:-1], peaks[1:]) if len(peaks) > 1 else peaks
        h = np.maximum(chunks + self.filter_bias, 0)
        return np.maximum(h @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias

    def score(self, text: str | None) -> float:
        """Probability that the text is good."""
        junk = self.junk(self.halves(_padded((text or "").encode("utf-8", "surrogatepass")))).max()
        return float(1 / (1 + np.exp(np.clip(junk, -50, 50))))


def fit_quality(sample: pd.DataFrame, steps: int = 1000, batch: int = 32, seed: int = 7) -> QualityNet:
    """Train on a labelled sample (columns ``text`` and ``label``, 1: good), classes weighted alike.

    Only the worst chunk of a text is learned from.  It is searched for in the
    whole text, in long ones SCANS times and in between around the last place.
    """
    net = QualityNet.fresh(seed)
    data = [_padded(t.encode("utf-8", "surrogatepass")) for t in sample["text"].fillna("")]
    bad = 1.0 - sample["label"].to_numpy(float)
    if not len(bad) or bad.min() == bad.max():
        net.out[:] = 0
        net.out_bias[:] = 0 if not len(bad) else 4 * (2 * bad[0] - 1)
        return net
    weight = np.where(bad == 1, 0.5 / bad.mean(), 0.5 / (1 - bad.mean()))
    draw = np.random.default_rng(seed)
    params = net.parameters()
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]

    step = 0
    scanned: dict[int, tuple[int, np.ndarray]] = {}  # of long texts: step of the last scan and the slice around the worst chunk

    def worst_slice(i: int) -> np.ndarray:
        length = SLICE_HALVES * HALF + WIDTH - 1
        if len(data[i]) <= length:
            return data[i]
        if i not in scanned or step - scanned[i][0] >= steps // SCANS:
            peaks = net.halves(data[i])
            first = min(max(0, int(net.junk(peaks).argmax()) - SLICE_HALVES // 2), len(peaks) - SLICE_HALVES) * HALF
            scanned[i] = step, data[i][first : first + length]
        return scanned[i][1]

    while step < steps:
        order = draw.permutation(len(data))
        for at in range(0, len(order), batch):
            slopes = [np.zeros_like(p) for p in params]
            for i in order[at : at + batch]:
                part = worst_slice(i)
                peaks, where = net.halves(part, places=True)
                top = int(net.junk(peaks).argmax())
                pair = peaks[top : top + 2]
                half = pair.argmax(axis=0)
                h = np.maximum(pair.max(axis=0) + net.filter_bias, 0)
                u = np.maximum(h @ net.hidden + net.hidden_bias, 0)
                error = weight[i] * (1 / (1 + np.exp(-(u @ net.out + net.out_bias[0]))) - bad[i])
                du = error * net.out * (u > 0)
                dh = (net.hidden @ du) * (h > 0)
                spots = (top + half) * HALF + where[top + half, np.arange(FILTERS)]
                for j in range(WIDTH):
                    slopes[0][j, part[spots + j], np.arange(FILTERS)] += dh
                slopes[1] += dh
                slopes[2] += np.outer(h, du)
                slopes[3] += du
                slopes[4] += error * u
                slopes[5] += error
            step += 1
            rate = 0.01 * (1 - step / (steps + 1))
            for p, g, m, v in zip(params, slopes, first, second):  # Adam
                g /= batch
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def quality_of(net: QualityNet):
    """Column function text -> probability of good quality, over whole texts; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([net.score(t) for t in texts], dtype=float)

    return score
