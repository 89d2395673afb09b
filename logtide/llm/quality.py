"""Quality scores from random-indexing word vectors and a small calibrated network.

Every word has a fixed sparse random index vector; a word's own vector is the sum of the index
vectors of its neighbours over the fitted texts, so words used alike get vectors alike. A
document is the pool of its words' vectors, and a two-layer network turns the pool into a
probability, calibrated by one temperature on texts kept out of its training.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np

#: Runs of letters and digits, and runs of other marks, are words of their own.
_WORD = re.compile(r"\w+|[^\w\s]+")
_CACHED_WORDS = 500_000
_INDEX_ONES = 4


class _WordIds(dict):
    """CRC-32 of a word, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = value = zlib.crc32(word.encode())
        return value


_IDS = _WordIds()


def word_slots(text: str, slots: int) -> np.ndarray:
    """The row of the vector table of each word of a text, in text order."""
    words = _WORD.findall(text)
    return np.fromiter(map(_IDS.__getitem__, words), np.int64, len(words)) % slots


def context_vectors(documents: list[np.ndarray], slots: int, size: int) -> np.ndarray:
    """Unit vectors of all table rows: summed index vectors of the words beside each word."""
    rng = np.random.default_rng(7)
    at = rng.integers(0, size, (slots, _INDEX_ONES))
    sign = rng.choice([-1.0, 1.0], (slots, _INDEX_ONES))
    total = np.zeros(slots * size)
    for start in range(0, len(documents), 500):
        part = [d for d in documents[start : start + 500] if len(d) > 1]
        if not part:
            continue
        left = np.concatenate([d[:-1] for d in part])
        right = np.concatenate([d[1:] for d in part])
        for own, other in ((left, right), (right, left)):
            for j in range(_INDEX_ONES):
                total += np.bincount(own * size + at[other, j], sign[other, j], slots * size)
    vectors = total.reshape(slots, size)
    index = np.zeros((slots, size))
    np.add.at(index, (np.arange(slots)[:, None], at), sign)
    vectors += index  # a word that was never seen keeps its index vector
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(slots_of_words: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """A document's vector: the mean of its words' vectors, their mean agreement with the next
    word's vector (by coordinate, and in all), and the log of the word count."""
    size = vectors.shape[1]
    out = np.zeros(2 * size + 2, np.float32)
    if len(slots_of_words):
        found = vectors.take(slots_of_words, 0)
        out[:size] = found.mean(0)
        if len(found) > 1:
            out[size:-2] = np.einsum("ij,ij->j", found[:-1], found[1:]) / (len(found) - 1)
            out[-2] = out[size:-2].sum()
        out[-1] = np.log1p(len(found))
    return out


@dataclass(frozen=True)
class QualityModel:
    """The word vectors, the scaling of the pooled vector, two layers and a temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def logits(self, pools: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        hidden = np.tanh((pools - self.mean) / self.scale @ first + first_bias)
        return (hidden @ second + second_bias) / self.temperature

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability of good quality of each text."""
        pools = np.stack([pooled(word_slots(t, len(self.vectors)), self.vectors) for t in texts])
        return 1 / (1 + np.exp(-np.clip(self.logits(pools), -30, 30)))


def train(
    texts: list[str], labels: list[int], slots: int = 1 << 15, size: int = 32, hidden: int = 24,
    rounds: int = 60, seed: int = 11,
) -> QualityModel:
    """Fit word vectors, network and temperature on texts labelled 0 or 1."""
    documents = [word_slots(text, slots) for text in texts]
    vectors = context_vectors(documents, slots, size)
    x = np.stack([pooled(d, vectors) for d in documents]).astype(float)
    y = np.asarray(labels, float)
    mean, scale = x.mean(0), x.std(0) + 1e-6
    x = (x - mean) / scale
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    held, used = order[: len(x) // 5], order[len(x) // 5 :]
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
               rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(rounds):
        used = rng.permutation(used)
        for start in range(0, len(used), 64):
            at = used[start : start + 64]
            h = np.tanh(x[at] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3], -30, 30))) - y[at]) / len(at)
            back = error[:, None] * weights[2] * (1 - h**2)
            gradients = [x[at].T @ back, back.sum(0), h.T @ error, error.sum(keepdims=True)]
            step += 1
            for w, g, m, v in zip(weights, gradients, first, second, strict=True):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.005 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    layers = (weights[0], weights[1], weights[2], float(weights[3][0]))
    raw = QualityModel(vectors, mean, scale, layers, 1.0)
    logits = raw.logits(x[held] * scale + mean)
    # the temperature with the least log loss on the held-out fifth
    choices = np.geomspace(0.25, 8, 41)
    loss = [np.logaddexp(0, np.where(y[held] > 0, -1, 1) * logits / t).sum() for t in choices]
    best = float(choices[int(np.argmin(loss))]) if len(held) else 1.0
    return QualityModel(vectors, mean, scale, layers, best)
