"""Toxicity scores from an online logistic regression over hashed word n-grams.

The model is trained with the follow-the-regularised-leader proximal rule: every weight has
its own learning rate, and the L1 term keeps a weight at zero until its feature has proved
itself. What remains is a short list of weights that is cheap to broadcast.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np

_WORD = re.compile(r"\w+")
#: Letters that stand for a word's stem, so that inflected forms share a feature.
_STEM = 4
_CACHED_WORDS = 500_000


class _WordIds(dict):
    """Two 32-bit hashes of a word, its own and its stem's, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        own, stem = zlib.crc32(word.encode()), zlib.crc32(b"^" + word[:_STEM].encode())
        self[word] = value = own << 32 | stem
        return value


_IDS = _WordIds()


def hashed_features(text: str, bits: int) -> np.ndarray:
    """The distinct features of a text: words, stems, word pairs, and pairs that skip a word."""
    words = _WORD.findall(text.lower())
    both = np.fromiter(map(_IDS.__getitem__, words), np.uint64, len(words))
    own, stem = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    pair = own[:-1] * np.uint64(0x9E3779B97F4A7C15) + own[1:]
    skip = own[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + own[2:]
    hashed = np.concatenate([own, stem, pair, skip]) * np.uint64(0xD6E8FEB86659FD93)
    found = np.sort((hashed >> np.uint64(64 - bits)).astype(np.int32))
    return found[np.append(found[1:] != found[:-1], True)] if len(found) else found


@dataclass(frozen=True)
class ToxicityModel:
    """Nonzero weights by feature, and the bias."""

    bits: int
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        dense = _dense(self)
        total = np.array([float(dense[hashed_features(text, self.bits)].sum()) for text in texts], float)
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


_LAST: list = [None, None]


def _dense(model: ToxicityModel) -> np.ndarray:
    """All weights of a model by feature; kept for the model that was used last."""
    if _LAST[0] is not model:
        dense = np.zeros(1 << model.bits, np.float32)
        dense[model.features] = model.weights
        _LAST[:] = model, dense
    return _LAST[1]


def train(
    texts: list[str], labels: list[int], bits: int = 20, rate: float = 1.0, l1: float = 12.0,
    l2: float = 0.1, passes: int = 2, rare_weight: float = 3.0,
) -> ToxicityModel:
    """Fit the weights on texts labelled 0 or 1, example by example, ``passes`` times.

    Toxic texts are rare, so each counts ``rare_weight`` times.
    """
    examples = [hashed_features(text, bits) for text in texts]
    bias_at = 1 << bits
    z, n = np.zeros(bias_at + 1), np.zeros(bias_at + 1)
    penalty = np.full(bias_at + 1, l1)
    penalty[bias_at] = 0
    for _ in range(passes):
        for found, label in zip(examples, labels, strict=True):
            at = np.append(found, bias_at)
            zs, ns = z[at], n[at]
            root = np.sqrt(ns)
            w = -np.sign(zs) * np.maximum(np.abs(zs) - penalty[at], 0) / ((1 + root) / rate + l2)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            gradient *= rare_weight if label else 1
            z[at] = zs + gradient - (np.sqrt(ns + gradient**2) - root) / rate * w
            n[at] = ns + gradient**2
    weights = -np.sign(z) * np.maximum(np.abs(z) - penalty, 0) / ((1 + np.sqrt(n)) / rate + l2)
    used = np.flatnonzero(weights[:bias_at])
    return ToxicityModel(bits, used, weights[used].astype(np.float32), float(weights[bias_at]))
