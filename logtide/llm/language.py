"""Language identification with interpolated Kneser-Ney character models.

One model per language, order four, over lower-cased letters and word breaks. All languages
share the sorted key arrays of their n-grams, so one binary search gives an n-gram's log
probability in every language. A text gets the language with the lowest cross-entropy per
character; a text that even that language finds stranger than its own texts is flagged.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from logtide.llm.batches import kept

ORDER = 4
_BITS = 16
_SPACE = 32


def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return kept("letters", lambda: np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))


def has_letter(text: str) -> bool:
    """Whether a text holds any letter."""
    return any(map(str.isalpha, text))


def ngram_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The four-character windows of all texts packed into 64 bits, and each text's count.

    Runs of anything but letters become one space; every text starts after three spaces. The
    lowest 16 bits of a key hold the window's last character.
    """
    joined = ("   " + "\0   ".join(text.replace("\0", " ") for text in texts) + "\0").lower()
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = points == 0
    keep = _letters()[points]
    chars = np.where(keep, points & 0xFFFF, _SPACE).astype(np.uint64)
    start = np.zeros(len(points), bool)  # the three spaces before each text
    first = np.append(0, np.flatnonzero(ends)[:-1] + 1)
    for i in range(ORDER - 1):
        start[first + i] = True
    after_space = np.append(True, ~keep[:-1])
    used = (keep | ~after_space | start | ends)
    chars, ends, start = chars[used], ends[used], start[used]
    keys = chars.copy()
    for back in range(1, ORDER):
        keys[back:] |= chars[:-back] << np.uint64(_BITS * back)
    counted = ~(ends | start)
    owner = np.cumsum(ends) - ends
    return keys[counted], np.bincount(owner[counted], minlength=len(texts))[: len(texts)]


@dataclass(frozen=True)
class LanguageModel:
    """Per order, the sorted keys of seen n-grams with their log probability by language, and
    the sorted keys of contexts with their back-off weight by language."""

    languages: tuple[str, ...]
    grams: tuple[tuple[np.ndarray, np.ndarray], ...]
    contexts: tuple[tuple[np.ndarray, np.ndarray], ...]
    unseen: np.ndarray
    limits: np.ndarray
    sharpness: float = 12.0

    def log_probabilities(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each key's last character after the others, by language."""
        if order == 0:
            return np.broadcast_to(self.unseen, (len(keys), len(self.languages)))
        at, found = _find(self.grams[order - 1][0], keys)
        out = self.grams[order - 1][1].take(at, 0)
        if not found.all():
            missed = np.flatnonzero(~found)
            rest = keys[missed]
            shorter = self.log_probabilities(rest & np.uint64((1 << _BITS * (order - 1)) - 1), order - 1)
            before, known = _find(self.contexts[order - 1][0], rest >> np.uint64(_BITS))
            weight = np.where(known[:, None], self.contexts[order - 1][1].take(before, 0), 0)
            out[missed] = shorter + weight
        return out

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Cross-entropy per character of each text in each language, in nats."""
        keys, counts = ngram_keys(texts)
        total = np.zeros((len(texts), len(self.languages)))
        filled = np.flatnonzero(counts)
        if len(filled):
            starts = np.cumsum(counts)[filled] - counts[filled]
            total[filled] = np.add.reduceat(self.log_probabilities(keys), starts, axis=0, dtype=float)
        return -total / np.maximum(counts, 1)[:, None]

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Each text's language, the confidence in it, and whether the text is too strange for
        that language. A text without letters, or any text of a model without languages, is
        ``und`` with confidence 0."""
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        entropy = self.entropies(texts)
        best = entropy.argmin(1)
        lowest = entropy[np.arange(len(texts)), best]
        score = 1 / np.exp(-self.sharpness * (entropy - lowest[:, None])).sum(1)
        lettered = np.array([has_letter(text) for text in texts], bool)
        names = [self.languages[b] if ok else "und" for b, ok in zip(best, lettered, strict=True)]
        return names, np.where(lettered, score, 0.0), ~lettered | (lowest > self.limits[best])

    def calibrated(self, limits: dict[str, float]) -> LanguageModel:
        """The model with other limits of the familiar for the languages named."""
        own = zip(self.languages, self.limits, strict=True)
        return replace(self, limits=np.array([limits.get(name, limit) for name, limit in own]))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return at, keys[at] == wanted


def fit(languages: list[str], keys: list[np.ndarray], counts: list[np.ndarray]) -> LanguageModel:
    """The model from each language's distinct four-character keys and their counts."""
    width = len(languages)
    if not width:
        return LanguageModel((), (), (), np.zeros(0), np.zeros(0))
    orders = [None] * ORDER
    for order in range(ORDER, 0, -1):  # below the top order, count distinct left neighbours
        orders[order - 1] = (keys, counts)
        mask = np.uint64((1 << _BITS * (order - 1)) - 1)
        distinct = [np.unique(k & mask, return_counts=True) for k in keys]
        keys, counts = [d[0] for d in distinct], [d[1] for d in distinct]
    alphabet = len(np.unique(np.concatenate(orders[0][0]))) + 1
    unseen = np.full(width, 1 / alphabet)
    grams, contexts = [], []
    for order in range(1, ORDER + 1):
        own = orders[order - 1]
        union = np.unique(np.concatenate(own[0]))
        before = np.unique(union >> np.uint64(_BITS)) if order > 1 else np.zeros(1, np.uint64)
        seen = np.zeros((len(union), width))
        total, kinds = np.zeros((len(before), width)), np.zeros((len(before), width))
        discount = np.zeros(width)
        for j in range(width):
            at = np.searchsorted(union, own[0][j])
            seen[at, j] = own[1][j]
            context = np.searchsorted(before, own[0][j] >> np.uint64(_BITS)) if order > 1 else np.zeros(len(at), int)
            total[:, j] = np.bincount(context, own[1][j], len(before))
            kinds[:, j] = np.bincount(context, minlength=len(before))
            once, twice = (own[1][j] == 1).sum(), (own[1][j] == 2).sum()
            discount[j] = once / (once + 2 * twice) if once and twice else 0.5
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        context = np.searchsorted(before, union >> np.uint64(_BITS)) if order > 1 else np.zeros(len(union), int)
        if order > 1:
            mask = np.uint64((1 << _BITS * (order - 1)) - 1)
            shorter = np.exp(grams[-1][1][np.searchsorted(grams[-1][0], union & mask)].astype(float))
        else:
            shorter = np.broadcast_to(unseen, seen.shape)
        chance = np.maximum(seen - discount, 0) / np.maximum(total[context], 1) + weight[context] * shorter
        grams.append((union, np.log(np.maximum(chance, 1e-12)).astype(np.float32)))
        contexts.append((before, np.log(np.maximum(weight, 1e-12)).astype(np.float32)))
    model = LanguageModel(tuple(languages), tuple(grams), tuple(contexts), np.log(unseen), np.zeros(width))
    # until texts of its own calibrate it: a language's limit of the familiar is half as much again
    # as the entropy of its n-grams
    limits = np.zeros(width)
    for j, (own, count) in enumerate(zip(*orders[-1], strict=True)):
        limits[j] = -1.5 * np.average(model.log_probabilities(own)[:, j], weights=count)
    return LanguageModel(model.languages, model.grams, model.contexts, model.unseen, limits)
