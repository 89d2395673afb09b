"""The trained models, against plain statements of their methods."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np

from logtide.llm import language, toxicity


def _windows(text):
    """Each letter or word break of a text with the three characters before it."""
    letters = "".join(c if c.isalpha() else " " for c in text.lower())
    padded = "   " + " ".join(letters.split()) + (" " if letters.strip() and letters.endswith(" ") else "")
    return [padded[i - 3 : i + 1] for i in range(3, len(padded))]


def _kneser_ney(texts, alphabet):
    """The interpolated probability of a window's last character, by recursion over dictionaries."""
    counts = {4: Counter(window for text in texts for window in _windows(text))}
    for order in (3, 2, 1):  # in how many longer runs a shorter one ends
        counts[order] = Counter(longer[1:] for longer in counts[order + 1])

    def probability(run):
        if not run:
            return 1 / alphabet
        seen = counts[len(run)]
        once, twice = (list(seen.values()).count(n) for n in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        same = [n for other, n in seen.items() if other[:-1] == run[:-1]]
        if not same:
            return probability(run[1:])
        return (max(seen[run] - discount, 0) + discount * len(same) * probability(run[1:])) / sum(same)

    return probability


def test_language_models_equal_plain_kneser_ney():
    rng = random.Random(6)
    # made-up languages of few letters, so that runs repeat, are new, or follow a new context
    texts = {name: ["".join(rng.choice(letters) for _ in range(60)) for _ in range(4)] for name, letters in (("x", "aab c."), ("y", "bcdé  "))}
    counted = [np.unique(language.ngram_keys(own)[0], return_counts=True) for own in texts.values()]
    model = language.fit(list(texts), [keys for keys, _ in counted], [counts for _, counts in counted])
    alphabet = len({window[-1] for own in texts.values() for text in own for window in _windows(text)}) + 1
    plain = [_kneser_ney(own, alphabet) for own in texts.values()]
    tried = ["abc dé", "A cab. Bad", "zzz", "...", "", "é\0b", " b "]
    got = model.entropies(tried)
    for text, entropies in zip(tried, got, strict=True):
        windows = _windows(text)
        want = [-sum(math.log(p(w)) for w in windows) / max(len(windows), 1) for p in plain]
        assert np.allclose(entropies, want, rtol=1e-4), text


def _features(text):
    """Words, their first four letters, pairs of neighbours and pairs with one word between them."""
    words = text.lower().split()
    return {*words, *(("stem", w[:4]) for w in words), *zip(words, words[1:]), *((a, "skip", b) for a, b in zip(words, words[2:]))}


def _regression(texts, labels, l1, l2, rate, passes, rare_weight):
    """The follow-the-regularised-leader rule, one named weight at a time."""
    z, n = defaultdict(float), defaultdict(float)

    def weight(name):
        shrink = 0 if name is None else l1
        if abs(z[name]) <= shrink:
            return 0.0
        return -(z[name] - math.copysign(shrink, z[name])) / ((1 + math.sqrt(n[name])) / rate + l2)

    for _ in range(passes):
        for text, label in zip(texts, labels, strict=True):
            weights = {name: weight(name) for name in (*_features(text), None)}
            gradient = 1 / (1 + math.exp(-sum(weights.values()))) - label
            gradient *= rare_weight if label else 1
            for name, w in weights.items():
                z[name] += gradient - (math.sqrt(n[name] + gradient**2) - math.sqrt(n[name])) / rate * w
                n[name] += gradient**2
    return lambda text: 1 / (1 + math.exp(-sum(weight(name) for name in (*_features(text), None))))


def test_toxicity_weights_equal_the_plain_rule():
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["calm", "calming", "vile", "Vile", "tree", "sun", "awful"], k=rng.randrange(9))) for _ in range(80)]
    labels = [int("vile" in text.lower() and rng.random() < 0.9) for text in texts]
    options = {"l1": 0.7, "l2": 0.1, "rate": 0.8, "passes": 2, "rare_weight": 3.0}
    model = toxicity.train(texts, labels, bits=24, **options)
    plain = _regression(texts, labels, **options)
    tried = [*texts[:20], "", "unknown words only", "vile tree sun"]
    assert np.allclose(model.score(tried), [plain(text) for text in tried], atol=1e-5)
    named = {name for text in texts for name in _features(text)}
    assert 0 < len(model.features) < len(named)  # the L1 term leaves some weights at zero
