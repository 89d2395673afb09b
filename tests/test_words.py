"""Word jobs against a plain-Python statement of tokenizing, counting and the changelog."""

from __future__ import annotations

from collections import Counter
from logtide.plans import words

from .helpers import changelog_of, tokens_of

# Made-up lines exercising the split and case rules.
ODD_LINES = ["A,b", "a", "a,b,,", ",a", "a,,b", "", ",,", " a , b", "İ,ΑΣ,Σ", "a ", "A"]


def _lines(spark, folder):
    return [(r.line_id, r.line) for r in words.socket_lines(spark, folder).collect()]


def test_against_python(spark, sf001, odd):
    for folder in (sf001, odd):
        lines = _lines(spark, folder)
        tokens = tokens_of(lines)
        got_tokens = sorted((r.line_id, r.pos, r.word) for r in words.tokenize(spark, folder).collect())
        assert got_tokens == sorted(tokens)
        counts = Counter(w for _, _, w in tokens)
        got_counts = {r.word: r.total for r in words.word_count(spark, folder).collect()}
        assert got_counts == dict(counts)
        # a tiny block forces the ranking across many blocks per word
        got_log = sorted(tuple(r) for r in words.word_changelog(spark, folder, block_size=37).collect())
        assert got_log == sorted(changelog_of(tokens))


def test_changelog_laws(spark, sf001):
    log = words.word_changelog(spark, sf001)
    counts = {r.word: r.total for r in words.word_count(spark, sf001).collect()}
    rows_per_word = {r.word: r["count"] for r in log.groupBy("word").count().collect()}
    assert rows_per_word == {w: 2 * n - 1 for w, n in counts.items()}
