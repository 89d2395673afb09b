"""Document fingerprints from closed syncmers, as column expressions.

A text is read as overlapping runs of five words. A run is an anchor when, among the word pairs
inside it, the one with the smallest hash comes first or last. Whether a run is an anchor
depends on its own words alone, so texts that share a passage share its anchors, at the same
places relative to the passage, whatever stands around it.

Scripts that put no spaces between words, very long words, and texts of fewer than five words are
read by characters instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words in a run, and word pairs in it.
RUN = 5
_PAIRS = RUN - 1
#: A character of a word in scripts that separate words.
_LETTER = r"[^\s\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"
#: A whole word of at most 40 characters, or else a single character.
_WORD = rf"(?<!{_LETTER}){_LETTER}{{1,40}}+(?!{_LETTER})|\S"


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _short(value: Column) -> Column:
    """The upper half of a 64-bit hash."""
    return F.shiftright(value, 32).cast("int")


def _all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def placed_anchors(text: Column) -> Column:
    """Every anchor of a text in text order, repeats included, as an array of 64-bit numbers.

    The upper half is the anchor's hash, the lower half its place: how many words stand before it.
    Words are runs of anything but white space, in lower case, or single characters (see above).
    A text of fewer than five characters has one anchor for all of it, an empty or null text none.
    """
    words = _all(F.lower(F.coalesce(text, F.lit(""))), _WORD)
    words = _with(words, lambda found: F.when(F.size(found) >= RUN, found).otherwise(
        _all(F.array_join(found, " "), "(?s).")
    ))

    def of_pairs(pairs: Column) -> Column:
        def anchor(i: Column) -> Column:
            inner = [F.get(pairs, i + j) for j in range(_PAIRS)]
            least = F.least(*inner)
            edge = (inner[0] == least) | (inner[-1] == least)
            return F.when(edge, F.shiftleft(F.shiftright(F.xxhash64(*inner), 32), 32).bitwiseOR(i.cast("long")))

        return F.array_compact(F.transform(F.sequence(F.lit(0), F.size(pairs) - _PAIRS), anchor))

    def of_words(found: Column) -> Column:
        pairs = F.transform(
            F.sequence(F.lit(0), F.size(found) - 2), lambda i: F.xxhash64(F.get(found, i), F.get(found, i + 1))
        )
        whole = F.shiftleft(F.shiftright(F.xxhash64(F.array_join(found, "")), 32), 32)
        short = F.when(F.size(found) > 0, F.array(whole))
        return F.when(F.size(found) >= RUN, _with(pairs, of_pairs)).otherwise(
            F.coalesce(short, F.array().cast("array<long>"))
        )

    return _with(words, of_words)


def hashes(placed: Column) -> Column:
    """The 32-bit hashes of placed anchors."""
    return F.transform(placed, _short)


def places(placed: Column) -> Column:
    """The places of placed anchors."""
    return F.transform(placed, lambda a: a.bitwiseAND(0xFFFFFFFF).cast("int"))


def anchors(text: Column) -> Column:
    """The distinct anchors of a text in text order, as an array of 32-bit hashes."""
    return F.array_distinct(hashes(placed_anchors(text)))


def fingerprint(found: Column) -> Column:
    """The anchors as text, eight hexadecimal digits each, in text order."""
    return F.array_join(F.transform(found, lambda a: F.lpad(F.hex(a.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """The share of common anchors in all anchors of two texts; 1 if neither has any."""
    common = F.size(F.array_intersect(left, right))
    return _with(common, lambda n: F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(
        n / (F.size(left) + F.size(right) - n)
    ))
