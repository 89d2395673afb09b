"""Spelling variants: words of a corpus that differ in one letter, found by walking a trie in Spark.

The trie is a table of edges, each with the node it leaves (a prefix), and the next two letters. The
frontier is a table of states: a word, the position reached in it, the node reached in the trie, and
whether a letter was changed yet. Level by level the states are joined with the edges of their
node; a state that reaches the end of its word and of another one with one change makes
the two words neighbours.

Near the root nearly every change leads somewhere, which would make the frontier large. So a word
enters the trie at its middle, and a second trie of reversed words finds the changes in its
first half: any changed letter lies in the second half of one of the two spellings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.session import fresh_dir

#: Letters of a word, and their capitals in ASCII with the small forms.
LETTERS = r"[A-Za-zÀ-ÿ]"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Follows a word's last letter in the trie.
_END = " "
#: Words of more letters are compared by hashes instead of letter by letter, one level each.
_DEEPEST = 64


def text_words(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 1) -> DataFrame:
    """``key`` and ``word`` of every run of at least ``shortest`` letters, with A-Z in lower case.

    Letters are A to Z and U+00C0 to U+00FF. A null text has no words.
    """
    runs = F.regexp_extract_all(F.col(text).cast("string"), F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    return docs.select(F.col(key), F.explode(runs).alias("word")).select(
        key, F.translate("word", _CAPITALS, _SMALL).alias("word")
    )


def _letter(at: Column) -> Column:
    """The letter of ``word`` after ``at`` others; empty behind the end."""
    return F.substring("word", at + 1, F.lit(1))


def _step(words: DataFrame, frontier: DataFrame | None, depth: int) -> DataFrame:
    """The states that follow from those at ``depth``, two levels further down."""
    length = F.char_length("word") - 1
    here = F.lit(depth)
    edges = (
        words.where((F.floor((length - 1) / 2) <= depth) & (length >= depth))
        .select("back", F.left("word", here).alias("node"), _letter(here).alias("next"), _letter(here + 1).alias("after"))
        .repartition("back", "node").distinct()
    )
    states = words.where((F.floor(length / 2) <= depth) & (length >= depth)).select(
        "word", "back", here.alias("at"), F.left("word", here).alias("node"), F.lit(False).alias("changed")
    )
    if frontier is not None:
        states = states.unionByName(frontier.where(F.col("at") < F.char_length("word")).withColumn("changed", F.lit(True)))
    own, second = _letter(F.col("at")), _letter(F.col("at") + 1)
    same = F.col("changed") & (F.col("next") == own) & (F.col("after") == second)
    # of two words that differ in a letter, the one with the smaller letter finds the other
    replaced = ~F.col("changed") & (own != _END) & (F.col("next") > own) & (F.col("after") == second)
    added = ~F.col("changed") & (F.col("next") != _END) & (F.col("next") != own) & (F.col("after") == own)
    moves = F.array_compact(F.array(F.when(same | replaced, F.col("at") + 2), F.when(added, F.col("at") + 1)))
    return states.join(edges, ["back", "node"]).where(same | replaced | added).select(
        "word", "back", F.explode(moves).alias("at"), F.concat("node", "next", "after").alias("node")
    )


def _without_each_letter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word and place, a hash of the word without the letter there; and of the whole word.

    The hash is a polynomial in an odd base modulo 2^64, so all of a word's rows take linear time.
    """
    base = 0x9E3779B97F4A7C15
    inverse = np.uint64(pow(base, -1, 1 << 64))
    for batch in batches:
        for own, word in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            codes = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
            powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(codes) - 1, base, np.uint64)))
            upto = np.append(np.uint64(0), np.cumsum(codes * powers, dtype=np.uint64))
            rest = upto[:-1] + (upto[-1] - upto[1:]) * inverse
            columns = [np.full(len(codes), own), np.arange(len(codes)), rest.view(np.int64), np.full(len(codes), upto[-1]).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "at", "rest", "whole"])


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (long ones) with one letter replaced or added, checked letter by letter."""
    named = words.select(F.xxhash64("word").alias("id"), "word")
    rows = named.mapInArrow(_without_each_letter, "id long, at long, rest long, whole long")
    other = rows.select(F.col("id").alias("other"), F.col("at").alias("place"), F.col("rest").alias("left"))
    replaced = rows.join(other, (F.col("rest") == F.col("left")) & (F.col("at") == F.col("place")) & (F.col("id") < F.col("other")))
    whole = rows.select("id", "whole").distinct()
    added = whole.join(other.select("other", "left").distinct(), F.col("whole") == F.col("left"))
    pairs = replaced.select("id", "other").union(added.select("id", "other")).distinct()
    return (
        pairs.join(named, "id").join(named.select(F.col("id").alias("other"), F.col("word").alias("near")), "other")
        .where(F.levenshtein("word", "near", 1) == 1).select("word", "near")
    )


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``near`` for every two of the distinct ``words`` with one letter between them.

    One of the two has a letter inserted, deleted or replaced; both orders are returned. The frontier
    of each level is written under ``folder``.
    """
    spark = words.sparkSession
    length = F.char_length("word")
    bounds = words.where(length <= _DEEPEST + 1).agg(F.min(length), F.max(length)).first()
    found = _long_neighbours(words.where(length >= _DEEPEST))
    if bounds[0] is not None:
        both = words.where(length <= _DEEPEST + 1).select(
            F.explode(F.array(
                F.struct(F.concat("word", F.lit(_END)).alias("word"), F.lit(False).alias("back")),
                F.struct(F.concat(F.reverse("word"), F.lit(_END)).alias("word"), F.lit(True).alias("back")),
            )).alias("w")
        ).select("w.*")
        levels: dict[int, str] = {}
        for depth in range(bounds[0] // 2, bounds[1] + 2):
            frontier = spark.read.parquet(levels[depth - 2]) if depth - 2 in levels else None
            levels[depth] = f"{folder}/level-{depth}"
            _step(both, frontier, depth).write.parquet(levels[depth])
        ended = spark.read.parquet(*levels.values()).where(F.col("at") >= length)

        def spelt(column: str) -> Column:
            word = F.rtrim(F.col(column))
            return F.when(F.col("back"), F.reverse(word)).otherwise(word)

        found = found.union(ended.select(spelt("word"), spelt("node")))
    return found.union(found.select("near", "word")).distinct()


def spelling_variants(words: DataFrame, word: str = "word", shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """The distinct words with their counts, neighbours, usual form and root.

    ``words`` has a row for each occurrence. Words of fewer than ``shortest`` letters or ``least``
    occurrences, and nulls, are left out. Returns ``word``, its count ``n``, the number of words one letter
    away (``n_near``), the most frequent of them as ``form`` if it is at least ``times`` as frequent
    (equal counts: the first in code-point order) with its count ``form_n``, and ``root``, the end of
    the chain of forms. A word without a form is its own root.
    """
    spark = words.sparkSession
    folder = fresh_dir(spark, "spelling")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = stored(
        words.select(F.col(word).alias("word")).where(F.char_length("word") >= shortest)
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least), "counts",
    )
    near = near_words(counts.select("word"), folder).join(
        counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"
    )
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    frequent = -F.col("best.less") >= F.col("n") * times
    table = stored(
        counts.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"),
        ), "forms",
    )
    forms = table.where("form IS NOT NULL")
    step, links = forms.select(F.col("word").alias("root"), F.col("form").alias("onward")), forms.select("word", F.col("form").alias("root"))
    roots, hop = links, 0
    while True:  # counts grow by ``times`` with every hop, so chains are short
        further = roots.join(step, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved"))
        further = stored(further, f"roots-{hop}")
        roots, hop = further.select("word", "root"), hop + 1
        if further.where("moved").isEmpty():
            break
    return table.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )
