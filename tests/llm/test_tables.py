"""The corpus operators as Spark jobs, on small tables built here."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtide.llm import privacy, segmentations, simhash
from logtide.llm.packing import packed_documents
from logtide.llm.segmentations import decoded_texts, sampled_segmentations
from logtide.llm.syncmers import anchors, fingerprint, hashes, likeness, placed_anchors, places
from logtide.llm.top_products import top_products

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, score string, `key` int"
LONG = " ".join(f"word{i % 977}" for i in range(30_000))
# made up for the tests: null keys and texts, repeated rows, a long text, columns with taken names
ROWS = [
    (1, "call +1 555 010 9999 now", "x", 1), (1, "call +1 555 010 9999 now", "x", 1), (2, None, None, None),
    (3, "", "y", 2), (None, "no key here at all", "z", 3), (5, LONG, "l", 4), (6, LONG, "l", 4), (7, "é", "e", 5),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [[f"t{x}" for x in rng.integers(0, 5000, 120)] for _ in range(30)]
    rows = []
    for i in range(300):
        words = list(base[i % 30])
        for at in rng.integers(0, 120, i % 4):
            words[at] = "changed"
        rows.append((i, " ".join(words)))
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = np.array([r["fingerprint"] for r in got]).view(np.uint64)
    group = {r["doc_id"]: r["doc_id"] for r in got}
    ids = [r["doc_id"] for r in got]
    close = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None]) <= 3)
    while True:
        before = dict(group)
        for a, b in close:
            group[ids[a]] = group[ids[b]] = min(group[ids[a]], group[ids[b]])
        if before == group:
            break
    assert {r["doc_id"]: r["component_id"] for r in got} == group


def test_every_pair_of_a_large_bucket_meets_after_the_split(spark):
    rows = [(0, 7, i % 3 == 0, i, i) for i in range(60)] + [(1, 7, False, i, i) for i in range(5)]
    table = spark.createDataFrame(rows, "part tinyint, key long, probe boolean, fingerprint long, node long")
    met, sizes = set(), []
    for bucket in simhash.split_large_buckets(table, 65, most=20).groupBy("part", "key").agg(
        F.collect_list("node").alias("nodes")
    ).collect():
        met |= {(bucket["part"], a, b) for a in bucket["nodes"] for b in bucket["nodes"]}
        sizes.append(len(bucket["nodes"]))
    assert met == {(0, a, b) for a in range(60) for b in range(60)} | {(1, a, b) for a in range(5) for b in range(5)}
    assert len(sizes) == 7 and max(sizes) < 60  # four blocks in six pairs, and the small bucket


def test_near_duplicates_on_odd_rows(docs):
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    assert got[2] == got[3] == 2 and got[5] == got[6] == 5 and got[1] == 1 and len(got) == 7
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_personal_data_on_odd_rows(docs):
    found = privacy.find_personal_data(docs).collect()
    assert len(found) == len(ROWS)
    assert {tuple(s) for r in found if r["doc_id"] == 1 for s in r["spans"]} == {("phone", 5, 20)}
    clean = privacy.sanitise(docs)
    assert clean.columns == docs.columns and clean.count() == len(ROWS)
    assert {r["text"] for r in clean.where("doc_id = 1").collect()} == {"call [PHONE] now"}
    assert privacy.find_personal_data(docs.limit(0)).count() == 0


def test_revealing_words(spark):
    texts = [f"filler{i} words{i} only" for i in range(200)]
    texts += [f"mail{i} Zebedee a@example.com the{i}" for i in range(4)] + ["the only Zebedee"]
    found = privacy.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in found.collect()}
    assert all(spans[i] == ["email", "term"] for i in range(200, 204)) and not any(spans[i] for i in range(200))
    assert spans[204] == ["term"]


def test_revealing_words_are_hidden_wherever_they_stand(spark):
    texts = [" ".join(f"filler{i}x{j}" for j in range(40)) for i in range(200)]
    far = [" ".join(f"far{i}x{j}" for j in range(40)) for i in range(3)]
    texts += [f"a@example.com {words} (Zebedee), zebedee" for words in far] + ["no address: ZEBEDEE!"]  # made up for the test
    clean = privacy.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert [got[200 + i] for i in range(4)] == [f"[EMAIL] {words} (), " for words in far] + ["no address: !"]
    assert all(got[i] == texts[i] for i in range(200))


def test_copies_do_not_hide_a_revealing_word(spark):
    texts = [f"filler{i} words{i}" for i in range(300)]
    texts += ["ask Zebedee at a@example.com first"] * 300 + ["mail a@example.com for Zebedee"]  # made up for the test
    found = privacy.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in found.collect()}
    assert all(spans[i] == ["email", "term"] for i in range(300, 601)) and not any(spans[i] for i in range(300))


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")
def test_packing_and_segmentations_on_odd_rows(docs):
    rows = packed_documents(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.json")).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in by_sequence.values():  # gapless from 0, and never too long
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *[n for _, n in own]])[:-1].tolist() and sum(n for _, n in own) <= 2048
    pieces = sorted((r["piece"], r["start"], r["length"]) for r in rows if r["doc_id"] == 5)
    assert all(a[1] + a[2] == b[1] and b[2] == 2048 for a, b in zip(pieces, pieces[1:], strict=False))
    assert packed_documents(docs.limit(0), os.path.join(TOKENIZERS, "byte_bpe_50k.json")).count() == 0
    found = sampled_segmentations(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    assert found.where("doc_id = 5").count() == 2 and found.where("doc_id = 3").count() == 1


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")
def test_segmentations_decode_to_their_texts(spark, docs):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    texts = {7: "é", 8: " two  spaces ", 9: "tab\tand 日本 😀", 10: LONG, 11: "", 12: None}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = decoded_texts(sampled_segmentations(rows, model, k=2), model).collect()
    assert {r["doc_id"] for r in got} == set(texts) and all(r["text"] == (texts[r["doc_id"]] or "") for r in got)
    odd = spark.createDataFrame([(1, None, "x"), (2, [], "x"), (3, [10**6], "x")], "id int, pieces array<int>, text string")
    assert [tuple(r) for r in decoded_texts(odd, model).orderBy("id").select("id", "text").collect()] == [(1, None), (2, ""), (3, "")]


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")
def test_pairs_of_segmentations_are_drawn_without_replacement():
    lattices = segmentations.Lattices(segmentations.Vocabulary(os.path.join(TOKENIZERS, "piece_bpe_32k.model")))
    rng, pairs, chance = np.random.default_rng(1), Counter(), {}
    for _ in range(24):
        for first, second in segmentations.sample(lattices, ["on"] * 250, rng.integers(0, 2**62, 250).astype(np.uint64), 2):
            a, b = tuple(first[0]), tuple(second[0])
            chance[a], chance[b] = math.exp(first[1]), math.exp(second[1])
            pairs[a, b] += 1
    assert abs(sum(chance.values()) - 1) < 0.01  # all segmentations of the short word were seen
    for (a, b), n in pairs.items():
        p = chance[a] * chance[b] / (1 - chance[a])
        assert abs(n / 6000 - p) < 5 * math.sqrt(p / 6000) + 1e-3


def test_near_copies_are_no_evidence(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 3000, 60)) for _ in range(300)]
    base = [f"own{i}" for i in range(60)]
    for i in range(20):  # one text with an address, sent around with small changes
        words = list(base)
        words[i * 3] = f"changed{i}"
        texts.append("a@example.com " + " ".join(words))
    texts += [f"b@example.com Zebedee {' '.join(f'far{i}x{j}' for j in range(40))}" for i in range(4)]  # made up for the test
    found = privacy.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in found.collect()}
    assert all(spans[i] == ["email"] for i in range(300, 320))
    assert all(spans[i] == ["email", "term"] for i in range(320, 324))


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    vectors = (rng.normal(size=(400, 16)) * rng.uniform(0.1, 3, (400, 1))).round(3)
    vectors[100:200] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [None] * 16), (1002, [float("nan")] * 16), (1003, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in top_products(table, lambda key: key % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = np.floor(1024 * vectors).astype(int)
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        assert got[q] == [(i, scores[i]) for i in order]
    assert set(got) == set(range(0, 400, 50))
    assert top_products(table.limit(0), lambda key: key % 50 == 0).count() == 0


def test_top_products_of_very_large_components(spark):
    vectors = [[2.9e6, 1.0], [2.9e6, 2.0], [-2.9e6, 1.0], [0.5, 0.5], [2e9, 0.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = [[int(1024 * x) for x in v] for v in vectors]
    scores = {i: sum(a * b for a, b in zip(whole[0], own, strict=True)) for i, own in enumerate(whole) if i}
    want = [(i, min(scores[i], 2**63 - 1)) for i in sorted(scores, key=lambda i: -scores[i])]
    got = top_products(table, lambda key: key == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == want


def test_fingerprints_find_shared_passages(spark):
    words = [f"w{i * 7919 % 1000}" for i in range(300)]
    rows = [(" ".join(words), " ".join(words[:200] + words[:50]), " ".join(words[::-1])), (None, "", "a b"), ("A b", "a  B", "b a")]
    table = spark.createDataFrame(rows, "a string, b string, c string")
    a, b, c = (anchors(F.col(x)) for x in "abc")
    got = table.select(likeness(a, b).alias("ab"), likeness(a, c).alias("ac"), fingerprint(a).alias("p"), fingerprint(b).alias("q")).collect()
    assert got[0]["ab"] > 0.5 and got[0]["ac"] == 0
    assert got[1]["ab"] == 1 and got[1]["ac"] == 0 and got[1]["p"] == ""
    assert got[2]["p"] == got[2]["q"] and got[2]["ac"] == 0
    # an anchor depends on its own words alone
    inner = spark.createDataFrame([(" ".join(words[40:80]), " ".join(words))], "part string, whole string")
    assert inner.select(F.size(F.array_except(anchors(F.col("part")), anchors(F.col("whole"))))).first()[0] == 0


def test_fingerprints_of_texts_without_spaces_and_places(spark):
    han = "".join(chr(0x4E00 + i * 7919 % 5000) for i in range(200))
    rows = [(han, han[:100] + "一" + han[100:]), ("x" + han[:30], han[:30]), ("internationally renowned", "internationally renowed")]
    rows.append(("a b c d e f g h " * 2, "z z " + "a b c d e f g h " * 2))
    table = spark.createDataFrame(rows, "a string, b string")
    a, b = F.col("a"), F.col("b")
    placed = [f(placed_anchors(x)).alias(n) for x, n in ((a, "a"), (b, "b")) for f, n in ((hashes, n), (places, n + "_at"))]
    got = table.select(likeness(anchors(a), anchors(b)).alias("near"), *placed).collect()
    assert got[0]["near"] > 0.9 and got[1]["near"] > 0.8 and 0.3 < got[2]["near"] < 1
    first, second = (list(zip(got[3][n], got[3][n + "_at"], strict=True)) for n in "ab")
    assert {(h, at + 2) for h, at in first} <= set(second)  # the same passage, two words later
    assert len({h for h, _ in first}) < len(first)  # repeats stay
