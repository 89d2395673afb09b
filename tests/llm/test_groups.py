"""Vector clusters, spelling variants and shingle groups against brute-force versions."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from logtide.llm.centroids import centroid_clusters, nearest, vantage_tree
from logtide.llm.shingles import linked_members, near_duplicate_documents, signatures
from logtide.llm.spelling import spelling_variants, text_words


# ---------------------------------------------------------------- clusters


def clusters_of(rows, k, rounds, scale=256):
    """(cluster, distance) by key, in plain Python integers; and the centroids."""
    kept = [(i, [int(x * scale // 1) for x in v]) for i, v in rows]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        at = [place(v)[1] for _, v in kept]
        for n in set(at):
            own = [v for (_, v), here in zip(kept, at) if here == n]
            centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    return {i: place(v)[::-1] for i, v in kept}, centroids


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    # coarse values, so that ties between centroids and equal centroids occur
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4) / 4]) for i in range(400)]
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 AS cluster", "'x' AS id")
    got = centroid_clusters(table, width=4, k=20, rounds=3).collect()
    want, centroids = clusters_of(rows, 20, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got} == want
    for r in got:
        assert r["cluster_inertia"] == sum(d for c, d in want.values() if c == r["cluster"])
        assert r["inertia"] == sum(d for _, d in want.values())
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_clusters_of_very_large_components_and_few_rows(spark):
    rows = [(1, [3e6, 0.0]), (2, [3e6, 1.0]), (3, [1e30, 0.0]), (4, [1e30, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["cluster"], r["distance"]) for r in centroid_clusters(table, width=2, k=3, rounds=2).collect()}
    assert got == clusters_of(rows, 3, 2)[0]
    assert centroid_clusters(table.limit(0), width=2).count() == 0
    assert centroid_clusters(table, width=64).count() == 0


def test_tree_search_finds_the_smallest_number_of_equally_near_centroids():
    rng = np.random.default_rng(1)
    centroids = np.repeat(rng.integers(-3, 4, (30, 2)), 2, axis=0)
    vectors = rng.integers(-4, 5, (500, 2))
    number, best = nearest(vectors, centroids, vantage_tree(centroids))
    far = ((vectors[:, None] - centroids[None]) ** 2).sum(-1)
    assert (number == far.argmin(1)).all() and (best == far.min(1)).all()


# ---------------------------------------------------------------- spelling


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    words = {"".join(rng.choice(list("abé"), rng.integers(4, 9))) for _ in range(300)}
    words |= {"x" * 70, "x" * 71, "x" * 35 + "y" + "x" * 35, "x" * 64, "x" * 65, "x" * 66, "x" * 20_000, "x" * 19_999}
    counts = {w: int(n) for w, n in zip(sorted(words), rng.choice([1, 2, 3, 30, 400], len(words)))}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    got = {r["word"]: r for r in spelling_variants(spark.createDataFrame(rows, "word string"), shortest=4, least=2).collect()}
    counts = {w: n for w, n in counts.items() if n >= 2}
    assert set(got) == set(counts)
    forms = {}
    for word, n in counts.items():
        near = [other for other in counts if one_letter_apart(word, other)]
        assert got[word]["n"] == n and got[word]["n_near"] == len(near), word
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 10 * n:
            forms[word] = best
        assert (got[word]["form"], got[word]["form_n"]) == (forms.get(word), counts.get(forms.get(word)))
    for word in counts:
        root = word
        while root in forms:
            root = forms[root]
        assert got[word]["root"] == root


def test_words_of_texts(spark):
    rows = [(1, "Été ÀB-cd x1y Straße"), (2, None), (3, "")]
    got = text_words(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'t' AS word"), shortest=2)
    assert [tuple(r) for r in got.collect()] == [(1, "Été"), (1, "Àb"), (1, "cd"), (1, "straße")]
    assert spelling_variants(got.limit(0)).count() == 0


# ---------------------------------------------------------------- shingles


def groups_of(rows, percent=85):
    sets = []
    for _, text in rows:
        words = (text or "").split()
        whole = {tuple(words)} if words else set()
        sets.append(set(zip(*[words[i:] for i in range(5)])) or whole)
    group = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return {i: (len(s), g, g == i) for (i, _), s, g in zip(rows, sets, group)}


@pytest.mark.parametrize("most", [1 << 21, 500])
def test_shingle_groups_equal_brute_force(spark, most):
    rng = np.random.default_rng(4)
    base = [[f"t{x}" for x in rng.integers(0, 5000, 90)] for _ in range(12)]
    rows = []
    for i in range(240):
        words = list(base[i % 12])
        for at in rng.integers(0, 90, i % 5):
            words[at] = f"c{rng.integers(0, 3)}"
        rows.append((i, " ".join(words)))
    rows += [(300, None), (301, ""), (302, " \t"), (303, "only three words"), (304, "only three words"), (305, "only three")]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS node", "'x' AS bands")
    got = near_duplicate_documents(table, most=most).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == groups_of(rows)


def test_shingle_groups_on_odd_rows(spark):
    long = " ".join(f"w{i % 4999}" for i in range(60_000))
    rows = [(None, "a b c d e f"), (4, "A b C d e f"), (None, "no other row has this"), (5, long), (6, long + " end"), (5, long)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicate_documents(table).collect()]
    want = [(None, 4, False), (4, 4, True), (None, None, True), (5, 5, True), (6, 5, False), (5, 5, True)]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert near_duplicate_documents(table.limit(0)).count() == 0


def test_signatures_estimate_the_overlap():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 1 << 62, 4000).astype(np.uint64)
    for size in (20, 3000):  # fewer and more members than places
        a, b = pool[:size], pool[size // 5 : size + size // 5]
        sketch = signatures([a, b, a[::-1]], 130)
        overlap = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs((sketch[0] == sketch[1]).mean() - overlap) < 0.15
        assert (sketch[0] == sketch[2]).all()
        levels = np.sort(sketch[0] >> np.uint64(32))
        assert levels[0] == 0 and levels[-1] < 130


def test_links_span_each_component():
    sets = [[1, 2, 3], [1, 2, 3, 4], [9], [2, 3, 4, 5], [8, 9]]
    a, b = linked_members(np.array([len(s) for s in sets]), np.concatenate(sets), 60)
    assert sorted(map(sorted, zip(a, b))) == [[0, 1], [1, 3]]
