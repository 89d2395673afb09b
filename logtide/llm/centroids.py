"""Exact k-means clustering of integer vectors, with a vantage-point tree over the centroids.

In every round the centroids are arranged in a vantage-point tree: a node holds one centroid, and
its two subtrees hold the nearer and the farther half of the others, each with the range of their
distances from it. The tree goes to every task. A vector looks at nodes in the order of the least
distance that the triangle inequality allows there, and stops when no open node can hold a
centroid as near as its best. Distances and sums are integers, so results do not depend on how
rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.session import fresh_dir

#: Centroids in a leaf, and vectors searched at once.
_LEAF, _ROWS = 4, 2048
#: Room for rounding in square roots; bounds are loosened by it, never tightened.
_SLACK = 1e-9


@dataclass(frozen=True)
class Node:
    """Centroid numbers held here, and the subtrees as (node, least, greatest distance)."""

    members: np.ndarray
    below: tuple[tuple[int, float, float], ...] = ()


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All squared Euclidean distances of the rows of two integer matrices, exactly."""
    return ((a[:, None, :] - b[None, :, :]) ** 2).sum(-1)


def vantage_tree(centroids: np.ndarray) -> list[Node]:
    """The nodes of a vantage-point tree over the rows of ``centroids``; the first is the root."""
    nodes: list[Node | None] = [None]
    open_nodes = [(0, np.arange(len(centroids)))]
    while open_nodes:
        at, members = open_nodes.pop()
        if len(members) <= _LEAF:
            nodes[at] = Node(members)
            continue
        vantage, others = members[:1], members[1:]
        far = np.sqrt(squared_distances(centroids[vantage], centroids[others])[0].astype(float))
        order = np.argsort(far, kind="stable")
        below = []
        for half in (order[: len(order) // 2], order[len(order) // 2 :]):
            below.append((len(nodes), float(far[half].min()), float(far[half].max())))
            open_nodes.append((len(nodes), np.sort(others[half])))
            nodes.append(None)
        nodes[at] = Node(vantage, tuple(below))
    return nodes


def nearest(vectors: np.ndarray, centroids: np.ndarray, tree: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the smaller number of equally near ones) and squared distance.

    Every vector has its own queue of open nodes; each step takes the most promising node of all
    vectors still searching, and vectors at the same node share the arithmetic.
    """
    number = np.full(len(vectors), -1)
    best = np.zeros(len(vectors), vectors.dtype)
    reach = np.full(len(vectors), np.inf)
    bounds = np.full((len(vectors), len(tree)), np.inf)
    bounds[:, 0] = 0
    rows = np.arange(len(vectors))
    while len(rows):
        at = bounds[rows].argmin(1)
        least = bounds[rows, at]
        wanted = (least <= reach[rows]) & (least < np.inf)  # equally near centroids count too
        rows, at, least = rows[wanted], at[wanted], least[wanted]
        bounds[rows, at] = np.inf
        for index in np.unique(at):
            node, here = tree[index], at == index
            own = rows[here]
            far = squared_distances(vectors[own], centroids[node.members])
            column = far.argmin(1)
            found, name = far[np.arange(len(own)), column], node.members[column]
            better = (number[own] < 0) | (found < best[own]) | ((found == best[own]) & (name < number[own]))
            number[own[better]], best[own[better]] = name[better], found[better]
            reach[own] = np.sqrt(best[own].astype(float)) * (1 + _SLACK)
            for child, low, high in node.below:
                away = np.sqrt(far[:, 0].astype(float))
                gap = np.maximum(low - away, away - high) - _SLACK * (away + high)
                bounds[own, child] = np.maximum(least[here], gap)
    return number, best


def _integers(values: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of finite doubles, as Python integers where 64 bits don't hold them."""
    scaled = np.floor(values * scale)
    if not scaled.size or np.abs(scaled).max() < 2.0**62:
        return scaled.astype(np.int64)
    exact = [int(x) * scale if abs(x) >= 2.0**53 else math.floor(x * scale) for x in values.ravel().tolist()]
    return np.array(exact, object).reshape(values.shape)


def _comparable(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices in a type that holds their squared distances."""
    largest = max(int(abs(part).max()) for part in (vectors, centroids))
    kind = np.int64 if 4 * largest * largest * vectors.shape[1] < 2**63 else object
    return vectors.astype(kind), centroids.astype(kind)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, scale: int) -> Iterator[tuple]:
    """(ids, vectors, cluster numbers, squared distances) of the rows, some at a time."""
    tree = vantage_tree(_comparable(centroids, centroids)[0])
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            values = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            vectors = _integers(values, scale)
            yield part.column(0), vectors, *nearest(*_comparable(vectors, centroids), tree)


def _sum_rows(totals: dict[int, list]) -> Iterator[pa.RecordBatch]:
    sums = [",".join(map(str, total[1])) for total in totals.values()]
    columns = [pa.array(list(totals), pa.int32()), pa.array([t[0] for t in totals.values()], pa.int64()), pa.array(sums, pa.string())]
    yield pa.RecordBatch.from_arrays(columns, names=["cluster", "n", "sums"])


def _add(totals: dict[int, list], cluster: int, n: int, sums: np.ndarray) -> None:
    own = totals.setdefault(cluster, [0, 0])
    own[0], own[1] = own[0] + n, own[1] + sums


def _partial_sums(centroids: np.ndarray, scale: int):
    """A task's vectors added up by cluster: one row a cluster, sums as decimal text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for _, vectors, number, _ in _assigned(batches, centroids, scale):
            for cluster in np.unique(number).tolist():
                own = vectors[number == cluster]
                if own.dtype != object and int(np.abs(own).max()) * len(own) >= 2**63:
                    own = own.astype(object)
                _add(totals, cluster, len(own), own.sum(0).astype(object))
        yield from _sum_rows(totals)

    return run


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, list] = {}
    for batch in batches:
        for cluster, n, sums in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            _add(totals, cluster, n, np.array([int(x) for x in sums.split(",")], object))
    yield from _sum_rows(totals)


def _places(centroids: np.ndarray, scale: int):
    """Every vector's cluster and squared distance; null where the distance exceeds 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, number, best in _assigned(batches, centroids, scale):
            far = [x if x < 2**63 else None for x in best.tolist()]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(number, pa.int32()), pa.array(far, pa.int64())], names=["id", "cluster", "distance"]
            )

    return run


def _digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()


def centroid_clusters(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", width: int = 64, k: int = 40, rounds: int = 5,
    scale: int = 256, seed: int = 2,
) -> DataFrame:
    """Each vector's cluster after ``rounds`` rounds of k-means, with its squared distance.

    Components count in units of ``1 / scale``, rounded down. The first centroids are the ``k``
    vectors whose ``seed:key`` has the smallest SHA-256. A round assigns every vector to its nearest
    centroid (the smaller number of equally near ones), then moves each centroid to the mean of its
    vectors, rounded down; a cluster without vectors keeps its centroid.

    Returns ``key``, ``cluster``, ``distance``, the distances' sums over the cluster
    (``cluster_inertia``) and over all vectors (``inertia``), and ``centroid_sha256`` of the
    centroid's comma-joined components. Vectors that are null, of another length than ``width``, or
    hold a null or non-finite component take no part; repeated rows count each; fewer than ``k``
    vectors give fewer clusters. Distances and sums beyond 64 bits are null. The ``k`` centroids are
    held by the driver and every task.
    """
    spark = rows.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    vectors = rows.where((F.size(vector) == width) & finite).select(
        F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v")
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "v").limit(k).collect()
    kind = rows.schema[key].dataType.simpleString()
    if not first:
        return spark.createDataFrame(
            [], f"`{key}` {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    centroids = _integers(np.array([row["v"] for row in first]), scale).astype(object)
    for _ in range(rounds):
        sums = vectors.mapInArrow(_partial_sums(centroids, scale), "cluster int, n long, sums string")
        moved = sums.repartition("cluster").mapInArrow(_added_up, "cluster int, n long, sums string").collect()
        for cluster, n, total in moved:  # one row a centroid
            centroids[cluster] = [int(x) // n for x in total.split(",")]

    folder = fresh_dir(spark, "centroids")
    vectors.mapInArrow(_places(centroids, scale), f"id {kind}, cluster int, distance long").write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    whole = F.count("*") == F.count("distance")
    sums = places.groupBy("cluster").agg(F.when(whole, F.sum(F.col("distance").cast("decimal(20,0)"))).alias("total")).collect()
    inertia = None if any(total is None for _, total in sums) else int(sum(total for _, total in sums))

    def held(value):
        return None if value is None or value >= 2**63 else int(value)

    clusters = spark.createDataFrame(
        [(cluster, held(total), held(inertia), _digest(centroids[cluster])) for cluster, total in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return places.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
