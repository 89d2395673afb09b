"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links with the same components as ``a[i] - b[i]``: each node to its component's smallest."""
    if not len(a):
        return a, b
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            break
        label = new
        open_links = label[left] != label[right]
        left, right = left[open_links], right[open_links]
    apart = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[apart], nodes[label[apart]]


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's links as a spanning forest, kept no larger than its nodes while they arrive."""
    a = b = np.zeros(0, np.int64)
    for batch in batches:
        a = np.concatenate([a, batch.column(0).to_numpy()])
        b = np.concatenate([b, batch.column(1).to_numpy()])
        if len(a) > 1 << 20:
            a, b = forest(a, b)
    a, b = forest(a, b)
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node reachable from every linked node: columns ``node``, ``component``.

    ``links`` has two long columns, ``a`` and ``b``. Every round links each node's neighbours
    to its smallest neighbour, alternately among larger and smaller neighbours, until nothing
    changes; the links of a round are written under ``folder``, so no lineage builds up and a
    lost executor costs one round at most.
    """
    spark = links.sparkSession
    path = f"{folder}/links-0"
    links.mapInArrow(_merge, "a long, b long").write.parquet(path)
    step = 0
    while True:
        edges = spark.read.parquet(path)  # a > b in every row
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("low"))
        # a node's larger neighbours go to its smallest neighbour
        large = (
            both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        # a node's smaller neighbours, and the node, go to the smallest of them
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least.select("a", F.col("low").alias("b"))).distinct()
        )
        step += 1
        path = f"{folder}/links-{step}"
        small.write.parquet(path)
        after = spark.read.parquet(path)
        # settled: every node has one smaller neighbour, which has none itself
        state = after.groupBy("a").agg(F.count("*").alias("n"))
        roots = after.select(F.col("b").alias("a")).distinct().join(state, "a", "left_semi")
        if roots.isEmpty() and state.where("n > 1").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component"))
