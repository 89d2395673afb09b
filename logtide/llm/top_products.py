"""Exact top-k search by inner product, with norm-sorted pruning.

Vectors are dealt into blocks by descending length. A first look at the longest vectors gives
every query a lower bound for its k-th best score. After that a block of vectors is skipped for
a block of queries when the product of lengths cannot reach the bound (Cauchy-Schwarz), and
inside a block partial sums over the leading principal directions, plus the product of what is
left of both lengths, rule out most pairs before any exact product is formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.session import fresh_dir

#: Vectors in a block, of either kind.
BLOCK = 4096
#: Queries compared at once, to bound a task's score table.
_SLICE = 512
_BLOCK_FIELDS = "first long, longest double, ids binary, vectors binary"


def integer_vectors(rows: DataFrame, key: str, vector: str, scale: int = 1024) -> DataFrame:
    """Columns ``id`` and ``v``: every component times ``scale``, rounded down.

    Rows with a null key or vector, or with a null, infinite or NaN component, are left out, as
    are empty vectors. Components beyond 2^62 after scaling count as 2^62.
    """
    most = F.lit(2.0**62)
    scaled = F.transform(F.col(vector), lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, most), -most)))
    usable = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return (
        rows.where(F.col(key).isNotNull() & (F.size(vector) > 0) & usable)
        .select(F.col(key).cast("long").alias("id"), scaled.alias("v"))
    )


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1).astype(np.int64)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's sorted rows (id, v, norm) as blocks of raw bytes."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            ids, norms = part.column(0).to_numpy(), part.column(2).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(ids[0])]), pa.array([float(norms.max())]), pa.array([ids.tobytes()]),
                 pa.array([_matrix(part.column(1)).tobytes()])],
                names=["first", "longest", "ids", "vectors"],
            )


def _blocks(vectors: DataFrame) -> DataFrame:
    """Blocks by descending length; ties are cut by id, so equal vectors spread over tasks."""
    return (
        vectors.repartitionByRange(F.desc("norm"), "id").sortWithinPartitions(F.desc("norm"), "id")
        .select("id", "v", "norm").mapInArrow(_pack_blocks, _BLOCK_FIELDS)
    )


def _directions(vectors: DataFrame, width: int) -> np.ndarray:
    """The principal directions of all vectors (width x width), strongest first."""

    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                own = _matrix(batch.column(0)).astype(float)
                total += own.T @ own
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(width * width), pa.int32()), pa.array(total.ravel())], names=["cell", "n"]
        )

    cells = vectors.select("v").mapInArrow(gram, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    table = np.zeros(width * width)
    for cell, value in cells.collect():
        table[cell] = value
    return np.linalg.eigh(table.reshape(width, width))[1][:, ::-1]


def _exact(queries: np.ndarray, own: np.ndarray) -> np.ndarray:
    """All inner products of two integer matrices' rows; those beyond 64 bits as the nearest number."""
    reach = float(np.abs(queries).max()) * float(np.abs(own).max()) * own.shape[1]
    if reach < 2.0**53:  # exact in floating point, and much faster
        return (queries.astype(float) @ own.T.astype(float)).astype(np.int64)
    if reach < 2.0**62:
        return queries @ own.T
    limits = np.iinfo(np.int64)
    return np.clip(queries.astype(object) @ own.T.astype(object), limits.min + 1, limits.max).astype(np.int64)


def _bounded(width: int, k: int, longest: tuple[np.ndarray, np.ndarray]):
    """Query blocks with each query's k-th best score among the longest vectors."""
    ids, own = longest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for reach, query_ids, vectors in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                names, queries = np.frombuffer(query_ids, np.int64), np.frombuffer(vectors, np.int64)
                queries = queries.reshape(-1, width)
                bounds = np.full(len(names), -np.inf)
                for at in range(0, len(names), _SLICE):
                    scores = _exact(queries[at : at + _SLICE], own).astype(float)
                    scores[names[at : at + _SLICE, None] == ids] = -np.inf
                    if len(ids) >= k:
                        bounds[at : at + _SLICE] = np.partition(scores, -k, axis=1)[:, -k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([reach]), pa.array([bounds.min()]), pa.array([bounds.tobytes()]),
                     pa.array([query_ids]), pa.array([vectors])],
                    names=["reach", "least", "bounds", "query_ids", "queries"],
                )

    return run


def _compare(width: int, k: int, directions: np.ndarray):
    """For pairs of a query block and a vector block: each query's best vectors of the block."""
    lead = [width // 4, width // 2] if width >= 8 else []
    lowest = np.iinfo(np.int64).min

    def compared(bound, query_ids, queries, ids, own, turned):
        turned_queries, possible = queries @ directions, np.arange(len(ids))
        for d in lead:  # leave out the vectors that no query of the slice can want
            part = turned_queries[:, :d] @ turned[possible, :d].T
            rest = np.linalg.norm(turned_queries[:, d:], axis=1)[:, None] * np.linalg.norm(turned[possible, d:], axis=1)
            slack = 1 + 1e-9 * (np.abs(part) + rest)
            possible = possible[(part + rest + slack >= bound[:, None]).any(0)]
        if not len(possible):
            return None
        scores = _exact(queries, own[possible])
        scores[(scores < bound[:, None]) | (query_ids[:, None] == ids[possible])] = lowest
        if len(possible) > k:  # nothing below the block's own k-th score is needed
            scores[scores < np.partition(scores, -k, axis=1)[:, [-k]]] = lowest
        rows, columns = np.nonzero(scores > lowest)
        found = scores[rows, columns]
        order = np.lexsort((ids[possible][columns], -found, rows))
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        order = order[rank < k]  # ``rows`` is ascending, and so stays it in this order
        return query_ids[rows[order]], ids[possible][columns[order]], found[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                bounds, query_ids, queries, ids, own = (
                    np.frombuffer(batch.column(c)[i].as_py(), np.float64 if c == 0 else np.int64) for c in range(5)
                )
                queries, own = queries.reshape(-1, width), own.reshape(-1, width)
                turned = own @ directions
                for at in range(0, len(query_ids), _SLICE):
                    part = slice(at, at + _SLICE)
                    found = compared(bounds[part], query_ids[part], queries[part], ids, own, turned)
                    if found is not None:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["query_id", "id", "score"])

    return run


def top_products(
    rows: DataFrame, is_query: Callable[[Column], Column], key: str = "vec_id", vector: str = "embedding", k: int = 10
) -> DataFrame:
    """For every key where ``is_query`` holds, the ``k`` other rows with the largest products.

    Scores are exact inner products of the vectors in 1024ths, rounded down; equal scores go to
    the smaller key. Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``. Rows that
    repeat a key count once, with the smallest of their vectors. Vectors of another length than
    most, and the rows :func:`integer_vectors` leaves out, take no part.
    """
    spark = rows.sparkSession
    folder = fresh_dir(spark, "top-products")
    found = integer_vectors(rows, key, vector)
    widths = found.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], f"query_id long, rank int, `{key}` long, score long")
    width = widths["width"]
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    single = found.where(F.size("v") == width).groupBy("id").agg(F.min("v").alias("v"))
    single.withColumn("norm", norm).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    _blocks(vectors).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    first = blocks.orderBy(F.desc("longest"), "first").select("ids", "vectors").first()
    longest = (np.frombuffer(first["ids"], np.int64), np.frombuffer(first["vectors"], np.int64).reshape(-1, width))
    queries = _blocks(vectors.where(is_query(F.col("id")))).select("longest", "ids", "vectors").mapInArrow(
        _bounded(width, k, longest), "reach double, least double, bounds binary, query_ids binary, queries binary"
    )
    queries.write.parquet(f"{folder}/queries")
    # the stated queries meet all vectors block by block, where the lengths allow a result
    pairs = blocks.repartition("first").join(
        spark.read.parquet(f"{folder}/queries"), F.expr("longest * reach * (1 + 1e-9) + 1 >= least")
    )
    best = pairs.select("bounds", "query_ids", "queries", "ids", "vectors").mapInArrow(
        _compare(width, k, _directions(vectors, width)), "query_id long, id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score"
    )
