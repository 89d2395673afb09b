"""Near-duplicate groups from 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found with the generalised pigeonhole principle: the
bits are split into parts and each part gets its own threshold, so that any two fingerprints
within the distance must agree closely enough on at least one part. Correlated bits share a
part, and a dynamic programme picks the number of parts and their thresholds with the fewest
estimated candidates. Equal fingerprints are one node throughout, and a bucket of candidates returns a
spanning forest of its links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import add_columns
from logtide.llm.components import connected_components, forest
from logtide.session import fresh_dir

BITS = 64
_SEED = 42
#: A bucket row costs a shuffle, a candidate pair one machine operation.
_ROW_COST, _PAIR_COST = 50.0, 1.0
#: Candidate pairs compared at once in a task.
_PAIRS = 1 << 21
#: Bucket rows are counted by this many hash values a part; more rows than this are split up.
_SLOTS, _SPLIT_ROWS = 1 << 16, 1 << 17


def fingerprints(texts: list[str], shingle: int) -> np.ndarray:
    """The SimHash of each text over its word shingles, as signed 64-bit integers.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A shorter text is
    one shingle; a text without words has fingerprint 0.
    """
    out = np.zeros(len(texts), ">u8")
    for i, text in enumerate(texts):
        words = text.encode().lower().split()
        if not words:
            continue
        if len(words) <= shingle:
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*[words[j:] for j in range(shingle)], strict=False))
        hashes = np.array([xxhash.xxh64_intdigest(s, _SEED) for s in shingles], ">u8")
        ones = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), 65536):
            part = hashes[start : start + 65536].view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
        out[i] = np.packbits(2 * ones > len(hashes)).view(">u8")[0]
    return out.astype(np.uint64).view(np.int64)


@dataclass(frozen=True)
class Part:
    """Some bit positions, and the distance on them up to which two fingerprints are compared."""

    bits: tuple[int, ...]
    threshold: int


def _bit_statistics(nodes: DataFrame) -> tuple[np.ndarray, int]:
    """How many fingerprints have each pair of bits set (a 64 x 64 table), and their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            prints = batch.column(0).to_numpy().astype(">i8")
            bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
            total += bits.T @ bits
            rows += len(prints)
        cells = np.append(total.ravel(), rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(cells)), pa.int32()), pa.array(cells)], names=["cell", "n"]
        )

    cells = nodes.select("fingerprint").mapInArrow(count, "cell int, n double")
    table = np.zeros(BITS * BITS + 1)
    for row in cells.groupBy("cell").agg(F.sum("n").alias("n")).collect():
        table[row["cell"]] = row["n"]
    return table[:-1].reshape(BITS, BITS), int(table[-1])


def plan_parts(together: np.ndarray, rows: int, distance: int) -> list[Part]:
    """Parts and thresholds with the least estimated work for ``rows`` fingerprints.

    ``together[i, j]`` counts the fingerprints with bits i and j set. Thresholds add up to
    ``distance - parts + 1``, which is what makes every close pair meet; -1 leaves a part out.
    """
    share = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(together / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    order, left = [int(share.argmin())], set(range(BITS)) - {int(share.argmin())}
    while left:  # each next bit is the one most correlated with the last few
        near = max(left, key=lambda b: correlation[b, order[-8:]].sum())
        order.append(near)
        left.remove(near)
    best: tuple[float, list[Part]] = (np.inf, [])
    for parts in range(1, distance + 2):
        edges = np.linspace(0, BITS, parts + 1).round().astype(int)
        groups = [order[a:b] for a, b in zip(edges, edges[1:], strict=False)]
        costs = []
        for group in groups:
            chance = np.zeros(distance + 2)  # of two fingerprints differing in 0, 1, ... bits here
            chance[0] = 1
            for bit in group:
                differ = 2 * share[bit] * (1 - share[bit])
                chance = chance * (1 - differ) + np.append(0, chance[:-1]) * differ
            probes = [0, 1, 1 + len(group) / 2]
            costs.append([0.0] + [
                _ROW_COST * rows * probes[t + 1] + _PAIR_COST * rows * rows / 2 * chance[: t + 1].sum()
                for t in (0, 1)
            ])
        reach = {0: (0.0, [])}  # by the sum of (threshold + 1) so far
        for cost in costs:
            step: dict[int, tuple[float, list[int]]] = {}
            for used, (spent, chosen) in reach.items():
                for t in (-1, 0, 1):
                    option = (spent + cost[t + 1], [*chosen, t])
                    if used + t + 1 not in step or option[0] < step[used + t + 1][0]:
                        step[used + t + 1] = option
            reach = step
        # every close pair is met as soon as the sum of (threshold + 1) exceeds the distance
        for used, (spent, chosen) in reach.items():
            if used > distance and spent < best[0]:
                kept = zip(groups, chosen, strict=True)
                best = (spent, [Part(tuple(g), t) for g, t in kept if t >= 0])
    return best[1]


def _bucket_rows(parts: list[Part]):
    """Each fingerprint under its own key in every part, and as a probe under the keys that
    differ in one of its set bits where the part's threshold is 1."""
    masks = [np.bitwise_or.reduce([np.uint64(1) << np.uint64(63 - b) for b in p.bits]) for p in parts]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            plain = prints.view(np.uint64)
            node = batch.column(1).to_numpy()
            for i, (part, mask) in enumerate(zip(parts, masks, strict=True)):
                own = plain & mask
                kinds = [(own, np.ones(len(own), bool), False)]
                if part.threshold == 1:
                    flips = [np.uint64(1) << np.uint64(63 - b) for b in part.bits]
                    kinds += [(own & ~flip, own & flip != 0, True) for flip in flips]
                for key, used, probe in kinds:
                    n = int(used.sum())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, i, np.int8)), pa.array(key[used].view(np.int64)),
                         pa.array(np.full(n, probe)), pa.array(prints[used]), pa.array(node[used])],
                        names=["part", "key", "probe", "fingerprint", "node"],
                    )

    return emit


def _links_in_buckets(distance: int):
    """Per bucket (rows arrive sorted), the links between members as a spanning forest."""

    def close(prints, nodes, left, right):
        far = np.bitwise_count(prints[left] ^ prints[right])
        keep = far <= distance
        return nodes[left[keep]], nodes[right[keep]]

    def linked(prints, nodes, start, owned, size):
        """Links of whole buckets: every member against the bucket's own (not probing) rows."""
        rows = np.arange(start[0], start[-1] + size[-1])
        bucket = np.repeat(np.arange(len(start)), size)
        # an own row meets the own rows before it; a probe meets all own rows
        partners = np.minimum(rows - start[bucket], owned[bucket])
        edges = []
        total = np.cumsum(partners)
        begin = 0
        while begin < len(rows):
            done = total[begin - 1] if begin else 0
            end = max(int(np.searchsorted(total, done + _PAIRS, "right")), begin + 1)
            n = partners[begin:end]
            left = np.repeat(rows[begin:end], n)
            right = np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[bucket[begin:end]], n)
            edges.append(forest(*close(prints, nodes, left, right)))
            begin = end
        return forest(*(np.concatenate([e[k] for e in edges]) for k in (0, 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(columns, upto):
            part, key, probe, prints, nodes = (c[:upto] for c in columns)
            if not upto:
                return None
            new = np.append(True, (key[1:] != key[:-1]) | (part[1:] != part[:-1]))
            start = np.flatnonzero(new)
            size = np.diff(np.append(start, upto))
            owned = np.add.reduceat((~probe).astype(np.int64), start)
            keep = (owned > 0) & (size > 1)
            if not keep.any():
                return None
            rows = np.repeat(keep, size)
            size, owned = size[keep], owned[keep]
            a, b = linked(prints[rows].view(np.uint64), nodes[rows], np.cumsum(size) - size, owned, size)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"]) if len(a) else None

        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            columns = new if rest is None else [np.concatenate(x) for x in zip(rest, new, strict=True)]
            part, key = columns[:2]
            other = np.flatnonzero((key != key[-1]) | (part != part[-1]))
            upto = int(other[-1]) + 1 if len(other) else 0  # the last bucket may go on
            if (links := out(columns, upto)) is not None:
                yield links
            rest = [c[upto:] for c in columns]
        if rest is not None and (links := out(rest, len(rest[0]))) is not None:
            yield links

    return run


def split_large_buckets(rows: DataFrame, total: int, most: int = _SPLIT_ROWS) -> DataFrame:
    """Bucket rows with ``key`` changed so that no task gets a bucket of far more than ``most``.

    The members of a large bucket are spread over blocks, and each pair of blocks becomes a
    bucket of its own, so any two members still meet. Sizes are counted by a hash of the key:
    that table has a fixed size at most, and splitting a small bucket with a large one's hash is
    harmless. With very many rows in ``total``, ``most`` grows to four times the mean count.
    """
    most = max(most, 4 * total // _SLOTS)
    slot = F.pmod(F.xxhash64("key"), F.lit(_SLOTS))
    large = rows.groupBy("part", slot.alias("slot")).count().where(F.col("count") > most).select(
        F.col("part").alias("of_part"), "slot", (F.ceil(F.col("count") / most) + 1).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("fingerprint", F.lit(_SEED)), F.col("blocks")).cast("int")
    others = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), own)
    cells = F.transform(others, lambda j: F.xxhash64("key", F.least(own, j), F.greatest(own, j)))
    return (
        rows.join(F.broadcast(large), (F.col("part") == F.col("of_part")) & (slot == F.col("slot")), "left")
        .withColumn("key", F.explode(F.when(F.col("blocks").isNull(), F.array("key")).otherwise(cells)))
        .select("part", "key", "probe", "fingerprint", "node")
    )


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """Each document's fingerprint and the smallest key in its group of near-duplicates.

    Two documents are linked when their fingerprints differ in at most ``distance`` bits;
    groups are the connected components of these links. Returns ``key``,
    ``fingerprint`` (long) and ``component_id``. Null texts count as empty; all texts without
    words share fingerprint 0. Rows with a null key keep their own fingerprint's group if one
    exists, else a null component.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "simhash")
    marked = add_columns(
        docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text")),
        "text", "fingerprint long", lambda texts: [fingerprints(texts, shingle)],
    ).select("node", "fingerprint")
    marked.write.parquet(f"{folder}/fingerprints")
    prints = spark.read.parquet(f"{folder}/fingerprints")
    prints.groupBy("fingerprint").agg(F.min("node").alias("node")).where("node IS NOT NULL").write.parquet(
        f"{folder}/nodes"
    )
    nodes = spark.read.parquet(f"{folder}/nodes")
    together, total = _bit_statistics(nodes)
    parts = plan_parts(together, total, distance)
    rows = nodes.select("fingerprint", "node").mapInArrow(
        _bucket_rows(parts), "part tinyint, key long, probe boolean, fingerprint long, node long"
    )
    links = (
        split_large_buckets(rows, total).repartition("part", "key").sortWithinPartitions("part", "key", "probe")
        .mapInArrow(_links_in_buckets(distance), "a long, b long")
    )
    joined = connected_components(links, folder)
    groups = nodes.join(joined, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "fingerprint", "left").select(
        F.col("node").alias(key), "fingerprint", "component_id"
    )
