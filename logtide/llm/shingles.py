"""Near-duplicate groups by the overlap of word shingles, found with SuperMinHash signatures.

Every shingle of a text gets one random rank for each place of the signature. The ranks' integer parts are
a permutation, so a shingle wins high places in few others: correlated ranks give estimates of less
variance than independent ones. Ranks are drawn level by level, and as soon as every place of a
signature is taken, no later level can change it.

Texts that agree on a band of their signature meet in a bucket, where their full shingle sets decide. A
bucket returns a spanning forest of its links. Texts with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import add_columns
from logtide.llm.components import connected_components
from logtide.session import fresh_dir

#: Two sets with an overlap of 0.85 agree on no band with a chance of 2e-7, (1 - 0.85^5)^26.
BANDS, PLACES = 26, 5
_SEED = 7
#: Shingles whose ranks are drawn at once.
_DRAWN = 1 << 18
#: Shingles of a bucket's texts that one task compares; larger buckets are split.
_BUCKET = 1 << 21


def shingle_set(text: str, words: int) -> np.ndarray:
    """The distinct hashes of a text's word shingles, ascending.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A shorter text is
    one shingle, a text without words has none.
    """
    found = text.encode().lower().split()
    if len(found) <= words:
        shingles = {b" ".join(found)} if found else set()
    else:
        shingles = set(map(b" ".join, zip(*[found[i:] for i in range(words)], strict=False)))
    return np.sort(np.fromiter((xxhash.xxh64_intdigest(s, _SEED) for s in shingles), np.uint64, len(shingles)))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values, one for each input (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def signatures(sets: list[np.ndarray], places: int) -> np.ndarray:
    """The SuperMinHash signature of every set, one row each: level and rank in one number."""
    out = np.full((len(sets), places), np.iinfo(np.uint64).max)
    flat = out.ravel()
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    members = np.concatenate([*sets, np.zeros(0, np.uint64)])
    low = np.uint64(0xFFFFFFFF)
    chosen: list[np.ndarray] = []  # the place swapped with place i at level i, for every member
    for level in range(places):
        drawn = _mixed(members + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        swapped = level + ((drawn & low) * np.uint64(places - level) >> np.uint64(32)).astype(np.int64)
        place = swapped
        for earlier in range(level - 1, -1, -1):  # what stands there after the swaps before
            place = np.where(place == chosen[earlier], earlier, place)
        np.minimum.at(flat, owner * places + place, (np.uint64(level) << np.uint64(32)) | (drawn >> np.uint64(32)))
        chosen.append(swapped)
        # every place taken: later levels rank behind
        going = (out.max(1) >> np.uint64(32) > level)[owner]
        if not going.any():
            break
        if not going.all():
            owner, members, chosen = owner[going], members[going], [c[going] for c in chosen]
    return out


def _bands(signature: np.ndarray) -> np.ndarray:
    """One key for each band of every signature."""
    grouped = signature.reshape(len(signature), BANDS, PLACES)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), grouped.shape[:2])
    for place in range(PLACES):
        keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + grouped[:, :, place])
    return keys.view(np.int64)


def _node(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh64_intdigest(shingles.tobytes())).view(np.int64))


def _described(words: int):
    """Per text: the number of its shingles, a hash of its set (null if empty), and its bands' keys."""

    def compute(texts: list[str]) -> tuple[list, list, list]:
        sets = [shingle_set(text, words) for text in texts]
        keys: list = []
        start, size = 0, 0
        for end, own in enumerate(sets, 1):
            size += len(own)
            if size >= _DRAWN or end == len(sets):
                keys.extend(_bands(signatures(sets[start:end], BANDS * PLACES)))
                start, size = end, 0
        return [len(s) for s in sets], [_node(s) if len(s) else None for s in sets], [k if len(s) else None for k, s in zip(keys, sets, strict=True)]

    return compute


def linked_members(sizes: np.ndarray, shingles: np.ndarray, percent: int) -> tuple[list[int], list[int]]:
    """A spanning forest of the links among sets stored one after the other in ``shingles``.

    Two sets are linked if their intersection is at least ``percent`` of their union. Members are searched
    breadth first: each one is compared with those that no search has reached yet.
    """
    number = np.unique(shingles, return_inverse=True)[1]
    start = np.cumsum(sizes) - sizes
    left = np.arange(len(sizes))
    ids, owner = number, np.repeat(left, sizes)
    mark = np.zeros(len(shingles), bool)
    a, b, queue = [], [], []
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
            fresh = np.isin(owner, left)
            ids, owner = ids[fresh], owner[fresh]
        at = queue.pop()
        own = number[start[at] : start[at] + sizes[at]]
        mark[own] = True
        shared = np.bincount(owner[mark[ids]], minlength=len(sizes))[left]
        mark[own] = False
        near = 100 * shared >= percent * (sizes[at] + sizes[left] - shared)
        if near.any():
            found = left[near].tolist()
            a += [at] * len(found)
            b += found
            queue += found
            left = left[~near]
            fresh = np.isin(owner, left)
            ids, owner = ids[fresh], owner[fresh]
    return a, b


def _links_in_buckets(percent: int):
    """The links of each bucket; rows (key, node, shingles) arrive sorted by key."""

    def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        nodes, first = np.unique(table["node"].to_numpy(), return_index=True)
        sets = table["shingles"].take(pa.array(first)).combine_chunks()
        a, b = linked_members(np.diff(sets.offsets.to_numpy()), sets.flatten().to_numpy(), percent)
        return pa.RecordBatch.from_arrays([pa.array(nodes[a], pa.int64()), pa.array(nodes[b], pa.int64())], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip(edges, edges[1:], strict=False):
                if start == end:
                    continue
                if held and held[0].column(0)[0].as_py() != keys[start]:
                    yield links(held)
                    held = []
                held.append(batch.slice(start, end - start))
        if held:
            yield links(held)

    return run


def _split(buckets: DataFrame, most: int) -> DataFrame:
    """Bucket rows with the members of large buckets dealt to blocks, and a bucket for each two blocks."""
    blocks = F.ceil(F.col("total") / most).cast("int") + 1
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), own)
    pairs = F.transform(others, lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    return buckets.withColumn("blocks", blocks).select(
        F.explode(F.when(F.col("total") <= most, F.array("key")).otherwise(pairs)).alias("key"), "node"
    )


def near_duplicate_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 85, most: int = _BUCKET
) -> DataFrame:
    """Each document's group of near-duplicates by the overlap of its distinct word shingles.

    Documents are linked when their shingle sets' intersection is at least ``percent`` of the union;
    groups are the connected components. Returns ``key``, ``n_shingles``, ``component_id`` (the
    smallest key of the group) and ``kept`` (whether it is the row's own key). Null texts and texts
    without words are linked with nothing. A row with a null key takes the smallest other key of its
    group, and is kept only if the group has none. ``key`` is an integer.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "shingles")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    source = source.withColumn("row", F.xxhash64("id", "text"))
    described = stored(
        add_columns(source, "text", "n_shingles long, node long, bands array<long>", _described(words)).drop("text"), "described"
    )
    sets = described.where("node IS NOT NULL").groupBy("node").agg(
        F.min("id").alias("id"), F.min("row").alias("row"), F.max("n_shingles").alias("size")
    )
    nodes = stored(sets, "nodes")
    keys = stored(described.select("node", F.col("n_shingles").alias("size"), F.explode("bands").alias("key")).distinct(), "keys")
    # buckets with the same members are needed once
    mixed = F.xxhash64("node")
    buckets = keys.groupBy("key").agg(
        F.count("*").alias("n"), F.sum("size").alias("total"), F.bit_xor(mixed).alias("mixed"), F.min("node").alias("low"), F.max("node").alias("high")
    ).where("n > 1").groupBy("n", "total", "mixed", "low", "high").agg(F.min("key").alias("key"))
    buckets = stored(buckets.select("key", "total"), "buckets")
    members = stored(_split(keys.join(buckets, "key"), most), "members")
    # one row of each set that shares a bucket gives its text
    wanted = stored(members.select("node").distinct().join(nodes, "node").select("row"), "wanted")
    shared = add_columns(
        source.join(wanted, "row", "left_semi").select("text"), "text", "node long, shingles array<long>",
        lambda texts: list(zip(*[(_node(s), s.view(np.int64)) for s in (shingle_set(t, words) for t in texts)], strict=True)) or [[], []],
    ).select("node", "shingles")
    links = (
        members.join(shared, "node").select("key", "node", "shingles").repartition("key").sortWithinPartitions("key")
        .mapInArrow(_links_in_buckets(percent), "a long, b long")
    )
    joined = connected_components(links, folder)
    groups = nodes.join(joined, "node", "left").select("node", "id", F.coalesce("component", "node").alias("component"))
    lowest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = groups.join(lowest, "component").select("node", "component_id")
    return described.join(groups, "node", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
