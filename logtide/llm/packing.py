"""Packing documents into training sequences of a fixed number of tokens.

Only the histogram of piece lengths matters for a good packing, and it has at most one entry
per length whatever the corpus size. Few-piece length patterns are enumerated on a coarse
grid, non-negative least squares finds how often to repeat each so that they use up the
histogram, the counts are rounded down, and each pattern is filled with real lengths; pieces
left over go best-fit into the remaining gaps and new sequences. Pieces then get their place
by their rank among pieces of equal length.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.batches import ROWS, kept
from logtide.session import fresh_dir

LIMIT = 2048
#: Coarse length steps for the patterns, and the most pieces in one.
_STEPS, _PIECES = 64, 4
#: Ranks of equally long pieces are counted in this many independent shares.
_SHARES = 64
_TWO_SPACES = re.compile(r"\s\s")
#: White space so long that splitting it with a look-ahead could exhaust the stack.
_LONG_SPACE = re.compile(r"(?<!\s)\s{10000}")


#: How byte-level tokenizers split a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same where white space never repeats; without a look-ahead it runs much faster.
_SPLIT_SINGLE = _SPLIT.replace(r"|\s+(?!\S)", "")


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself where it is
    printable, else the next free one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class _Encoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    Reads the vocabulary of a byte-level BPE ``tokenizer.json`` whose merges rank by id. The ids
    are those of the ``tokenizers`` library, which also encodes the texts that hold an added
    token's name or very long white space; the faster ``tiktoken`` encodes all others.
    """

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.path = path
        self.added = [token["content"] for token in content["added_tokens"]]
        special = {token["content"] for token in content["added_tokens"] if token["special"]}
        vocabulary = content["model"]["vocab"].items()
        ranks = {token: i for token, i in vocabulary if token not in special}
        letters = _byte_letters()
        merges = {bytes(map(letters.__getitem__, token)): i for token, i in ranks.items()}
        self.any, self.single = (
            tiktoken.Encoding("byte-level", pat_str=split, special_tokens={}, mergeable_ranks=merges)
            for split in (_SPLIT, _SPLIT_SINGLE)
        )

    @cached_property
    def whole(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def encode(self, text: str) -> bytes:
        if any(name in text for name in self.added) or _LONG_SPACE.search(text):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        tokenizer = self.any if _TWO_SPACES.search(text) else self.single
        return array("I", tokenizer.encode_ordinary(text)).tobytes()


def token_pieces(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", limit: int = LIMIT, end_id: int = 0
) -> DataFrame:
    """Every document's token ids, closed by ``end_id``, in pieces of at most ``limit`` ids.

    A longer document is cut so that only its first piece can be shorter than ``limit``.
    Columns: ``key``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit). A null text counts as empty and is one piece holding ``end_id``.
    """
    closing = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(f"tokenizer {tokenizer}", lambda: _Encoder(tokenizer))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                rows, piece, start, length, ids = [], [], [], [], []  # by piece
                for i, found in enumerate(encoder.encode(t or "") for t in part.column(1).to_pylist()):
                    found += closing
                    total = len(found) // 4
                    ends = range(total % limit or limit, total + 1, limit)
                    for number, end in enumerate(ends):
                        begin = max(end - limit, 0)
                        rows.append(i)
                        piece.append(number)
                        start.append(begin)
                        length.append(end - begin)
                        ids.append(found[4 * begin : 4 * end])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    names=["key", "piece", "start", "length", "ids"],
                )

    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    pieces = source.mapInArrow(run, "key long, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("key", key)


def least_squares_counts(patterns: np.ndarray, wanted: np.ndarray, sweeps: int = 400) -> np.ndarray:
    """Non-negative repeat counts x that make ``patterns.T @ x`` close to ``wanted``.

    Coordinate descent: each pattern in turn takes its best count given the others.
    """
    counts = np.zeros(len(patterns))
    left = wanted.astype(float).copy()
    used = [np.flatnonzero(row) for row in patterns]
    weight = [row[at] for row, at in zip(patterns, used, strict=True)]
    norm = (patterns**2).sum(1)
    for _ in range(sweeps):
        moved = 0.0
        for i, (at, w) in enumerate(zip(used, weight, strict=True)):
            new = max(counts[i] + float(left[at] @ w) / norm[i], 0.0)
            if new != counts[i]:
                left[at] -= (new - counts[i]) * w
                moved = max(moved, abs(new - counts[i]))
                counts[i] = new
        if moved < 0.25:
            break
    return counts


def _patterns(steps: int, pieces: int) -> list[tuple[int, ...]]:
    """Descending step counts of up to ``pieces`` pieces that fill ``steps`` exactly."""
    out: list[tuple[int, ...]] = []

    def extend(chosen: tuple[int, ...], left: int) -> None:
        if not left:
            out.append(chosen)
        elif len(chosen) < pieces:
            for size in range(min(left, chosen[-1] if chosen else steps), 0, -1):
                extend((*chosen, size), left - size)

    extend((), steps)
    return out


def plan_sequences(histogram: np.ndarray, limit: int = LIMIT) -> list[tuple[tuple[int, ...], int]]:
    """Length patterns with repeat counts that use up ``histogram`` (count by length) exactly.

    Every pattern's lengths add up to ``limit`` at most.
    """
    left = histogram.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    if left[limit]:
        plan.append(((limit,), int(left[limit])))
        left[limit] = 0
    steps = min(_STEPS, limit)
    width = limit / steps
    coarse = np.minimum((np.arange(limit + 1) / width).round().astype(int), steps)
    shapes = _patterns(steps, _PIECES)
    matrix = np.zeros((len(shapes), steps + 1))
    for i, shape in enumerate(shapes):
        np.add.at(matrix[i], list(shape), 1)
    counts = np.floor(least_squares_counts(matrix, np.bincount(coarse, left, steps + 1))).astype(np.int64)
    order = sorted(np.flatnonzero(counts), key=lambda i: -shapes[i][0])

    def fill(chosen: tuple[int, ...], times: int) -> None:
        for length in chosen:
            left[length] -= times
        plan.append((chosen, times))

    def longest(upto: int) -> int:
        """The greatest length in stock of at most ``upto``, or 0."""
        found = stocked[: bisect_right(stocked, upto)]
        while found and not left[found[-1]]:
            stocked.remove(found.pop())
        return found[-1] if found else 0

    stocked = np.flatnonzero(left[1:]) + 1
    stocked = stocked.tolist()
    for i in order:  # real lengths for each shape; the last piece, and any gap, is filled best-fit
        shape, open_count = shapes[i], int(counts[i])
        while open_count:
            chosen, room = [], limit
            for size in shape[:-1]:
                length = longest(min(room, int((size + 0.5) * width)))
                if not length or coarse[length] != size or left[length] <= chosen.count(length):
                    break
                chosen.append(length)
                room -= length
            else:
                while room and (length := longest(room)) and left[length] > chosen.count(length):
                    chosen.append(length)
                    room -= length
                if not chosen:
                    break
                times = min(open_count, *(int(left[x]) // chosen.count(x) for x in chosen))
                fill(tuple(chosen), times)
                open_count -= times
                continue
            break
    while top := longest(limit):  # the rest: longest first, each gap filled best-fit
        chosen, room = [top], limit - top
        while room and (length := longest(room)):
            while length and left[length] <= chosen.count(length):
                length = longest(length - 1)
            if not length:
                break
            chosen.append(length)
            room -= length
        fill(tuple(chosen), min(int(left[x]) // chosen.count(x) for x in chosen))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]], limit: int) -> dict[int, np.ndarray]:
    """By length: rows of (first rank, first sequence, offset), ascending by rank."""
    taken = np.zeros(limit + 1, np.int64)
    rows: dict[int, list[tuple[int, int, int]]] = {}
    sequence = 0
    for chosen, times in plan:
        offset = 0
        for length in chosen:
            rows.setdefault(length, []).append((int(taken[length]), sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return {length: np.array(own, np.int64) for length, own in rows.items()}


def pack(pieces: DataFrame, order: list[str], limit: int = LIMIT) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in sequences of ``limit``.

    ``pieces`` has a ``length`` from 1 to ``limit``; ``order`` names columns that tell pieces
    apart. The pieces are read three times, so pass a stored table. Pieces of one length are
    ranked in shares by a hash of ``order``, so a length that many pieces have is spread over
    tasks.
    """
    share = F.pmod(F.xxhash64(*order), F.lit(_SHARES))
    marked = pieces.withColumn("_share_", share)
    counted = marked.groupBy("length", "_share_").count().collect()  # at most limit x shares rows
    table = np.zeros((limit + 1, _SHARES), np.int64)
    for length, own, count in counted:
        table[length, own] = count
    before = np.cumsum(table, axis=1) - table
    places = _places(plan_sequences(table.sum(1), limit), limit)
    rank = F.row_number().over(Window.partitionBy("length", "_share_").orderBy(*order)) - 1
    ranked = marked.withColumn("_rank_", rank.cast("long"))
    kept = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            length, own = columns["length"].to_numpy(), columns["_share_"].to_numpy()
            at = columns["_rank_"].to_numpy() + before[length, own]
            sequence, offset = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
            for value in np.unique(length):
                mine = np.flatnonzero(length == value)
                own_places = places[int(value)]
                found = own_places[np.searchsorted(own_places[:, 0], at[mine], "right") - 1]
                sequence[mine] = found[:, 1] + at[mine] - found[:, 0]
                offset[mine] = found[:, 2]
            yield pa.RecordBatch.from_arrays(
                [*(columns[name] for name in kept), pa.array(sequence), pa.array(offset)],
                names=[*kept, "sequence_id", "offset"],
            )

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ranked.select(*kept, "_share_", "_rank_").mapInArrow(place, schema)


def packed_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with its ids' CRC-32."""
    folder = fresh_dir(docs.sparkSession, "packing")
    pieces = token_pieces(docs, tokenizer, key, text)
    pieces.select(key, "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).write.parquet(folder + "/pieces")
    return pack(docs.sparkSession.read.parquet(folder + "/pieces"), [key, "piece", "ids_crc32"])
