"""Sampled subword segmentations: distinct ones per text, with inclusion scores.

A SentencePiece vocabulary offers many ways to cut a text into pieces. All of them form a
lattice with a probability each, and the ``k`` with the largest Gumbel-perturbed log
probability are a sample without replacement. They are found best first: the best segmentation
of a region of the lattice is drawn from the region's own distribution, and what remains of the
region splits into one part for every place where a segmentation can leave the drawn one. The
part with the highest perturbed bound is searched next.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import kept, parts

SPACE = "▁"
#: Bytes of text worked on at once.
_BYTES = 1 << 19
#: Letters whose lattices are made at once (small arrays stay in the cache), and arcs worth keeping room for.
_LETTERS, _ARCS = 1 << 15, 1 << 21
#: Places of a segmentation looked at first for where the next one leaves it.
_NEAR = 256


def _uniform(seed: np.ndarray) -> np.ndarray:
    """A number in (0, 1) for every 64-bit seed, the same on every machine."""
    z = seed + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((z ^ (z >> np.uint64(31))) >> np.uint64(12)).astype(float) / 2**52 + 2.0**-54


class Vocabulary:
    """Pieces of a model file; probabilities follow Zipf's law in the order of their scores."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes = np.zeros(256, np.int32)
        byte = [i for i in range(size) if model.is_byte(i)]
        self.bytes[[int(model.id_to_piece(i)[1:-1], 16) for i in byte]] = byte
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        plain.sort(key=lambda i: -model.get_score(i))
        total = sum(1 / (rank + 10) for rank in range(len(plain)))
        self.pieces = {model.id_to_piece(i): (i, 1 / (rank + 10) / total) for rank, i in enumerate(plain)}
        #: What each id spells, in UTF-8.
        self.spelled = [b""] * size
        for piece, (i, _) in self.pieces.items():
            self.spelled[i] = piece.encode()
        for i in byte:
            self.spelled[i] = bytes([int(model.id_to_piece(i)[1:-1], 16)])

    def decode(self, ids: list[int]) -> str:
        """The text that a segmentation spells.

        Ids of no piece spell nothing, and bytes that are no character a replacement character.
        """
        joined = b"".join([self.spelled[i] for i in ids if 0 <= i < len(self.spelled)])
        return joined.decode(errors="replace").replace(SPACE, " ")[1:]


class Beginnings:
    """All beginnings of pieces, numbered; the empty one is 0.

    The letter ``c`` leads from the beginning ``b`` to ``longer[base[b] + c]``, if
    ``owner[base[b] + c]`` is ``b``. A beginning that is a piece has its id and probability.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]]) -> None:
        letters = sorted(set("".join(pieces)))
        self.letter = np.zeros(0x110000, np.int64)  # by code point; 0 is in no piece
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.letter[ord(" ")] = self.letter[ord(SPACE)]
        self.longest = max(map(len, pieces))
        begun = {"": 0}
        for piece in pieces:
            for n in range(1, len(piece) + 1):
                begun.setdefault(piece[:n], len(begun))
        self.piece, self.probability = np.full(len(begun), -1, np.int64), np.zeros(len(begun))
        numbers = [begun[piece] for piece in pieces]
        self.piece[numbers], self.probability[numbers] = zip(*pieces.values(), strict=True)

        following: dict[int, dict[int, int]] = {}
        code = {c: i for i, c in enumerate(letters, 1)}
        for text, number in begun.items():
            if text:
                following.setdefault(begun[text[:-1]], {})[code[text[-1]]] = number
        # Each beginning gets a base at which its next letters fall on free places.
        self.base = np.zeros(len(begun), np.int64)
        room = 3 * len(letters) + 3
        taken, at, places = bytearray(room), len(letters), []
        for number, own in sorted(following.items(), key=lambda x: -len(x[1])):
            if len(own) == 1 and len(places) and len(places[-1][2]) > 1:
                at = len(letters)  # single letters fill the gaps
            least = min(own)
            at = taken.find(0, at)
            while any(taken[at - least + c] for c in own):
                at = taken.find(0, at + 1)
            for c in own:
                taken[at - least + c] = 1
            places.append((number, at - least, own))
            taken.extend(bytes(max(0, at + room - len(taken))))
        self.owner, self.longer = np.full(len(taken), -1, np.int64), np.zeros(len(taken), np.int64)
        self.base[[number for number, _, _ in places]] = [base for _, base, _ in places]
        place = [base + c for _, base, own in places for c in own]
        self.owner[place] = [number for number, _, own in places for _ in own]
        self.longer[place] = [longer for _, _, own in places for longer in own.values()]


class Lattices:
    """The lattices of a list of words, as arrays over all their places and arcs.

    The arcs of a place are a run from ``first`` on, ``count`` long. An arc has a ``piece``, the
    place it starts at (``start``), the next one (``after``, -1 at the end of the word), its
    ``chance`` among the place's arcs, and in ``upto`` the sum of the chances up to its own.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.begun = vocabulary, Beginnings(vocabulary.pieces)
        self._empty()

    def lay(self, words: pa.LargeStringArray) -> np.ndarray:
        """Make the lattices of ``words``; returns the first place of each."""
        empty, gap = (pa.scalar(own, words.type) for own in ("", "\0"))
        joined = pc.binary_join_element_wise(words, empty, gap)  # each word with a gap after it
        size = int(pc.sum(pc.binary_length(joined)).as_py() or 0)
        codes = np.frombuffer(str(memoryview(joined.buffers()[2] or b"")[:size], "utf-8").encode("utf-32-le"), np.uint32)
        ends = np.cumsum(pc.utf8_length(words).to_numpy() + 1) - 1
        starts = np.append(0, ends[:-1] + 1)[: len(words)]
        if len(self.piece) > _ARCS:  # give back room that only unusual words need
            self._empty()
        self.places = self.arcs = 0
        blocks = np.append(np.flatnonzero(np.diff(starts // _LETTERS, prepend=-1)), len(words)).tolist()
        strange = [np.zeros(0, np.int64)]
        for low, high in zip(blocks[:-1], blocks[1:], strict=True):
            begin = int(starts[low])
            strange.append(begin + self._add(codes[begin : int(ends[high - 1]) + 1], ends[low:high] - begin))
        places = np.concatenate(strange)
        if len(places):
            self._spell(places, codes[places])
        return starts

    def _empty(self) -> None:
        """Hold no places and arcs, and no room for them."""
        self.first, self.count = np.empty(0, np.int64), np.empty(0, np.int64)
        self.piece, self.start, self.after = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
        self.chance, self.upto = np.empty(0), np.empty(0)

    def _append(self, places: dict[str, np.ndarray], arcs: dict[str, np.ndarray]) -> None:
        """Add places and arcs. The arrays are longer than what they hold, and used again for the next words."""
        for counter, added in (("places", places), ("arcs", arcs)):
            held = getattr(self, counter)
            for name, values in added.items():
                old, size = getattr(self, name), held + len(values)
                if size > len(old):
                    setattr(self, name, np.empty(size + size // 2, old.dtype))
                    getattr(self, name)[:held] = old[:held]
                getattr(self, name)[held:size] = values
            setattr(self, counter, size)

    def _add(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Add the lattices of the words that end at ``ends``; returns the places of letters in no piece."""
        v, n = self.begun, len(codes)
        letters = v.letter[codes]
        letters[ends] = 0  # no piece goes on after the end of its word
        found, count, reach = [], np.zeros(n, np.int64), np.arange(1, n + 1, dtype=np.int64)
        place, begun, size = np.arange(n, dtype=np.int64), np.zeros(n, np.int64), 0
        while len(place):
            slot = v.base[begun] + letters[place + size]
            on = np.flatnonzero(v.owner[slot] == begun)
            place, begun, size = place[on], v.longer[slot[on]], size + 1
            whole = np.flatnonzero(v.piece[begun] >= 0)
            found.append((place[whole], begun[whole]))
            count[place[whole]] += 1
            reach[place[whole]] = place[whole] + size
        count[ends] = 1
        strange = np.flatnonzero(count == 0).astype(np.int64)  # spelled in bytes
        count[strange] = 1
        count[ends] = 0

        # Where no piece crosses a place, what follows does not change the chances before it.
        cuts = np.append(0, np.flatnonzero(np.maximum.accumulate(reach) == np.arange(1, n + 1)) + 1)
        part = np.repeat(np.arange(len(cuts) - 1, dtype=np.int64), np.diff(cuts))
        left = cuts[part + 1].astype(np.int64) - np.arange(n, dtype=np.int64)
        order = np.argsort(left.astype(np.uint16) if left.max(initial=0) < 1 << 16 else left, kind="stable")
        order = order[count[order] > 0]
        begins = np.cumsum(count[order], dtype=np.int64) - count[order]
        first = np.zeros(n, np.int64)
        first[order] = begins
        arcs = int(count.sum())
        piece, start, after = (np.empty(arcs, np.int64) for _ in range(3))
        value, free = np.ones(arcs), first.copy()
        for size, (place, begun) in enumerate(found, 1):
            arc = free[place]
            free[place] += 1
            piece[arc], start[arc], after[arc], value[arc] = v.piece[begun], place, place + size, v.probability[begun]
        arc = first[strange]
        start[arc], after[arc] = strange, strange + 1

        # The mass of all ways from a place to the end of its part, up to a common factor.
        mass = np.ones(n + len(cuts))
        to = np.arange(n)
        to[cuts[1:-1]] = n + np.arange(len(cuts) - 2)  # what leads to a cut counts one there
        to = to[after]
        levels = np.append(np.flatnonzero(np.diff(left[order], prepend=0)), len(order))
        for low, high in zip(levels[:-1].tolist(), levels[1:].tolist(), strict=True):
            a, b = int(begins[low]), int(begins[high]) if high < len(order) else arcs
            own = value[a:b]
            own *= mass[to[a:b]]
            total = np.add.reduceat(own, begins[low:high] - a)
            own /= np.repeat(total, count[order[low:high]])
            mass[order[low:high]] = total
            if total.min() < 1e-100:  # only ratios between near places matter
                for at in order[low:high][total < 1e-100].tolist():
                    factor, end = mass[at], at + int(left[at])
                    mass[at : min(at + v.longest, end)] /= factor
                    if end <= at + v.longest:
                        mass[n + part[at]] /= factor
        ended = np.zeros(n, bool)
        ended[ends] = True
        after[ended[after]] = -1
        rank = np.arange(arcs, dtype=np.int64) - first[start]
        upto, later, step = value.copy(), np.flatnonzero(rank), 1
        while len(later):
            now = rank[later] == step
            arc = later[now]
            upto[arc] += upto[arc - 1]
            later, step = later[~now], step + 1
        upto[(first + count - 1)[count > 0]] = 2  # whatever rounding left
        after[after >= 0] += self.places
        self._append(
            {"first": first + self.arcs, "count": count},
            {"piece": piece, "start": start + self.places, "after": after, "chance": value, "upto": upto},
        )
        return strange

    def _spell(self, places: np.ndarray, codes: np.ndarray) -> None:
        """Give each of ``places`` the bytes of its character, one after the other."""
        spelled = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
        begins = np.flatnonzero((spelled & 0xC0) != 0x80)
        more = np.ones(len(spelled), bool)
        more[begins] = False
        added = len(spelled) - len(begins)
        place = np.empty(len(spelled), np.int64)
        place[begins], place[more] = places, self.places + np.arange(added)
        arc = self.first[places]
        after = np.append(place[1:], -1)
        after[np.append(begins[1:], len(spelled)) - 1] = self.after[arc]
        piece = self.vocabulary.bytes[spelled]
        self.piece[arc], self.after[arc] = piece[begins], after[begins]
        one = np.ones(added)
        self._append(
            {"first": self.arcs + np.arange(added), "count": one},
            {"piece": piece[more], "start": place[more], "after": after[more], "chance": one, "upto": 2 * one},
        )

    def walk(self, places: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random way from each place to the end of its word: arcs, and whose they are."""
        steps, owner = [], np.flatnonzero(places >= 0)
        place, length = places[owner], np.zeros(len(places), np.int64)
        while len(owner):
            draw = _uniform(seeds[owner] + np.uint64(len(steps) * 0xD1342543DE82EF95 % (1 << 64)))
            arc = self.first[place]
            more = np.flatnonzero(self.upto[arc] <= draw)
            while len(more):
                arc[more] += 1
                more = more[self.upto[arc[more]] <= draw[more]]
            steps.append((owner, arc))
            length[owner] += 1
            place = self.after[arc]
            on = place >= 0
            owner, place = owner[on], place[on]
        begins = np.cumsum(length) - length
        arcs = np.empty(int(length.sum()), np.int64)
        for step, (owner, arc) in enumerate(steps):
            arcs[begins[owner] + step] = arc
        return arcs, np.repeat(np.arange(len(places)), length)


class _Path:
    """A drawn segmentation, and the perturbed bounds of the parts that leave it.

    The ``k`` largest bounds are among those kept: the farther on a part leaves, the less likely
    it is, and the noise adds less than 38.
    """

    def __init__(self, lattices: Lattices, arcs, words, logs, since: int, barred: list[int], value: float, seed: int, k: int) -> None:
        self.arcs, self.words, self.logs, self.value, self.since, self.barred = arcs, words, logs, value, since, barred
        self.log_probability = float(logs.sum())
        for end in (since + _NEAR, len(logs)):  # the near places are nearly always enough
            before = (np.cumsum(logs[:end]) - logs[:end])[since:]
            size = int(np.searchsorted(-before, 42 - min(value, 0.0))) + k
            if size < len(before):
                break
        self.bounds = self._bounds(lattices, before[:size], seed)
        if size < len(before) and np.partition(self.bounds, -k)[-k] < before[size] + 38:
            self.bounds = self._bounds(lattices, (np.cumsum(logs) - logs)[since:], seed)

    def _bounds(self, lattices: Lattices, before: np.ndarray, seed: int) -> np.ndarray:
        value, left = self.value, 1 - np.minimum(lattices.chance[self.arcs[self.since : self.since + len(before)]], 1.0)
        if len(left):
            left[0] = 1 - min(float(lattices.chance[self.barred].sum()), 1.0)
        left[left < 1e-12] = 0
        bounds, at = np.full(len(left), -np.inf), np.flatnonzero(left > 0)
        noise = -np.log(_uniform(np.uint64(seed) + at.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)))
        mass = before[at] + np.log(left[at])
        bounds[at] = mass - np.log(np.exp(np.minimum(mass - value, 50)) + noise)
        return bounds


def _words(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, each with the spaces before it, and where those of each text end.

    A text is read as if it began with one more space; an empty one has no words.
    """
    joined = pa.array([f" {text}" if text else "" for text in texts], pa.large_string())
    joined = pc.replace_substring(joined, SPACE, " ")
    offsets = np.frombuffer(joined.buffers()[1], np.int64, len(texts) + 1)
    space = np.frombuffer(joined.buffers()[2] or b"", np.uint8, offsets[-1]) == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    begins = np.flatnonzero(begins)
    parts_of = [None, pa.py_buffer(np.append(begins, offsets[-1])), joined.buffers()[2]]
    words = pa.Array.from_buffers(pa.large_string(), len(begins), parts_of)
    return words.dictionary_encode(), np.searchsorted(begins, offsets[1:])


def sample(lattices: Lattices, texts: list[str], seeds: np.ndarray, k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``k`` distinct segmentations, best first: piece ids, log probability,
    and the log of the chance of being among the ``k``."""
    words, ends = _words(texts)
    starts = np.split(lattices.lay(words.dictionary)[words.indices.to_numpy()], ends[:-1]) if texts else []
    paths: list[list[_Path]] = [[] for _ in texts]
    with np.errstate(over="ignore"):
        for turn in range(k):
            heads, nodes, numbers = [], [], []
            for i, own in enumerate(starts):
                salt = int(seeds[i]) + turn * 0x632BE59BD9B4E019 & (1 << 64) - 1
                if not turn:
                    head = (None, 0, [], -log(-log(float(_uniform(np.uint64(salt))))))
                    tail, number = own, np.arange(len(own))
                else:
                    found = [(float(p.bounds.max()), p) for p in paths[i] if len(p.bounds)]
                    value, path = max(found, key=lambda x: x[0], default=(-np.inf, None))
                    if value == -np.inf:  # every segmentation has been drawn
                        heads.append(None)
                        continue
                    at = int(path.bounds.argmax()) + path.since
                    path.bounds[at - path.since] = -np.inf
                    barred = path.barred if at == path.since and path.barred else [int(path.arcs[at])]
                    place = lattices.start[path.arcs[at]]
                    low = int(lattices.first[place])
                    free = [arc for arc in range(low, low + int(lattices.count[place])) if arc not in barred]
                    total = np.cumsum(lattices.chance[free])
                    draw = float(_uniform(np.uint64(salt ^ 0x5851F42D4C957F2D))) * total[-1]
                    arc = free[min(int(np.searchsorted(total, draw, "right")), len(free) - 1)]
                    word = int(path.words[at])
                    log_chance = np.log(np.minimum(lattices.chance[arc : arc + 1], 1.0))
                    before = ((path.arcs[:at], [arc]), (path.words[:at], [word]), (path.logs[:at], log_chance))
                    head = (before, at, [*barred, arc], value)
                    tail = np.append(lattices.after[arc], own[word + 1 :])
                    number = np.arange(word, len(own))
                heads.append((head, salt))
                nodes.append(tail)
                numbers.append(number)
            if not nodes:
                break
            sizes = np.array([len(n) for n in nodes])
            salts = np.array([h[1] for h in heads if h], np.uint64)
            number = np.concatenate(numbers)
            word_seeds = np.repeat(salts, sizes) ^ (number.astype(np.uint64) + np.uint64(1)) * np.uint64(0xFF51AFD7ED558CCD)
            arcs, owners = lattices.walk(np.concatenate(nodes), word_seeds)
            cuts = np.searchsorted(owners, np.append(0, np.cumsum(sizes)))
            drawn = arcs, number[owners], np.log(np.minimum(lattices.chance[arcs], 1.0))
            j = 0
            for i, entry in enumerate(heads):
                if entry:
                    (before, since, barred, value), salt = entry
                    own = [values[cuts[j] : cuts[j + 1]] for values in drawn]
                    if before:
                        own = [np.concatenate([*old, new]) for old, new in zip(before, own, strict=True)]
                    barred = barred or own[0][:1].tolist()
                    paths[i].append(_Path(lattices, *own, since, barred, value, salt ^ 0x2545F4914F6CDD1D, k))
                    j += 1
    out = []
    for own in paths:
        limit = max((float(p.bounds.max()) for p in own if len(p.bounds)), default=-np.inf)
        out.append([(lattices.piece[p.arcs], p.log_probability, _log_inclusion(p.log_probability - limit)) for p in own])
    return out


def _log_inclusion(excess: float) -> float:
    """log(1 - exp(-exp(excess))), the chance that a perturbed value passes the threshold."""
    return excess if excess < -30 else float(np.log(-np.expm1(-np.exp(min(excess, 30.0)))))


def decoded_texts(rows: DataFrame, model: str, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """``rows`` with the text that each list of ids in ``pieces`` spells; null for a null list.

    A column that already has the name ``text`` is replaced.
    """
    names = [name for name in rows.columns if name.lower() != text.lower()]
    spelled = F.split(F.lit(",".join(own.hex() for own in Vocabulary(model).spelled)), ",")
    joined = F.array_join(F.transform(F.col(pieces), lambda i: F.get(spelled, i)), "")
    found = F.replace(F.make_valid_utf8(F.unhex(joined).cast("string")), F.lit(SPACE), F.lit(" "))
    return rows.select(*[F.col(f"`{name}`") for name in names], F.substring(found, 2, 2**31 - 1).alias(text))


def sampled_segmentations(
    docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", k: int = 2
) -> DataFrame:
    """``k`` distinct segmentations of every text (fewer if there are fewer), seeded by its key.

    Columns: ``key``, ``sample`` (from 1), ``pieces`` (ids), ``log_probability`` and
    ``log_inclusion``. A null or empty text has one segmentation, without pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = kept(f"vocabulary {model}", lambda: Vocabulary(model))
        lattices = kept(f"lattices {model}", lambda: Lattices(vocabulary))
        for batch in batches:
            for part in parts(batch, 2, _BYTES):
                seeds = part.column(1).to_numpy().view(np.uint64)
                found = sample(lattices, [t or "" for t in part.column(2).to_pylist()], seeds, k)
                rows = [(i, n + 1, *own) for i, all_own in enumerate(found) for n, own in enumerate(all_own)]
                ids = [r[2] for r in rows]
                offsets = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array([r[0] for r in rows])), pa.array([r[1] for r in rows], pa.int32()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids), pa.int32())),
                     pa.array([r[3] for r in rows], pa.float64()), pa.array([r[4] for r in rows], pa.float64())],
                    names=["key", "sample", "pieces", "log_probability", "log_inclusion"],
                )

    source = docs.select(F.col(key).alias("key"), F.xxhash64(key).alias("seed"), F.col(text).cast("string").alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, sample int, pieces array<int>, log_probability double, log_inclusion double"
    return source.mapInArrow(run, schema).withColumnRenamed("key", key)
