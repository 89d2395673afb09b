"""Personal data in texts: identifiers by pattern, and the words that give them away.

E-mail and IP addresses, card and telephone numbers are protected entities. A word that shares
texts with an entity can reveal it even when the entity itself is gone. How strongly is estimated
from the whole corpus: the pointwise mutual information of word and entity, as a share of the
entity's own information content. Words above one threshold are generalised to what kind of word
they are, words above a second one are removed, wherever in the corpus they stand. A word must
share two texts with the entity that are no near copies of each other, and more texts than chance
explains in the whole corpus: long texts share many words anyway.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import add_columns, parts
from logtide.session import fresh_dir

#: Identifier kinds, in the order in which spans are listed; words that reveal them come last.
KINDS = ("email", "ip", "card", "phone")
TERM = "term"

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a match can only begin where its first run of digits does, so other runs are consumed whole
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")

#: A word is a run of anything but white space and ASCII punctuation.
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_WORD = re.compile(r"\S+")
#: Stands for the characters of identifiers; no stored text can hold it.
_HOLE = "\ud800"
#: Odd factors that order a text's words in unrelated ways; near copies begin with the same words.
_ORDERS = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
#: Bits of the table that tells values that may be wanted from all others.
_TABLE_BITS, _SHIFTS = 23, (0, 30)
#: Words counted before a task hands the counts on.
_COUNTED = 1 << 21

_SPANS = "spans array<struct<kind:string,start:long,end:long>>"
_ENTITIES = "entities array<long>, first array<long>"
_TERMS = "terms array<long>"
_PLACES = "places array<struct<term:long,start:long,end:long>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - (len(before) - len(before.rstrip(_LOCAL)))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """The (kind, start, end) of every identifier, by kind and start."""
    found = [("email", start, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if match[1] and all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_DIGITS.findall(match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def _signed(text: str) -> int:
    value = xxhash.xxh64_intdigest(text)
    return value - (1 << 64) if value >> 63 else value


def entities(text: str, spans: list[tuple[str, int, int]]) -> list[int]:
    """A hash of each distinct identifier, however it is written."""
    values = (
        kind + (text[start:end].lower() if kind == "email" else "".join(_DIGITS.findall(text[start:end])))
        for kind, start, end in spans
    )
    return sorted(set(map(_signed, values)))


class _Hashes(dict):
    """Word -> its hash; words of a batch are hashed once."""

    def __missing__(self, word: str) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def _first(terms: np.ndarray) -> list[int]:
    """The first of a text's words in each of the orders."""
    if not len(terms):
        return [0] * len(_ORDERS)
    return (terms.view(np.uint64)[:, None] * _ORDERS).min(0).view(np.int64).tolist()


def _found(texts: list[str]) -> tuple[list, list, list, list]:
    spans, own, first, words, hashes = [], [], [], [], _Hashes()
    for text in texts:
        found = identifiers(text)
        spans.append([{"kind": kind, "start": start, "end": end} for kind, start, end in found])
        own.append(entities(text, found))
        first.append(_first(_terms(text, found, hashes)) if found else None)
        words.append(len(set(_open(text, found).lower().split())))
    return spans, own, first, words


def _open(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with spaces for punctuation and holes for identifiers, every word in its place."""
    text = text.encode().translate(_TO_SPACE).decode()  # ASCII bytes stand for themselves alone
    out, free = [], 0
    for _, start, end in sorted(spans, key=lambda span: span[1]):
        start = max(start, free)
        if end > start:
            out += text[free:start], _HOLE * (end - start)
            free = end
    return "".join(out) + text[free:] if out else text


def _terms(text: str, spans: list[tuple[str, int, int]], hashes: _Hashes) -> np.ndarray:
    """The hashes of the distinct words of ``text`` that are not part of an identifier."""
    words = set(_open(text, spans).lower().split())
    if spans:
        words = {word for word in words if _HOLE not in word}
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)).view(np.int64)


def _bits(values: DataFrame, column: str) -> bytes:
    """Two bits for each value of ``column``, at slots it falls into: a table of fixed size."""
    slots = F.array(*[F.pmod(F.shiftright(column, shift), F.lit(1 << _TABLE_BITS)) + 1 for shift in _SHIFTS])  # counted from 1
    found = values.select(F.explode(slots).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    packed = bytearray((1 << _TABLE_BITS) // 8)
    for bucket, part in found.collect():
        packed[(bucket - 1) * len(part) : bucket * len(part)] = part
    return bytes(packed)


def _maybe(bits: bytes, values: np.ndarray) -> np.ndarray:
    """Which of ``values`` may be in the table: all that are, and a few others."""
    table, found = np.frombuffer(bits, np.uint8), np.ones(len(values), bool)
    for shift in _SHIFTS:
        slots = values >> shift & ((1 << _TABLE_BITS) - 1)
        found &= (table[slots >> 3] >> (slots & 7) & 1).astype(bool)
    return found


def _search(source: DataFrame, wanted: DataFrame, column: str, schema: str, compute: Callable) -> DataFrame:
    """``source`` without its text, with new columns that ``compute(bits, texts)`` finds.

    ``bits`` is the table of the values of ``column`` in ``wanted``. If there are none, no text
    is read.
    """
    bits = _bits(wanted, column)
    rows = source if any(bits) else source.limit(0)
    return add_columns(rows, "text", schema, lambda texts: compute(bits, texts)).drop("text")


def _shared_terms(bits: bytes, texts: list[str]) -> tuple[list, list, list]:
    """The wanted entities of each text, and first and all words of the texts that have any."""
    own, first, terms, hashes = [], [], [], _Hashes()
    for text in texts:
        spans = identifiers(text)
        found = np.array(entities(text, spans), np.int64)
        found = found[_maybe(bits, found)]
        here = _terms(text, spans, hashes) if len(found) else np.zeros(0, np.int64)
        own.append(found)
        first.append(_first(here))
        terms.append(here)
    return own, first, terms


def _counts(terms: list[np.ndarray]) -> list[pa.Array]:
    values, counts = np.unique(np.concatenate(terms), return_counts=True)
    return [pa.array(values), pa.array(counts)]


def _count_terms(bits: bytes, copied: bytes):
    """How many texts of a task hold each wanted word: rows with ``term`` and ``n``.

    A text that may have copies elsewhere gives a row of its own, its digest as ``copy`` and its wanted words
    as ``terms``; a task reads only the first of its own copies.
    """
    names = ["term", "n", "copy", "terms"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for part in parts(batch, 1):
                hashes, copies = _Hashes(), {}
                digests = part.column(0).to_numpy()
                for digest, repeats, text in zip(digests.tolist(), _maybe(copied, digests), part.column(1).to_pylist(), strict=True):
                    if digest in seen:
                        continue
                    terms = _terms(text or "", identifiers(text or ""), hashes)
                    terms = terms[_maybe(bits, terms)]
                    if repeats:
                        seen.add(digest)
                        copies[digest] = np.sort(terms)
                    else:
                        held.append(terms)
                        size += len(terms)
                if copies:
                    columns = [pa.array(list(copies), pa.int64()), pa.array(list(copies.values()), pa.list_(pa.int64()))]
                    yield pa.RecordBatch.from_arrays([pa.nulls(len(copies), pa.int64())] * 2 + columns, names=names)
                if size > _COUNTED:
                    yield _counted(held, names)
                    held, size = [], 0
        if held:
            yield _counted(held, names)

    return run


def _counted(held: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    columns = _counts(held)
    rest = [pa.nulls(len(columns[0]), pa.int64()), pa.nulls(len(columns[0]), pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays([*columns, *rest], names=names)


def _count_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many rows of each batch list each word."""
    for batch in batches:
        terms = batch.column(0).flatten().to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays(_counts([terms.astype(np.int64)]), names=["term", "n"])


def _places(bits: bytes, texts: list[str]) -> tuple[list]:
    """Where the wanted words of each text stand."""
    out, hashes = [], _Hashes()
    for text in texts:
        terms = _terms(text, [], hashes)
        wanted = set(terms[_maybe(bits, terms)].tolist())
        words = _WORD.finditer(_open(text, identifiers(text))) if wanted else ()
        found = ((_signed(match[0].lower()), match) for match in words if _HOLE not in match[0])
        out.append([{"term": term, "start": match.start(), "end": match.end()} for term, match in found if term in wanted])
    return (out,)


def find_personal_data(
    docs: DataFrame, key: str = "doc_id", text: str = "text", general: float = 0.5, remove: float = 0.8
) -> DataFrame:
    """Every row's key, a hash of its text, and the ``spans`` to hide.

    ``spans`` lists kind, start and end (code points, end exclusive) by kind and start: first
    the identifiers, then the revealing words, with kind ``term`` from the threshold ``remove`` on
    and ``term?`` from ``general`` on. A null text counts as empty. Equal keys and texts have
    equal spans.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "privacy")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    source = source.withColumn("digest", F.xxhash64("text"))
    found = stored(add_columns(source, "text", f"{_SPANS}, {_ENTITIES}, words long", _found).drop("text"), "found")
    # copies of a text are one text in every count
    total, all_words = found.select("digest", "words").distinct().agg(F.count("*"), F.sum("words")).first()

    # near copies begin with the same word in most orders; an entity counts if in most orders no
    # word begins more than half of its texts
    firsts = found.select("digest", "words", "first", F.explode("entities").alias("entity")).distinct()
    repeated = stored(
        firsts.select("entity", "words", F.posexplode("first").alias("order", "word")).groupBy("entity", "order", "word").agg(
            F.count("*").alias("n"), F.sum("words").alias("words")
        ).groupBy("entity", "order").agg(
            F.sum("n").alias("texts"), F.sum("words").alias("words"), (2 * F.max("n") <= F.sum("n")).cast("int").alias("apart")
        ).groupBy("entity").agg(
            F.max("texts").alias("entity_texts"), F.max("words").alias("entity_words"), F.sum("apart").alias("apart")
        ).where(F.col("apart") > len(_ORDERS) // 2).drop("apart"), "entities",
    )
    apart = [(F.min(F.get("first", i)) != F.max(F.get("first", i))).cast("int") for i in range(len(_ORDERS))]
    different = reduce(add, apart) > len(_ORDERS) // 2
    tried = repeated.agg(F.sum("entity_words")).first()[0] or 1

    def beyond_chance(texts: str) -> Column:
        """Whether a word of so many texts shares more of them with an entity than chance explains.

        Of all words in the texts of all entities, less than one may share as many with theirs by chance:
        the logarithm of a bound (Chernoff's), where longer texts hold a word with a higher chance.
        """
        expected = F.col(texts) * F.col("entity_words") / F.lit(float(all_words or 1))
        by_chance = F.col("together") * (1 + F.log(expected / F.col("together"))) - expected + F.log(F.lit(float(tried)))
        return (expected < F.col("together")) & (by_chance < 0)

    texts = source.select("digest", "text")
    near = _search(texts, repeated, "entity", f"{_ENTITIES}, {_TERMS}", _shared_terms)
    near = near.select("digest", "first", "terms", F.explode("entities").alias("entity"))
    near = stored(near.select("digest", "first", "entity", F.explode("terms").alias("term")).distinct(), "near")
    # texts that hold some entity already rule out the words common in them
    least = near.select("digest", "term").distinct().groupBy("term").agg(F.count("*").alias("least"))
    pairs = stored(
        near.groupBy("entity", "term").agg(F.count("*").alias("together"), different.alias("different"))
        .where("different").drop("different").join(repeated, "entity").join(least, "term").where(beyond_chance("least")), "pairs",
    )
    copied = _bits(found.groupBy("digest").count().where("count > 1"), "digest")
    counted = stored(
        texts.mapInArrow(_count_terms(_bits(pairs, "term"), copied), "term long, n long, copy long, terms array<long>"), "counted"
    )
    once = counted.where("copy IS NOT NULL").groupBy("copy").agg(F.min("terms").alias("terms"))
    terms = counted.where("copy IS NULL").select("term", "n").union(once.select("terms").mapInArrow(_count_lists, "term long, n long"))
    terms = terms.groupBy("term").agg(F.sum("n").alias("texts"))
    content = F.log(F.lit(float(max(total, 2))) / F.col("entity_texts"))
    shared = content - F.log(F.col("texts") / F.col("together"))
    revealing = stored(
        pairs.join(terms, "term").where(beyond_chance("texts")).groupBy("term").agg(F.max(shared / F.greatest(content, F.lit(1e-9))).alias("share"))
        .where(F.col("share") >= general), "revealing",
    )
    places = _search(source, revealing, "term", _PLACES, _places).select("key", "digest", F.explode("places").alias("p"))
    hidden = (
        places.select("key", "digest", "p.*").distinct().join(revealing, "term")
        .withColumn("kind", F.when(F.col("share") >= remove, TERM).otherwise(TERM + "?"))
        .groupBy(F.col("key").alias("of_key"), F.col("digest").alias("of_digest")).agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("terms"))
    )
    same = F.col("key").eqNullSafe(F.col("of_key")) & F.col("digest").eqNullSafe(F.col("of_digest"))
    return found.join(hidden, same, "left").select(
        F.col("key").alias(key), "digest",
        F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", "terms")).alias("spans"),
    )


def _general_form(word: str) -> str:
    return "[NUMBER]" if word.isdigit() else "[NAME]" if word[:1].isupper() else "[WORD]"


def hide(text: str, spans: list[dict]) -> str:
    """``text`` with every span replaced by the kind of what it held; overlaps become one."""
    out, free = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        start, end = max(span["start"], free), span["end"]
        if end <= free:
            continue
        out.append(text[free:start])
        if span["start"] >= free:
            kind = span["kind"]
            word = text[start:end]
            out.append(_general_form(word) if kind == TERM + "?" else "" if kind == TERM else f"[{kind.upper()}]")
        free = end
    return "".join(out) + text[free:]


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with identifiers and revealing words hidden in ``text``; null texts stay null."""
    hidden = find_personal_data(docs, key, text).where(F.size("spans") > 0).distinct()
    hidden = hidden.select(F.col(key).alias("_key_"), F.col("digest").alias("_digest_"), "spans")
    same = docs[key].eqNullSafe(hidden["_key_"]) & (F.xxhash64(docs[text].cast("string")) == hidden["_digest_"])
    joined = docs.join(hidden, same, "left").drop("_key_", "_digest_").withColumnRenamed("spans", "_spans_")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts = zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist(), strict=True)
            new = pa.array([hide(t, s) if s else t for t, s in texts], batch.schema.field(at).type)
            columns = batch.columns[:-1]
            columns[at] = new
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return joined.mapInArrow(run, docs.schema)
