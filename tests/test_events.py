"""Event-topic jobs: sample lines, reasons, labels, documents and reference SQL."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from logtide.operators.documents import index_documents
from logtide.plans import events
from logtide.sinks.index import (
    EVENT_MAPPING,
    FolderTransport,
    bulk_body,
    index_batch,
    item_errors,
    read_folder_index,
    send_until_taken,
    write_documents,
)

from .compare import assert_same_rows
from .helpers import topic

SAMPLE_LINES = [
    "n1\ten\ta\t1593303030000",
    "n2\tfr\ta\t1593303028000",
    "n3\ten\tc\t1593303031000",
    "n4\ten\tC\t1593303032000",
    "n5\ten\ta\t1593303060000",
]


def test_label_is_last_arrival(spark):
    kept = events.kept_rows(topic(spark, SAMPLE_LINES))
    got = sorted(tuple(r) for r in events.per_window_counts(kept).select("time", "str", "sum").collect())
    assert got == [
        ("2020-06-28 00:10:28", "a", 2),
        ("2020-06-28 00:10:32", "C", 1),
        ("2020-06-28 00:11:00", "a", 1),
    ]


def test_reasons_and_valid_extremes(spark):
    lines = [None, "a\tb\tc", "a\tb\tc\t", "a\tb\tc\t1.7153E12", "a\tb\tc\t99999999999999999999",
             "a\tb\tc\t0", "a\tb\tc\t-1", "a\tb\tc\t5\textra", "a\tb\tc\t9223372036854775807"]
    got = {r.topic_offset: r.reason for r in events.reject_rows(topic(spark, lines)).collect()}
    assert got == {0: "null_line", 1: "short", 2: "short", 3: "bad_time", 4: "bad_time"}
    rows = {r.topic_offset: r for r in events.ingest_rows(topic(spark, lines)).collect()}
    assert sorted(rows) == [5, 6, 7, 8]
    assert rows[6].time_ms == -1 and rows[6].ts is not None
    assert rows[8].ts is None  # beyond what a timestamp can hold: kept, without a time


def test_exclusion_is_exact(spark):
    lines = [f"u\ten\t{s}\t1000" for s in ["c", "C", " c", "ｃ", "cc", ""]]
    kept = [r.str for r in events.kept_rows(topic(spark, lines)).collect()]
    assert sorted(kept) == sorted(["C", " c", "ｃ", "cc", ""])


def test_documents_are_stable_and_distinct(spark, sf001):
    docs = events.event_index_documents(spark, sf001)
    first = {r.doc_id: r.document for r in docs.collect()}
    again = {r.doc_id: r.document for r in events.event_index_documents(spark, sf001).collect()}
    assert first == again
    counts = events.events_per_minute(spark, sf001)
    assert len(first) == counts.count()
    doc = json.loads(next(iter(first.values())))
    assert set(doc) == {"time", "str", "sum"} and isinstance(doc["sum"], int)


def test_document_ids_depend_on_category_and_window(spark):
    kept = events.kept_rows(topic(spark, SAMPLE_LINES))
    ids = [r.doc_id for r in index_documents(events.per_window_counts(kept)).collect()]
    assert len(set(ids)) == 3


def test_index_write_errors_report_refused_items(spark, tmp_path):
    docs = spark.createDataFrame(
        [("1", "log-index", '{"time": "2020-06-28 00:10:28", "str": "a", "sum": 2}'),
         ("2", "log-index", '{"time": "yesterday", "str": "a", "sum": 2}'),
         ("3", "log-index", '{"time": "2020-06-28 00:10:28", "str": "a", "sum": "two"}'),
         ("4", "log-index", "not json")],
        "doc_id string, index_name string, document string",
    )
    errors = write_documents(docs, FolderTransport(str(tmp_path / "index"), EVENT_MAPPING), batch_size=2)
    got = sorted((r.doc_id, r.status) for r in errors.collect())
    assert got == [("2", 400), ("3", 400), ("4", 400)]


CASES = [
    (events.event_ingest, events.EVENT_INGEST_SQL),
    (events.event_rejects, events.EVENT_REJECTS_SQL),
    (events.exclusion_filter, events.EXCLUSION_FILTER_SQL),
    (events.events_per_minute, events.EVENTS_PER_MINUTE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_documents_carry_the_per_minute_counts(spark, sf001):
    counts = {(r.time, r.str): r.sum for r in events.events_per_minute(spark, sf001).collect()}
    docs = [json.loads(r.document) for r in events.event_index_documents(spark, sf001).collect()]
    assert {(d["time"], d["str"]): d["sum"] for d in docs} == counts


class Refusing:
    """A made-up index that takes one document a request, and never ``bad``."""

    def __init__(self):
        self.sent = []

    def send(self, rows, tag, version):
        self.sent.append(list(rows["doc_id"]))
        good = [i for i in rows["doc_id"] if i != "bad"]
        refused = [(i, "x", 429, "busy", "busy") for i in good[1:]]
        return refused + [("bad", "x", 400, "mapper", "no") for i in rows["doc_id"] if i == "bad"]


def test_items_refused_for_load_are_sent_again():
    rows = pd.DataFrame({"doc_id": ["a", "bad", "b", "c"], "index_name": "x", "document": "{}"})
    index = Refusing()
    assert send_until_taken(index, rows, "t", wait_s=0) == [("bad", "x", 400, "mapper", "no")]
    assert index.sent == [["a", "bad", "b", "c"], ["b", "c"], ["c"]]
    with pytest.raises(RuntimeError, match="too busy for 2 documents"):
        send_until_taken(Refusing(), rows, "t", attempts=1)


def test_bulk_items_carry_versions_and_older_ones_are_no_errors():
    rows = pd.DataFrame({"doc_id": ["a"], "index_name": "x", "document": "{}"})
    assert json.loads(bulk_body(rows, version=7).splitlines()[0]) == {
        "index": {"_index": "x", "_id": "a", "version": 7, "version_type": "external_gte"}
    }
    items = [{"index": {"_id": i, "_index": "x", "status": s, "error": {"type": "t", "reason": "r"}}} for i, s in (("a", 409), ("b", 400))]
    assert item_errors({"items": items}) == [("b", "x", 400, "t", "r")]


def test_folder_index_keeps_the_highest_version(spark, tmp_path):
    for version, total in ((2, 7), (3, 5), (1, 9)):  # the oldest arrives last
        documents = spark.createDataFrame([("a", "x", f'{{"sum":{total}}}')], "doc_id string, index_name string, document string")
        index_batch(documents, FolderTransport(str(tmp_path / "index")), str(tmp_path / "errors"), f"run-{version}", version=version)
    assert [r["document"] for r in read_folder_index(spark, str(tmp_path / "index")).collect()] == ['{"sum":5}']


def test_outcome_of_every_indexed_count(spark, tmp_path):
    lines = ["u\ten\t\t1593303028000", "u\ten\ta\t1593303028000", "u\ten\ta\t1593303029000"]
    counts = events.per_window_counts(events.kept_rows(topic(spark, lines)))
    mapping = {"time": "keyword", "str": "long", "sum": "long"}  # refuses every text in str
    work = str(tmp_path)
    got = events.index_minute_counts(counts, FolderTransport(f"{work}/strict", mapping), work, 1).collect()
    assert {(r.str, r.sum, r.outcome, r.error_status) for r in got} == {("", 1, "refused", 400), ("a", 2, "refused", 400)}
    got = events.index_minute_counts(counts, FolderTransport(f"{work}/open"), work, 2).collect()
    assert {(r.str, r.sum, r.outcome, r.error_status) for r in got} == {("", 1, "indexed", None), ("a", 2, "indexed", None)}


def test_times_at_the_ends_of_the_timestamp_range(spark):
    limit = 9223372036854775
    times = [limit, -limit, limit - 1, -limit + 1, limit + 1, -limit - 1, 0]
    messages = topic(spark, [f"u\ten\ta\t{ms}" for ms in times])
    got = {r.time_ms: r.ms for r in events.ingest_rows(messages).selectExpr("time_ms", "unix_millis(ts) AS ms").collect()}
    assert got == {ms: ms if abs(ms) <= limit else None for ms in times}
    counts = events.per_window_counts(events.kept_rows(messages))
    assert sorted(r["sum"] for r in counts.select("sum").collect()) == [1, 2, 2]
