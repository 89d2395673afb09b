"""Streaming ingest that keeps every record once: the three logs, and files from a watched folder."""

from __future__ import annotations

import pytest

from logtide.operators import traffic as T
from logtide.plans import access, events, loads, traffic
from logtide.plans import quarantine as Q
from logtide.plans.streams import keyed_state_stream, read_output
from logtide.sources.tables import read_table

from .helpers import keyed


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("table", ["sf0001", "odd"])
def test_every_record_is_stored_once(spark, tmp_path, request, table):
    folder, work = request.getfixturevalue(table), str(tmp_path / "work")
    sources = {log: str(tmp_path / log) for log in Q.FORMATS}
    for turn in range(3):  # parts overlap, and the last run brings everything again
        for log, source in sources.items():
            rows = read_table(spark, folder, log)
            position = Q.FORMATS[log].position
            (rows if turn == 2 else rows.where(f"pmod({position}, 3) >= {turn}")).write.mode("append").parquet(source)
        Q.quarantine_stream(spark, sources, work)
    rejects = {
        "traffic_log": traffic.traffic_rejects, "event_log": events.event_rejects, "access_log": access.access_rejects,
    }
    accepted = {"traffic_log": traffic.bad_time_filter, "event_log": events.event_ingest, "access_log": access.access_ingest}
    for log in Q.FORMATS:
        got = Q.read_quarantine(spark, work, (log,))
        want = rejects[log](spark, folder)
        assert _rows(got.drop("source")) == _rows(want.withColumn(want.columns[0], want[want.columns[0]].cast("string")))
        assert _rows(Q.read_accepted(spark, work, log)) == _rows(accepted[log](spark, folder).distinct())
    assert set(T.KEY) <= set(Q.read_accepted(spark, work, "traffic_log").columns)


def test_a_batch_reads_its_source_once(spark, tmp_path):
    source, work = str(tmp_path / "src"), str(tmp_path / "work")
    # made up for the test: a gap, a copy, nulls in the position, and lines that cannot be used
    rows = [(0, 1, "a"), (0, 1, "a"), (0, 2, None), (0, 5, "b"), (1, 3, "c"), (0, None, "d"), (None, 4, "e")]
    schema = "topic_partition int, topic_offset long, line string"
    messages = spark.createDataFrame(rows, schema).selectExpr("*", "timestamp'2020-06-28 00:10:00' AS log_ts")
    for part in (messages.where("topic_offset < 3"), messages, messages.limit(0)):
        part.coalesce(1).write.mode("append").parquet(source)
        reports = Q.quarantine_stream(spark, {"traffic_log": source}, work)["traffic_log"]
        assert sum(report["numInputRows"] for report in reports) == part.count()
    # a record without its partition or offset cannot be recognised
    assert _rows(Q.read_quarantine(spark, work, ("traffic_log",)).select("origin", "position", "line")) == sorted(
        [("0", 1, "a"), ("0", 2, None), ("0", 5, "b"), ("1", 3, "c"), ("0", None, "d"), (None, 4, "e")], key=str
    )
    batches = [int(f.name.split("=")[1]) for f in (tmp_path / "work" / "traffic_log" / "consumed").glob("batch_id=*")]
    last = spark.read.parquet(f"{work}/traffic_log/consumed/batch_id={max(batches)}")
    assert _rows(last.select("topic_partition", "first", "last")) == sorted(
        [(0, 1, 2), (0, 5, 5), (1, 3, 3), (0, None, None), (None, 4, 4)], key=str
    )


def test_files_load_once_with_exact_names(spark, tmp_path):
    arriving, work = tmp_path / "in", str(tmp_path / "work")
    files = {
        "a+b 100%/x y.log": "202405060001,a.example,5\r\r\n202405060001,b.example,7\r\n\n,,\n",
        "é/ü%20.log": "202405060001,a.example,x\n",
        "last.log": "202405060001,a.example,1",
        "k=v/day.log": "202405060001,a.example,2\n",
    }
    for name, text in list(files.items())[:2]:
        (arriving / name).parent.mkdir(parents=True, exist_ok=True)
        (arriving / name).write_bytes(text.encode())
    loads.access_file_stream(spark, str(arriving), work, max_files=1)
    for name, text in list(files.items())[2:]:
        (arriving / name).parent.mkdir(parents=True, exist_ok=True)
        (arriving / name).write_bytes(text.encode())
    loads.access_file_stream(spark, str(arriving), work)
    (arriving / "last.log").touch()  # found again
    loads.access_file_stream(spark, str(arriving), work)
    got = {r.file_name: tuple(r)[1:] for r in loads.read_ledger(spark, work).collect()}
    assert got == {
        "a+b 100%/x y.log": (4, 1, 3, 7), "é/ü%20.log": (1, 0, 1, 0), "last.log": (1, 1, 0, 1), "k=v/day.log": (1, 1, 0, 2),
    }
    stored = Q.read_records(spark, work, "access_log").where("rejected").collect()
    assert sorted((r.file_name, r.line_no, r.line) for r in stored)[0] == ("a+b 100%/x y.log", 1, "202405060001,a.example,5\r\r")


def last_three(row, state):
    """A step made up for the test: every third value of a key gives two rows, then the key starts anew."""
    held = (*(state or ("",))[0].split(), str(row.value))
    if len(held) < 3:
        return (" ".join(held),), []
    return None, [(row.key, " ".join(held)), (row.key, "done")]


@pytest.mark.parametrize("cuts", [[17], [5, 6, 17], [1, 2, 3, 9, 17]])
def test_any_function_keeps_its_state_between_runs(spark, tmp_path, cuts):
    values = [(i % 3, i * 10) for i in range(17)]
    data = keyed(spark, values)
    source, start = str(tmp_path / "src"), 0
    for end in cuts:
        data.where(f"seq > {start} AND seq <= {end}").write.mode("append").parquet(source)
        keyed_state_stream(spark, source, str(tmp_path / "sum"))
        keyed_state_stream(spark, source, str(tmp_path / "three"), last_three, "key int, held string", "held string")
        start = end
    want, totals = [], {}
    for i, (key, value) in enumerate(values):
        count, total = totals.get(key, (0, 0))
        totals[key] = (count + 1, total + value)
        want.append((key, i + 1, *totals[key]))
    assert _rows(read_output(spark, str(tmp_path / "sum"))) == sorted(want, key=str)
    threes = [(k, " ".join(str(v) for v in own[i : i + 3])) for k in range(3) for own in [[v for q, v in values if q == k]] for i in range(0, len(own) - 2, 3)]
    assert _rows(read_output(spark, str(tmp_path / "three"))) == sorted(threes + [(k, "done") for k, _ in threes], key=str)


def seen_by_step(row, state):
    """A step made up for the test: tells the row it got, and how many its key had before."""
    before = (state or (0,))[0]
    return (before + 1,), [(before, str(tuple(row)), row.value)]


def test_rows_reach_the_step_in_order_with_nulls_as_none(spark, tmp_path):
    source, work = str(tmp_path / "src"), str(tmp_path / "work")
    # the third key has no null, the others have one in seq or value; seq 7 comes twice
    rows = [(9, 1, 90), (None, 1, 5), (7, 1, 71), (7, 1, 71), (3, 2, None), (1, 2, 10), (5, 3, 50), (4, 3, 40), (2, None, 20)]
    data = spark.createDataFrame(rows, "seq long, key int, value int")
    data.coalesce(1).write.parquet(source)
    keyed_state_stream(spark, source, work, seen_by_step, "before long, seen string, value int", "before long")
    assert _rows(read_output(spark, work)) == sorted(
        [
            (0, "(7.0, 1, 71)", 71), (1, "(7.0, 1, 71)", 71), (2, "(9.0, 1, 90)", 90), (3, "(None, 1, 5)", 5),
            (0, "(1, 2, 10.0)", 10), (1, "(3, 2, None)", None),
            (0, "(4, 3, 40)", 40), (1, "(5, 3, 50)", 50),
            (0, "(2, None, 20)", 20),
        ],
        key=str,
    )
