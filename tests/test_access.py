"""Access-log jobs: sample lines, malformed lines, SQL over the view, reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtide.operators import access as A
from logtide.plans import access

from .compare import assert_same_rows
from .helpers import file_lines


def test_sample_lines(spark):
    rows = access.ingest_rows(file_lines(spark, ["202006280010,a.com,1000", "202006280010,b.com,2100"]))
    assert [(r.time, r.domain, r.num) for r in rows.collect()] == [
        (202006280010, "a.com", 1000),
        (202006280010, "b.com", 2100),
    ]


def test_edge_lines(spark):
    lines = ["1,a.com,5,extra", "1,,5", "", "1,a.com", "x,a.com,5", "1,a.com, 5", '1,"a,b",3',
             "1,a.com,2147483648", "1,a.com,5\r", "1,a.com,5\r\r", "1,A.Com ,5,,"]
    parsed = A.parse_access_lines(file_lines(spark, lines))
    reasons = {r.line_no: r.reason for r in A.rejects(parsed).collect()}
    assert reasons == {3: "short", 4: "short", 5: "bad_time", 6: "bad_num", 7: "bad_num",
                       8: "bad_num", 10: "bad_num"}
    kept = {r.line_no: (r.time, r.domain, r.num) for r in A.ingest(parsed).collect()}
    assert kept == {1: (1, "a.com", 5), 2: (1, "", 5), 9: (1, "a.com", 5), 11: (1, "A.Com ", 5)}


def test_sql_schema(spark, sf001):
    got = [tuple(r) for r in access.access_sql_schema(spark, sf001).collect()]
    assert got == [(1, "domain", "string"), (2, "num", "int")]


CASES = [
    (access.access_ingest, access.ACCESS_INGEST_SQL),
    (access.access_rejects, access.ACCESS_REJECTS_SQL),
    (access.access_select, access.ACCESS_SELECT_SQL),
    (access.access_sql, access.ACCESS_SQL_SQL),
    (access.access_per_domain_minute, access.ACCESS_PER_DOMAIN_MINUTE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_rejects_and_rows_partition_the_lines(spark, sf001):
    total = access.access_lines(spark, sf001).count()
    assert access.access_ingest(spark, sf001).count() + access.access_rejects(spark, sf001).count() == total


def test_ingest_from_text_files(spark, tmp_path):
    root = tmp_path / "logs" / "edge0"
    root.mkdir(parents=True)
    (root / "access-1.log").write_bytes(b"202006280010,a.com,1000\r\n202006280010,b.com,2100\nbad\n")
    got = sorted(tuple(r) for r in access.access_ingest_files(spark, str(tmp_path / "logs")).collect())
    assert got == [
        ("edge0/access-1.log", 1, 202006280010, "a.com", 1000),
        ("edge0/access-1.log", 2, 202006280010, "b.com", 2100),
    ]


def test_requests_per_domain_minute(spark):
    lines = ["202405061230,a.com,5", "202405061230,a.com,7\r", "202405061230,A.com,1",
             "202405061231,a.com,2", "202402301230,a.com,3", "20240506123,a.com,4",
             "-20240506123,a.com,1", "202405061230,a.com,x"]
    got = {
        (r.time, r.domain): (r.minute, r.requests, r.lines)
        for r in access.requests_per_domain_minute(access.ingest_rows(file_lines(spark, lines))).collect()
    }
    minute = dt.datetime(2024, 5, 6, 12, 30)
    assert {k: (m.replace(tzinfo=None) if m else m, n, c) for k, (m, n, c) in got.items()} == {
        (202405061230, "a.com"): (minute, 12, 2),
        (202405061230, "A.com"): (minute, 1, 1),
        (202405061231, "a.com"): (minute + dt.timedelta(minutes=1), 2, 1),
        (202402301230, "a.com"): (None, 3, 1),
        (20240506123, "a.com"): (None, 4, 1),
        (-20240506123, "a.com"): (None, 1, 1),
    }


def test_domain_minute_totals_match_ingest(spark, sf001):
    per = access.access_per_domain_minute(spark, sf001).agg(F.sum("requests"), F.sum("lines")).first()
    rows = access.access_ingest(spark, sf001).agg(F.sum("num"), F.count(F.lit(1))).first()
    assert tuple(per) == tuple(rows)
