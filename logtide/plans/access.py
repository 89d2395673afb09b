"""Access-log jobs: ingest, quarantine, the table-API projection and SQL over a view.

Access-log rows arrive once each (no dedup step): one row per file line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.time import strict_timestamp
from logtide.operators import access as A
from logtide.sources.tables import read_table
from logtide.sources.text import numbered_lines, raw_lines

# View and query of the batch SQL job.
ACCESS_VIEW = "batch_access"
ACCESS_QUERY = "select domain, num from batch_access"
# Layout of the access-log time number: one minute, as digits.
ACCESS_MINUTE_FORMAT = "yyyyMMddHHmm"


def access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The stored access-log lines (file, line number, text)."""
    return read_table(spark, folder, "access_log")


def ingest_rows(lines: DataFrame, on_error: str = "reject") -> DataFrame:
    """Typed rows of well-formed lines."""
    parsed = A.parse_access_lines(lines)
    return A.ingest(parsed, on_error).select(*A.KEY, *A.TYPED_COLUMNS)


def access_ingest(spark: SparkSession, folder: str, on_error: str = "reject") -> DataFrame:
    """``file_name, line_no, time, domain, num`` of every well-formed access-log line."""
    return ingest_rows(access_lines(spark, folder), on_error)


def access_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed access-log lines with one reason each."""
    return A.rejects(A.parse_access_lines(access_lines(spark, folder)))


def access_ingest_files(spark: SparkSession, root: str, on_error: str = "reject") -> DataFrame:
    """Typed rows of the access-log text files under ``root`` (relative path, line number)."""
    return ingest_rows(numbered_lines(raw_lines(spark.read, root), root), on_error)


def access_select(spark: SparkSession, folder: str) -> DataFrame:
    """Table-API projection: the domain of every well-formed line, duplicates kept."""
    return access_ingest(spark, folder).select("domain")


def register_access_view(spark: SparkSession, folder: str, view: str = ACCESS_VIEW) -> None:
    """Register the parsed access rows as a temporary view."""
    access_ingest(spark, folder).select(*A.TYPED_COLUMNS).createOrReplaceTempView(view)


def access_sql(spark: SparkSession, folder: str) -> DataFrame:
    """``select domain, num from batch_access`` over the parsed access rows."""
    register_access_view(spark, folder)
    return spark.sql(ACCESS_QUERY)


def access_sql_schema(spark: SparkSession, folder: str) -> DataFrame:
    """``position, column_name, data_type`` of the result of the access SQL query."""
    register_access_view(spark, folder)
    fields = spark.sql(ACCESS_QUERY).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def requests_per_domain_minute(rows: DataFrame) -> DataFrame:
    """``time, minute, domain, requests, lines`` per access-log minute and exact domain text.

    ``requests`` sums ``num``, ``lines`` counts the lines. ``minute`` is the time number read
    as ``yyyyMMddHHmm`` (UTC), null when it is not exactly such a minute. The aggregate is a
    built-in sum and count, so a hot domain is combined per task before the shuffle, and the
    minute is parsed once per result row rather than once per line.
    """
    totals = rows.groupBy("time", "domain").agg(
        F.sum("num").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("lines")
    )
    minute = strict_timestamp(F.col("time").cast("string"), ACCESS_MINUTE_FORMAT)
    return totals.select("time", minute.alias("minute"), "domain", "requests", "lines")


def access_per_domain_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and lines per domain per minute over the well-formed access-log lines."""
    return requests_per_domain_minute(access_ingest(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The same results stated independently in DuckDB SQL over the raw tables, used by the tests.

ACCESS_PARSED_SQL = r"""
WITH s AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS l FROM access_log),
f AS (
  SELECT *, CASE WHEN l = '' THEN ['']
                 WHEN rtrim(l, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(l, ','), ',') END AS f
  FROM s),
p AS (
  SELECT *, len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS "time",
         f[2] AS domain,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS num
  FROM f),
r AS (
  SELECT *, CASE WHEN n < 3 THEN 'short'
                 WHEN "time" IS NULL THEN 'bad_time'
                 WHEN num IS NULL THEN 'bad_num' END AS reason
  FROM p)
"""

ACCESS_INGEST_SQL = ACCESS_PARSED_SQL + """
SELECT file_name, line_no, "time", domain, num FROM r WHERE reason IS NULL
"""

ACCESS_REJECTS_SQL = ACCESS_PARSED_SQL + """
SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL
"""

ACCESS_SELECT_SQL = ACCESS_PARSED_SQL + """
SELECT domain FROM r WHERE reason IS NULL
"""

ACCESS_SQL_SQL = ACCESS_PARSED_SQL + """
SELECT domain, num FROM r WHERE reason IS NULL
"""

ACCESS_SQL_SCHEMA_SQL = """
SELECT * FROM (VALUES (1, 'domain', 'string'), (2, 'num', 'int')) AS t(position, column_name, data_type)
"""

# The text files hold the access-log lines; reading them back removes the line endings.
TEXT_FILE_LINES_SQL = r"""
SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM access_log
"""

ACCESS_SQL_STREAM_SQL = ACCESS_PARSED_SQL + """
SELECT "time", domain, num FROM r WHERE reason IS NULL
"""

ACCESS_PER_DOMAIN_MINUTE_SQL = ACCESS_PARSED_SQL + """
SELECT "time",
       CASE WHEN strftime(try_strptime(CAST("time" AS VARCHAR), '%Y%m%d%H%M'), '%Y%m%d%H%M')
                 = CAST("time" AS VARCHAR)
            THEN try_strptime(CAST("time" AS VARCHAR), '%Y%m%d%H%M') END AS minute,
       domain, CAST(sum(num) AS BIGINT) AS requests, count(*) AS lines
FROM r WHERE reason IS NULL GROUP BY "time", domain
"""
