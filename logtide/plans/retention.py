"""How many of the users first seen on a day come back on later days.

Two keyed tables are kept: each user's active days, and the users of every cohort and day. A run reads the days of
the users in its messages only, and changes the counts by what is new about them. So a run may bring
one day or many, in any order, and bringing a day again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.operators import events as E
from logtide.plans.events import EVENT_PARSED_SQL, event_messages
from logtide.session import fresh_dir
from logtide.sinks import upsert as U

USERS = "name string, days array<date>"
COUNTS = "cohort date, day date, users long"
_COMPACT_EVERY = 10


def active_days(messages: DataFrame, excluded: str = "c") -> DataFrame:
    """``name, days``: the days on which messages of each user arrived."""
    rows = E.exclude_value(E.ingest(E.parse_event_lines(messages)), excluded)
    seen = rows.select("name", F.to_date("log_ts").alias("day")).distinct()
    return seen.groupBy("name").agg(F.collect_set("day").alias("seen"))


def add_retention(messages: DataFrame, work: str, excluded: str = "c") -> int:
    """Add the event topic's ``messages`` to the retention kept under ``work``; returns the run's version.

    The counts are written last, and a run starts from the last counts, so a run that failed is simply repeated.
    """
    spark = messages.sparkSession
    version = U.next_version(spark, f"{work}/counts")
    seen = active_days(messages, excluded).persist()
    stored = U.read_table(spark, f"{work}/users", ["name"], version - 1, USERS, only=seen)
    none = F.array().cast("array<date>")
    users = seen.join(stored, "name", "left").select(
        "name", F.coalesce("days", none).alias("old"),
        F.array_sort(F.array_union(F.coalesce("days", none), "seen")).alias("days"),
    ).where(F.size("days") > F.size("old"))
    U.upsert(users.select("name", "days"), f"{work}/users", version)

    def counted(days: str, change: int):
        return F.transform(days, lambda day: F.struct(
            F.get(days, F.lit(0)).alias("cohort"), day.alias("day"), F.lit(change).cast("long").alias("users")
        ))

    changes = users.select(F.inline(F.concat(counted("old", -1), counted("days", 1)))).groupBy("cohort", "day").agg(
        F.sum("users").alias("users")
    ).where("users <> 0").persist()
    counts = U.read_table(spark, f"{work}/counts", ["cohort", "day"], version - 1, COUNTS, only=changes)
    total = changes.unionByName(counts).groupBy("cohort", "day").agg(F.sum("users").alias("users"))
    U.upsert(total, f"{work}/counts", version)
    if version % _COMPACT_EVERY == _COMPACT_EVERY - 1:
        U.compact(spark, f"{work}/users", ["name"], version)
        U.compact(spark, f"{work}/counts", ["cohort", "day"], version, "users > 0")
    seen.unpersist()
    changes.unpersist()
    return version


def read_retention(spark: SparkSession, work: str) -> DataFrame:
    """``cohort, day, users, share``: the users of each cohort that were active on each day."""
    counts = U.read_table(spark, f"{work}/counts", ["cohort", "day"], schema=COUNTS).where("users > 0")
    size = F.max(F.when(F.col("day") == F.col("cohort"), F.col("users"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "day", "users", (F.col("users") / size).alias("share"))


def user_retention(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Add the stored event topic to the retention under ``target`` (a new shared folder by default)."""
    work = target or fresh_dir(spark, "user-retention")
    add_retention(event_messages(spark, folder), work)
    return read_retention(spark, work)


# Reference SQL (DuckDB): the same shares from all messages at once.
USER_RETENTION_SQL = EVENT_PARSED_SQL + """
, a AS (SELECT DISTINCT name, CAST(log_ts AS DATE) AS day FROM r WHERE reason IS NULL AND str <> 'c'),
c AS (SELECT *, min(day) OVER (PARTITION BY name) AS cohort FROM a),
n AS (SELECT cohort, day, count(*) AS users FROM c GROUP BY ALL)
SELECT cohort, day, users, users / max(users) FILTER (day = cohort) OVER (PARTITION BY cohort) AS share FROM n
"""
