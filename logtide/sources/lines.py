"""One reader for line streams: text files, a Kafka topic, a text socket or a stored table.

Every form returns a ``line`` column, so downstream jobs (tokenizing, guards, counters) do not
care where lines come from. Files, topics and tables replay from a checkpoint after a stop;
a socket cannot replay and runs on the driver, so it suits only trials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.session import ensure_utc
from logtide.sources.tables import read_table_stream
from logtide.sources.topic import kafka_topic


def line_stream(spark: SparkSession, kind: str, location: str, **options) -> DataFrame:
    """A streaming DataFrame with a ``line`` column (plus what the source adds).

    * ``files``: every line of the text files arriving under ``location``, split on LF only;
      ``max_files`` bounds a micro-batch.
    * ``kafka``: message values of topic ``location`` (``bootstrap_servers`` required), with
      ``topic_partition``, ``topic_offset`` and ``log_ts``.
    * ``socket``: lines read from ``location`` given as ``host:port``.
    * ``table``: the ``line`` and ``line_id`` columns of stored socket lines under ``location``.
    """
    ensure_utc(spark)
    max_files = options.get("max_files")
    if kind == "files":
        reader = spark.readStream.option("lineSep", "\n")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.text(location).select(F.col("value").alias("line"))
    if kind == "kafka":
        return kafka_topic(
            spark,
            options["bootstrap_servers"],
            location,
            starting_offsets=options.get("starting_offsets", "latest"),
            max_offsets_per_trigger=options.get("max_offsets_per_trigger"),
        )
    if kind == "socket":
        host, port = location.rsplit(":", 1)
        raw = spark.readStream.format("socket").option("host", host).option("port", int(port)).load()
        return raw.select(F.col("value").alias("line"))
    if kind == "table":
        return read_table_stream(spark, location, "socket_lines", max_files).select("line_id", "line")
    raise ValueError(f"unknown line source: {kind}")
