"""Loading access-log files from a watched folder, each once, with a ledger of what they held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.plans.quarantine import read_records, store_records
from logtide.session import ensure_utc
from logtide.sources.text import numbered_lines, raw_lines
from logtide.streaming.consumed import batch_folder
from logtide.streaming.runner import run_batches

LEDGER = "file_name string, lines long, loaded long, rejected long, num_total long"


def access_file_stream(
    spark: SparkSession, folder: str, work: str, trigger: dict | None = None, max_files: int | None = None
) -> list[dict]:
    """Load the access-log files that arrive in ``folder``, or in folders below it.

    Each micro-batch stores its files' usable lines as typed rows and the others with a reason (see
    :mod:`logtide.plans.quarantine`), and a row for each file in the ledger. A file that is found again, even
    with a new checkpoint, adds nothing. Files must arrive whole, by a move into the folder.
    """
    ensure_utc(spark)
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        store_records(spark, "access_log", numbered_lines(batch, folder), batch_id, work)
        read_records(spark, work, "access_log", batch_id).groupBy("file_name").agg(
            F.count("*").alias("lines"), F.count(F.when(~F.col("rejected"), 1)).alias("loaded"),
            F.count(F.when(F.col("rejected"), 1)).alias("rejected"), F.coalesce(F.sum("num"), F.lit(0)).alias("num_total"),
        ).write.mode("overwrite").parquet(batch_folder(f"{work}/ledger", batch_id))

    return run_batches(raw_lines(reader, folder), write, f"{work}/checkpoint", "append", trigger)


def read_ledger(spark: SparkSession, work: str) -> DataFrame:
    """``file_name, lines, loaded, rejected, num_total`` of every loaded file."""
    return spark.read.schema(LEDGER).parquet(f"{work}/ledger").drop("batch_id")
