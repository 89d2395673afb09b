"""Search-index documents from windowed counts.

Each document has a stable id derived from its category and window start, so writing the same
window again (a rerun, a replayed micro-batch) overwrites the document instead of adding a
copy. The id hashes a JSON encoding of the pair, which cannot collide for different pairs the
way a plain concatenation could.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Index that receives the per-minute event counts; the mapping type is optional.
DEFAULT_INDEX = "log-index"
DEFAULT_TYPE = "log-demo"


def document_id(key: str, window_start: str) -> F.Column:
    """Deterministic id of the document of ``key`` in the window starting at ``window_start``."""
    identity = F.to_json(
        F.struct(F.col(key).alias("k"), F.unix_micros(F.col(window_start)).alias("w"))
    )
    return F.sha2(identity, 256)


def index_documents(
    counts: DataFrame, index: str = DEFAULT_INDEX, key: str = "str", window_start: str = "window_start"
) -> DataFrame:
    """``doc_id, index_name, document`` with the JSON document ``{time, str, sum}``."""
    return counts.select(
        document_id(key, window_start).alias("doc_id"),
        F.lit(index).alias("index_name"),
        F.to_json(F.struct("time", "str", "sum")).alias("document"),
    )
