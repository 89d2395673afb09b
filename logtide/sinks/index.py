"""Bulk writes of JSON documents to a search index, with per-item error reporting.

Documents are sent from the executors in bulk requests of ``batch_size`` documents, each with
its stable id and a version, so a replay overwrites instead of duplicating and an older version never
replaces a newer one, whatever clocks say. Every item of every bulk response is checked. Items
refused because the index is busy are sent again; those refused for good come back as rows
``doc_id, index_name, status, error_type, reason`` - the result of ``write_documents`` is that error
table, and an empty table means every document was accepted.

Two transports share one interface:

* ``HttpTransport`` posts NDJSON to an Elasticsearch-compatible ``_bulk`` endpoint.
* ``FolderTransport`` stores the accepted documents as JSON lines in a folder, checking each
  document against a flat field mapping the way an index with a strict mapping would. It
  makes the index content readable with Spark (``read_folder_index``).
"""

from __future__ import annotations

import json
import os
import time
import urllib.request
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ERROR_SCHEMA = "doc_id string, index_name string, status int, error_type string, reason string"
STORED_SCHEMA = "doc_id string, index_name string, document string, version long"

# Status of an item that the index was too busy to take, and of one older than what the index holds.
_BUSY, _OLDER = 429, 409

# Field mapping of the per-minute event documents: member name -> type.
EVENT_MAPPING = {"time": "date:%Y-%m-%d %H:%M:%S", "str": "keyword", "sum": "long"}


def bulk_body(rows: pd.DataFrame, doc_type: str | None = None, version: int | None = None) -> str:
    """NDJSON body of a bulk request indexing ``rows`` (doc_id, index_name, document)."""
    lines = []
    for doc_id, index, document in zip(rows["doc_id"], rows["index_name"], rows["document"]):
        action = {"_index": index, "_id": doc_id}
        if version is not None:
            action |= {"version": version, "version_type": "external_gte"}
        if doc_type:
            action["_type"] = doc_type
        lines.append(json.dumps({"index": action}))
        lines.append(document)
    return "\n".join(lines) + "\n"


def item_errors(response: dict) -> list[tuple]:
    """Refused items of a bulk response, as error-table rows; an item already replaced by a newer one is none."""
    errors = []
    for item in response.get("items", []):
        result = next(iter(item.values()))
        if int(result.get("status", 200)) == _OLDER:
            continue
        if result.get("error") or int(result.get("status", 200)) >= 300:
            err = result.get("error") or {}
            errors.append(
                (
                    result.get("_id"),
                    result.get("_index"),
                    int(result.get("status", 0)),
                    err.get("type") if isinstance(err, dict) else str(err),
                    err.get("reason") if isinstance(err, dict) else str(err),
                )
            )
    return errors


class HttpTransport:
    """POST bulk bodies to ``<url>/_bulk``; a transport failure fails the task (and is retried)."""

    def __init__(self, url: str, doc_type: str | None = None, timeout_s: float = 60.0):
        self.url = url.rstrip("/") + "/_bulk"
        self.doc_type = doc_type
        self.timeout_s = timeout_s

    def send(self, rows: pd.DataFrame, tag: str, version: int) -> list[tuple]:
        """Send one bulk request; returns its refused items."""
        request = urllib.request.Request(
            self.url,
            data=bulk_body(rows, self.doc_type, version).encode("utf-8"),
            headers={"Content-Type": "application/x-ndjson"},
            method="POST",
        )
        with urllib.request.urlopen(request, timeout=self.timeout_s) as reply:
            return item_errors(json.loads(reply.read().decode("utf-8")))


def send_until_taken(
    transport, rows: pd.DataFrame, tag: str, version: int = 0, attempts: int = 8, wait_s: float = 0.5
) -> list[tuple]:
    """Send ``rows``, and those refused because the index is busy again; returns what is refused for good.

    Waits double from ``wait_s`` on. An index still busy at the last of ``attempts`` fails the task, so
    that no document is given up.
    """
    errors: list[tuple] = []
    for attempt in range(attempts):
        refused = transport.send(rows, f"{tag}-a{attempt}" if attempt else tag, version)
        errors += [error for error in refused if error[2] != _BUSY]
        busy = [error[0] for error in refused if error[2] == _BUSY]
        if not busy:
            return errors
        rows = rows[rows["doc_id"].isin(busy)]
        if attempt + 1 < attempts:
            time.sleep(wait_s * 2**attempt)
    raise RuntimeError(f"the index was too busy for {len(rows)} documents after {attempts} attempts")


def _mapping_error(document: str, mapping: dict[str, str]) -> str | None:
    try:
        doc = json.loads(document)
    except ValueError as exc:
        return f"document is not JSON: {exc}"
    if not isinstance(doc, dict):
        return "document is not a JSON object"
    for name, value in doc.items():
        kind = mapping.get(name)
        if kind is None:
            return f"field [{name}] is not in the mapping"
        if kind == "long" and not (isinstance(value, int) and not isinstance(value, bool)):
            return f"field [{name}] is not a long: {value!r}"
        if kind == "keyword" and not isinstance(value, str):
            return f"field [{name}] is not a keyword: {value!r}"
        if kind.startswith("date:"):
            try:
                datetime.strptime(value, kind[5:])
            except (TypeError, ValueError):
                return f"field [{name}] does not match {kind[5:]}: {value!r}"
    return None


class FolderTransport:
    """Store documents as JSON lines under ``path``; refuse those the mapping rejects.

    Each bulk request is one file named by its tag, written to a temporary name and moved into
    place, so a retried or replayed request replaces its file. ``path`` may be on any file
    system pyarrow reaches (local, HDFS, object stores).
    """

    def __init__(self, path: str, mapping: dict[str, str] | None = None):
        self.path = path
        self.mapping = mapping

    def send(self, rows: pd.DataFrame, tag: str, version: int) -> list[tuple]:
        errors, kept = [], []
        for doc_id, index, document in zip(rows["doc_id"], rows["index_name"], rows["document"]):
            problem = _mapping_error(document, self.mapping) if self.mapping else None
            if problem:
                errors.append((doc_id, index, 400, "mapper_parsing_exception", problem))
            else:
                kept.append({"doc_id": doc_id, "index_name": index, "document": document, "version": version})
        fs, root = pafs.FileSystem.from_uri(_as_uri(self.path))
        fs.create_dir(root, recursive=True)
        target = f"{root}/{tag}.json"
        body = "".join(json.dumps(doc, ensure_ascii=False) + "\n" for doc in kept)
        with fs.open_output_stream(target + ".tmp") as handle:
            handle.write(body.encode("utf-8"))
        fs.move(target + ".tmp", target)
        return errors


def _as_uri(path: str) -> str:
    if "://" in path:
        return path
    return "file://" + os.path.abspath(path.removeprefix("file:"))


def write_documents(
    documents: DataFrame, transport, batch_size: int = 1000, tag: str = "bulk", version: int = 0, wait_s: float = 0.5
) -> DataFrame:
    """Send ``doc_id, index_name, document`` rows in bulk; returns the refused items.

    The result is lazy: the writes happen when it is evaluated, once per evaluation, so
    persist or write it exactly once (see ``index_batch``).
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        pending, chunk = [], 0
        for batch in batches:
            pending.append(batch)
            while sum(len(b) for b in pending) >= batch_size:
                rows = pd.concat(pending, ignore_index=True)
                head, rest = rows.iloc[:batch_size], rows.iloc[batch_size:]
                yield pd.DataFrame(
                    send_until_taken(transport, head, f"{tag}-p{part}-c{chunk}", version, wait_s=wait_s), columns=_ERROR_COLUMNS
                )
                chunk += 1
                pending = [rest] if len(rest) else []
        if pending:
            rows = pd.concat(pending, ignore_index=True)
            if len(rows):
                yield pd.DataFrame(
                    send_until_taken(transport, rows, f"{tag}-p{part}-c{chunk}", version, wait_s=wait_s), columns=_ERROR_COLUMNS
                )

    return documents.select("doc_id", "index_name", "document").mapInPandas(send, ERROR_SCHEMA)


_ERROR_COLUMNS = ["doc_id", "index_name", "status", "error_type", "reason"]


def index_batch(
    documents: DataFrame, transport, errors_path: str, tag: str, batch_size: int = 1000, version: int = 0, wait_s: float = 0.5
) -> None:
    """Index one batch of documents and store its refused items under ``errors_path/tag``.

    ``version`` must grow from batch to batch; a replayed batch keeps its own.
    """
    write_documents(documents, transport, batch_size, tag, version, wait_s).write.mode("overwrite").parquet(
        f"{errors_path}/{tag}"
    )


def read_folder_index(spark: SparkSession, path: str) -> DataFrame:
    """Content of a folder index: one row per document id, of its highest version."""
    stored = spark.read.schema(STORED_SCHEMA).json(path)
    latest = stored.groupBy("doc_id").agg(F.max(F.struct("version", "index_name", "document")).alias("_row"))
    return latest.select("doc_id", "_row.index_name", "_row.document")


def read_errors(spark: SparkSession, path: str) -> DataFrame:
    """All refused items stored by ``index_batch``."""
    return spark.read.schema(ERROR_SCHEMA).parquet(f"{path}/*")
