"""logtide: log and event-stream analytics as composable Spark DataFrame jobs.

The package turns raw delimited log records (topic messages, access-log text files, socket
lines) into typed tables, aggregates them over event-time windows, keeps per-key state for
ordered computations, and writes results to text folders, topics, keyed tables or a search
index. Every operator is a ``DataFrame -> DataFrame`` function that works on batch input and,
where Spark allows, on Structured Streaming input too.

Layout:

* ``functions`` - column expressions (strict parsing, splitting, time formatting).
* ``sources``   - declared-schema readers for tables, topics and text files.
* ``operators`` - parsing, filtering, windowing, ranking and stateful-in-batch operators.
* ``streaming`` - streaming forms of the operators and a runner for file-backed streams.
* ``sinks``     - text, topic, keyed-upsert and search-index writers.
* ``plans``     - end-to-end jobs that read a folder of tables and return a result.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions this package hands to Spark (keyed-state steps, the side-file map, the index
# writer) are pickled by value, so executors need pyspark, pandas and numpy but not this
# package on their Python path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "streaming", "sinks", "plans"]
