"""rill: composable PySpark operators for line, record and message streams.

Every operator is a ``DataFrame -> DataFrame`` function that works on a batch
``DataFrame`` and on a streaming one alike, so the same code runs a live
Structured Streaming job and a backfill over recorded input.

Subpackages:

* ``functions`` - column expressions (tokenising, decoding, strict parsing).
* ``sources``   - line, file, message-log and rate sources.
* ``operators`` - tokenising, record parsing, counts, windows, de-duplication,
  joins, late-data rules and input quarantine.
* ``streaming`` - sinks and the runner that starts, drains and stops queries.
* ``plans``     - ready-made jobs over the standard input tables.
"""

__version__ = "0.1.0"
