"""Ready-made jobs over the standard input tables.

Each job is a function ``(spark, root)`` that reads its tables from the
folder ``root`` and returns a ``DataFrame``.  Jobs that describe a stream
return the stream's final result over the recorded input; the operators they
use run unchanged on a live stream (see ``rill.streaming``).  Jobs whose
result is defined by micro-batches of one arrival hour apply the watermark
rules per hour in one batch pass (``rill.operators.lateness``).
"""
