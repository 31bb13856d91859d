"""Structured Streaming jobs.

Each job takes ``(spark, source, output, inbox, interval_s)`` and returns its result once it stops.

- With an ``inbox``, a job reads the Parquet files that arrive under ``<inbox>/<table>``. Without
  one, it replays the table stored in ``source`` in several micro-batches.
- With ``interval_s``, it runs indefinitely at that trigger interval. Without it, it stops once
  all available data has been processed.
- When restarted with the same ``output``, it resumes with exactly-once semantics.
"""
