"""Batch jobs that maintain the tables.

Every job takes ``(spark, source)``, where ``source`` is the directory of input tables, and returns
a DataFrame. Jobs that write also take ``output``, the directory of output tables, which defaults
to a new directory under ``spark.checkpoint.dir``.
"""
