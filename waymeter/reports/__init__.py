"""Reports on coverage, tracks, places and the change feed.

Like the jobs in ``waymeter.plans``, each takes ``(spark, source)`` and returns a DataFrame.
"""
