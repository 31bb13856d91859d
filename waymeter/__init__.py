"""Waymeter: per-athlete coverage of long-distance routes.

Spark jobs that match GPS activities to routes, keep the result current as activities are
created, edited and deleted, and report on it. ``python -m waymeter --help`` lists the jobs.
"""

__version__ = "0.1.0"
