"""Assertion helpers for comparing actual and expected results."""

import math
from contextlib import contextmanager

from waymeter.settings import BROADCAST_BYTES, CLUSTER_POINTS, GROUP_ROWS, LOOKUP_BYTES
from waymeter.sources.snapshots import Snapshot

# Force the large-scale code paths: nothing is broadcast, every group is treated as too large for
# one task, and every table as too large to scan for point lookups.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES.key: "0",
    GROUP_ROWS.key: "6",
    CLUSTER_POINTS.key: "6",
    LOOKUP_BYTES.key: "0",
}


@contextmanager
def configured(spark, settings):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def rows_of(frame):
    return frame if isinstance(frame, list) else frame.toArrow().to_pylist()


def read_stored_rows(spark, folder, table):
    return rows_of(Snapshot.open(spark, None, folder).read(table))


def version(spark, folder):
    return Snapshot.open(spark, None, folder).version


def index_by_key(rows, key):
    """Index rows by the space-separated columns in ``key``, asserting that keys are unique."""
    rows, key_cols = rows_of(rows), key.split()
    rows_by_key = {
        tuple(row[col] for col in key_cols) if key_cols[1:] else row[key]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def is_close(actual, expected, tolerance):
    if isinstance(actual, dict) and isinstance(expected, dict):
        return all(
            is_close(actual[name], value, tolerance) for name, value in expected.items()
        )
    if isinstance(actual, dict | list) and isinstance(expected, list | tuple):
        actual = list(actual.values()) if isinstance(actual, dict) else actual
        return len(actual) == len(expected) and all(
            is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=min(tolerance, 1e-4) / 100, abs_tol=tolerance
        )
    return actual == expected


def assert_table(rows, key, expected, tolerance=0.0, **column_tolerances):
    """Assert that rows match ``expected``, which maps each key to a subset of column values."""
    actual = index_by_key(rows, key)
    extra = list(actual.keys() - expected.keys())
    missing = list(expected.keys() - actual.keys())
    assert not (
        extra or missing
    ), f"extra rows: {extra[:5]}; missing rows: {missing[:5]}"
    mismatches = [
        (row_key, col, actual[row_key][col], value)
        for row_key, values in expected.items()
        for col, value in values.items()
        if not is_close(
            actual[row_key][col], value, column_tolerances.get(col, tolerance)
        )
    ]
    assert not mismatches, f"{len(mismatches)} values differ, such as {mismatches[:3]}"


def assert_stats(rows, lengths):
    expected = {key: {"covered_length": metres} for key, metres in lengths.items()}
    assert_table(rows, "athlete_id route_id", expected, 1.0)
