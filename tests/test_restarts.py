"""Test crash recovery, varying micro-batch boundaries and successive runs in one output folder."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests import test_streams as streams
from tests.awkward import write_edge_case_source
from tests.checks import assert_table, version
from tests.plain.world import ReferenceModel
from tests.tables import write_table
from waymeter.schemas import (
    ACTIVITY_DOCS,
    RAW_EVENTS,
)
from waymeter.sources.snapshots import Snapshot
from waymeter.streaming import monitors


class SimulatedCrash(Exception):
    pass


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return ReferenceModel(write_edge_case_source(tmp_path_factory.mktemp("restarts")))


@pytest.fixture
def crash_at_commit(monkeypatch):
    def inject_crash(commit_no, when):
        original_commit, calls = Snapshot.commit, []

        def commit_or_crash(snapshot, *args):
            calls.append(snapshot)
            if len(calls) != commit_no:
                return original_commit(snapshot, *args)
            if when == "after":
                original_commit(snapshot, *args)
            raise SimulatedCrash

        monkeypatch.setattr(Snapshot, "commit", commit_or_crash)

    return inject_crash


@pytest.mark.parametrize(
    ("job", "key", "expected", "when"),
    [
        (
            monitors.stream_event_counts,
            "hour_start outcome",
            streams.expected_counts,
            "after",
        ),
        (
            monitors.stream_first_deliveries,
            "seq",
            streams.expected_first_deliveries,
            "before",
        ),
        (
            monitors.stream_owner_bursts,
            "owner_id first_at",
            streams.expected_bursts,
            "after",
        ),
    ],
)
def test_stream_resumes_after_crash(
    spark, awkward, folder, crash_at_commit, job, key, expected, when
):
    crash_at_commit(2, when)
    with pytest.raises(StreamingQueryException):
        job(spark, awkward.source, folder)
    assert_table(job(spark, awkward.source, folder), key, expected(awkward))


@pytest.mark.parametrize(
    "leader", [RAW_EVENTS, ACTIVITY_DOCS], ids=lambda table: table.name
)
def test_stream_stream_join_tolerates_lag_on_either_side(
    spark, awkward, tmp_path, folder, leader
):
    lagging_table = ({RAW_EVENTS, ACTIVITY_DOCS} - {leader}).pop()
    input_dir = tmp_path / "inbox"

    def write_batch(table, row_slice):
        time_column = "received_at" if table == RAW_EVENTS else "fetched_at"
        rows = sorted(awkward.table(table.name), key=lambda row: row[time_column])
        write_table(
            input_dir / table.name / f"{row_slice.start}.parquet",
            table,
            rows[row_slice],
        )

    write_batch(leader, slice(0, None))
    for row_slice in (slice(0, 40), slice(40, None)):
        write_batch(lagging_table, row_slice)
        result = monitors.stream_create_fetch_join(
            spark, awkward.source, folder, str(input_dir)
        )
    assert_table(result, "seq fetch_id", streams.expected_fetches(awkward))


def test_stream_with_trigger_interval_keeps_running(spark, awkward, tmp_path, folder):
    rows = awkward.table(RAW_EVENTS.name)
    input_dir = tmp_path / "inbox"
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            monitors.stream_event_counts,
            spark,
            awkward.source,
            folder,
            str(input_dir),
            0.2,
        )
        try:
            for batch_no, batch in enumerate((rows[:100], rows[100:]), 1):
                staging_path = input_dir / RAW_EVENTS.name / f".{batch_no}"
                write_table(staging_path, RAW_EVENTS, batch)
                staging_path.rename(staging_path.with_name(f"{batch_no}.parquet"))
                deadline = time.monotonic() + 120
                while version(spark, folder) < batch_no:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_table(
        future.result(), "hour_start outcome", streams.expected_counts(awkward)
    )
