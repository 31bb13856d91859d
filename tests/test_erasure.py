"""Test that erasure rewrites only files containing an athlete's rows. All rows are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.checks import rows_of, version
from tests.plain.events import encode
from tests.tables import write_table
from waymeter.schemas import (
    Table,
)
from waymeter.settings import GROUP_ROWS
from waymeter.sources.layers import merge_layers
from waymeter.sources.snapshots import Change, Snapshot

ERASED_ATHLETE_ID = 3
MANY_FILES_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    GROUP_ROWS.key: "10",
}
NOTES = Table("notes", {"id": "bigint", "athlete_id": "bigint"}, ("id",))


def line(index):
    return [(0.0, 50 + index / 1000), (0.0, 50.01 + index / 1000)]


def read_snapshot_files(snapshot, table):
    """Return the rows of each file in a table snapshot, including masked rows and delete keys."""
    merged_layer = merge_layers(*snapshot.layers(table))
    rows_by_file = {}
    for name in set(merged_layer.adds).union(*merged_layer.hides.values()):
        path = Path(snapshot.locate(name).removeprefix("file:"))
        for file in path.rglob("*.parquet") if path.is_dir() else [path]:
            rows_by_file[file] = pq.ParquetFile(file).read().to_pylist()
    return rows_by_file


def collect_sorted(df):
    return sorted(rows_of(df), key=repr)


def make_notes_df(spark, *rows):
    return spark.sql(
        f"FROM VALUES {', '.join(map(str, rows))} AS t(id, athlete_id)"
    ).coalesce(1)


def test_compaction_preserves_deletes_by_non_key_column(spark, folder):
    snapshot, expected = Snapshot.open(spark, None, folder), {}
    for step in range(12):
        rows = (
            [(key, key % 10) for key in range(40)] if not step else [(step, step % 3)]
        )
        deletes_df = make_notes_df(spark, (0, step // 2 + 1))
        snapshot = snapshot.commit(
            {
                NOTES: Change.upsert(
                    make_notes_df(spark, *rows), deletes_df, "athlete_id"
                )
            }
        )
        expected = {
            key: athlete
            for key, athlete in expected.items()
            if athlete != step // 2 + 1
        }
        expected |= rows
    assert len(snapshot.tables[NOTES]) < 8
    assert sorted(tuple(row) for row in snapshot.read(NOTES).collect()) == sorted(
        expected.items()
    )
