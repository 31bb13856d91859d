"""Helpers for building small input datasets. All athletes, activities and events are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from waymeter.schemas import INPUT_TABLES, LINE_TYPE, POINT_TYPE

BASE_TIME = datetime(2025, 1, 1, tzinfo=UTC)

_POINT = pa.struct([("lon", pa.float64()), ("lat", pa.float64())])
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    POINT_TYPE: _POINT,
    LINE_TYPE: pa.list_(_POINT),
}


def write_table(path, table, rows):
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_source(source_dir, **rows_by_table):
    """Write all input tables as Parquet; omitted tables are written empty."""
    for table in INPUT_TABLES:
        write_table(
            source_dir / f"{table.name}.parquet",
            table,
            rows_by_table.get(table.name, []),
        )
    return str(source_dir)


def timestamp_at(seconds):
    return BASE_TIME + timedelta(seconds=seconds)


def make_activity(activity_id, track, owner=1, **columns):
    return {"id": activity_id, "athlete_id": owner, "summary_track": track} | columns


def make_event(
    seq, aspect, object_id, owner, updates=None, kind="activity", seconds=None, sent=0
):
    body = {
        "object_type": kind,
        "aspect_type": aspect,
        "object_id": object_id,
        "owner_id": owner,
    }
    body |= {"event_time": sent, "updates": updates or {}}
    return {
        "seq": seq,
        "received_at": timestamp_at(seq if seconds is None else seconds),
        "body": json.dumps(body),
    }


def make_fetch(fetch_id, activity_id, seconds, body, status=200):
    row = {
        "fetch_id": fetch_id,
        "activity_id": activity_id,
        "fetched_at": timestamp_at(seconds),
    }
    return row | {
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }
