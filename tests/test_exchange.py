"""Test table dumps against Python's csv and struct modules. All edge-case values are synthetic."""

import csv
import random
import struct
from datetime import UTC, datetime
from math import inf, isfinite, nan
from pathlib import Path

import pyarrow as pa
import pytest

from tests.checks import assert_table, index_by_key, rows_of, read_stored_rows, version
from tests.plain.world import ReferenceModel
from tests.tables import make_activity, write_source
from waymeter.functions.ewkb import decode_batch
from waymeter.plans import exchange
from waymeter.schemas import ACTIVITIES, LINE_TYPE, POINT_TYPE, ROUTES
from waymeter.sources.dumps import get_spatial_columns


def reference_ewkb_fields(value, geom_type):
    vertices = [value] if geom_type == POINT_TYPE else value
    if value is None:
        return {"status": "null", "ewkb": None, "vertices": None}
    coords = [
        (vertex or {}).get(axis) for vertex in vertices for axis in ("lon", "lat")
    ]
    if (
        None in coords
        or not all(map(isfinite, coords))
        or (geom_type, len(vertices)) == (LINE_TYPE, 1)
    ):
        return {"status": "rejected", "ewkb": None, "vertices": None}
    header = "0101000020E6100000" if geom_type == POINT_TYPE else "0102000020E6100000"
    count = b"" if geom_type == POINT_TYPE else struct.pack("<I", len(vertices))
    body = count + struct.pack(f"<{len(coords)}d", *coords)
    return {"status": "ok", "ewkb": header + body.hex().upper(), "vertices": vertices}


def assert_round_trip(spark, world, folder, dump_dir):
    report = rows_of(
        exchange.exchange_spatial_tables(spark, world.source, folder, str(dump_dir))
    )
    expected = {}
    for table in exchange.SPATIAL_TABLES:
        rows = index_by_key(world.table(table.name), "id")
        for key, row in rows.items():
            for name, geom_type in get_spatial_columns(table).items():
                expected[table.name, str(key), name] = value = reference_ewkb_fields(
                    row[name], geom_type
                )
                row[name] = value["ewkb"] and row[name]
        loaded = index_by_key(read_stored_rows(spark, folder, table), "id")
        for row in (*rows.values(), *loaded.values()):
            row["start_date"] = row.get("start_date") and row["start_date"].astimezone(
                UTC
            )
        assert {key: repr(loaded[key]) for key in loaded} == {
            key: repr(rows[key]) for key in rows
        }
    key = "table_name row_id column_name"
    assert_table(report, key, expected)
    rejected = {
        row_key: {}
        for row_key, value in expected.items()
        if value["status"] == "rejected"
    }
    assert_table(
        spark.read.parquet(f"{dump_dir}/rejected_geometry.parquet"), key, rejected
    )


@pytest.mark.also_on_sample
def test_spatial_tables_round_trip(spark, world, folder, tmp_path):
    assert_round_trip(spark, world, folder, tmp_path / "dump")


def test_edge_case_values_round_trip(spark, folder, tmp_path):
    rng = random.Random(0)
    tokens = [*'",\n\r\\ \t#\0\ufeff\u2028\x85é😀a', "\r\n", '""', "\\N", "\\.", "null"]
    texts = sorted(
        {"".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(1500)}
    )
    points = [
        (-0.0, 5e-324),
        (181.0, -1e300),
        (nan, 0.0),
        (0.0, -inf),
        (None, 1.0),
        None,
    ]
    lines = [
        None,
        [],
        [(1.0, 2.0)],
        [(1.0, 2.0)] * 300,
        *([(0.1, 0.2), point] for point in points),
    ]
    numbers = [None, nan, inf, -inf, -0.0, 0.1, 5e-324, 1.7976931348623157e308, 2e23]
    dates = [
        None,
        *(datetime(year, 10, 10, 1, 2, 3, 7, UTC) for year in (1, 1582, 1969, 9999)),
    ]
    activities = [
        make_activity(
            key, lines[key % len(lines)], -(2**63), name=text, external_id=text
        )
        | {
            "distance": numbers[key % len(numbers)],
            "start_date": dates[key % len(dates)],
        }
        | {"end_latlng": points[key % len(points)]}
        for key, text in enumerate([None, "long " * 10**5, *texts])
    ]
    routes = [{"id": text, "track": rng.choice(lines)} for text in texts]
    world = ReferenceModel(write_source(tmp_path, routes=routes, activities=activities))
    assert_round_trip(spark, world, folder, tmp_path / "dump")

    csv.field_size_limit(10**7)
    names_by_id = {}
    for path in Path(tmp_path, "dump/activities.csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            names_by_id |= {
                int(row["id"]): row["name"] for row in csv.DictReader(file, strict=True)
            }
    assert names_by_id == {row["id"]: row["name"] or "" for row in activities}
    assert exchange.dump_spatial_tables(
        spark, folder, str(tmp_path / "again")
    ).isEmpty()


def test_decodes_ewkb_variants_and_returns_null_for_invalid_input():
    line = [{"lon": 1.5, "lat": -2.0}, {"lon": 3.0, "lat": 4.0}]
    valid_ewkb = [
        struct.pack(">BIII4d", 0, 0x20000002, 4326, 2, 1.5, -2, 3, 4),
        struct.pack("<BII4d", 1, 2, 2, 1.5, -2, 3, 4),
        struct.pack("<BIII6d", 1, 0xA0000002, 4326, 2, 1.5, -2, 9, 3, 4, 9),
        struct.pack(">BII8d", 0, 0xC0000002, 2, 1.5, -2, 9, 9, 3, 4, 9, 9),
    ]
    # An unsupported SRID, a point instead of a line, and deliberately corrupted values.
    invalid_ewkb = [
        struct.pack("<BIII4d", 1, 0x20000002, 3857, 2, 1.5, -2, 3, 4),
        struct.pack("<BI2d", 1, 1, 1.5, -2),
        struct.pack("<BII", 1, 2, 2**32 - 1),
        b"\2" + valid_ewkb[0][1:],
        valid_ewkb[0] + b"\0",
        None,
        *(valid_ewkb[0][:size] for size in reversed(range(len(valid_ewkb[0])))),
    ]
    decoded = decode_batch(pa.array(valid_ewkb + invalid_ewkb), LINE_TYPE).to_pylist()
    assert decoded == [line] * len(valid_ewkb) + [None] * len(invalid_ewkb)


@pytest.mark.parametrize(
    ("routes", "problem"),
    [
        ("id,track\nnorth,0102000020e610000000000000\n", None),
        (
            "id,track\nnorth,0102000020E6100000010000\n",
            "Unreadable track in row north of routes",
        ),
        ("id,track\nnorth,not hexadecimal!\n", "Unreadable track"),
        ("track,id\n,north\n", "header"),
        ("id,track\nnorth,,\n", "MALFORMED"),
    ],
)
def test_dump_is_loaded_atomically(spark, folder, tmp_path, routes, problem):
    empty_point = struct.pack("<BI2d", 1, 1, nan, nan).hex()
    row = f'7,1,"",NaN,,,,Run,2024-05-06 07:08:09.5+02,,,{empty_point},,,,'
    (tmp_path / "activities.csv").write_text(f"{','.join(ACTIVITIES.columns)}\n{row}\n")
    (tmp_path / "routes.csv").write_text(routes)
    if problem:
        with pytest.raises(Exception, match=problem):
            exchange.load_spatial_tables(spark, folder, str(tmp_path))
        assert version(spark, folder) == 0
    else:
        exchange.load_spatial_tables(spark, folder, str(tmp_path))
        assert read_stored_rows(spark, folder, ROUTES) == [{"id": "north", "track": []}]
        start_date = datetime(2024, 5, 6, 5, 8, 9, 500_000, UTC)
        expected = {
            "name": "",
            "local_tz": None,
            "start_date": start_date,
            "start_latlng": None,
        }
        assert_table(read_stored_rows(spark, folder, ACTIVITIES), "id", {7: expected})
