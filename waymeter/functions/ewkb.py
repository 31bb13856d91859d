"""Encode and decode points and lines as hex extended well-known binary (EWKB).

Spatial databases use this format in dumps. A value consists of a byte-order marker, a 32-bit type
code with flags, an SRID if flagged, a vertex count for lines, and then each vertex as doubles,
longitude first.
"""

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from waymeter.functions.vertices import expand_ranges
from waymeter.schemas import LINE_TYPE, POINT_TYPE

# EWKB type codes and flags, and the SRID of WGS84.
_GEOMETRY_TYPE_CODES = {POINT_TYPE: 1, LINE_TYPE: 2}
_HAS_SRID = 0x20000000
_HAS_M = 0x40000000
_HAS_Z = 0x80000000
_WGS84_SRID = 4326

_LITTLE_ENDIAN = 1
_VERTEX_BYTES = 16


def as_vertices(value: str, kind: str) -> str:
    """Wrap a point in a single-vertex array, or return a line unchanged."""
    return value if kind == LINE_TYPE else f"if({value} IS NULL, NULL, array({value}))"


def flaw(value: str, kind: str) -> str:
    """Return the reason a geometry is invalid for a spatial column, or null if valid or null."""
    vertices = as_vertices(value, kind)
    infinity = "double('inf')"
    return f"""CASE
        WHEN exists({vertices}, v -> v.lon IS NULL OR v.lat IS NULL) THEN 'null_coordinate'
        WHEN exists({vertices}, v -> greatest(abs(v.lon), abs(v.lat)) >= {infinity})
            THEN 'non_finite_coordinate'
        WHEN {kind == LINE_TYPE} AND array_size({vertices}) = 1 THEN 'single_vertex' END"""


def to_ewkb(value: str, kind: str) -> Column:
    """Encode a valid point or line as little-endian 2D hex EWKB in WGS84, preserving nulls."""
    header = struct.pack(
        "<BII", _LITTLE_ENDIAN, _GEOMETRY_TYPE_CODES[kind] | _HAS_SRID, _WGS84_SRID
    )

    @F.arrow_udf("binary")
    def encode(lines: pa.Array) -> pa.Array:
        return encode_bodies(lines, counted=kind == LINE_TYPE)

    encoded = F.hex(F.concat(F.lit(header), encode(F.expr(as_vertices(value, kind)))))
    return F.when(F.expr(f"{value} IS NOT NULL"), encoded)


def from_ewkb(hex_expr: str, kind: str) -> Column:
    """Decode a hex EWKB point or line of either byte order into vertices, dropping Z and M.

    Returns null if the input is null or malformed, or has another geometry type or non-WGS84 SRID.
    """

    @F.arrow_udf(LINE_TYPE)
    def decode(values: pa.Array) -> pa.Array:
        return decode_batch(values, kind)

    return decode(
        F.expr(f"if(octet_length({hex_expr}) % 2 = 0, unhex({hex_expr}), NULL)")
    )


def encode_bodies(lines: pa.Array, counted: bool) -> pa.Array:
    """Encode each line's coordinates as bytes, prefixed with the vertex count if ``counted``."""
    sizes = lines.value_lengths().fill_null(0).to_numpy()
    coords = [axis.to_numpy(zero_copy_only=False) for axis in lines.flatten().flatten()]
    words = np.column_stack(coords).astype("<f8").view("<u4").ravel()
    offsets = np.r_[0, np.cumsum(sizes, dtype=np.int64)] * _VERTEX_BYTES
    if counted:
        words = np.insert(words, offsets[:-1] // 4, sizes)
        offsets += 4 * np.arange(len(offsets))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words)]
    return pa.Array.from_buffers(pa.large_binary(), len(lines), buffers).cast(
        pa.binary()
    )


def decode_batch(values: pa.Array, kind: str) -> pa.Array:
    blobs = values.fill_null(b"").to_pylist()
    bounds = np.r_[0, np.cumsum([len(value) for value in blobs], dtype=np.int64)]
    # Pad the buffer so that a truncated header can be read safely and then rejected.
    data = np.frombuffer(b"".join(blobs) + bytes(_VERTEX_BYTES), np.uint8)
    starts = bounds[:-1]
    little_endian = data[starts] == _LITTLE_ENDIAN

    code = _read_numbers(data, starts + 1, little_endian, "<u4").astype(np.int64)
    has_srid, has_m, has_z = (code & flag > 0 for flag in (_HAS_SRID, _HAS_M, _HAS_Z))
    is_valid = (data[starts] <= _LITTLE_ENDIAN) & (
        code % _HAS_SRID == _GEOMETRY_TYPE_CODES[kind]
    )
    is_valid &= ~has_srid | (
        _read_numbers(data, starts + 5, little_endian, "<u4") == _WGS84_SRID
    )
    pos = starts + 5 + 4 * has_srid
    sizes = np.ones(len(starts), np.int64)
    if kind == LINE_TYPE:
        pos, sizes = pos + 4, _read_numbers(data, pos, little_endian, "<u4").astype(
            np.int64
        )
    stride = _VERTEX_BYTES + 8 * has_m + 8 * has_z
    is_valid &= pos + sizes * stride == bounds[1:]

    row, vertex_idx = expand_ranges(0, sizes * is_valid)
    vertex_pos = pos[row] + vertex_idx * stride[row]
    coords = [
        _read_numbers(data, vertex_pos + shift, little_endian[row], "<f8")
        for shift in (0, 8)
    ]
    offsets = pa.array(np.r_[0, np.cumsum(sizes * is_valid)], pa.int32())
    points = pa.StructArray.from_arrays(coords, ["lon", "lat"])
    return pa.ListArray.from_arrays(offsets, points, mask=pa.array(~is_valid))


def _read_numbers(
    data: np.ndarray, offsets: np.ndarray, little_endian: np.ndarray, kind: str
) -> np.ndarray:
    windows = np.lib.stride_tricks.sliding_window_view(data, np.dtype(kind).itemsize)
    numbers = windows[offsets].view(kind).ravel()
    return np.where(little_endian, numbers, numbers.byteswap())
