"""SQL expressions over points (``struct<lon,lat>``) and lines (arrays of points)."""

from waymeter.functions.geodesy import geodesic_m

MAX_LON = 180
MAX_LAT = 85


def point(lon: str, lat: str) -> str:
    return f"named_struct('lon', {lon}, 'lat', {lat})"


def in_range(position: str) -> str:
    """Check that a point is within the coordinate bounds. Null and NaN coordinates fail."""
    in_bounds = f"abs({position}.lon) <= {MAX_LON} AND abs({position}.lat) <= {MAX_LAT}"
    return f"coalesce({in_bounds}, false)"


def is_valid_position(position: str) -> str:
    """Check that a point is in range and not (0, 0), which devices report without a GPS fix."""
    return f"({in_range(position)} AND ({position}.lon != 0 OR {position}.lat != 0))"


def is_valid_line(line: str) -> str:
    """Check that all vertices of a line are in range and at least two are distinct."""
    has_distinct_vertices = f"exists({line}, v -> v != {line}[0])"
    return f"coalesce(forall({line}, v -> {in_range('v')}) AND {has_distinct_vertices}, false)"


def is_closed(line: str) -> str:
    """Check whether the first and last vertices of a non-empty line are equal."""
    return f"{line}[0] = element_at({line}, -1)"


def remove_repeated_points(line: str) -> str:
    """Remove consecutive duplicate vertices from a line."""
    return f"filter({line}, (v, i) -> i = 0 OR v != {line}[i - 1])"


def edge_lengths_m(line: str) -> str:
    """Return an array with the WGS84 length of each edge of a valid line."""
    return f"zip_with({edge_endpoints(line)}, (p, q) -> {geodesic_m('p.lon', 'p.lat', 'q.lon', 'q.lat')})"


def line_length_m(line: str) -> str:
    return f"aggregate({edge_lengths_m(line)}, 0D, (total, m) -> total + m)"


def line_measures(line: str) -> str:
    """Return a struct of ``length_m`` and ``longest_edge_m``, or null for an invalid line."""
    initial = "named_struct('length_m', 0D, 'longest_edge_m', 0D)"
    merge = "struct(so_far.length_m + m, greatest(so_far.longest_edge_m, m))"
    measures = f"aggregate({edge_lengths_m(line)}, {initial}, (so_far, m) -> {merge})"
    return f"if({is_valid_line(line)}, {measures}, NULL)"


def edge_endpoints(line: str) -> str:
    """Return the arrays of edge start and end vertices as two comma-separated SQL arguments."""
    return f"slice({line}, 1, size({line}) - 1), slice({line}, 2, size({line}) - 1)"


def between(start: str, end: str, fraction: str) -> str:
    """Linearly interpolate from ``start`` to ``end``. The result is exact at both endpoints."""
    return f"if({fraction} >= 1, {end}, {start} + {fraction} * ({end} - {start}))"


def point_on_edge(fraction: str) -> str:
    """Interpolate the point at ``fraction`` along the edge in columns ``x1, y1, x2, y2``."""
    return point(between("x1", "x2", fraction), between("y1", "y2", fraction))


def sub_edge_columns(start_fraction: str, end_fraction: str) -> list[str]:
    """Return columns ``x1, y1, x2, y2`` for an edge clipped between two fractions of its length."""
    return [
        f"{between(f'{axis}1', f'{axis}2', fraction)} AS {axis}{endpoint}"
        for endpoint, fraction in ((1, start_fraction), (2, end_fraction))
        for axis in "xy"
    ]
