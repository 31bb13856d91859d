"""Brute-force reference geometry. A line is a list of (lon, lat) tuples."""

import math
from collections import Counter
from fractions import Fraction
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np

A = 6378137.0
F = 1 / 298.257223563
R = 6371008.7714


def as_line(track):
    return None if track is None else [p and (p["lon"], p["lat"]) for p in track]


def in_range(point):
    return (
        bool(point)
        and None not in point
        and abs(point[0]) <= 180
        and abs(point[1]) <= 85
    )


def valid_position_or_none(position):
    point = position and (position["lon"], position["lat"])
    return point if in_range(point) and point != (0, 0) else None


def is_valid_line(line):
    return line is not None and all(map(in_range, line)) and len(set(line)) > 1


def distinct(line):
    return [point for point, _ in groupby(line)]


def geodesic_distances(starts, ends):
    """Compute Vincenty distances between arrays of points that are not nearly antipodal."""
    (x1, y1), (x2, y2) = np.radians(starts).T, np.radians(ends).T
    u1 = np.arctan((1 - F) * np.tan(y1))
    u2 = np.arctan((1 - F) * np.tan(y2))
    s1 = np.sin(u1)
    c1 = np.cos(u1)
    s2 = np.sin(u2)
    c2 = np.cos(u2)
    lon = x2 - x1
    for _ in range(8):
        sin = np.hypot(c2 * np.sin(lon), c1 * s2 - s1 * c2 * np.cos(lon))
        cos = s1 * s2 + c1 * c2 * np.cos(lon)
        arc = np.arctan2(sin, cos)
        sin_azimuth = c1 * c2 * np.sin(lon) / np.maximum(sin, 1e-300)
        cos2 = np.maximum(1 - sin_azimuth**2, 1e-300)
        cos_2sm = np.clip(cos - 2 * s1 * s2 / cos2, -1, 1)
        c = F / 16 * cos2 * (4 + F * (4 - 3 * cos2))
        corrected_arc = arc + c * sin * (cos_2sm + c * cos * (2 * cos_2sm**2 - 1))
        lon = x2 - x1 + (1 - c) * F * sin_azimuth * corrected_arc
    u = cos2 * (1 / (1 - F) ** 2 - 1)
    a = 1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))
    b = u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))
    return (
        A
        * (1 - F)
        * a
        * (arc - b * sin * (cos_2sm + b / 4 * cos * (2 * cos_2sm**2 - 1)))
    )


def length(line):
    return float(geodesic_distances(line[:-1], line[1:]).sum())


def haversine_distance(start, end):
    """Return the haversine distance in metres. Supports NumPy broadcasting."""
    start, end = np.radians(start), np.radians(end)
    hav_delta = np.sin((end - start) / 2) ** 2
    hav_angle = (
        hav_delta[..., 1]
        + np.cos(start[..., 1]) * np.cos(end[..., 1]) * hav_delta[..., 0]
    )
    return 2 * R * np.arcsin(np.sqrt(np.minimum(hav_angle, 1)))


def project_onto_edges(points, starts, ends, scale):
    """Return the fraction along the edge and the nearest point on it for each point-edge pair."""
    points = np.asarray(points, float)[:, None]
    delta = (ends - starts) * scale
    fraction = ((points - starts) * scale * delta).sum(-1) / np.maximum(
        (delta**2).sum(-1), 1e-300
    )
    fraction = fraction.clip(0, 1)
    return fraction, starts + fraction[..., None] * (ends - starts)


def offsets(points, starts, ends, sphere=False):
    """Return the distance in metres from each point to the nearest edge."""
    points = np.asarray(points, float)
    lat = np.radians(points[:, 1])
    e2 = 0 if sphere else F * (2 - F)
    w = np.sqrt(1 - e2 * np.sin(lat) ** 2)
    scale = (
        math.radians(A) * np.column_stack([np.cos(lat) / w, (1 - e2) / w**3])[:, None]
    )
    _, nearest = project_onto_edges(points, starts, ends, scale)
    if sphere:
        return haversine_distance(points[:, None], nearest).min(axis=1, initial=np.inf)
    return np.linalg.norm((nearest - points[:, None]) * scale, axis=-1).min(
        axis=1, initial=np.inf
    )


def edges(line):
    vertices = np.asarray(line, float)
    return vertices[:-1], vertices[1:]


def edges_near(line, other, radius_m):
    """Return the edges that may be within ``radius_m`` of ``other``, using bounding boxes."""
    (starts, ends), other = edges(line), np.asarray(other, float)
    margin = (
        radius_m
        / 100_000
        / np.array([math.cos(math.radians(abs(other[:, 1]).max())), 1])
    )
    low = other.min(axis=0) - margin
    high = other.max(axis=0) + margin
    is_near = (
        (np.minimum(starts, ends) <= high) & (np.maximum(starts, ends) >= low)
    ).all(axis=1)
    return starts[is_near], ends[is_near]


def min_line_distance(line, other, cutoff_m):
    """Return the minimum spherical distance between two lines; unreliable beyond ``cutoff_m``."""
    (a, b), (c, d) = edges_near(line, other, cutoff_m), edges_near(
        other, line, cutoff_m
    )
    if not (len(a) and len(c)):
        return math.inf

    def orient(p, q, r):
        return (q - p)[..., 0] * (r - p)[..., 1] - (q - p)[..., 1] * (r - p)[..., 0]

    p, q = a[:, None], b[:, None]
    if (
        (orient(p, q, c) * orient(p, q, d) < 0)
        & (orient(c, d, p) * orient(c, d, q) < 0)
    ).any():
        return 0.0
    to_other = offsets(np.vstack([a, b]), c, d, True)
    to_line = offsets(np.vstack([c, d]), a, b, True)
    return float(min(to_other.min(), to_line.min()))


def simplify(line, tolerance=0.001):
    def douglas_peucker(first, last):
        interior = np.array(line[first + 1 : last])
        if len(interior):
            _, nearest = project_onto_edges(
                interior, *edges([line[first], line[last]]), 1
            )
            distances = np.linalg.norm(nearest[:, 0] - interior, axis=1)
            if distances.max() > tolerance:
                split = first + 1 + int(distances.argmax())
                return douglas_peucker(first, split) + douglas_peucker(split, last)
        return [line[last]]

    simplified = [line[0], *douglas_peucker(0, len(line) - 1)]
    return simplified if len(set(simplified)) > 1 else None


def node(line):
    """Split a line at its self-intersections, using exact arithmetic on its decimal coordinates."""
    line = distinct(line)
    scale = 10**12
    scaled = [
        tuple(round(Fraction(repr(value)) * scale) for value in point) for point in line
    ]
    low = np.minimum(*edges(line))
    high = np.maximum(*edges(line))
    vertices = [scaled[0]]
    for i, (a, b) in enumerate(pairwise(scaled)):
        dx, dy = b[0] - a[0], b[1] - a[1]
        splits = {1}
        for j in np.flatnonzero(((low <= high[i]) & (high >= low[i])).all(axis=1)):
            c, d = scaled[j], scaled[j + 1]
            sides = [dx * (p[1] - a[1]) - dy * (p[0] - a[0]) for p in (c, d)]
            if sides[0] * sides[1] > 0:
                continue
            fractions = [
                Fraction(dx * (p[0] - a[0]) + dy * (p[1] - a[1]), dx**2 + dy**2)
                for p in (c, d)
            ]
            if sides == [0, 0]:
                splits.update(fractions)
            else:
                splits.add(
                    fractions[0]
                    + (fractions[1] - fractions[0])
                    * Fraction(sides[0], sides[0] - sides[1])
                )
        vertices += [
            (a[0] + t * dx, a[1] + t * dy) for t in sorted(splits) if 0 < t <= 1
        ]
    visit_counts = Counter(vertices)
    seen_edges = set()
    parts = []
    for a, b in pairwise(vertices):
        if frozenset((a, b)) not in seen_edges:
            seen_edges.add(frozenset((a, b)))
            if not parts or visit_counts[a] > 1:
                parts.append([a])
            parts[-1].append(b)
    return [[(float(x / scale), float(y / scale)) for x, y in part] for part in parts]


def clip(line, route, radius=200.0):
    """Return the pieces of a line within ``radius`` of a route, bisecting edges to millimetres."""
    line = distinct(line)
    if not len(edges_near(route, line, radius)[0]):
        return []
    starts, ends = edges(line)
    max_lengths_m = 1.5 * haversine_distance(starts, ends) + 1e5 * (
        np.abs(ends - starts).sum(axis=1) // 1
    )

    def interpolate(position):
        edge = np.minimum(position.astype(int), len(starts) - 1)
        return starts[edge] + (position - edge)[:, None] * (ends[edge] - starts[edge])

    def compute_excess_distance(position):
        chunks = np.array_split(interpolate(position), len(position) // 200 + 1)
        distances = [
            offsets(chunk, *edges_near(route, chunk, 5 * radius)) for chunk in chunks
        ]
        return np.minimum(np.concatenate(distances), 5 * radius) - radius

    position = np.arange(len(line), dtype=float)
    excess = compute_excess_distance(position)
    while True:
        span = np.diff(position) * max_lengths_m[position[:-1].astype(int)]
        crosses = (excess[:-1] <= 0) != (excess[1:] <= 0)
        may_cross = (abs(excess[:-1]) + abs(excess[1:]) < span) & (span > 0.5)
        to_bisect = np.flatnonzero(may_cross | (crosses & (span > 0.001)))
        if not len(to_bisect):
            break
        midpoints = (position[to_bisect] + position[to_bisect + 1]) / 2
        position = np.insert(position, to_bisect + 1, midpoints)
        excess = np.insert(excess, to_bisect + 1, compute_excess_distance(midpoints))
    pieces = []
    for inside, group in groupby(zip(position, excess), lambda sample: sample[1] <= 0):
        run = [sample[0] for sample in group]
        vertex_positions = [p for p in run if p in (run[0], run[-1]) or p.is_integer()]
        if inside and len(vertex_positions) > 1:
            pieces.append(
                [
                    (
                        line[int(p)]
                        if p.is_integer()
                        else tuple(interpolate(np.array([p]))[0])
                    )
                    for p in vertex_positions
                ]
            )
    return pieces


def merge_intervals(intervals, max_gap=0.0):
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1] + max_gap:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def overlap(intervals, start=-math.inf, end=math.inf):
    return sum(
        max(0.0, min(b, end) - max(a, start)) for a, b in merge_intervals(intervals)
    )


class Route:
    def __init__(self, line):
        self.line = distinct(line)
        self.array = np.array(self.line)
        self.starts, self.ends = edges(self.array)
        self.marks = np.r_[0, geodesic_distances(self.starts, self.ends).cumsum()]
        cumulative_deg = np.r_[
            0, np.linalg.norm(self.ends - self.starts, axis=1).cumsum()
        ]
        self.fractions = cumulative_deg / cumulative_deg[-1]
        self.length = float(self.marks[-1])

    @cached_property
    def outline(self):
        return simplify(self.line)

    def locate(self, point):
        """Return (offset in degrees, nearest point, route fraction, metres along the route)."""
        (edge_fractions,), (nearest,) = project_onto_edges(
            [point], self.starts, self.ends, 1
        )
        distances = np.linalg.norm(nearest - point, axis=1)
        edge = int(np.argmax(distances <= distances.min() + 1e-13))
        fraction = np.interp(
            edge + edge_fractions[edge],
            [edge, edge + 1],
            self.fractions[edge : edge + 2],
        )
        measure = self.marks[edge] + length([self.starts[edge], nearest[edge]])
        return (
            float(distances[edge]),
            tuple(nearest[edge]),
            float(fraction),
            float(measure),
        )

    def point_at(self, measure):
        return tuple(
            float(np.interp(measure, self.marks, axis)) for axis in self.array.T
        )

    def ground(self, intervals):
        """Return the length covered by route measure intervals, counting repeated edges once."""
        by_edge = {}
        for start, end in merge_intervals(intervals):
            for edge in np.flatnonzero(
                (self.marks[:-1] < end) & (self.marks[1:] > start)
            ):
                (a, b), (low, high) = (
                    self.line[edge : edge + 2],
                    self.marks[edge : edge + 2],
                )
                first, last = max(start, low), min(end, high)
                interval = (
                    (first - low, last - low) if a < b else (high - last, high - first)
                )
                by_edge.setdefault(frozenset((a, b)), []).append(interval)
        return float(sum(map(overlap, by_edge.values())))
