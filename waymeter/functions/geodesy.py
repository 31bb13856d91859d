"""Geodesic distances as SQL expressions over longitudes and latitudes in degrees."""

import math
from dataclasses import dataclass

import numpy as np

from waymeter.functions.sql import double, let


@dataclass(frozen=True)
class Ellipsoid:
    """An ellipsoid of revolution; a flattening of zero makes it a sphere."""

    radius_m: float
    flattening: float

    @property
    def eccentricity_squared(self) -> float:
        return self.flattening * (2 - self.flattening)

    def metres_per_lon_degree(self, lat: str) -> str:
        scale = double(math.radians(self.radius_m))
        return f"({scale} * cos(radians({lat})) / sqrt({self._squash(lat)}))"

    def metres_per_lat_degree(self, lat: str) -> str:
        scale = double(math.radians(self.radius_m) * (1 - self.eccentricity_squared))
        return f"({scale} / {self._squash(lat)} / sqrt({self._squash(lat)}))"

    def _squash(self, lat: str) -> str:
        """Return 1 - e^2 * sin^2(lat), the factor common to both radii of curvature."""
        half_e2 = self.eccentricity_squared / 2
        return (
            f"({double(1 - half_e2)} + {double(half_e2)} * cos(2 * radians({lat})))"
            if half_e2
            else "1D"
        )


# The WGS84 spheroid, and the sphere with its mean radius.
WGS84 = Ellipsoid(6_378_137.0, 1 / 298.257223563)
SPHERE = Ellipsoid(6_371_008.7714, 0.0)

# Lower bound on the length of one degree of latitude in both models.
MIN_LAT_DEGREE_M = 110_574.0

_SHORT_EDGE_DEG = 0.1
_BISECTION_STEPS = 32


def short_geodesic_m(x1: str, y1: str, x2: str, y2: str) -> str:
    """Return the WGS84 distance by the mid-latitude formula, accurate to 2e-7 up to 0.1 degrees."""
    lat = f"(({y1} + {y2}) * 0.5D)"
    east = f"({x2} - {x1}) * {WGS84.metres_per_lon_degree(lat)}"
    north = f"({y2} - {y1}) * {WGS84.metres_per_lat_degree(lat)}"
    return f"hypot({east}, {north})"


def short_edge_lengths_m(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute ``short_geodesic_m`` for complex points (lon + i*lat); NaN if an edge is too long."""
    delta = ends - starts
    lat = np.radians((starts.imag + ends.imag) * 0.5)
    cos_lat = np.cos(lat)
    w_squared = 1 - WGS84.eccentricity_squared * (1 - cos_lat * cos_lat)
    east = delta.real * cos_lat
    north = delta.imag * (1 - WGS84.eccentricity_squared) / w_squared
    metres = math.radians(WGS84.radius_m) * np.sqrt(
        (east * east + north * north) / w_squared
    )
    return np.where(
        np.maximum(abs(delta.real), abs(delta.imag)) <= _SHORT_EDGE_DEG, metres, np.nan
    )


def geodesic_m(x1: str, y1: str, x2: str, y2: str) -> str:
    """Return the WGS84 geodesic distance between any two points."""
    is_short = (
        f"greatest(abs({x2} - {x1}), abs({y2} - {y1})) <= {double(_SHORT_EDGE_DEG)}"
    )
    return f"if({is_short}, {short_geodesic_m(x1, y1, x2, y2)}, {_long_geodesic_m(x1, y1, x2, y2)})"


def _long_geodesic_m(x1: str, y1: str, x2: str, y2: str) -> str:
    """Return the WGS84 distance using Vincenty's inverse formula (1975).

    The longitude on the auxiliary sphere is found by bisection, which, unlike the usual
    fixed-point iteration, also converges for nearly antipodal points.
    """
    f = double(WGS84.flattening)
    polar_radius = double(WGS84.radius_m * (1 - WGS84.flattening))
    u2 = f"({double(WGS84.eccentricity_squared / (1 - WGS84.eccentricity_squared))} * g.cos2_az)"
    b1, b2 = (f"atan((1 - {f}) * tan(radians({lat})))" for lat in (y1, y2))
    endpoint_terms = {
        "sin1": f"sin({b1})",
        "cos1": f"cos({b1})",
        "sin2": f"sin({b2})",
        "cos2": f"cos({b2})",
        "lon": f"radians(180 - abs(180 - abs({x2} - {x1})))",
    }
    arc_terms = {
        "sin": "hypot(e.cos2 * sin(s.lon), e.cos1 * e.sin2 - e.sin1 * e.cos2 * cos(s.lon))",
        "cos": "e.sin1 * e.sin2 + e.cos1 * e.cos2 * cos(s.lon)",
    }
    sin_az = "(e.cos1 * e.cos2 * sin(s.lon) / greatest(a.sin, 1e-6))"
    cos2_az = f"greatest(1 - pow({sin_az}, 2), 1e-12)"
    geodesic_terms = {
        "arc": "atan2(a.sin, a.cos)",
        "sin_az": sin_az,
        "cos2_az": cos2_az,
        "mid": f"a.cos - 2 * e.sin1 * e.sin2 / {cos2_az}",
    }
    c = f"({f} / 4 * g.cos2_az)"
    b = f"({u2} / 4 * (1 - {u2} / 2))"
    trial_lon = f"s.lon - (1 - {c}) * {f} * g.sin_az * (g.arc + {c} * a.sin * g.mid)"
    metres = f"""{polar_radius} * (1 + {u2} / 4 * (1 - 3 * {u2} / 16))
        * (g.arc - {b} * a.sin * (g.mid + {b} / 4 * a.cos * (2 * g.mid * g.mid - 1)))"""
    next_state = f"""named_struct(
        'lon', s.lon + if({trial_lon} > e.lon, -s.step, s.step), 'step', s.step / 2, 'm', {metres})"""
    width = f"(least(pi(), e.lon / (1 - {f})) - e.lon)"
    initial_state = (
        f"named_struct('lon', e.lon + {width} / 2, 'step', {width} / 4, 'm', 0D)"
    )
    step = let("a", arc_terms, let("g", geodesic_terms, next_state))
    return let(
        "e",
        endpoint_terms,
        f"aggregate(sequence(1, {_BISECTION_STEPS}), {initial_state}, (s, n) -> {step}).m",
    )


def sphere_xyz(lon: str, lat: str) -> tuple[str, str, str]:
    """Convert a point on the sphere to Earth-centred Cartesian coordinates in metres."""
    radius = double(SPHERE.radius_m)
    return (
        f"{radius} * cos(radians({lat})) * cos(radians({lon}))",
        f"{radius} * cos(radians({lat})) * sin(radians({lon}))",
        f"{radius} * sin(radians({lat}))",
    )


def arc_to_chord(arc_m: float) -> float:
    """Convert a great-circle distance to a chord length, in metres."""
    diameter = 2 * SPHERE.radius_m
    return diameter * math.sin(min(arc_m / diameter, math.pi / 2))


def chord_to_arc(chord_m: str) -> str:
    """Convert a chord length to a great-circle distance, in metres."""
    diameter = double(2 * SPHERE.radius_m)
    return f"{diameter} * asin(least(1D, {chord_m} / {diameter}))"
