"""A longitude/latitude grid index that turns proximity searches into equi-joins on cell IDs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from waymeter.functions.geodesy import MIN_LAT_DEGREE_M
from waymeter.functions.lines import sub_edge_columns
from waymeter.functions.sql import double, unit_clamp

# Padding added to every margin so that no cell is missed due to floating-point error.
_SLACK_DEG = "1e-9"

# Sub-edges shorter than this are floating-point artifacts at a cell boundary or corner.
_SLIVER_DEG = "1e-11"


@dataclass(frozen=True)
class Grid:
    cells_per_degree: float

    @classmethod
    def for_reach(cls, radius_m: float) -> "Grid":
        """Create a grid for searches within ``radius_m``, with cells of about 1 km or more."""
        return cls(min(100.0, MIN_LAT_DEGREE_M / (2 * radius_m)))

    def index(self, degrees: str) -> str:
        """Return a SQL expression for the grid column of a longitude or row of a latitude."""
        return f"floor(({degrees}) * {double(self.cells_per_degree)})"

    def cell(self, lon: str, lat: str) -> str:
        """Return a SQL expression for the ID of the cell containing a point."""
        return encode_cell_id(self.index(lon), self.index(lat))

    def cover(
        self, edges: DataFrame, lon_margin: str = "0D", lat_margin: str = "0D"
    ) -> DataFrame:
        """Explode each edge into one row per cell within the given margins.

        Adds ``cell_x``, ``cell_y`` and ``cell``. Edges are traversed one grid column at a time, so
        the cell count for a GPS jump scales with its length rather than its bounding box area.
        """
        pad_x = f"({lon_margin} + {_SLACK_DEG})"
        pad_y = f"({lat_margin} + {_SLACK_DEG})"
        cell_size = double(1 / self.cells_per_degree)

        def interpolate_lat(lon: str, if_vertical: str) -> str:
            fraction = unit_clamp(f"({lon} - x1) / (x2 - x1)")
            return f"if(x1 = x2, {if_vertical}, y1 + {fraction} * (y2 - y1))"

        def explode_indexes(start: str, end: str, pad: str) -> str:
            first = self.index(f"least({start}, {end}) - {pad}")
            last = self.index(f"greatest({start}, {end}) + {pad}")
            return f"explode(sequence({first}, {last}))"

        west_lat = interpolate_lat(f"cell_x * {cell_size} - {pad_x}", "y1")
        east_lat = interpolate_lat(f"(cell_x + 1) * {cell_size} + {pad_x}", "y2")
        return (
            edges.selectExpr("*", f"{explode_indexes('x1', 'x2', pad_x)} AS cell_x")
            .selectExpr("*", f"{explode_indexes(west_lat, east_lat, pad_y)} AS cell_y")
            .selectExpr("*", f"{encode_cell_id('cell_x', 'cell_y')} AS cell")
        )

    def cut(self, edges: DataFrame) -> DataFrame:
        """Split edges at cell boundaries, returning ``cover`` rows with each sub-edge's endpoints.

        ``enters`` is the fraction of the original edge that precedes the sub-edge.
        """

        def crossings(axis: str) -> str:
            start = f"{axis}1"
            end = f"{axis}2"
            scale = double(self.cells_per_degree)
            return ", ".join(
                f"try_divide((cell_{axis} + {side}) / {scale} - {start}, {end} - {start})"
                for side in (0, 1)
            )

        # An edge never crosses the cell boundaries parallel to it, so those crossings are null.
        axis_filters = (
            f"({a}1 != {a}2 OR cell_{a} = {self.index(f'{a}1')})" for a in "xy"
        )
        return (
            self.cover(edges)
            .filter(" AND ".join(axis_filters))
            .selectExpr(
                "*",
                f"greatest(0D, least({crossings('x')}), least({crossings('y')})) AS enters",
                f"least(1D, greatest({crossings('x')}), greatest({crossings('y')})) AS leaves",
            )
            .filter(
                f"leaves - enters >= least(1D, {_SLIVER_DEG} / hypot(x2 - x1, y2 - y1))"
            )
            .selectExpr(
                "* EXCEPT (x1, y1, x2, y2, leaves)",
                *sub_edge_columns("enters", "leaves"),
            )
        )


def encode_cell_id(cell_x: str, cell_y: str) -> str:
    """Pack a grid column and row into a single integer, the cheapest type of join key."""
    return f"(shiftleft(bigint({cell_x}), 32) + {cell_y})"


def decode_cell_id(cell_id: str) -> list[str]:
    """Return expressions for ``cell_x`` and ``cell_y``. The inverse of ``encode_cell_id``."""
    cell_x = f"shiftright({cell_id} + {2**31}, 32)"
    return [f"{cell_x} AS cell_x", f"{cell_id} - shiftleft({cell_x}, 32) AS cell_y"]
