"""Prefilter tracks by bounding box before any expensive per-vertex processing.

Grid cells are grouped into square *tiles* of 2, 4, 8, ... cells per side. Each bounding box is
indexed once, by its south-west corner, at the smallest tile size wider than the box (Koudas and
Sevcik, 1997). It can then overlap at most four tiles, and a single lookup returns the corridors'
bounding box in each. Tracks are therefore never exploded or replicated, whatever their extent.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from waymeter.execution import Measured, measured
from waymeter.functions.lines import MAX_LON
from waymeter.functions.sql import aliased_exprs
from waymeter.operators.corridors import Corridors
from waymeter.operators.grid import Grid, decode_cell_id

# Pad bounding boxes by more than any rounding error in assigning an edge to its cells.
_SLACK_DEG = "1e-6"


@dataclass(frozen=True)
class CorridorPrefilter:
    """Index of corridor cell bounding ``boxes`` per ``tile`` and its E, N and NE neighbours."""

    tiles: Measured
    grid: Grid

    def passing(self, tracks: DataFrame) -> DataFrame:
        """Keep rows whose valid ``track`` may intersect a corridor, whether simplified or not."""
        bbox = {
            "west": f"array_min(track.lon) - {_SLACK_DEG}",
            "east": f"array_max(track.lon) + {_SLACK_DEG}",
            "south": f"array_min(track.lat) - {_SLACK_DEG}",
            "north": f"array_max(track.lat) + {_SLACK_DEG}",
        }
        indexed = tracks.selectExpr(
            "*",
            *(
                f"{self.grid.index(degrees)} AS {side}"
                for side, degrees in bbox.items()
            ),
            "length(bin(greatest(try_subtract(east, west), try_subtract(north, south)))) AS level",
            "struct(level, shiftright(west, level) AS x, shiftright(south, level) AS y) AS tile",
        )
        overlaps = "b.west <= east AND west <= b.east AND b.south <= north AND south <= b.north"
        candidates = self.tiles.join_to(indexed, "tile", "activity_id")
        return candidates.filter(f"exists(boxes, b -> {overlaps})").select(
            tracks.columns
        )


def build_corridor_prefilter(corridors: Corridors) -> CorridorPrefilter:
    num_levels = int(2 * MAX_LON * corridors.grid.cells_per_degree + 2).bit_length()
    cells = corridors.cells.rows.selectExpr(
        *decode_cell_id("cell"), f"explode(sequence(1, {num_levels})) AS level"
    )
    tile_coords = aliased_exprs(
        x="shiftright(cell_x, level)", y="shiftright(cell_y, level)"
    )
    bbox = aliased_exprs(
        west="min(cell_x)", east="max(cell_x)", south="min(cell_y)", north="max(cell_y)"
    )
    tile_keys = (
        f"struct(level, x - {dx} AS x, y - {dy} AS y)" for dx in (0, 1) for dy in (0, 1)
    )
    boxes_by_tile = (
        cells.groupBy("level", *tile_coords)
        .agg(*bbox)
        .selectExpr("*", f"explode(array({', '.join(tile_keys)})) AS tile")
        .groupBy("tile")
        .agg(*aliased_exprs(boxes="collect_list(struct(west, east, south, north))"))
    )
    return CorridorPrefilter(measured(boxes_by_tile), corridors.grid)
