"""Find runs of tracks through popular grid cells, in batches of bounded size.

A run is a row with one array per crossing field. This module flattens the arrays across all rows
and repeats each row's scalar fields for every crossing.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waymeter.functions.geodesy import WGS84
from waymeter.functions.vertices import differs_from_previous, pack_lists

# Maximum gap within a run, in cells, such as where it crosses a route or another path.
GAP_CELLS = 8

# Cell ID offsets for the cell itself and its eight neighbours.
NEIGHBOUR_OFFSETS = [(x << 32) + y for x in (-1, 0, 1) for y in (-1, 0, 1)]

CROSSING_COLUMNS = ["crossing_no", "cell", "athletes", "lon", "lat"]

# `run_no` is the run's first `crossing_no`, and `use` is the sum of `athletes` over its `cells`.
RUN_SCHEMA = """area bigint, activity_id bigint, run_no bigint, use bigint, cells bigint,
    crossing_no array<bigint>, cell array<bigint>, athletes array<bigint>,
    lon array<double>, lat array<double>"""

Crossings = dict[str, np.ndarray]


def first_runs(
    least_m: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build runs from unsorted crossings, keeping only each track's first visit to a cell."""
    for batch in batches:
        crossings = _unpack_runs(batch)
        track_idx = pc.list_parent_indices(batch["cell"]).to_numpy()
        order = np.lexsort((crossings["crossing_no"], track_idx))
        by_cell = np.argsort(crossings["cell"][order], kind="stable")
        cell = crossings["cell"][order[by_cell]]
        track_idx = track_idx[order[by_cell]]
        first_visits = np.sort(
            by_cell[differs_from_previous(cell) | differs_from_previous(track_idx)]
        )
        yield from _pack_runs(
            _filter_long_runs(_take(crossings, order[first_visits]), least_m)
        ).to_batches()


def select_top_runs(least_m: float, runs: pa.Table) -> pa.Table:
    """Greedily select paths from one area's runs, down to the rank threshold ``bar`` if set."""
    crossings = _unpack_runs(
        runs.sort_by([("activity_id", "ascending"), ("run_no", "ascending")])
    )
    threshold = runs["bar"][0].as_py()
    cells, crossings["place"] = np.unique(crossings["cell"], return_inverse=True)
    neighbours = np.add.outer(NEIGHBOUR_OFFSETS, cells)
    neighbour_idx = np.searchsorted(cells, neighbours) % len(cells)
    neighbour_idx = np.where(
        cells[neighbour_idx] == neighbours, neighbour_idx, np.arange(len(cells))
    )
    paths = []
    while len(cell_idx := crossings["place"]):
        starts, sizes = _run_bounds(crossings)
        usage = np.add.reduceat(crossings["athletes"], starts)
        # Runs are sorted by activity and run number, so their position breaks ties.
        rank = usage * len(usage) + np.arange(len(usage))
        max_rank = np.zeros(len(cells), np.int64)
        np.maximum.at(max_rank, cell_idx, np.repeat(rank, sizes))
        occupied = np.flatnonzero(max_rank)
        max_rank[occupied] = max_rank[neighbour_idx[:, occupied]].max(axis=0)
        is_eligible = np.ones(len(usage), bool)
        if threshold:
            rank_keys = (
                crossings["crossing_no"][starts],
                crossings["activity_id"][starts],
                usage,
            )
            for value, min_value in zip(rank_keys, reversed(threshold.values())):
                is_eligible = (value > min_value) | (value == min_value) & is_eligible
        is_selected = np.repeat(
            is_eligible & (np.maximum.reduceat(max_rank[cell_idx], starts) == rank),
            sizes,
        )
        paths.append(_pack_runs(_take(crossings, is_selected)))
        is_free = np.ones(len(cells), bool)
        is_free[neighbour_idx[:, cell_idx[is_selected]]] = False
        crossings = _filter_long_runs(
            _take(crossings, is_free[cell_idx] & np.repeat(is_eligible, sizes)), least_m
        )
    return pa.concat_tables(paths)


def subtract_path_cells(least_m: float, runs: pa.Table, paths: pa.Table) -> pa.Table:
    """Return the runs that remain after removing cells on or adjacent to the paths."""
    crossings = _unpack_runs(runs)
    covered = np.add.outer(
        NEIGHBOUR_OFFSETS, pc.list_flatten(paths["cell"]).to_numpy()
    ).ravel()
    is_covered = pc.is_in(crossings["cell"], pa.array(covered)).to_numpy(
        zero_copy_only=False
    )
    return _pack_runs(_filter_long_runs(_take(crossings, ~is_covered), least_m))


def _filter_long_runs(crossings: Crossings, least_m: float) -> Crossings:
    """Keep the crossings that form runs at least ``least_m`` long.

    Gaps incur a length penalty, so that scattered popular cells do not qualify as a path.
    """
    starts, sizes = _run_bounds(crossings)
    lon = np.radians(crossings["lon"])
    lat = np.radians(crossings["lat"])
    cos_lat = np.cos((lat[1:] + lat[:-1]) / 2)
    ecc_sq = WGS84.eccentricity_squared
    curvature_term = 1 - ecc_sq * (1 - cos_lat**2)
    east = np.diff(lon) * cos_lat
    north = np.diff(lat) * (1 - ecc_sq) / curvature_term
    step_m = WGS84.radius_m * np.sqrt((east**2 + north**2) / curvature_term)
    weighted_m = np.r_[
        0, np.where(np.diff(crossings["crossing_no"]) <= 2, step_m, -step_m / 4)
    ]
    weighted_m[starts] = 0
    return _take(
        crossings, np.repeat(np.add.reduceat(weighted_m, starts) >= least_m, sizes)
    )


def _run_bounds(crossings: Crossings) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and crossing count of each run."""
    is_start = differs_from_previous(crossings["activity_id"]) | differs_from_previous(
        crossings["area"]
    )
    is_start[1:] |= np.diff(crossings["crossing_no"]) > GAP_CELLS
    starts = np.flatnonzero(is_start)
    return starts, np.diff(np.r_[starts, len(is_start)])


def _take(crossings: Crossings, selection: np.ndarray) -> Crossings:
    return {name: values[selection] for name, values in crossings.items()}


def _unpack_runs(runs: pa.Table | pa.RecordBatch) -> Crossings:
    sizes = pc.list_value_length(runs["cell"]).to_numpy()
    scalars = {
        name: np.repeat(runs[name].to_numpy(), sizes)
        for name in ("area", "activity_id")
    }
    return scalars | {
        name: pc.list_flatten(runs[name]).to_numpy() for name in CROSSING_COLUMNS
    }


def _pack_runs(crossings: Crossings) -> pa.Table:
    starts, sizes = _run_bounds(crossings)
    scalars = {
        "area": crossings["area"][starts],
        "activity_id": crossings["activity_id"][starts],
        "run_no": crossings["crossing_no"][starts],
        "use": np.add.reduceat(crossings["athletes"], starts),
        "cells": sizes,
    }
    return pa.table(
        scalars
        | {
            name: pack_lists(pa.array(crossings[name]), sizes)
            for name in CROSSING_COLUMNS
        }
    )
