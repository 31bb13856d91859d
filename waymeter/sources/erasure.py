"""Physically delete rows from a table by rewriting only the files that contain them.

Spark's ``_metadata.file_path`` identifies the affected files. All other files remain in the table.
"""

import re
from collections.abc import Iterable
from functools import partial
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame

from waymeter.execution import Measured, run_concurrently, materialize_lookup, union_all
from waymeter.schemas import Table
from waymeter.sources import files
from waymeter.sources.clustering import recluster_rows
from waymeter.sources.layers import Layer, merge_layers
from waymeter.sources.snapshots import Change, Snapshot


def read_physical_rows(snapshot: Snapshot, table: Table) -> DataFrame:
    """Read all stored rows, including deleted rows and tombstones, with a ``_file`` path column."""
    merged_layer = merge_layers(*snapshot.layers(table))
    paths = sorted(set(merged_layer.adds).union(*merged_layer.hides.values()))
    file_path_expr = "_metadata.file_path" if paths else "string(NULL)"
    return snapshot.scan(table, paths).selectExpr("*", f"{file_path_expr} AS _file")


def build_erasure_change(
    snapshot: Snapshot, table: Table, to_erase: Measured, to_purge: Measured
) -> Change | None:
    """Build a change that erases the rows matching ``to_erase``, or None if no file is affected.

    Both arguments hold values of one table column. ``to_purge`` is a superset of ``to_erase``;
    for its extra values, only logically deleted rows are dropped. Tombstones matching ``to_purge``
    are dropped too. If one also deletes a row outside ``to_purge``, it is rewritten from that row
    so that the row stays deleted.
    """
    matched_files_df = (
        to_purge.select_from(read_physical_rows(snapshot, table))
        .select("_file")
        .distinct()
    )
    affected = _AffectedFiles(
        snapshot, table, matched_files_df.toArrow()["_file"].to_pylist()
    )
    if not affected.paths:
        return None
    layers, (column,) = snapshot.layers(table), to_erase.rows.columns

    def get_retained_tombstones(
        tombstones_df: DataFrame, key_columns: list[str], earlier_layers: list[Layer]
    ) -> DataFrame:
        retained_df = tombstones_df.join(to_purge.lookup, column, "anti")
        if column in key_columns:
            return retained_df
        purged_keys_df = materialize_lookup(
            tombstones_df.join(to_purge.lookup, column, "semi").select(key_columns)
        )
        deleted_df = snapshot.scan(table, merge_layers(*earlier_layers).adds).join(
            purged_keys_df, key_columns, "semi"
        )
        return union_all(retained_df, deleted_df.join(to_purge.lookup, column, "anti"))

    def rewrite_layer(index: int, layer: Layer) -> Layer:
        to_rewrite, unaffected = affected.split(layer.adds)
        buckets = {
            file: layer.buckets[path]
            for file, path in unaffected.items()
            if path in layer.buckets
        }
        parts = [Layer(list(unaffected), {}, buckets=buckets)]
        if to_rewrite:
            tombstone_layers = (
                Layer([], later_layer.hides) for later_layer in layers[index + 1 :]
            )
            live_df = snapshot.read_layers(
                table, [Layer(to_rewrite, {}), *tombstone_layers]
            )
            retained_df = recluster_rows(
                table, live_df.join(to_erase.lookup, column, "anti")
            )
            parts.append(
                snapshot.write(table, retained_df, expected_rows=layer.rows).layer
            )
        for delete_key, paths in layer.hides.items():
            to_rewrite, unaffected = affected.split(paths)
            parts.append(Layer([], {delete_key: list(unaffected)}))
            if to_rewrite:
                tombstones_df = get_retained_tombstones(
                    snapshot.scan(table, to_rewrite), delete_key.split(), layers[:index]
                )
                parts.append(snapshot.write_keys(table, delete_key, tombstones_df))
        return merge_layers(*parts)._replace(rows=layer.rows)

    rewrite_tasks = (partial(rewrite_layer, *item) for item in enumerate(layers))
    return Change(base=tuple(run_concurrently(snapshot.spark, *rewrite_tasks)))


class _AffectedFiles:
    """The table files that need rewriting, along with their ancestor directories."""

    def __init__(self, snapshot: Snapshot, table: Table, uris: Iterable[str]):
        self._snapshot, self._table = snapshot, table
        self._root = _strip_scheme_and_host(
            files.qualify_path(snapshot.spark, snapshot.folder)
        )
        file_paths = (_strip_scheme_and_host(unquote(uri)) for uri in uris)
        self.paths = {path for file in file_paths for path in (file, *file.parents)}

    def split(self, paths: list[str]) -> tuple[list[str], dict[str, str]]:
        """Return a layer's affected files, and a map of each unaffected path to its layer path."""
        affected, unaffected = [], {}
        for path in paths:
            if (
                full_path := self._root / _strip_scheme_and_host(path)
            ) not in self.paths:
                unaffected[path] = path
                continue
            for uri in sorted(self._snapshot.scan(self._table, [path]).inputFiles()):
                file = _strip_scheme_and_host(unquote(uri))
                manifest_entry = "/".join([path, *file.relative_to(full_path).parts])
                if file in self.paths:
                    affected.append(manifest_entry)
                else:
                    unaffected[manifest_entry] = path
        return affected, unaffected


def _strip_scheme_and_host(uri: str) -> PurePosixPath:
    """Strip a URI's scheme and host, which Spark and Hadoop format inconsistently."""
    return PurePosixPath(re.sub(r"^[\w+.-]+:(//[^/]*)?", "", uri))
