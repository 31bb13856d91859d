"""A versioned directory of Parquet tables with atomic multi-table commits.

Files are immutable and uniquely named. A job commits by creating the next numbered manifest,
which lists the files of every table. Readers get snapshot isolation: they never see the output
of a failed run, and their version stays readable for as long as they need it.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waymeter.execution import (
    Counted,
    run_concurrently,
    estimated_bytes_expr,
    union_all,
)
from waymeter.functions.sql import aliased_exprs
from waymeter.schemas import INPUT_TABLES, Table
from waymeter.settings import BROADCAST_BYTES
from waymeter.sources import files
from waymeter.sources.clustering import (
    assign_bucket_partitions,
    get_parquet_options,
    recluster_rows,
)
from waymeter.sources.export import create_empty_table, get_table_path
from waymeter.sources.layers import (
    Layer,
    bucket_expr,
    joined,
    merge_layers,
    select_layers_to_compact,
)

_MANIFEST_FILENAME = "manifest.json"

# Tables with at most this many layers are not compacted.
_LAYER_COUNT_THRESHOLD = 5


class ConcurrentModificationError(RuntimeError):
    """Raised when another job's commit conflicts with this job's reads or writes."""


@dataclass(frozen=True)
class StagedRows(Counted):
    """Rows that have been written to the table directory but not yet committed."""

    layer: Layer


Rows = DataFrame | StagedRows


@dataclass(frozen=True)
class Change:
    """A pending change to one table. ``expected_rows`` is only a hint for the file layout.

    Rows matching ``removed`` are deleted first, joining on ``by`` if set and on the table's key
    otherwise. If ``base`` is given, it replaces the table's existing layers.
    """

    added: tuple[Rows, ...] = ()
    removed: DataFrame | None = None
    by: str = ""
    overwrites: bool = False
    base: tuple[Layer, ...] | None = None
    expected_rows: int | None = None

    @classmethod
    def replace(cls, rows: DataFrame) -> "Change":
        return cls((rows,), base=())

    @classmethod
    def append(
        cls, rows: Rows, removed: DataFrame | None = None, by: str = ""
    ) -> "Change":
        return cls((rows,), removed, by)

    @classmethod
    def upsert(
        cls, rows: Rows, removed: DataFrame | None = None, by: str = ""
    ) -> "Change":
        """Insert rows, replacing any existing rows with the same key."""
        return cls((rows,), removed, by, overwrites=True)

    @classmethod
    def delete(cls, removed: DataFrame, by: str = "") -> "Change":
        return cls((), removed, by)

    def plus(self, *rows: Rows) -> "Change":
        return replace(self, added=(*self.added, *rows))


Changes = dict[Table, Change]

# Key-value metadata committed with the tables, such as a job's input offsets, the parameters
# it used, or the path to the current version of an export or a model.
SnapshotProperties = dict[str, int | float | str]


@dataclass(frozen=True)
class Snapshot:
    """One version of a table directory.

    Input tables that are not yet in the manifest are read from the ``source`` directory.
    """

    spark: SparkSession
    folder: str
    source: str | None = None
    version: int = 0
    tables: dict[Table, list[Layer]] = field(default_factory=dict)
    markers: SnapshotProperties = field(default_factory=dict)
    _tables_read: set[Table] = field(default_factory=set, compare=False)

    @classmethod
    def open(
        cls, spark: SparkSession, source: str | None, folder: str | None
    ) -> "Snapshot":
        """Open the latest snapshot of ``folder``, or of a new directory if none is given."""
        return cls(spark, files.resolve_output_dir(spark, folder), source).latest()

    def latest(self) -> "Snapshot":
        version, stride = self.version, 1
        while stride:
            if files.exists(self.spark, self._version_folder(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version == self.version:
            return self
        manifest_path = f"{self._version_folder(version)}/{_MANIFEST_FILENAME}"
        manifest = json.loads(files.read_text(self.spark, manifest_path))
        tables = {
            Table(**table): [Layer(**layer) for layer in layers]
            for table, layers in manifest["tables"]
        }
        source = self.source or manifest["source"]
        return Snapshot(
            self.spark, self.folder, source, version, tables, manifest["markers"]
        )

    def holds(self, table: Table) -> bool:
        return table in self.tables

    def read(self, table: Table, buckets: Collection[int] | None = None) -> DataFrame:
        """Read a table, returning an empty DataFrame if it has not been written yet.

        If ``buckets`` is given, files with no rows in those buckets are pruned.
        """
        self._tables_read.add(table)
        return self.read_layers(table, self.layers(table), buckets)

    def layers(self, table: Table) -> list[Layer]:
        if not self.holds(table) and self.source and table in INPUT_TABLES:
            return [
                Layer(
                    [
                        files.qualify_path(
                            self.spark, get_table_path(self.source, table)
                        )
                    ],
                    {},
                )
            ]
        return self.tables.get(table, [])

    def read_layers(
        self, table: Table, layers: list[Layer], buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read any number of layers, applying tombstones with one anti join per delete key.

        Tombstones within the size limit are broadcast explicitly. Spark would estimate their size
        from their files, which may hold whole tracks, and shuffle the entire table on every read.
        """

        def scan_layers(start: int, end: int | None) -> DataFrame:
            return self.scan(
                table, merge_layers(*layers[start:end]).paths_within(buckets)
            )

        tombstone_indices = [
            index for index, layer in enumerate(layers) if index and layer.hides
        ]
        if not tombstone_indices:
            return scan_layers(0, None)
        older_dfs = (
            scan_layers(start, end).selectExpr("*", f"{end} AS _until")
            for start, end in pairwise([0, *tombstone_indices])
        )
        live_df = union_all(*older_dfs)
        tombstones_by_key = defaultdict(list)
        for index in tombstone_indices:
            for delete_key, paths in layers[index].hides.items():
                key_exprs = (f"{name} AS _{name}" for name in delete_key.split())
                tombstones_by_key[delete_key].append(
                    self.scan(table, paths).selectExpr(*key_exprs, f"{index} AS _at")
                )
        for delete_key, layer_dfs in tombstones_by_key.items():
            join_condition = " AND ".join(
                [*(f"{name} = _{name}" for name in delete_key.split()), "_at >= _until"]
            )
            size_bytes = sum(
                layers[index].hidden_bytes(delete_key) for index in tombstone_indices
            )
            tombstones_df = union_all(*layer_dfs)
            if size_bytes <= BROADCAST_BYTES.read(self.spark):
                tombstones_df = tombstones_df.hint("broadcast")
            live_df = live_df.join(tombstones_df, F.expr(join_condition), "anti")
        return live_df.drop("_until").union(scan_layers(tombstone_indices[-1], None))

    def scan(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_table(self.spark, table)
        return self.spark.read.schema(table.ddl).parquet(*map(self.locate, paths))

    def write(
        self,
        table: Table,
        rows: DataFrame,
        also: Sequence[str] = (),
        expected_rows: int = 0,
    ) -> StagedRows:
        """Stage rows for a later commit. Only the result exposes the extra columns in ``also``."""
        cast_exprs = (
            f"CAST(`{name}` AS {dtype})" for name, dtype in table.columns.items()
        )
        typed_df = rows.selectExpr(*cast_exprs, *also)
        path = self.new_path(table.name)
        partitioned_df, num_partitions = assign_bucket_partitions(
            table, typed_df, expected_rows
        )
        bucket_id_expr = bucket_expr(table.bucket_by) if table.bucket_by else "NULL"
        observation = Observation()
        key_bytes_expr = estimated_bytes_expr(
            typed_df.schema[name] for name in table.key
        )
        metrics = aliased_exprs(
            count="count(*)",
            buckets=f"collect_set(int({bucket_id_expr}))",
            key_bytes=key_bytes_expr,
        )
        writer = partitioned_df.observe(observation, *metrics).write.options(
            **get_parquet_options(table)
        )
        writer.parquet(
            self.locate(path), partitionBy="bucket" if num_partitions > 1 else None
        )

        row_count = observation.get["count"]
        bucket_masks = defaultdict(int)
        for bucket_id in observation.get["buckets"]:
            bucket_masks[
                (
                    f"{path}/bucket={bucket_id % num_partitions}"
                    if num_partitions > 1
                    else path
                )
            ] |= (1 << bucket_id)
        paths = sorted(bucket_masks) or [path][:row_count]
        key_bytes = (
            dict.fromkeys(paths, observation.get["key_bytes"] // len(paths) + 1)
            if paths
            else {}
        )
        layer = Layer(paths, {}, row_count, dict(bucket_masks), key_bytes)
        return StagedRows(
            self.scan(Table(table.name, dict(typed_df.dtypes)), layer.adds),
            row_count,
            layer,
        )

    def write_keys(self, table: Table, delete_key: str, rows: DataFrame) -> Layer:
        staged_layer = self.write(table.removals(delete_key, rows.columns), rows).layer
        return Layer(
            [],
            {delete_key: staged_layer.adds},
            staged_layer.rows,
            key_bytes=staged_layer.key_bytes,
        )

    def commit(
        self, changes: Changes, properties: SnapshotProperties | None = None
    ) -> "Snapshot":
        """Write the changes and publish them atomically as one new version."""
        write_tasks = (partial(self._write_layer, *item) for item in changes.items())
        staged_layers = dict(zip(changes, run_concurrently(self.spark, *write_tasks)))
        base = self
        while True:
            tables = dict(base.tables)
            for table, layer in staged_layers.items():
                replacement_layers = changes[table].base
                base_layers = (
                    base.layers(table)
                    if replacement_layers is None
                    else list(replacement_layers)
                )
                tables[table] = (
                    [*base._folded(table, base_layers), layer]
                    if layer.rows
                    else base_layers
                )
            merged_properties = base.markers | (properties or {})
            if (tables, merged_properties) == (base.tables, base.markers):
                return base
            new_snapshot = Snapshot(
                self.spark,
                self.folder,
                self.source,
                base.version + 1,
                tables,
                merged_properties,
            )
            if new_snapshot._publish():
                return new_snapshot
            base = base.latest()
            self._check_undisturbed(base, changes)

    def store(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite one table and read back the committed rows."""
        return self.commit({table: Change.replace(rows)}).read(table)

    def new_path(self, name: str) -> str:
        """Generate a unique relative path for files that the next version will reference."""
        return f"./{name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def locate(self, path: str) -> str:
        """Resolve a layer path. Paths in the table directory are relative so it can be moved."""
        return self.folder + path[1:] if path.startswith("./") else path

    def _publish(self) -> bool:
        manifest = {
            "source": self.source and files.qualify_path(self.spark, self.source),
            "markers": self.markers,
            "tables": [
                (asdict(table), [layer._asdict() for layer in layers])
                for table, layers in self.tables.items()
            ],
        }
        text = json.dumps(manifest, indent=1)
        return files.write_text_atomically(
            self.spark, self._version_folder(self.version), _MANIFEST_FILENAME, text
        )

    def _check_undisturbed(self, latest_snapshot: "Snapshot", changes: Changes) -> None:
        """Raise if a concurrent commit changed a table that this job read or writes.

        Appends to an input table do not conflict if this job changes it only by key, because the
        next run can process the appended rows.
        """
        for table, layers in latest_snapshot.tables.items():
            known_layers = self.layers(table)
            if layers == known_layers or table not in {*changes, *self._tables_read}:
                continue
            change = changes.get(table, Change())
            is_keyed_change = change.base is None and (
                not change.added or change.overwrites
            )
            has_new_input_layers = (
                table in INPUT_TABLES and layers[: len(known_layers)] == known_layers
            )
            if not (is_keyed_change and has_new_input_layers) or any(
                layer.hides for layer in layers[len(known_layers) :]
            ):
                raise ConcurrentModificationError(
                    f"{table.name} in {self.folder} changed during the run."
                )

    def _folded(self, table: Table, layers: list[Layer]) -> list[Layer]:
        if len(layers) <= _LAYER_COUNT_THRESHOLD:
            return layers
        layers = joined(layers)
        if not (to_compact := select_layers_to_compact(layers)):
            return layers
        merged_layer = merge_layers(*to_compact)
        live_df = recluster_rows(table, self.read_layers(table, to_compact))
        tombstone_layers = (
            self.write_keys(
                table,
                delete_key,
                self.scan(
                    table.removals(delete_key, live_df.columns), paths
                ).distinct(),
            )
            for delete_key, paths in merged_layer.hides.items()
        )
        compacted_layer = merge_layers(
            self.write(table, live_df, expected_rows=merged_layer.rows).layer,
            *tombstone_layers,
        )
        return [*layers[: -len(to_compact)], compacted_layer]

    def _write_layer(self, table: Table, change: Change) -> Layer:
        expected_rows, table_key = change.expected_rows, " ".join(table.key)
        if expected_rows is None:
            expected_rows = sum(layer.rows for layer in self.tables.get(table, []))
        parts = [
            (
                rows
                if isinstance(rows, StagedRows)
                else self.write(table, rows, (), expected_rows)
            ).layer
            for rows in change.added
        ]
        if change.overwrites:
            parts = [part._replace(hides={table_key: part.adds}) for part in parts]
        if change.removed is not None:
            parts.append(self.write_keys(table, change.by or table_key, change.removed))
        return merge_layers(*parts)

    def _version_folder(self, version: int) -> str:
        return f"{self.folder}/_versions/{version:08d}"
