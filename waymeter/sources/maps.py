"""Read and write the coverage map export: newline-delimited GeoJSON, partitioned by route."""

from pyspark.sql import DataFrame

from waymeter.sources.snapshots import SnapshotProperties, Snapshot

# Snapshot property that holds the path of the current export.
COVERAGE_MAPS = "coverage_maps"


def write_maps(snapshot: Snapshot, features_df: DataFrame) -> SnapshotProperties:
    """Write features partitioned by ``route_id``. Commit the returned properties to publish them."""
    path = snapshot.new_path(COVERAGE_MAPS)
    rebalanced_df = features_df.select("route_id", "feature").hint(
        "rebalance", "route_id"
    )
    rebalanced_df.write.partitionBy("route_id").text(snapshot.locate(path))
    return {COVERAGE_MAPS: path}


def read_maps(snapshot: Snapshot) -> DataFrame:
    """Read the current export as ``athlete_id``, ``route_id`` and ``feature`` columns."""
    path = snapshot.locate(snapshot.markers[COVERAGE_MAPS])
    lines_df = snapshot.spark.read.text(path, recursiveFileLookup=True)
    parse_expr = "from_json(value, 'properties struct<athlete_id:bigint,route_id:string>') AS parsed"
    return lines_df.selectExpr(parse_expr, "value AS feature").select(
        "parsed.properties.*", "feature"
    )
