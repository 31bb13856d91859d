"""Test matching at multiple radii, using a synthetic route and activities."""

from tests.checks import assert_table
from tests.tables import make_activity, write_source
from waymeter.functions import noding
from waymeter.reports.audits import radius_sensitivity


def test_each_track_is_noded_once_across_all_radii(spark, tmp_path, monkeypatch):
    noded_count = spark.sparkContext.accumulator(0)
    original_node_batch = noding.node_batch

    def node_batch_spy(lines):
        noded_count.add(len(lines))
        return original_node_batch(lines)

    # Each activity runs parallel to the route for 1,112 m, about 22, 72, 143, 287 or 430 m away.
    lons = [0.0003, 0.001, 0.002, 0.004, 0.006]
    source = write_source(
        tmp_path,
        routes=[{"id": "north", "track": [(0.0, 50.0), (0.0, 50.1)]}],
        athletes=[{"id": key} for key in range(len(lons))],
        activities=[
            make_activity(key, [(lon, 50.02), (lon, 50.03)], key)
            for key, lon in enumerate(lons)
        ],
    )
    monkeypatch.setattr(noding, "node_batch", node_batch_spy)
    expected = {
        radius_m: {
            "relevant_activities": count,
            "athletes": count,
            "total_m": count * 1112.295,
        }
        for count, radius_m in enumerate((50, 100, 200, 400), 1)
    }
    assert_table(radius_sensitivity(spark, source), "radius_m", expected, 0.01)
    assert noded_count.value == 4
