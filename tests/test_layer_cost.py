"""Test that merge-on-read broadcasts keys to avoid shuffling rows. All activities are synthetic."""

import pytest

from tests.checks import assert_table, configured
from tests.tables import make_activity, write_source
from waymeter.schemas import ACTIVITIES
from waymeter.settings import BROADCAST_BYTES
from waymeter.sources.snapshots import Change, Snapshot


@pytest.mark.parametrize(("limit", "is_shuffled"), [(1000, False), (100, True)])
def test_delete_keys_are_broadcast_within_size_limit(
    spark, tmp_path, folder, capsys, limit, is_shuffled
):
    activities = [
        make_activity(key, [(0.0, 50.0), (0.0, 50.1)], name="old") for key in range(6)
    ]
    snapshot = Snapshot.open(
        spark, write_source(tmp_path, activities=activities), folder
    )
    activities_df = snapshot.read(ACTIVITIES)
    updates_df = activities_df.filter("id < 2").selectExpr(
        "* EXCEPT (name)", "'new' AS name"
    )
    snapshot.commit(
        {ACTIVITIES: Change.upsert(updates_df, activities_df.filter("id > 3"))}
    )

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        BROADCAST_BYTES.key: str(limit),
    }
    with configured(spark, conf):
        result_df = Snapshot.open(spark, None, folder).read(ACTIVITIES)
        result_df.explain()
        assert_table(
            result_df,
            "id",
            {key: {"name": "new" if key < 2 else "old"} for key in range(4)},
        )
    assert ("hashpartitioning" in capsys.readouterr().out) == is_shuffled
