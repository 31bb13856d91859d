"""Test that the miscredited pieces audit does not shuffle route edges. All data is synthetic."""

import re

from tests.checks import assert_table, configured
from tests.tables import make_activity, write_source
from waymeter.reports.audits import miscredited_pieces
from waymeter.settings import GROUP_ROWS


def test_locates_piece_endpoints_without_shuffle(spark, tmp_path, capsys):
    u_turn = [(0.0005, 50.02), (0.0005, 50.03), (-0.0005, 50.03), (-0.0005, 50.021)]
    source = write_source(
        tmp_path,
        routes=[{"id": "north", "track": [(0.0, 50.0), (0.0, 50.1)]}],
        activities=[make_activity(1, u_turn), make_activity(2, u_turn[:2])],
    )
    with configured(spark, {GROUP_ROWS.key: "1"}):
        miscredited_df = miscredited_pieces(spark, source)
        miscredited_df.explain()
        expected = {1: {"kind": "under", "travelled_m": 2185.0, "credited_m": 111.2}}
        assert_table(miscredited_df, "activity_id", expected, 0.1)
    assert not re.search(r"hashpartitioning\(.*end_no", capsys.readouterr().out)
