"""Test line assembly for clipped pieces, using synthetic tracks."""

import pytest

from tests.checks import assert_table, configured
from tests.test_matching_cost import make_corridors_df, make_parts_df
from waymeter.functions.lines import line_length_m
from waymeter.operators.clipping import clip_tracks


@pytest.mark.parametrize("batch_rows", [1, 4, 10_000])
def test_lines_are_assembled_without_collect_list_for_any_batch_size(
    spark, capsys, batch_rows
):
    zigzag = [(0.0005 * (step % 2), 50.01 + 0.001 * step) for step in range(12)]
    long_edge_line = [(0.0, 50.1), (0.001, 50.101), (0.001, 50.3)]
    lines = [zigzag, long_edge_line, zigzag[:2]]
    corridors_df = make_corridors_df(spark, [[(0.0, 50.0), (0.0, 50.5)]], 200)
    expected = {
        activity_id: {"track": line, "entry": line[0], "exit": line[-1], "error_m": 0.0}
        for activity_id, line in enumerate(lines)
    }
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        pieces_df = clip_tracks(make_parts_df(spark, lines), corridors_df)
        pieces_df.explain()
        actual_df = pieces_df.selectExpr(
            "*", f"length_m - {line_length_m('track')} AS error_m"
        )
        assert_table(actual_df, "activity_id", expected, 1e-9)
    assert "collect_list" not in capsys.readouterr().out
