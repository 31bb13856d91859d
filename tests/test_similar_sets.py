"""Test the set similarity search when no input can be broadcast."""

from tests.checks import LARGE_SCALE_CONF, assert_table, configured
from waymeter.operators import similar_sets


def search_overlapping_sets(spark, owner):
    """Run the similarity search on 40 sets, each with 19 shared items and one unique item."""
    items_expr = "array_append(sequence(100L, 118L), id) AS items"
    sets_df = spark.range(40).selectExpr("id", f"{owner} AS owner", items_expr)
    with configured(spark, LARGE_SCALE_CONF):
        return similar_sets.find_most_similar_sets(
            sets_df, 0.5, wanted=0.7, slack=0.1, miss=1e-6
        )


def test_no_shuffle_between_pair_generation_and_comparison(spark, monkeypatch, capsys):
    plans, original_search = [], similar_sets._search

    def search_spy(*args):
        matches_df = original_search(*args)
        matches_df.explain()
        plans.append(capsys.readouterr().out)
        return matches_df

    monkeypatch.setattr(similar_sets, "_search", search_spy)
    monkeypatch.setattr(similar_sets, "_SEARCHES_PER_TASK", (8, 100))
    matches_df = search_overlapping_sets(spark, owner="least(id, 1)")

    expected = {
        key: {"match_id": 0 if key else 39, "similarity": 19 / 21} for key in range(40)
    }
    assert_table(matches_df, "id", expected)
    for plan in plans:
        comparison_pos = plan.index("array_intersect")
        generation_pos = plan.index("inline(others")
        assert (
            comparison_pos < generation_pos
            and "Exchange" not in plan[comparison_pos:generation_pos]
        )
