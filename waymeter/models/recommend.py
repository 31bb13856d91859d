"""Route recommendations using collaborative filtering on athletes' route visits."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymeter.execution import (
    checkpoint,
    run_concurrently,
    materialize_lookup,
    union_all,
)
from waymeter.functions.sql import aliased_exprs
from waymeter.functions.times import timestamp_literal
from waymeter.operators.coverage import select_athlete_ids, filter_by_athletes
from waymeter.operators.ordered import OrderedScan
from waymeter.operators.sections import with_activity_columns
from waymeter.plans.results import build_snapshot_matcher
from waymeter.schemas import ACTIVITIES, ATHLETE_ROUTE_KEY, ATHLETES, Table
from waymeter.sources.snapshots import Change, Snapshot

CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)

RECOMMENDATION_QUALITY = Table(
    "recommendation_quality",
    {"test_athletes": "bigint", "hit_rate": "double", "baseline": "double"},
)

# Upper bound on popularity scores, kept small so that popularity only acts as a fallback ranking.
_POPULARITY_WEIGHT = "1e-6"


def recommend_routes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
    count: int = 3,
) -> DataFrame:
    """Recommend routes that each athlete had not visited before ``cutoff``.

    Only visits before the cutoff are used for training. Later first visits form the test set.
    The hit rate is stored alongside a baseline that recommends the most popular routes.
    """
    snapshot = Snapshot.open(spark, source, output)
    matcher = build_snapshot_matcher(snapshot)
    athletes = snapshot.read(ATHLETES)
    activities = snapshot.read(ACTIVITIES).filter("start_date IS NOT NULL")
    visits = checkpoint(
        with_activity_columns(
            matcher.proximity_join(activities), activities, "start_date"
        )
        .groupBy(*ATHLETE_ROUTE_KEY)
        .agg(
            F.count_if(F.col("start_date") < timestamp_literal(cutoff)).alias("visits")
        )
    )
    train_visits = visits.filter("visits > 0")
    popular_routes, related_routes = run_concurrently(
        spark,
        lambda: checkpoint(
            _get_popular_routes(train_visits, athletes, matcher.network.tracks, count)
        ),
        lambda: checkpoint(
            filter_by_athletes(_score_related_routes(train_visits), athletes)
        ),
    )
    recommendations = checkpoint(
        _rank_unvisited_routes(
            union_all(related_routes, popular_routes), train_visits, count
        )
    )

    test_visits = visits.filter("visits = 0").join(
        filter_by_athletes(train_visits, athletes), "athlete_id", "semi"
    )
    metrics = (
        test_visits.join(
            recommendations.selectExpr(*ATHLETE_ROUTE_KEY, "1 AS hit"),
            ATHLETE_ROUTE_KEY,
            "left",
        )
        .join(
            _rank_unvisited_routes(popular_routes, train_visits, count),
            ATHLETE_ROUTE_KEY,
            "left",
        )
        .groupBy("athlete_id")
        .agg(*aliased_exprs(hit="sign(count(hit))", baseline_hit="sign(count(place))"))
        .agg(
            *aliased_exprs(
                test_athletes="count(*)",
                hit_rate="avg(hit)",
                baseline="avg(baseline_hit)",
            )
        )
    )
    snapshot.commit({RECOMMENDATION_QUALITY: Change.replace(metrics)})
    return recommendations


def _score_related_routes(visits: DataFrame) -> DataFrame:
    """Score routes by co-visitation with the routes that each athlete has visited.

    An athlete's home route is their most visited one. The similarity of route A to route B is the
    smoothed share of athletes with home route A who also visit B. Using one home route per athlete
    keeps training linear in the number of visits.
    """
    home_routes = visits.groupBy("athlete_id").agg(
        *aliased_exprs(
            home="max(struct(visits, route_id)).route_id", all_visits="sum(visits)"
        )
    )
    visits_with_home = checkpoint(visits.join(home_routes, "athlete_id"))
    covisit_counts = visits_with_home.groupBy("home", "route_id").count()
    home_counts = covisit_counts.filter("home = route_id").selectExpr(
        "home", "count AS locals"
    )
    similarities = covisit_counts.join(home_counts, "home").selectExpr(
        "home", "route_id", "count / (locals + 2) AS share"
    )
    return (
        visits_with_home.selectExpr(
            "athlete_id", "route_id AS home", "sqrt(visits / all_visits) AS weight"
        )
        .join(materialize_lookup(similarities), "home")
        .groupBy(*ATHLETE_ROUTE_KEY)
        .agg(*aliased_exprs(score="sum(CAST(weight * share AS decimal(20, 12)))"))
        .selectExpr(*ATHLETE_ROUTE_KEY, "double(score)")
    )


def _get_popular_routes(
    visits: DataFrame, athletes: DataFrame, routes: DataFrame, count: int
) -> DataFrame:
    """Return enough of the most popular routes per athlete to include ``count`` unvisited ones."""
    visitor_counts = routes.join(visits.groupBy("route_id").count(), "route_id", "left")
    sort_keys = checkpoint(
        visitor_counts.selectExpr("route_id", "-coalesce(count, 0) AS rarity")
    )
    ranked_routes = OrderedScan(split=True).with_row_number(
        sort_keys, [], ["rarity", "route_id"], "rank"
    )
    return (
        select_athlete_ids(athletes)
        .join(visits.groupBy("athlete_id").count(), "athlete_id", "left")
        .selectExpr(
            "athlete_id", f"explode(sequence(1L, coalesce(count, 0) + {count})) AS rank"
        )
        .join(materialize_lookup(ranked_routes), "rank")
        .selectExpr(*ATHLETE_ROUTE_KEY, f"{_POPULARITY_WEIGHT} / rank AS score")
    )


def _rank_unvisited_routes(
    scores: DataFrame, visits: DataFrame, count: int
) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY athlete_id ORDER BY score DESC, route_id)"
    )
    return (
        scores.groupBy(*ATHLETE_ROUTE_KEY)
        .agg(*aliased_exprs(score="sum(score)"))
        .join(visits, ATHLETE_ROUTE_KEY, "anti")
        .selectExpr("athlete_id", f"{rank_expr} AS place", "route_id", "score")
        .filter(f"place <= {count}")
    )
