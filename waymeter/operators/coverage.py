"""Aggregating sections into the distinct metres covered per athlete and route."""

from pyspark.sql import DataFrame

from waymeter.execution import Measured, measured, union_all
from waymeter.functions.sql import aliased_exprs
from waymeter.operators.intervals import union_intervals
from waymeter.operators.network import RouteNetwork
from waymeter.schemas import ATHLETE_ROUTE_KEY, ROUTE_STATS


def covered_length(
    sections: DataFrame,
    network: RouteNetwork,
    keys: list[str],
    output_col: str = "covered_length",
) -> DataFrame:
    """Return the distinct ground length covered per group. ``keys`` must include ``route_id``."""
    ground_intervals = network.on_ground(sections.select(*keys, "start_m", "end_m"))
    return (
        union_intervals(ground_intervals, keys)
        .groupBy(*keys)
        .agg(*aliased_exprs(**{output_col: "sum(end_m - start_m)"}))
    )


def select_athlete_ids(athletes: DataFrame) -> DataFrame:
    return athletes.selectExpr("id AS athlete_id")


def filter_by_athletes(df: DataFrame, athletes: DataFrame) -> DataFrame:
    """Return the rows whose ``athlete_id`` is in ``athletes``."""
    return df.join(select_athlete_ids(athletes), "athlete_id", "semi")


def build_athlete_route_keys(athletes: DataFrame, network: RouteNetwork) -> DataFrame:
    """Cross join ``athlete_id`` with ``route_id`` to build the keys of the statistics table."""
    return network.with_every_route(select_athlete_ids(athletes))


def compute_route_stats(
    sections: DataFrame, athletes: DataFrame, network: RouteNetwork
) -> DataFrame:
    """Compute the covered length for every athlete and route.

    The data stays sparse until the final step fills in zeros.
    """
    coverage = covered_length(sections, network, ATHLETE_ROUTE_KEY)
    return _fill_missing_with_zeros(
        build_athlete_route_keys(athletes, network), coverage
    )


def refresh_route_stats(
    sections: DataFrame, keys: Measured, network: RouteNetwork
) -> DataFrame:
    """Recompute the covered length for the given distinct ``keys`` (``athlete_id``, ``route_id``).

    An interval union cannot be updated from its total, so each key is recomputed from its sections.
    """
    affected_sections = sections.join(keys.lookup, ATHLETE_ROUTE_KEY, "semi")
    return _fill_missing_with_zeros(
        keys.rows, covered_length(affected_sections, network, ATHLETE_ROUTE_KEY)
    )


def find_missing_stats_keys(
    stats: DataFrame, athletes: DataFrame, network: RouteNetwork
) -> DataFrame:
    """Return the athlete-route keys missing from ``stats``.

    New routes are missing for every athlete. Existing routes are only checked for athletes with
    too few rows.
    """
    existing_routes = measured(
        network.ids.join(stats.select("route_id").distinct(), "route_id", "semi")
    )
    stats = stats.join(existing_routes.lookup, "route_id", "semi")
    complete_athletes = (
        stats.groupBy(*aliased_exprs(id="athlete_id"))
        .count()
        .filter(f"count = {existing_routes.count}")
    )
    incomplete_athletes = measured(athletes.join(complete_athletes, "id", "anti"))
    missing_keys = [stats.select(*ATHLETE_ROUTE_KEY).limit(0)]
    if incomplete_athletes.count:
        expected_keys = build_athlete_route_keys(
            incomplete_athletes.rows, network.restricted_to(existing_routes.lookup)
        )
        missing_keys.append(
            expected_keys.join(
                filter_by_athletes(stats, incomplete_athletes.lookup),
                ATHLETE_ROUTE_KEY,
                "anti",
            )
        )
    if existing_routes.count < network.ids.count():
        new_routes = network.ids.join(existing_routes.lookup, "route_id", "anti")
        missing_keys.append(
            build_athlete_route_keys(athletes, network.restricted_to(new_routes))
        )
    return union_all(*missing_keys)


def _fill_missing_with_zeros(keys: DataFrame, coverage: DataFrame) -> DataFrame:
    filled_df = keys.join(coverage, ATHLETE_ROUTE_KEY, "left").fillna(
        0.0, ["covered_length"]
    )
    return filled_df.select(*ROUTE_STATS.columns)
