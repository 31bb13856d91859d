"""Predict the moving time of an activity.

The logarithm of the pace, in seconds per metre, is modelled as a sum of effects: sport,
steepness within the sport, athlete, and so on. Each effect is the median residual after the
preceding terms, which makes the fit robust to mislabelled sports and bad timings. Effects based
on few activities are shrunk towards zero. The model is stored as a table because it grows with
the number of athletes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymeter.execution import checkpoint, measured, union_all
from waymeter.functions.sql import finite_or_null, aliased_exprs
from waymeter.models.evaluation import HOLDOUT_EXPR
from waymeter.schemas import ACTIVITIES, Table
from waymeter.sources.snapshots import Change, Snapshot

PACE_MODEL = Table(
    "pace_model",
    {
        "term": "string",
        "activity_type": "string",
        "steepness": "bigint",
        "athlete_id": "bigint",
        "effect": "double",
    },
)
PACE_MODEL_QUALITY = Table(
    "pace_model_quality", {"held_out": "bigint", "median_error": "double"}
)

# Each term's grouping columns and shrinkage: the sample size at which its effect is halved.
_MODEL_TERMS = {
    "sport": (["activity_type"], 0),
    "steepness": (["steepness"], 5),
    "sport_steepness": (["activity_type", "steepness"], 3),
    "athlete": (["athlete_id"], 1),
}


def predict_moving_time(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit a moving time model on distance, elevation gain, sport and athlete, and score activities.

    A fifth of the activities is held out. The model is saved for ``score_outings``, along with
    its median relative error on the holdout set.
    """
    snapshot = Snapshot.open(spark, source, output)
    activities = (
        snapshot.read(ACTIVITIES)
        .filter(f"{finite_or_null('distance')} > 0")
        .selectExpr("*", HOLDOUT_EXPR)
    )
    model = _fit(activities.filter("NOT held_out AND moving_time > 0"))
    predictions = checkpoint(
        score_outings(model, activities).selectExpr(
            "id AS activity_id", "held_out", "moving_time", "predicted_s"
        )
    )
    median_error = (
        "percentile_approx(abs(predicted_s - moving_time) / moving_time, 0.5)"
    )
    holdout = predictions.filter("held_out AND moving_time > 0")
    metrics = holdout.agg(
        *aliased_exprs(held_out="count(*)", median_error=median_error)
    )
    snapshot.commit(
        {PACE_MODEL: Change.replace(model), PACE_MODEL_QUALITY: Change.replace(metrics)}
    )
    return predictions


def score_outings(model: DataFrame, activities: DataFrame) -> DataFrame:
    """Add ``predicted_s`` to past or planned activities; null only if there was no training data.

    Requires columns ``distance``, ``total_elevation_gain``, ``activity_type`` and ``athlete_id``.
    """
    intercept_row = model.filter("term = 'overall'").first()
    scored = _with_steepness(activities).withColumn(
        "pace", F.lit(intercept_row and intercept_row.effect).cast("double")
    )
    for term in _MODEL_TERMS:
        effects = model.filter(f"term = '{term}'").selectExpr(
            _term_join_key(term), "effect"
        )
        scored = (
            scored.selectExpr("*", _term_join_key(term))
            .join(effects, "level", "left")
            .selectExpr(
                "* EXCEPT (level, effect, pace)", "pace + coalesce(effect, 0D) AS pace"
            )
        )
    # Clamp the exponent to keep the result finite and positive for any distance.
    prediction_expr = (
        "if(pace IS NULL, NULL, exp(least(700D, greatest(-700D, pace + ln(distance)))))"
    )
    return scored.selectExpr(*activities.columns, f"{prediction_expr} AS predicted_s")


def _fit(training_data: DataFrame) -> DataFrame:
    residuals = _with_steepness(training_data).selectExpr(
        "activity_type",
        "steepness",
        "athlete_id",
        "ln(moving_time) - ln(distance) AS residual",
    )
    residuals = checkpoint(residuals)
    # Round to thousandths so the exact median needs only a small frequency table per group.
    median_expr = "median(rint(residual * 1000)) / 1000"
    fitted_terms = [
        checkpoint(
            residuals.selectExpr("'overall' AS term", f"{median_expr} AS effect")
        )
    ]
    residuals = residuals.withColumn(
        "residual", residuals.residual - (fitted_terms[0].first().effect or 0.0)
    )
    for term, (columns, shrinkage) in _MODEL_TERMS.items():
        effect_expr = f"{median_expr} * count(*) / (count(*) + {shrinkage})"
        keyed_residuals = residuals.selectExpr("*", _term_join_key(term))
        effects = measured(
            keyed_residuals.groupBy("level").agg(*aliased_exprs(effect=effect_expr))
        )
        key_columns = (f"level.{name}" for name in columns)
        fitted_terms.append(
            effects.rows.selectExpr(f"'{term}' AS term", *key_columns, "effect")
        )
        residuals = keyed_residuals.join(effects.lookup, "level").selectExpr(
            "* EXCEPT (level, effect, residual)", "residual - effect AS residual"
        )
    return union_all(*fitted_terms)


def _term_join_key(term: str) -> str:
    """Build a null-safe join key by wrapping a term's columns in a struct."""
    return f"struct({', '.join(_MODEL_TERMS[term][0]) or 0}) AS level"


def _with_steepness(activities: DataFrame) -> DataFrame:
    """Add ``steepness``, the bucketed ratio of elevation gain to distance.

    Buckets widen as the slope increases. Missing elevation data maps to bucket -1.
    """
    elevation_gain = finite_or_null("total_elevation_gain")
    bucket_expr = (
        f"floor(30 * sqrt(least(1D, greatest(0D, {elevation_gain} / distance))))"
    )
    return activities.selectExpr(
        "*", f"if({elevation_gain} IS NULL, -1, {bucket_expr}) AS steepness"
    )
