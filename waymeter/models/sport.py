"""Predicting an activity's sport from its measurements."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymeter.execution import Measured, checkpoint, run_concurrently, measured
from waymeter.functions.sql import finite_or_null, aliased_exprs
from waymeter.models.evaluation import HOLDOUT_EXPR
from waymeter.schemas import ACTIVITIES, Table
from waymeter.sources.snapshots import Change, Snapshot

# Snapshot marker that holds the path of the current model.
SPORT_MODEL = "sport_model"

SPORT_MODEL_QUALITY = Table(
    "sport_model_quality",
    {"held_out": "bigint", "accuracy": "double", "baseline": "double"},
)

_ROWS_PER_TASK = 50_000
_MISSING_SENTINEL = "-1e6"

_FEATURES = {
    "metres": "distance",
    "seconds": "moving_time",
    "speed": "try_divide(distance, moving_time)",
    "overall_speed": "try_divide(distance, elapsed_time)",
    "rest_ratio": "try_divide(elapsed_time, moving_time)",
    "gradient": "try_divide(total_elevation_gain, distance)",
    "climb_rate": "try_divide(total_elevation_gain, moving_time)",
    "altitude": "elev_high",
    "relief": "elev_high - elev_low",
    "vertex_spacing": "try_divide(distance, array_size(summary_track))",
}


def predict_sport(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    training_rows: int = 500_000,
) -> DataFrame:
    """Train a random forest and predict sports, to impute missing labels and detect wrong ones.

    A fifth of the activities is held out. The model is fitted on at most ``training_rows`` of the
    remaining labelled rows, sampled by id hash without stratification. It is saved for
    ``predict_sport_types``, and its holdout accuracy is stored alongside a majority-class
    baseline.
    """
    snapshot = Snapshot.open(spark, source, output)
    features_df = checkpoint(
        _build_features(snapshot.read(ACTIVITIES), HOLDOUT_EXPR, "activity_type")
    )
    train_df = features_df.filter("NOT held_out AND activity_type != ''")
    summary_exprs = "sum(count)", "min(struct(-count, activity_type)).activity_type"
    total_rows, majority_class = (
        train_df.groupBy("activity_type").count().selectExpr(*summary_exprs).first()
    )
    columns = ["activity_id", "held_out", "activity_type"]
    if not total_rows:
        return features_df.selectExpr(*columns, "string(NULL) AS predicted_type")

    model = _fit(_sample_by_hash(train_df, total_rows, training_rows))
    path = snapshot.new_path(SPORT_MODEL)
    scored_df = model.transform(features_df).select(*columns, "predicted_type")
    predictions, _ = run_concurrently(
        spark, lambda: checkpoint(scored_df), lambda: model.save(snapshot.locate(path))
    )
    metrics = (
        predictions.filter("held_out AND activity_type != ''")
        .withColumn("commonest", F.lit(majority_class))
        .agg(
            *aliased_exprs(
                held_out="count(*)",
                accuracy="avg(int(activity_type = predicted_type))",
                baseline="avg(int(activity_type = commonest))",
            )
        )
    )
    snapshot.commit({SPORT_MODEL_QUALITY: Change.replace(metrics)}, {SPORT_MODEL: path})
    return predictions


def predict_sport_types(snapshot: Snapshot, activities: DataFrame) -> DataFrame:
    """Return ``activity_id`` and ``predicted_type`` using the snapshot's saved model."""
    model = PipelineModel.load(snapshot.locate(snapshot.markers[SPORT_MODEL]))
    return model.transform(_build_features(activities)).select(
        "activity_id", "predicted_type"
    )


def _build_features(activities: DataFrame, *columns: str) -> DataFrame:
    """Compute features, filling missing values with a very low sentinel that trees can split on."""
    feature_exprs = (
        f"coalesce({finite_or_null(f'double({expr})')}, {_MISSING_SENTINEL}) AS {name}"
        for name, expr in _FEATURES.items()
    )
    return activities.selectExpr("id AS activity_id", *columns, *feature_exprs)


def _sample_by_hash(df: DataFrame, total_rows: int, max_rows: int) -> Measured:
    """Sample the ``max_rows`` rows with the lowest hashes, prefiltering to about twice as many."""
    if total_rows <= max_rows:
        return measured(df)
    normalized_hash = F.shiftrightunsigned(F.xxhash64("activity_id"), 11) / 2**53
    candidates = df.filter(normalized_hash < 2 * (max_rows + 10) / total_rows)
    return measured(candidates.orderBy(normalized_hash, "activity_id").limit(max_rows))


def _fit(train_data: Measured) -> PipelineModel:
    distinct_labels = train_data.rows.select("activity_type").distinct()
    sports = sorted(sport for (sport,) in distinct_labels.take(train_data.count))
    # The forest samples per partition, so fixed partitioning and order make training reproducible.
    num_partitions = train_data.count // _ROWS_PER_TASK + 4
    sorted_df = train_data.rows.repartition(
        num_partitions, "activity_id"
    ).sortWithinPartitions("activity_id")
    # Two dummy classes keep the problem multiclass for any number of sports. MLlib needs at least
    # two classes, and its binary models reference the session, which tasks cannot always serialize.
    label_indexer = StringIndexerModel.from_labels(
        [*sports, ""], "activity_type", "label", "keep"
    )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        RandomForestClassifier(
            numTrees=12,
            maxDepth=min(max(9, len(sports).bit_length() + 3), 30),
            impurity="entropy",
            maxBins=48,
            minInstancesPerNode=2,
            featureSubsetStrategy="0.6",
            seed=1,
        ),
        IndexToString(inputCol="prediction", outputCol="predicted_type", labels=sports),
    ]
    return Pipeline(stages=stages).fit(checkpoint(label_indexer.transform(sorted_df)))
