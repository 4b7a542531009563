"""Per-call predictions of response time and false alarm probability.

Both are linear models on a few categorical features. Records with identical features are aggregated into one weighted
row, which is lossless for these models and keeps the cost of a solver iteration from growing with the table. Features
are hashed, so there is no vocabulary to collect, and missing or unseen values contribute nothing.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, hour, left, lit, when

from emberlake.functions.text import extract_code
from emberlake.functions.times import response_seconds, time_of
from emberlake.operators.hints import with_computed
from emberlake.operators.records import is_located, with_position
from emberlake.schema import DAY
from emberlake.scratch import Scratch, materialize

log = logging.getLogger(__name__)

MAX_RESPONSE_SECONDS = 3600
# The ridge (L2) penalty, expressed as a number of zero-effect pseudo-observations per category.
_PRIOR_RECORDS = 2.0
# Holdout error stops improving after about 15 iterations.
_SOLVER_ITERATIONS = 20


@dataclass(frozen=True)
class ScoringResult:
    """Predictions and evaluation metrics for the records on or after the cutoff."""

    rows: DataFrame
    metrics: dict[str, float | None]


def score_response_times(records: DataFrame, cutoff: date) -> ScoringResult:
    """Train a response time model on records before ``cutoff`` and score those on or after it.

    The features are location, hour and call type. The target is log-transformed so that rare long responses do not
    inflate predictions. The metrics are the mean absolute errors of the model and of a training-median baseline.
    """
    valid_records = with_computed(
        records, actual_seconds=response_seconds(), is_training=col(DAY) < cutoff
    ).filter(col("actual_seconds").between(1, MAX_RESPONSE_SECONDS))
    features = {
        "hour": _alarm_hour(),
        "station": col("station_area"),
        "quarter": _grid_cell_key(128),
        "block": _grid_cell_key(256),
        "kind": left("primary_situation", lit(1)),
    }
    calls, hasher = _with_categories(valid_records, features)
    test_df = calls.filter("NOT is_training")
    median = _median_response_seconds(valid_records.filter("is_training"))
    if median is None:
        predicted = test_df.withColumn(
            "prediction", F.log(lit(MAX_RESPONSE_SECONDS / 2))
        )
    else:
        summary = calls.filter("is_training").groupBy(*features)
        summary = summary.agg(
            avg(F.log("actual_seconds")).alias("label"), count("*").alias("weight")
        )
        predicted = _fit_model(
            LinearRegression(solver="l-bfgs"), hasher, summary
        ).transform(hasher.transform(test_df))

    scored = materialize(
        predicted.selectExpr(
            "id", "alarm_dttm", "actual_seconds", "exp(prediction) predicted_seconds"
        )
    )
    errors = scored.agg(
        avg(F.abs(col("actual_seconds") - col("predicted_seconds"))).alias(
            "model_error_seconds"
        ),
        avg(F.abs(col("actual_seconds") - lit(median))).alias("median_error_seconds"),
    )
    return _report_metrics("response time model", scored, errors.first().asDict())


def score_false_alarms(records: DataFrame, cutoff: date) -> ScoringResult:
    """Train a false alarm classifier on features known at dispatch and score calls on or after ``cutoff``.

    The metric is the area under the ROC curve, or ``None`` unless the scored calls include both classes.
    """
    valid_records = with_computed(
        records.filter(col("primary_situation").rlike("^[0-9]")),
        is_false_alarm=col("primary_situation").startswith("7"),
        is_training=col(DAY) < cutoff,
    )
    features = {
        "hour": _alarm_hour(),
        "station": col("station_area"),
        "property": extract_code("property_use"),
    }
    calls, hasher = _with_categories(valid_records, features)
    train_df = calls.filter("is_training")
    test_df = calls.filter("NOT is_training")
    label = col("is_false_alarm").cast("double").alias("label")
    if train_df.isEmpty():
        predicted = test_df.withColumn("probability", lit(0.5))
    else:
        summary = train_df.groupBy(*features, label).agg(count("*").alias("weight"))
        predicted = _fit_model(
            LogisticRegression(family="binomial"), hasher, summary
        ).transform(hasher.transform(test_df))
        predicted = predicted.withColumn(
            "probability", 1 - vector_to_array(col("probability"))[0]
        )

    scored = materialize(
        predicted.select("id", "alarm_dttm", "is_false_alarm", "probability")
    )
    score_counts = scored.groupBy(label, "probability").count()
    auc = None
    if scored.select(label).distinct().count() == 2:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="probability", weightCol="count"
        ).evaluate(score_counts)
    return _report_metrics("false alarm model", scored, {"area_under_roc": auc})


def _alarm_hour() -> Column:
    return hour(time_of("alarm_dttm")).cast("string")


def _grid_cell_key(per_degree: int) -> Column:
    return when(
        is_located(),
        expr(
            f"concat(floor(longitude * {per_degree}), ' ', floor(latitude * {per_degree}))"
        ),
    )


def _with_categories(
    records: DataFrame, features: dict[str, Column]
) -> tuple[DataFrame, FeatureHasher]:
    hasher = FeatureHasher(
        numFeatures=2**15, inputCols=list(features), outputCol="features"
    )
    return with_position(records).withColumns(features), hasher


def _fit_model(
    estimator: LinearRegression | LogisticRegression,
    hasher: FeatureHasher,
    summary: DataFrame,
):
    with Scratch(summary.sparkSession, "training") as scratch:
        summary = scratch.keep(summary)
        penalty = _PRIOR_RECORDS / summary.agg(F.sum("weight")).first()[0]
        estimator.setWeightCol("weight").setRegParam(penalty).setStandardization(
            False
        ).setMaxIter(_SOLVER_ITERATIONS)
        model = estimator.fit(hasher.transform(summary))
        # Save and reload to drop the model's session reference: a session that has observed metrics isn't serializable.
        model.save(scratch / "model")
        return type(model).load(scratch / "model")


def _median_response_seconds(calls: DataFrame) -> int | None:
    """Compute the exact median response time from a histogram of at most ``MAX_RESPONSE_SECONDS`` rows."""
    cdf = F.sum("count").over(Window.orderBy("actual_seconds")) / F.sum("count").over(
        Window.partitionBy()
    )
    histogram = calls.groupBy("actual_seconds").count().withColumn("reached", cdf)
    return histogram.filter("reached >= 0.5").agg(F.min("actual_seconds")).first()[0]


def _report_metrics(
    model_name: str, scored: DataFrame, metrics: dict[str, float | None]
) -> ScoringResult:
    log.info("%s: %s", model_name, metrics)
    return ScoringResult(scored, metrics)
