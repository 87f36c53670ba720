"""Fault classifier trained on labelled rows, used to prioritize findings for inspection."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    nanvl,
    when,
)

from plumbline.functions.numbers import is_finite
from plumbline.sources.folders import Folder
from plumbline.sources.scratch import materialize

# Minimum score at which a row is flagged. Also the default score when no model can be trained.
DECISION_THRESHOLD = 0.5

_MODEL = "model"


def train_fault_model(
    labelled_df: DataFrame, features: Sequence[Column], label_col: str, path: str
) -> bool:
    """Fit a logistic regression on a boolean label and save the model under ``path``.

    An existing model is not overwritten. Returns False without saving if the labels do not
    include both classes.
    """
    folder = Folder(labelled_df.sparkSession, path)
    if (folder / _MODEL).exists():
        return True
    feature_array = array(*map(_finite_or_zero, features)).alias("features")
    train_df = materialize(
        labelled_df.select(feature_array, col(label_col).cast("double").alias("label"))
    )
    if train_df.select("label").distinct().count() < 2:
        return False
    estimator = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4)
    staging = folder.new_stage()
    estimator.fit(train_df.withColumn("features", array_to_vector("features"))).save(
        staging.path
    )
    staging.publish_as(folder / _MODEL)
    return True


def fault_score(features: Sequence[Column], path: str) -> Column:
    """Return the saved model's fault probability as a native expression that supports codegen."""
    model = LogisticRegressionModel.load(f"{path}/{_MODEL}")
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    log_odds = sum(
        (weight * _finite_or_zero(value) for weight, value in terms),
        lit(model.intercept),
    )
    return 1 / (1 + exp(-log_odds))


def ramp(value: Column, start: float, end: float) -> Column:
    """Scale linearly from 0 at ``start`` to 1 at ``end``, clipping so outliers cannot dominate."""
    scaled = nanvl(coalesce((value - start) / (end - start), lit(0.0)), lit(0.0))
    return least(greatest(scaled, lit(0.0)), lit(1.0))


def _finite_or_zero(feature: Column) -> Column:
    value = feature.cast("double")
    return when(is_finite(value), value).otherwise(0.0)
