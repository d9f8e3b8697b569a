"""Shared helpers for model training and scoring."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cartstrata.sources.scratch import materialize_with_metrics, create_scratch_folder

# Train/test split date: models train on data before it and are evaluated on the rest.
TRAINING_CUTOFF = date(2024, 10, 1)


def predict_probability(
    examples: DataFrame, featurizer: Transformer, penalty: float
) -> DataFrame:
    """Fit a logistic regression and return the test rows with a ``predicted`` probability."""

    def fit(training: DataFrame) -> Transformer:
        model = LogisticRegression(regParam=penalty, maxIter=30, tol=1e-4).fit(training)
        # Save and reload the model to drop its training summary. The summary references the
        # session, which Spark 4.1 cannot serialize for tasks once it has observed metrics.
        path = f"{create_scratch_folder(training.sparkSession, 'model')}/fitted"
        model.save(path)
        return LogisticRegressionModel.load(path)

    return _predict(
        examples, featurizer, fit, vector_to_array(col("probability"))[1], 0.5
    )


def predict_value(
    examples: DataFrame, featurizer: Transformer, penalty: float, default: float
) -> DataFrame:
    """Fit a ridge regression in one pass and return the test rows with a ``predicted`` value."""
    estimator = LinearRegression(regParam=penalty, solver="normal")
    return _predict(examples, featurizer, estimator.fit, col("prediction"), default)


def _predict(
    examples: DataFrame,
    featurizer: Transformer,
    fit: Callable[[DataFrame], Transformer],
    prediction: Column,
    default: float,
) -> DataFrame:
    """Fit a model on the training rows and score the test rows.

    ``examples`` must have a numeric ``label`` and an ``is_training`` flag. If all training labels
    are equal, that label is predicted. If there are no training rows, ``default`` is used.
    """
    training_label = when(col("is_training"), col("label"))
    examples, label_range = materialize_with_metrics(
        examples, low=F.min(training_label), high=F.max(training_label)
    )
    test_df = examples.where("NOT is_training")
    if label_range["low"] == label_range["high"]:
        constant_prediction = (
            default if label_range["low"] is None else label_range["low"]
        )
        return test_df.withColumn("predicted", lit(float(constant_prediction)))
    model = fit(featurizer.transform(examples.where("is_training")))
    return model.transform(featurizer.transform(test_df)).withColumn(
        "predicted", prediction
    )
