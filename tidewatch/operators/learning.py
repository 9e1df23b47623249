"""Fit and apply Spark ML models on plain columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit


def fit_classifier(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> LogisticRegressionModel:
    """Fit a logistic regression, even if the training data is empty or contains only one class."""
    training = examples.select(_vector(features), label.cast("double").alias("label"))
    # Laplace smoothing: add one example per class with all-zero features.
    classes = examples.sparkSession.range(2, numPartitions=1)
    prior = classes.select(_vector([lit(0)] * len(features)), col("id").cast("double"))
    return LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(
        training.union(prior)
    )


def with_probability(
    df: DataFrame, features: Sequence[Column], model: Model, output_col: str
) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    scored = model.transform(df.select("*", _vector(features)))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def fit_regression(
    examples: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> LinearRegressionModel:
    """Fit weighted least squares without an intercept in one pass. Unobserved features get a coefficient of 0."""
    training = examples.select(
        _vector(features), label.cast("double").alias("label"), weight.alias("weight")
    )
    # Ridge regularization by data augmentation: add a one-hot example with label 0 for each feature.
    one_hot = [(col("id") == index).cast("int") for index in range(len(features))]
    prior = examples.sparkSession.range(len(features), numPartitions=1).select(
        _vector(one_hot), lit(0.0), lit(1.0)
    )
    return LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal"
    ).fit(training.union(prior))


def fit_clusters(
    points: DataFrame, features: Sequence[Column], weight: Column, num_clusters: int
) -> KMeansModel:
    """Fit weighted k-means until the centroids converge or the iteration limit is reached."""
    training = points.select(_vector(features), weight.cast("double").alias("weight"))
    return KMeans(k=num_clusters, weightCol="weight", maxIter=200, seed=0).fit(training)


def with_prediction(
    df: DataFrame, features: Sequence[Column], model: Model, output_col: str
) -> DataFrame:
    """Add the model's prediction as ``output_col``."""
    return model.transform(df.select("*", _vector(features))).select(
        *df.columns, col("prediction").alias(output_col)
    )


def _vector(features: Sequence[Column]) -> Column:
    return array_to_vector(
        array(*(feature.cast("double") for feature in features))
    ).alias("features")
