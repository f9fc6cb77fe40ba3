"""Shared estimation helpers for the models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, lit

from airtime.workspace import materialize


def assemble_vector(features: Sequence[Column]) -> Column:
    """Assemble non-null numeric columns into an MLlib feature vector."""
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def shrunk_mean(
    total: Column, count: Column, prior: Column | float, prior_weight: float
) -> Column:
    """Return the mean shrunk towards ``prior``, which counts as ``prior_weight`` observations."""
    return (total + prior_weight * prior) / (count + prior_weight)


def fit_logistic_regression(
    examples: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return it as an expression over the same features.

    Scoring is then plain column arithmetic. If either class is missing from the training data, no
    model is fitted and every row gets the Laplace-smoothed positive rate.
    """
    # Store features as separate columns, so that low-cardinality ones compress to a few bits.
    aliased_features = (
        feature.alias(f"feature_{index}") for index, feature in enumerate(features)
    )
    materialized_df = materialize(
        examples.select(label.cast("double").alias("label"), *aliased_features)
    )
    feature_cols = [col(name) for name in materialized_df.drop("label").columns]
    training_df = materialized_df.select(
        "label", assemble_vector(feature_cols).alias("features")
    )
    n_rows, n_positives = training_df.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    if n_positives in (0, n_rows):
        return lit((n_positives + 1) / (n_rows + 2))
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(training_df)
    terms = (
        float(weight) * feature.cast("double")
        for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-(model.intercept + sum(terms))))
