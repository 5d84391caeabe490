"""Logistic regression on a few numeric features, fitted with Spark ML."""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import cached

logger = logging.getLogger(__name__)

L2_PENALTY = 1e-4


def fit_logistic_regression(df: DataFrame, features: Sequence[str], label: str) -> str:
    """Fit ``label`` on the feature expressions and return the model as a SQL expression.

    Newton's method needs only a few passes over the training data. The coefficients are rounded so
    that they do not depend on the order in which partitions are aggregated.

    A model can only be fitted if both classes are present. Otherwise, this logs a warning and
    returns the smoothed base rate.
    """
    feature_vector = array_to_vector(
        F.expr(f"CAST(array({', '.join(features)}) AS array<double>)")
    )
    training_df = df.select(
        feature_vector.alias("features"), F.expr(f"double({label}) AS label")
    )
    with cached(training_df):
        num_rows, num_positive = training_df.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if num_positive in (0, num_rows):
            logger.warning(
                "%d of %d examples are %s: using the base rate",
                num_positive,
                num_rows,
                label,
            )
            return f"{(num_positive + 1) / (num_rows + 2)!r}D"
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=L2_PENALTY, tol=1e-5
        )
        model = estimator.fit(training_df)
    terms = (
        f"{weight:.6f}D * ({feature})"
        for weight, feature in zip(model.coefficients, features)
    )
    return f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)})))"
