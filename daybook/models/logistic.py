"""Logistic regression that scans the training data only once."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    rint,
)

from daybook.sources.scratch import materialize

_GRID_STEP = 0.25
_L2_PENALTY = 0.001


def piecewise_linear_features(value: Column, knots: Sequence[float]) -> list[Column]:
    """Build a linear spline basis that allows a separate slope between adjacent knots."""
    return [
        least(greatest(value, lit(low)), lit(high)) - low
        for low, high in pairwise(knots)
    ]


def fit_logistic_regression(
    train_df: DataFrame, label_col: str, features: Sequence[Column]
) -> Column:
    """Fit a boolean label and return its predicted probability as an expression over `features`.

    For training, features are quantized and identical examples are aggregated into one weighted
    row, so the cost per iteration is independent of the number of examples. Features must be
    non-null and should span only a few units, as log-scaled values do. If either class is missing,
    the result is the smoothed base rate.
    """
    feature_bins = [
        rint(feature / _GRID_STEP).cast("int").alias(f"step_{index}")
        for index, feature in enumerate(features)
    ]
    binned_df = materialize(
        train_df.groupBy(*feature_bins).agg(
            count("*").alias("size"), count_if(label_col).alias("hits")
        )
    )
    total, positives = (
        value or 0 for value in binned_df.agg(F.sum("size"), F.sum("hits")).first()
    )
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))

    feature_array = array(
        *[col(name) * _GRID_STEP for name in binned_df.columns[: len(features)]]
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="size", regParam=_L2_PENALTY
    )
    model = estimator.fit(
        binned_df.withColumns(
            {"features": array_to_vector(feature_array), "label": expr("hits / size")}
        )
    )
    margin = lit(model.intercept)
    for coefficient, feature in zip(
        model.coefficients.toArray(), features, strict=True
    ):
        margin += float(coefficient) * feature
    return 1 / (1 + exp(-margin))
