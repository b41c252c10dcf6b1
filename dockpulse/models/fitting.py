"""Fit a single linear model across all stations with MLlib.

Features are stored in one array column. The fitted model is returned as an expression over
that column, so scoring stays inside whole-stage code generation.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    count,
    exp,
    get,
    greatest,
    lit,
    try_divide,
)

logger = logging.getLogger(__name__)

# Bike counts are normalized so that every station has a capacity of this many units.
STATION_UNITS = 20

# Outlier threshold in normalized units. Rows beyond it are downweighted to have no more influence
# than a row at the threshold, so a faulty counter contributes to the fit but cannot dominate it.
_ORDINARY_UNITS = 5.0


def bikes_per_unit(stands: Column) -> Column:
    """Return the bikes per normalized unit for a station with this many working stands."""
    return greatest(stands.cast("double"), lit(1.0)) / STATION_UNITS


def leave_one_out_mean(
    value: Column, window: WindowSpec, prior_rows: float = 0
) -> Column:
    """Return the mean of ``value`` over the window's other rows, shrunk toward 0 by ``prior_rows``.

    Excluding the current row prevents its label from leaking into its features.
    """
    current_count = value.isNotNull().cast("int")
    total = F.sum(value).over(window) - coalesce(value, lit(0.0))
    return try_divide(total, count(value).over(window) - current_count + prior_rows)


def with_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add a ``features`` array column, filling nulls with 0."""
    filled = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    return df.withColumn("features", array(*filled))


def fit_linear(train_df: DataFrame, label: Column) -> Column:
    """Fit a ridge regression and return its prediction expression (0 if no row is labelled)."""
    return _fit_glm(train_df, label, family="gaussian", ridge=1e-3)


def fit_logistic(train_df: DataFrame, label: Column) -> Column:
    """Fit a logistic regression and return its probability expression (0.5 without labels)."""
    return 1 / (1 + exp(-_fit_glm(train_df, label, family="binomial", ridge=1e-4)))


def _fit_glm(
    train_df: DataFrame, label: Column, *, family: str, ridge: float
) -> Column:
    """Fit a GLM on all labelled rows and return its linear predictor over ``features``.

    With few features, Newton's method is cheapest: one pass for linear regression and a few
    otherwise. ``train_df`` should therefore be cheap to rescan.
    """
    examples = train_df.select("features", label.cast("double").alias("label")).dropna()
    if examples.isEmpty():
        logger.warning(
            "No row to learn from: the %s model has only zero weights", family
        )
        return lit(0.0)
    max_magnitude = greatest(
        array_max("features"),
        -array_min("features"),
        F.abs("label"),
        lit(_ORDINARY_UNITS),
    )
    weighted = examples.withColumns(
        {
            "weight": F.pow(_ORDINARY_UNITS / max_magnitude, 2),
            "features": array_to_vector("features"),
        }
    )
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=ridge, maxIter=12, tol=1e-2
    ).fit(weighted)
    coefficients = model.coefficients.toArray().tolist()
    terms = (get("features", index) * coef for index, coef in enumerate(coefficients))
    return sum(terms, lit(model.intercept))
