"""Regression models returned as column expressions, so that scoring is a plain projection."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.storage.scratch import measured_snapshot

# Just enough regularisation to keep coefficients finite under collinearity or perfect separation.
_L2_PENALTY = 1e-3
# Events are rare relative to rows, so rates are regularised more strongly towards their prior.
_RATE_L2_PENALTY = 0.05


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column, untrained: Column
) -> Column:
    """Fit a logistic regression on all rows and return the predicted probability of ``label``.

    Falls back to ``untrained`` as the log-odds unless the training data contains both classes.
    """
    examples, positive_count, row_count = measured_snapshot(
        train_df.select(_feature_array(features), label.cast("int").alias("label")),
        F.count_if(F.col("label") == 1),
        F.count("*"),
    )
    log_odds = untrained
    if 0 < positive_count < row_count:
        model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-5).fit(
            _with_feature_vectors(examples)
        )
        log_odds = _linear_predictor(features, model.coefficients, model.intercept)
    return 1 / (1 + F.exp(-log_odds))


def fit_linear_regression(
    train_df: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Predict ``target`` by least squares, building the normal equations in one aggregation."""
    examples = train_df.select(F.array(F.lit(1.0), *features, target).alias("row"))
    row, num_params = F.col("row"), len(features) + 1
    products = (
        F.avg(row[i] * row[j]) for i in range(num_params) for j in range(num_params + 1)
    )
    moments = np.array(
        [mean or 0.0 for mean in examples.agg(*products).first()]
    ).reshape(num_params, -1)
    intercept, *weights = np.linalg.lstsq(moments[:, :-1], moments[:, -1], rcond=1e-10)[
        0
    ]
    return _linear_predictor(features, weights, float(intercept))


def fit_hazard_rate(
    train_df: DataFrame,
    features: Sequence[Column],
    duration: Column,
    ended: Column,
    prior: Column,
) -> Column:
    """Fit the hazard rate as each row's positive ``prior`` rate times a learned factor.

    Rows that have not ``ended`` are right-censored at ``duration``, which must be positive. This is
    exponential survival regression in its Poisson form. Returns ``prior`` if no event was observed.
    """
    label_and_offset = ended.cast("double").alias("label"), F.log(
        duration * prior
    ).alias("offset")
    examples, event_count = measured_snapshot(
        train_df.select(_feature_array(features), *label_and_offset), F.sum("label")
    )
    if not event_count:
        return prior
    poisson = GeneralizedLinearRegression(
        family="poisson", offsetCol="offset", regParam=_RATE_L2_PENALTY, tol=1e-3
    )
    model = poisson.fit(_with_feature_vectors(examples))
    return prior * F.exp(
        _linear_predictor(features, model.coefficients, model.intercept)
    )


def _feature_array(features: Sequence[Column]) -> Column:
    return F.array(*features).cast("array<double>").alias("features")


def _with_feature_vectors(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))


def _linear_predictor(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, weights, strict=True)
    )
    return sum(terms, F.lit(intercept))
