"""Fit and apply linear models with Spark ML, falling back to a constant when training data is insufficient.

Coefficients are shrunk towards zero as if by ``prior_rows`` pseudo-observations with no effect, so regularization
is strong for small datasets and weak for large ones.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

# Keeps the fit well conditioned when features are collinear, regardless of row count.
MIN_REG_PARAM = 1e-3
# Parallel floating-point sums vary in their last digits between runs. Rounding makes results reproducible.
WEIGHT_DIGITS = 7


def fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], prior_rows: float
) -> Column:
    """Fit an L2-regularized logistic regression to a 0/1 ``label`` and return the probability expression."""
    row_count, constant_label = _describe_label(train_df)
    if constant_label is not None:
        return lit(constant_label)
    estimator = LogisticRegression(
        regParam=max(prior_rows / row_count, MIN_REG_PARAM), family="binomial", tol=1e-5
    )
    return 1 / (1 + exp(-_fit(estimator, train_df, feature_cols)))


def fit_ridge_regression(
    train_df: DataFrame, feature_cols: Sequence[str], prior_rows: float
) -> Column:
    """Fit a ridge regression to ``label`` and return the prediction expression."""
    row_count, constant_label = _describe_label(train_df)
    if constant_label is not None:
        return lit(constant_label)
    return _fit(
        LinearRegression(
            regParam=max(prior_rows / row_count, MIN_REG_PARAM), solver="normal"
        ),
        train_df,
        feature_cols,
    )


def _describe_label(df: DataFrame) -> tuple[int, float | None]:
    """Return the row count and the label's constant value: 0 for empty input, or None if the label varies."""
    row_count, min_label, max_label = df.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()
    return row_count, float(min_label or 0) if min_label == max_label else None


def _fit(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    feature_cols: Sequence[str],
) -> Column:
    """Fit the estimator and return its linear predictor as a column expression, so scoring needs no model or vector."""
    model = estimator.fit(
        VectorAssembler(inputCols=list(feature_cols), outputCol="features").transform(
            train_df
        )
    )
    terms = (
        col(name) * round(float(weight), WEIGHT_DIGITS)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, lit(round(model.intercept, WEIGHT_DIGITS)))
