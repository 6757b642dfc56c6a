"""Ridge logistic regression with a convergence check."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

MAX_ITERATIONS = 2_000


class NotConvergedError(ArithmeticError):
    """Raised when the solver reaches the iteration limit without converging."""


def fit_ridge(
    training: DataFrame, weight: str, penalty: float, tolerance: float
) -> LogisticRegressionModel:
    """Minimise the weighted mean log loss of `label` on `features`, plus `penalty` times the squared coefficients."""
    regression = LogisticRegression(
        weightCol=weight,
        regParam=2 * penalty,
        standardization=False,
        tol=tolerance,
        maxIter=MAX_ITERATIONS,
    )
    model = regression.fit(training)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise NotConvergedError(
            f"the fit did not reach a tolerance of {tolerance} in {MAX_ITERATIONS} iterations"
        )
    return model
