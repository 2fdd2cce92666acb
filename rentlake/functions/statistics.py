"""Aggregate expressions that return null instead of raising when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlake.functions.numbers import is_finite


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has multiple distinct values, avoiding the floating-point error of a variance check."""
    return F.min(value) < F.max(value)


def most_frequent(value_col: str, by: str) -> Column:
    """Return ``value_col`` from the row with the highest count in ``by``, breaking ties by the smallest value."""
    return F.min(F.struct(-F.col(by), value_col))[value_col]


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over rows where both values are finite. Return null if either is constant."""
    both_finite = is_finite(x) & is_finite(y)
    x = F.when(both_finite, x)
    y = F.when(both_finite, y)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def error_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Compute ``rmse``, ``mae``, ``mse`` and ``r2`` in a single pass over rows where both values are non-null."""
    error = predicted - actual
    actual = F.when(error.isNotNull(), actual)
    mse = F.avg(error * error)
    return [
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        mse.alias("mse"),
        F.when(
            has_multiple_values(actual), 1 - F.try_divide(mse, F.var_pop(actual))
        ).alias("r2"),
    ]
