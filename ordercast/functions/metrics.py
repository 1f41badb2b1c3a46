"""Aggregate expressions for forecast accuracy.

All of them are ordinary aggregates, so Spark computes them with a partial
(map-side) aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_error(y: str = "y", yhat: str = "yhat") -> Column:
    return F.pow(F.col(y) - F.col(yhat), 2)


def abs_error(y: str = "y", yhat: str = "yhat") -> Column:
    return F.abs(F.col(y) - F.col(yhat))


def mse(y: str = "y", yhat: str = "yhat") -> Column:
    return F.avg(squared_error(y, yhat))


def rmse(y: str = "y", yhat: str = "yhat") -> Column:
    return F.sqrt(F.avg(squared_error(y, yhat)))


def mae(y: str = "y", yhat: str = "yhat") -> Column:
    return F.avg(abs_error(y, yhat))


def r2(y: str = "y", yhat: str = "yhat") -> Column:
    """``1 - SSE/SST``; negative when worse than the mean, NULL when y is constant.

    SST is ``var_pop(y) * n``; ``regr_r2`` is not used because it measures the
    fit of a regression line, ignoring bias in ``yhat``.
    """
    sse = F.sum(squared_error(y, yhat))
    sst = F.var_pop(F.col(y)) * F.count(F.col(y))
    return F.lit(1.0) - F.try_divide(sse, F.when(sst > 0, sst))


def ape(y: str = "y", yhat: str = "yhat") -> Column:
    """Absolute percentage error of a row; NULL where ``y`` is 0."""
    return F.try_divide(abs_error(y, yhat), F.abs(F.col(y)))


def sape(y: str = "y", yhat: str = "yhat") -> Column:
    """Symmetric absolute percentage error of a row."""
    return F.try_divide(F.lit(2.0) * abs_error(y, yhat), F.abs(F.col(y)) + F.abs(F.col(yhat)))


def exact_median(c: Column) -> Column:
    """Median with the mean of the two middle values for an even count."""
    return F.percentile(c, 0.5)


def horizon_metrics(y: str = "y", yhat: str = "yhat") -> list[Column]:
    """n, mse, rmse, mae, mape, mdape and smape, in that order."""
    return [
        F.count(F.lit(1)).alias("n"),
        mse(y, yhat).alias("mse"),
        rmse(y, yhat).alias("rmse"),
        mae(y, yhat).alias("mae"),
        F.avg(ape(y, yhat)).alias("mape"),
        exact_median(ape(y, yhat)).alias("mdape"),
        F.avg(sape(y, yhat)).alias("smape"),
    ]
