"""Forecast accuracy metrics as aggregate expressions over actual ``a`` and predicted ``p``.

All metrics of one (series, model) are mergeable sums, so they are computed together
in one ``agg`` with map-side partial aggregation. Undefined values are null, never
NaN or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Floor on |actual| in the floored MAPE, and the |mean| below which NRMSE is undefined.
EPS = 1e-6


def rmse(a: Column, p: Column) -> Column:
    """Root mean squared error."""
    return F.sqrt(F.avg(F.pow(a - p, 2)))


def mae(a: Column, p: Column) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(a - p))


def nrmse_mean(a: Column, p: Column, scale: float = 100.0) -> Column:
    """RMSE / mean(actual) * scale; null when |mean(actual)| <= EPS."""
    m = F.avg(a)
    return F.when(F.abs(m) > EPS, rmse(a, p) / m * F.lit(scale))


def nrmse_range(a: Column, p: Column) -> Column:
    """RMSE / (max - min) of actuals; null when the actuals are constant."""
    spread = F.max(a) - F.min(a)
    return F.when(spread != 0, rmse(a, p) / spread)


def mape_floor(a: Column, p: Column) -> Column:
    """Mean of |a - p| / max(|a|, EPS), in percent."""
    return F.avg(F.abs(a - p) / F.greatest(F.abs(a), F.lit(EPS))) * 100


def mape_plain(a: Column, p: Column) -> Column:
    """Mean of |(a - p) / a| over rows with a != 0, in percent."""
    return F.avg(F.when(a != 0, F.abs((a - p) / a))) * 100


def smape(a: Column, p: Column) -> Column:
    """Mean of 200 |a - p| / (|a| + |p|), with 0/0 counted as 0."""
    denom = F.abs(a) + F.abs(p)
    return F.avg(F.when(denom == 0, F.lit(0.0)).otherwise(200 * F.abs(a - p) / denom))


def pearson(a: Column, p: Column) -> Column:
    """Correlation of a and p; null with fewer than two rows or a constant side."""
    # Built from population moments over complete pairs: ``corr`` itself divides by zero
    # on a constant side under ANSI mode, whatever guard wraps its result.
    a2, p2 = F.when(p.isNotNull(), a), F.when(a.isNotNull(), p)
    defined = (F.count(a2) > 1) & (F.max(a2) > F.min(a2)) & (F.max(p2) > F.min(p2))
    return F.when(defined, F.try_divide(F.covar_pop(a2, p2), F.stddev_pop(a2) * F.stddev_pop(p2)))


def coverage(a: Column, lower: Column, upper: Column) -> Column:
    """Percent of rows with lower <= a <= upper; rows with null bounds are not covered."""
    inside = F.when(lower.isNotNull() & upper.isNotNull() & (a >= lower) & (a <= upper), 1.0).otherwise(0.0)
    return F.avg(inside) * 100


def interval_width(lower: Column, upper: Column) -> Column:
    """Mean of upper - lower over rows with both bounds."""
    return F.avg(upper - lower)
