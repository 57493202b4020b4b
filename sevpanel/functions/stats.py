"""Statistics expressions that stay defined on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation of the pairs where both values are non-NULL.

    Built from the sample covariance and standard deviations, which Spark
    accumulates with stable one-pass updates and combines across partitions.
    It is NULL for fewer than two pairs or when either side is constant, where
    Spark's ``corr`` would divide by zero.
    """
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x)
    ys = F.when(both, y)
    sx = F.stddev_samp(xs)
    sy = F.stddev_samp(ys)
    cov = F.covar_samp(xs, ys)
    ok = (F.count(xs) >= 2) & (sx > 0) & (sy > 0)
    return F.when(ok, F.try_divide(cov, sx * sy))


def pair_count(x: Column, y: Column) -> Column:
    """Number of rows where both values are non-NULL."""
    return F.count_if(x.isNotNull() & y.isNotNull())
