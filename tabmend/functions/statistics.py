"""Aggregate expressions that Spark's own functions don't cover."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def correlation(x: Column, y: Column) -> Column:
    """Pearson correlation of the rows in which both values are present; NULL if either never varies.

    ``F.corr`` fails with a division by zero on constant values when ANSI mode is on.
    """
    x, y = F.when(y.isNotNull(), x.cast("double")), F.when(x.isNotNull(), y.cast("double"))
    varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    found = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found)))
