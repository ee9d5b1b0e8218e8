"""Aggregates over money and area measures.

Measures are pesos, hectares and tons.  Summing them as
DECIMAL(38,8) keeps eight decimals of each value and makes every total exact and independent of how the rows are
partitioned and ordered across tasks, which a double sum is not; the result
is returned as DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossledger.functions.text import _col

MEASURE_DECIMAL = "decimal(38,8)"


def as_measure(c: Column | str) -> Column:
    return _col(c).try_cast(MEASURE_DECIMAL)


def exact_sum(c: Column | str) -> Column:
    """SUM of a double measure, exact to eight decimals; NULL when all are NULL."""
    return F.sum(as_measure(c)).cast("double")


def exact_sum_zero(c: Column | str) -> Column:
    """SUM with NULL counted as 0 (so an all-NULL group gives 0.0)."""
    return F.coalesce(F.sum(as_measure(c)), F.lit(0).cast(MEASURE_DECIMAL)).cast("double")


def sum_measure_decimal(c: Column | str) -> Column:
    """Decimal SUM kept as decimal, for totals that are combined again later."""
    return F.sum(as_measure(c))
