"""Exact rounded ratios of counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column | str, denominator: Column | str, scale: int = 2,
                  factor: int = 1) -> Column:
    """``factor * numerator / denominator`` rounded half up to ``scale`` places, as a double.

    The rounding is done on the exact rational in integer arithmetic, so ties
    such as 201/200 always go up (1.01) and 1/8 gives 0.13, whatever the binary
    representation of the quotient; the result is 0.0 when the denominator is
    0 or null. Both inputs are non-negative counts.
    """
    num = (F.col(numerator) if isinstance(numerator, str) else numerator).cast("long")
    den = (F.col(denominator) if isinstance(denominator, str) else denominator).cast("long")
    unit = 10 ** scale
    # floor((factor * unit * num) / den + 1/2) == (2 * factor * unit * num + den) div (2 * den)
    units = F.call_function("div", num * F.lit(2 * unit * factor) + den, den * F.lit(2))
    return F.coalesce(F.when(den > 0, units.cast("double") / F.lit(float(unit))), F.lit(0.0))
