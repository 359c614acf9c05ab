"""Measure arithmetic for the hour-wide feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F

HOUR_COLUMNS = [f"H{h:02d}" for h in range(1, 25)]
FLAG_COLUMNS = [f"V{h:02d}" for h in range(1, 25)]
MEASURE_TYPE = "decimal(10,2)"


def round_measure(x: Column) -> Column:
    """Round half away from zero to two places and fit the warehouse type.

    A value that does not fit ``decimal(10,2)`` (sensor faults near 10^9)
    becomes NULL instead of failing the job.
    """
    return F.round(x, 2).try_cast(MEASURE_TYPE)


def hourly_mean(columns=HOUR_COLUMNS) -> Column:
    """Row-wise mean of the 24 hour columns, rounded to two places.

    The divisor is always 24 and one NULL hour makes the mean NULL; validity
    flags are not applied.  The sum is exact in decimal arithmetic and is
    narrowed before the division so the quotient keeps enough scale for a
    single, exact half-up rounding.
    """
    total = reduce(lambda a, b: a + b, [F.col(c) for c in columns])
    total = total.cast("decimal(20,5)")
    return round_measure(total / F.lit(len(columns)).cast("decimal(2,0)"))


def code_text(c) -> Column:
    """An integer feed code as decimal text without leading zeros."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("bigint").cast("string")
