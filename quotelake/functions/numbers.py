"""Checks and arithmetic for numeric columns that may be null, NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.casts import quoted

INFINITY = float("inf")


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. NaN returns false because Spark sorts it above infinity; null returns null."""
    return F.abs(value) < INFINITY


def is_positive_finite(value: Column | str) -> Column:
    """Check whether a value is strictly positive and finite."""
    value = F.col(value) if isinstance(value, str) else value
    return (value > 0) & (value < INFINITY)


def finite(name: str) -> Column:
    """Cast a column to double, keeping its name and replacing NaN and infinite values with null."""
    quoted_name = quoted(name)
    return F.expr(
        f"CASE WHEN abs({quoted_name}) < double('inf') THEN double({quoted_name}) END AS {quoted_name}"
    )


def sum_amounts(amount: Column | str) -> Column:
    """Return the exact sum of amounts with two decimal places, or zero if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)")


def interpolate(lower: Column, upper: Column, x: Column) -> Column:
    """Linearly interpolate ``y`` at ``x`` from two (``x``, ``y``) structs, which may be the same point."""
    weight = F.coalesce(
        F.try_divide(x - lower["x"], upper["x"] - lower["x"]), F.lit(0.0)
    )
    return lower["y"] + weight * (upper["y"] - lower["y"])
