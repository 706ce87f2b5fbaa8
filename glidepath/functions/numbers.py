"""Rounding and aggregation helpers that compensate for floating-point representation error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal tie such as 1.005 is stored slightly above or below its exact value. This factor is large enough
# to push it past the midpoint, but too small to change how any other measurement rounds.
_ROUNDING_CORRECTION_FACTOR = 1 + 1e-14

_MILLION = 1e6


def round_half_away(value: Column, digits: int = 0) -> Column:
    """Round half away from zero to `digits` decimal places using double arithmetic. Never returns -0.0."""
    scale = 10.0**digits
    return F.rint(value * (scale * _ROUNDING_CORRECTION_FACTOR)) / scale + 0.0


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(value, F.lit(None))


def non_finite_to_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to [lower, upper], preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def dot_product(values: Column, weights: Sequence[float]) -> Column:
    """Return the weighted sum of an array's elements."""
    products = F.zip_with(
        values, F.lit(list(weights)), lambda value, weight: value * weight
    )
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def sum_millionths(column: str) -> Column:
    """Sum a column in integer millionths. Integer-valued doubles sum exactly in any order, up to 2**53."""
    return F.sum(F.rint(F.col(column) * _MILLION))


def mean_of_millionths(total: Column, count: Column, digits: int) -> Column:
    """Return the rounded mean from a `sum_millionths` total, or null if the count is 0."""
    return round_half_away(F.try_divide(total, count * _MILLION), digits)


def rounded_mean(column: str, digits: int) -> Column:
    """Aggregate non-null values to a rounded mean that does not depend on partitioning."""
    return mean_of_millionths(sum_millionths(column), F.count(column), digits)


def percent(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return a rounded percentage, or null if the denominator is 0."""
    return round_half_away(F.try_divide(numerator * 100.0, denominator), digits)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
