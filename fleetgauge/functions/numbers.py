"""Unit conversions, ratios and quantiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_GIGABYTE = 1_000_000_000

REPORTED_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Limits the relative rank error of approximate quantiles to 0.05%.
QUANTILE_ACCURACY = 2_000


def scale_units(value: Column, divisor: int) -> Column:
    """Convert an integer quantity, such as a byte count, to a larger unit as a double."""
    return value.cast("double") / divisor


def percent_of_capacity(megabytes: Column, capacity: Column) -> Column:
    """Return usage as a percentage of the configured capacity, or null if the capacity is null or 0."""
    return F.try_divide(megabytes * 100.0, capacity)


def zero_if_null(value: str | Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def count_or_null(condition: Column) -> Column:
    """Count the rows matching a condition, returning null instead of 0 so that no matches shows as a missing value."""
    return F.sum(F.when(condition, 1))


def is_finite(value: Column) -> Column:
    """Return whether a double is not null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (value > float("-inf")) & (value < float("inf"))


def plain_decimal(value: Column) -> Column:
    """Format a finite double with up to six decimal places, without scientific notation or trailing zeros."""
    fixed_point = F.coalesce(
        value.try_cast("decimal(38,6)").cast("string"), F.format_string("%.6f", value)
    )
    return F.rtrim(F.rtrim(fixed_point, F.lit("0")), F.lit("."))


def quantile_columns(value: str, suffix: str = "") -> list[Column]:
    """Build aggregates for the reported quantiles. They share one mergeable sketch to avoid collecting whole groups."""
    quantiles = F.percentile_approx(
        value, list(REPORTED_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return [
        quantiles[index].alias(name + suffix)
        for index, name in enumerate(REPORTED_QUANTILES)
    ]


def least_squares_slope(x: str, y: str) -> Column:
    """Compute the least-squares slope of integer column `y` on integer column `x`, or null if `x` is constant.

    The covariance uses exact decimal sums. With `regr_slope`, rounding errors can give a constant series a tiny slope
    of either sign.
    """
    n = F.count("*")
    x_decimal = F.col(x).cast("decimal(19,0)")
    y_decimal = F.col(y).cast("decimal(18,0)")
    scaled_covariance = n * F.sum(x_decimal * y_decimal) - F.sum(x_decimal) * F.sum(
        y_decimal
    )
    return F.try_divide(scaled_covariance.cast("double"), F.var_pop(x) * n * n)
