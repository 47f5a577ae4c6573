"""Exact fixed-point arithmetic on meter readings.

Meters report amounts and distances with two decimal places, stored as doubles. Floating-point sums depend
on row order, so the last cent can vary between runs. Summing integer hundredths is exact and several times
faster than summing decimals. A faulty meter can report values beyond the range of any integer or decimal
type, so very large readings are summed separately as doubles. This avoids both overflow and loss of
precision in the sum of the remaining values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, rint, try_divide, when

from meterlake.functions.columns import as_column

_LARGE_UNITS_THRESHOLD = 1e9


def to_scaled_units(value: Column | str, scale_factor: int = 100) -> Column:
    """Multiply a reading by `scale_factor` and round to a whole number, kept as a double to allow any magnitude."""
    return rint(as_column(value).cast("double") * scale_factor)


def to_cents(value: Column | str) -> Column:
    """Convert a reading to hundredths as a bigint; null on overflow."""
    return to_scaled_units(value).try_cast("bigint")


def sum_by_magnitude(scaled_units: Column) -> tuple[Column, Column]:
    """Return separate sums of the regular and very large `scaled_units`; each is null if it has no values."""
    is_large = F.abs(scaled_units) >= _LARGE_UNITS_THRESHOLD
    return F.sum(when(~is_large, scaled_units.cast("bigint"))), F.sum(
        when(is_large, scaled_units)
    )


def combine_partial_sums(regular_sum: Column, large_sum: Column) -> Column:
    """Add the partial sums from `sum_by_magnitude` as a double, exact within the limits of double precision."""
    return coalesce(regular_sum + large_sum, regular_sum, large_sum)


def sum_cents(value: Column | str) -> Column:
    """Return the sum in whole hundredths, or null if there are no non-null values."""
    return combine_partial_sums(*sum_by_magnitude(to_scaled_units(value)))


def exact_sum(value: Column | str) -> Column:
    """Return the sum exact to the cent, or null if there are no non-null values."""
    return sum_cents(value) / 100


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two integers and round half up to two places. Exact up to 20 digits; null on division by zero."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    decimal_type = "decimal(20,0)"
    exact_ratio = F.round(
        try_divide(
            numerator.try_cast(decimal_type), denominator.try_cast(decimal_type)
        ),
        2,
    )
    return coalesce(exact_ratio.cast("double"), try_divide(numerator, denominator))


def exact_mean(value: Column | str) -> Column:
    """Return the exact mean of the non-null values, rounded half up to two decimal places."""
    return rounded_ratio(sum_cents(value), count(value) * 100)
