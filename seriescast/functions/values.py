"""Missing-value checks and numeric helpers. Null, NaN and positive or negative infinity all count as missing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value) < math.inf


def finite(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def has_no_missing_values(values: Column | str) -> Column:
    """Check that an array of doubles is non-null and contains no nulls or NaNs."""
    # array_contains returns null rather than false when the array contains a null.
    return F.array_contains(values, math.nan).eqNullSafe(False)


def all_finite(values: Column | str) -> Column:
    """Check that an array of doubles is non-empty and contains only finite values. Never returns null."""
    has_finite_bounds = is_finite(F.array_min(values)) & is_finite(F.array_max(values))
    return has_no_missing_values(values) & F.coalesce(has_finite_bounds, F.lit(False))


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array of doubles."""
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.size(values)
    )


def last_values(values: Column | str, count: Column | str) -> Column:
    """Return the last ``count`` elements of an array, or an empty array if it has fewer than ``count``."""
    return F.slice(values, -as_column(count), as_column(count))


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform integer division, which is exact over the full bigint range."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def step_decay(
    initial_lr: Column | str, epoch: Column | str, step_size: int, factor: float
) -> Column:
    """Return the learning rate at ``epoch``, decayed by ``factor`` every ``step_size`` epochs."""
    return as_column(initial_lr) * F.pow(
        F.lit(factor), integer_divide(epoch, step_size)
    )
