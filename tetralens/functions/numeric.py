"""Numeric column expressions that safely handle null, NaN, infinite and zero inputs."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN or infinity, and null for null."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return F.abs(value) < math.inf


def positive_log(value: Column | str) -> Column:
    """Return the natural logarithm of a finite, positive value, or null otherwise."""
    return F.when(is_finite(value), F.ln(value))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(as_column(part) * 100.0, total)


def floor_to_bin(value: Column | str, bin_size: float = 1) -> Column:
    """Round down to a multiple of ``bin_size``; an integer ``bin_size`` yields integers."""
    return F.floor(as_column(value) / bin_size) * bin_size


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def decode(code: Column | str, labels: Mapping[int, str], default: str) -> Column:
    """Map a numeric code to its label, using ``default`` for unknown and null codes."""
    # This nested, null-safe form lets Spark push a filter on the first label down to the scan
    # as a predicate on its code.
    decoded = F.lit(default)
    for value, label in reversed(labels.items()):
        decoded = F.when(as_column(code).eqNullSafe(value), label).otherwise(decoded)
    return decoded


def standard_error(value: Column | str) -> Column:
    """Aggregate function: return the standard error of the mean; null for fewer than two values."""
    return F.try_divide(F.stddev_samp(value), F.sqrt(F.count(value)))
