"""Timestamp difference functions that are independent of the session time zone."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tetralens.functions.numeric import as_column


def years_between(
    start: Column | str,
    end: Column | str,
    mode: Literal["boundary", "elapsed"] = "boundary",
) -> Column:
    """Return the number of years from ``start`` to ``end``, negative if ``end`` is earlier.

    ``"boundary"`` counts calendar year boundaries crossed, so 31 December to 1 January is one year.
    ``"elapsed"`` counts completed years, as when calculating an age.
    """
    year_diff = (F.year(end) - F.year(start)).cast("bigint")
    if mode == "boundary":
        return year_diff
    if mode != "elapsed":
        raise ValueError(f"mode must be 'boundary' or 'elapsed', not {mode!r}")
    start_in_year = _time_of_year(start)
    end_in_year = _time_of_year(end)
    return (
        F.when((year_diff > 0) & (end_in_year < start_in_year), year_diff - 1)
        .when((year_diff < 0) & (end_in_year > start_in_year), year_diff + 1)
        .otherwise(year_diff)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def _time_of_year(timestamp: Column | str) -> Column:
    parts = ("month", "day", "hour", "minute", "second")
    return F.struct(
        *[F.date_part(F.lit(part), timestamp).alias(part) for part in parts]
    )
