"""Arithmetic on `timestamp_ntz` columns. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.predicates import ColumnOrName, as_column


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return whole seconds since the Unix epoch, rounding down even for timestamps before 1970."""
    time = as_column(time)
    truncated_seconds = F.unix_timestamp(time)
    is_before_epoch = time < F.lit("1970-01-01").cast("timestamp_ntz")
    has_fraction = F.date_part(F.lit("SECOND"), time) != F.second(time)
    return F.when(is_before_epoch & has_fraction, truncated_seconds - 1).otherwise(
        truncated_seconds
    )


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole seconds from `start` to `end`, or null if either is null or the difference is negative."""
    seconds = epoch_seconds(end) - epoch_seconds(start)
    return F.when(seconds >= 0, seconds)
