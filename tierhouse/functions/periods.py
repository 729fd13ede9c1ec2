"""Accounting periods: `yyyyMM`, `yyyyMMdd` or `yyyyMMddHHmmss` labels that sort chronologically."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.predicates import ColumnOrName, as_column

PERIOD_PLACEHOLDER = "${period}"

# Padding that extends a label of any grain to the start timestamp of its period.
_FIRST_SECOND = "00000101000000"


class Grain(Enum):
    """Period granularity. Methods operate on single labels; see the functions below for column expressions."""

    MONTH = "M"
    DAY = "D"
    SECOND = "S"

    @property
    def width(self) -> int:
        """The number of digits in a label."""
        return {Grain.MONTH: 6, Grain.DAY: 8, Grain.SECOND: 14}[self]

    def label(self, time: datetime) -> str:
        """Return the label of the period containing `time`."""
        return f"{time.year:04d}{time:%m%d%H%M%S}"[: self.width]

    def start(self, period: str) -> datetime:
        """Return the start time of `period`. Raise ValueError if the label is invalid for this grain."""
        if not re.fullmatch(f"[0-9]{{{self.width}}}", period):
            raise ValueError(f"{period!r} is not a period of {self.width} digits")
        return datetime.strptime(period + _FIRST_SECOND[self.width :], "%Y%m%d%H%M%S")

    def accepts(self, period: str) -> bool:
        """Return whether `period` is a valid label for this grain."""
        try:
            return self.label(self.start(period)) == period
        except ValueError:
            return False

    def after(self, period: str) -> str:
        """Return the next calendar period."""
        step = {
            Grain.MONTH: timedelta(days=31),
            Grain.DAY: timedelta(days=1),
            Grain.SECOND: timedelta(seconds=1),
        }
        return self.label(self.start(period) + step[self])

    def span(self, start: str, end: str) -> list[str]:
        """Return all periods from `start` to `end`, inclusive."""
        periods = []
        while self.start(start) <= self.start(end):
            periods.append(start)
            start = self.after(start)
        return periods


def month_ends(start: str, end: str) -> list[date]:
    """Return the last day of each month from `start` to `end`, inclusive."""
    grain = Grain.MONTH
    return [
        grain.start(grain.after(period)).date() - timedelta(days=1)
        for period in grain.span(start, end)
    ]


def substitute_period(template: str, period: str) -> str:
    """Replace the `${period}` placeholder in a file name, table name or query."""
    if not any(grain.accepts(period) for grain in Grain):
        raise ValueError(f"{period!r} is not a period")
    return template.replace(PERIOD_PLACEHOLDER, period)


def to_period(time: ColumnOrName, grain: Grain = Grain.DAY) -> Column:
    """Convert a date or timestamp to its period label."""
    # Avoid date_format: it converts through the session time zone and shifts times that fall in a DST gap.
    text = (
        as_column(time)
        .cast("timestamp_ntz" if grain is Grain.SECOND else "date")
        .cast("string")
    )
    return F.substring(F.translate(text, "-: ", ""), 1, grain.width)


def period_start_date(period: ColumnOrName, grain: Grain = Grain.DAY) -> Column:
    """Return the start date of a period."""
    year, month, day = (
        F.substring(period, pos, width).cast("int")
        for pos, width in ((1, 4), (5, 2), (7, 2))
    )
    return F.make_date(year, month, F.lit(1) if grain is Grain.MONTH else day)


def shift_period(
    period: ColumnOrName, offset: Column | int, grain: Grain = Grain.DAY
) -> Column:
    """Shift a period forward by `offset` days or months, depending on the grain."""
    shift_fn = {Grain.DAY: F.date_add, Grain.MONTH: F.add_months}[grain]
    return to_period(shift_fn(period_start_date(period, grain), offset), grain)


def periods_between(
    start: ColumnOrName, end: ColumnOrName, grain: Grain = Grain.DAY
) -> Column:
    """Return an array of all daily or monthly periods from `start` to `end`, inclusive."""
    step = F.expr({Grain.DAY: "INTERVAL 1 DAY", Grain.MONTH: "INTERVAL 1 MONTH"}[grain])
    dates = F.sequence(
        period_start_date(start, grain), period_start_date(end, grain), step
    )
    return F.transform(dates, lambda day: to_period(day, grain))


def is_period(text: ColumnOrName, grain: Grain) -> Column:
    """Return true where `text` is a valid period label for the grain."""
    text = as_column(text)
    padded_label = F.concat(text, F.lit(_FIRST_SECOND[grain.width :]))
    timestamp_str = F.regexp_replace(
        padded_label, "^(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    return (
        text.rlike(rf"^(?!0000)[0-9]{{{grain.width}}}\z")
        & timestamp_str.try_cast("timestamp_ntz").isNotNull()
    )
