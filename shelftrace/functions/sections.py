"""Sections are the daily polling windows. The catalog is expected to be polled once per section.

The functions take timestamps as ``times.epoch_micros``, so that conversion happens once and the rest is arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import time

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftrace.functions.numbers import floor_divide
from shelftrace.functions.times import MICROS_PER_DAY


@dataclass(frozen=True)
class Section:
    """A daily polling window with inclusive bounds. ``label`` is used in row values and ``name`` in column names."""

    label: str
    name: str
    start: time
    end: time

    @property
    def passes_midnight(self) -> bool:
        return self.end < self.start


# The three daily polling windows.
SECTIONS = (
    Section("10h-13h", "morning", time(10, 0), time(13, 0)),
    Section("15h30-17h30", "afternoon", time(15, 30), time(17, 30)),
    Section("20h30-1h", "night", time(20, 30), time(1, 0)),
)


def _micros_since_midnight(wall_time: time) -> int:
    return (
        (wall_time.hour * 60 + wall_time.minute) * 60 + wall_time.second
    ) * 1_000_000 + wall_time.microsecond


def section_label(micros: Column, sections: Sequence[Section] = SECTIONS) -> Column:
    """Return the label of the first section that contains the timestamp, or null if none does."""
    micros_of_day = F.pmod(micros, MICROS_PER_DAY)
    labels = []
    for section in sections:
        after_start = micros_of_day >= _micros_since_midnight(section.start)
        before_end = micros_of_day <= _micros_since_midnight(section.end)
        labels.append(
            F.when(
                (
                    after_start | before_end
                    if section.passes_midnight
                    else after_start & before_end
                ),
                section.label,
            )
        )
    return F.coalesce(*labels)


def business_date(micros: Column, sections: Sequence[Section] = SECTIONS) -> Column:
    """Return the business date of a poll. The date rolls over at the end of the section that spans midnight."""
    day_start = max(
        (section.end for section in sections if section.passes_midnight),
        default=time.min,
    )
    return F.date_from_unix_date(
        floor_divide(micros - _micros_since_midnight(day_start), MICROS_PER_DAY).cast(
            "int"
        )
    )
