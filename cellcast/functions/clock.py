"""Time-of-day expressions: ``H:M`` parsing, 15-minute slots and cyclical encoding."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    cos,
    find_in_set,
    floor,
    length,
    lit,
    sin,
    substr,
    substring_index,
    when,
)

from cellcast.functions.numbers import parse_number, snap_to_zero

SLOT_MINUTES = 15
SLOTS_PER_HOUR = 4
HOURS_PER_DAY = 24
SLOTS_PER_DAY = 96

# Inclusive hour range of each period of the day.
MORNING_PEAK = (7, 10)
EVENING_PEAK = (16, 19)
LATE_NIGHT = (0, 5)

# Larger hour or minute values are invalid and would overflow the slot arithmetic.
_CLOCK_PART_LIMIT = 1e6

# Fast path: these cover nearly all values and are much cheaper to cast than to parse as general decimal numbers.
_COMMON_CLOCK_PARTS = ",".join(
    [
        "30",
        "45",
        *(str(hour) for hour in range(24)),
        *(f"0{hour}" for hour in range(10)),
    ]
)


def parse_clock_parts(time_str: Column) -> tuple[Column, Column]:
    """Parse hour and minute, each truncated toward zero, or null if missing or invalid. Extra fields are ignored."""
    hour = substring_index(time_str, ":", 1)
    minute = substr(substring_index(time_str, ":", 2), length(hour) + 2)
    return _parse_clock_part(hour), _parse_clock_part(minute)


def _parse_clock_part(part: Column) -> Column:
    is_common = find_in_set(part, lit(_COMMON_CLOCK_PARTS)) > 0
    return when(is_common, part.try_cast("int")).otherwise(
        parse_number(part, below=_CLOCK_PART_LIMIT).cast("int")
    )


def time_slot(hour: Column, minute: Column) -> Column:
    """Return the 15-minute slot index (0 at midnight). Nulls count as 0 and ranges are not validated: 25:70 is 104."""
    zero = lit(0)
    return coalesce(hour * SLOTS_PER_HOUR, zero) + coalesce(
        floor(minute / SLOT_MINUTES).cast("int"), zero
    )


def cyclical_encoding(position: Column, period: int) -> tuple[Column, Column]:
    """Encode a periodic value as sine and cosine, so that the end of the period is adjacent to its start."""
    angle = position * (2 * math.pi) / period
    return snap_to_zero(sin(angle)), snap_to_zero(cos(angle))
