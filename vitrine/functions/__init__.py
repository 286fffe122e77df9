"""Column-level building blocks: state codes, landing times, JSON rendering."""

from vitrine.functions.states import (
    classify_state,
    clean_state,
    is_state_code,
    is_two_capitals,
    strip_ws,
)
from vitrine.functions.times import (
    day_of,
    days_between,
    is_landing_time,
    month_start,
    parse_landing_time,
)

__all__ = [
    "classify_state",
    "clean_state",
    "is_state_code",
    "is_two_capitals",
    "strip_ws",
    "day_of",
    "days_between",
    "is_landing_time",
    "month_start",
    "parse_landing_time",
]
