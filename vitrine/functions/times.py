"""Time expressions for landing text and calendar arithmetic.

Landing times are zone-less text. They are parsed into TIMESTAMP_NTZ from
their digits, so the result never depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.states import strip_ws

# Exactly yyyy-MM-dd HH:mm:ss, zero-padded, no zone; seconds and minutes below 60.
_LANDING_TIME_RE = r"\A\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_landing_time(c: Column | str) -> Column:
    """Zone-less timestamp of a landing time text, or null when it does not parse.

    A text parses only when it has the exact layout and names a real calendar
    second ('2025-02-30 10:00:00' does not).
    """
    c = _col(c)

    def part(pos: int, n: int) -> Column:
        return F.substring(c, pos, n).cast("int")

    return F.when(
        c.rlike(_LANDING_TIME_RE),
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
        ),
    )


def is_landing_time(c: Column | str) -> Column:
    """True when a non-null time text parses; null text is not a parse failure."""
    c = _col(c)
    return c.isNull() | parse_landing_time(c).isNotNull()


# Layouts that repairs also read: single digits, the day first, and ISO 8601 in UTC.
_CLOCK = r"\d{1,2}:[0-5]?\d:[0-5]?\d"
_YEAR_FIRST_RE = rf"\A(\d{{4}}-\d{{1,2}}-\d{{1,2}} {_CLOCK}|\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:[0-5]\d:[0-5]\dZ)\z"
_DAY_FIRST_RE = rf"\A\d{{1,2}}/\d{{1,2}}/\d{{4}} {_CLOCK}\z"


def means_no_time(c: Column | str) -> Column:
    """True for a null, an empty text or ``n/a`` in any case, white space around it aside."""
    return F.coalesce(F.lower(strip_ws(c)).isin("", "n/a"), F.lit(True))


def read_any_time(c: Column | str) -> Column:
    """Zone-less timestamp of a time text in any known notation, or null when it names no real second.

    Read are ``yyyy-M-d H:m:s``, ``d/M/yyyy H:m:s`` (day first) and
    ``yyyy-MM-ddTHH:mm:ssZ``; white space around the text doesn't matter.
    """
    text = strip_ws(c)
    numbers = F.split(text, "[^0-9]+")

    def named(*places: int) -> Column:
        return F.try_make_timestamp_ntz(*[F.get(numbers, F.lit(i)).try_cast("int") for i in places])

    return F.when(text.rlike(_YEAR_FIRST_RE), named(0, 1, 2, 3, 4, 5)).when(
        text.rlike(_DAY_FIRST_RE), named(2, 1, 0, 3, 4, 5)
    )


def day_of(c: Column | str) -> Column:
    """Calendar date of a timestamp, ignoring the time of day."""
    return F.to_date(_col(c))


def days_between(end: Column | str | _dt.date, start: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    end_c = F.lit(end) if isinstance(end, _dt.date) else _col(end)
    return F.datediff(end_c, F.to_date(_col(start)))


def month_start(c: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def midnight(d: _dt.date) -> _dt.datetime:
    """Start of a calendar day, for comparing against timestamp columns."""
    return _dt.datetime(d.year, d.month, d.day)
