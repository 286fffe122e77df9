"""State-code expressions.

All of them are plain Catalyst expressions (no Python UDF), so they run inside
whole-stage code generation and can be pushed below joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.specs import STATE_CODES

# Unicode white space: ASCII controls \t \n \v \f \r, NEL and every space,
# line and paragraph separator. Spark's trim() only removes the space character.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

# The same characters as a Python string, for cleaning request parameters:
# U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), rf"\A{_WS}+|{_WS}+\z", "")


def single_spaces(c: Column | str) -> Column:
    """Strip the text and make every inner run of white space one space."""
    return F.regexp_replace(strip_ws(c), f"{_WS}+", " ")


def clean_code(text: str) -> str | None:
    """Python form of ``clean_state`` for a single parameter value."""
    code = text.strip(WHITE_SPACE).upper()
    return code if code in STATE_CODES else None


def is_state_code(c: Column | str) -> Column:
    """True when the value is exactly one of the 27 codes, as stored."""
    return _col(c).isin(STATE_CODES)


def is_two_capitals(c: Column | str) -> Column:
    """Exactly two letters A-Z; unlike ``$``, ``\\z`` rejects a trailing newline."""
    return _col(c).rlike(r"\A[A-Z]{2}\z")


def clean_state(c: Column | str) -> Column:
    """Stripped, upper-cased code when that is one of the 27 codes, else null."""
    cleaned = F.upper(strip_ws(c))
    return F.when(cleaned.isin(STATE_CODES), cleaned)


def classify_state(c: Column | str) -> Column:
    """'absent' for null, 'valid' when it cleans to a code, else 'invalid'."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("absent"))
        .when(clean_state(c).isNotNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
