"""Strict, null-safe parsing of the feed's text fields.

The feed sends numbers and dates as text. A strict typed load would reject bad
values; these expressions instead give NULL for anything that is not exactly in
the accepted form, and the same tests are reused to *report* such values. They
are plain Catalyst expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer: optional sign, then ASCII digits only (no spaces, no decimal point).
INT_TEXT_PATTERN = r"^[+-]?[0-9]+\z"
# The two birthday layouts the feed uses: ISO (yyyy-MM-dd) and day-first (dd/MM/yyyy).
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_FIRST_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int_text(c: Column | str) -> Column:
    """True when the text is a decimal integer that fits in a 32-bit int."""
    c = _col(c)
    return c.rlike(INT_TEXT_PATTERN) & c.try_cast("int").isNotNull()


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a decimal integer string of any magnitude."""
    return _col(c).rlike(INT_TEXT_PATTERN)


def int_or_null(c: Column | str) -> Column:
    """The text as an int when it is a decimal integer in int range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT_PATTERN), c.try_cast("int"))


def strict_date(c: Column | str, pattern: str = ISO_DATE_PATTERN, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse a date only when the text has exactly the given layout and is a real calendar day."""
    c = _col(c)
    return F.when(c.rlike(pattern), F.try_to_date(c, fmt))


# The birthday layouts accepted, in the order they are tried: (shape, datetime pattern).
BIRTHDAY_LAYOUTS = ((ISO_DATE_PATTERN, "yyyy-MM-dd"), (DAY_FIRST_DATE_PATTERN, "dd/MM/yyyy"))


def parse_date(c: Column | str, layouts=BIRTHDAY_LAYOUTS) -> Column:
    """Date from text tried against several layouts in order; NULL when none fits.

    Each layout is (regular expression for the exact shape, Spark datetime pattern), so
    a loose parser never accepts unpadded or two-digit-year text by accident."""
    return F.coalesce(*[strict_date(c, shape, fmt) for shape, fmt in layouts])


def parse_birthday(c: Column | str) -> Column:
    """Birthday text as a date: ISO first, then day-first; NULL when neither fits."""
    return parse_date(c, BIRTHDAY_LAYOUTS)


def birthday_format(c: Column | str) -> Column:
    """'iso' or 'day_first' for the layout that parsed, NULL when none did."""
    return (
        F.when(strict_date(c, ISO_DATE_PATTERN, "yyyy-MM-dd").isNotNull(), F.lit("iso"))
        .when(strict_date(c, DAY_FIRST_DATE_PATTERN, "dd/MM/yyyy").isNotNull(), F.lit("day_first"))
    )


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\s*$")


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))
