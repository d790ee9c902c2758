"""Tolerant typing of raw export strings.

Raw values are strings. A value that does not have the exact expected shape
becomes NULL instead of failing the job. Spark's ``try_cast`` alone is too
lenient (it reads ``2024`` and ``2024-03-01 junk`` as dates and ``10:00:00`` as
today's time), so every cast is guarded by a whole-string pattern first.
All of these are plain Column expressions that stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date: four-digit year, one- or two-digit month and day, joined by '-'.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# A timestamp: a date, then 'T' or one space, HH:MM:SS, an optional fraction and
# an optional 'Z' or +HH:MM / -HH:MM offset. A date alone is its midnight.
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

# Year 0000 names no real day in the Gregorian calendar.
_YEAR_ZERO = "0000-"

# Every Unicode white-space character (the White_Space property): tab, line
# feed, vertical tab, form feed, carriage return, space, next line, no-break
# space, ogham space mark, en quad through hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """A strict ``YYYY-M-D`` string naming a real day as DATE, else NULL."""
    s = _col(c)
    ok = s.rlike(DATE_PATTERN) & ~s.startswith(_YEAR_ZERO)
    return F.when(ok, s.try_cast("date"))


def parse_timestamp(c: Column | str) -> Column:
    """An ISO-like timestamp string as an instant (UTC when no zone), else NULL.

    Needs the session time zone to be UTC, which ``session.ensure_utc`` sets.
    """
    s = _col(c)
    ok = s.rlike(TIMESTAMP_PATTERN) & ~s.startswith(_YEAR_ZERO)
    return F.when(ok, s.try_cast("timestamp"))


def strip_whitespace(c: Column | str) -> Column:
    """Remove all leading and trailing white space, tabs, newlines and Unicode spaces.

    ``btrim`` with an explicit character set is a plain scan of both ends, far
    cheaper per row than a Unicode-aware regular expression.
    """
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def normalize_label(c: Column | str) -> Column:
    """Trim every kind of surrounding white space and lower-case; NULL stays NULL."""
    return F.lower(strip_whitespace(c))


def utc_date(c: Column | str) -> Column:
    """Calendar date of an instant in UTC (the session zone)."""
    return F.to_date(_col(c))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as DOUBLE, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
