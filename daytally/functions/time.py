"""UTC day arithmetic on epoch-millisecond columns.

All derivations are integer arithmetic on longs, never a conversion through a
timestamp, so the session time zone cannot shift a day boundary.  ``pmod``
keeps the remainder in ``0 .. DAY_MS - 1`` also before 1970, so -1000 ms lies
on 1969-12-31 and that day ends at -1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daytally.functions.columns import as_column

DAY_MS = 86_400_000
LAST_MS_OF_DAY = DAY_MS - 1

# A strict calendar date: four-digit year, two-digit month and day, nothing
# before or after.  ``\z`` (not ``$``) so that a trailing newline is rejected.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_FORMAT = "yyyy-MM-dd"


def day_start_ms(ms) -> Column:
    """First millisecond of the UTC day that contains instant ``ms``."""
    ms = as_column(ms)
    return ms - F.pmod(ms, F.lit(DAY_MS))


def day_end_ms(ms) -> Column:
    """Last millisecond (23:59:59.999) of the UTC day that contains ``ms``."""
    return day_start_ms(ms) + F.lit(LAST_MS_OF_DAY)


def day_number(ms) -> Column:
    """Days since 1970-01-01 of the UTC day containing ``ms`` (floor division)."""
    return F.call_function("div", day_start_ms(ms), F.lit(DAY_MS))


def day_number_to_text(day) -> Column:
    """``yyyy-MM-dd`` text of a day number."""
    return F.date_from_unix_date(as_column(day).cast("int")).cast("string")


def utc_date_text(ms) -> Column:
    """UTC calendar day of instant ``ms`` as ``yyyy-MM-dd`` text."""
    return day_number_to_text(day_number(ms))


def duration_ms(start, end) -> Column:
    """Signed duration: ``end - start``, negative when the end precedes the start."""
    return as_column(end) - as_column(start)


def strict_date(text) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; null when absent or not strictly that form.

    The pattern check rejects ``2023-1-5`` and surrounding blanks, and
    ``try_to_date`` rejects impossible days such as ``2023-02-30``.
    """
    text = as_column(text)
    return F.when(text.rlike(STRICT_DATE_PATTERN), F.try_to_date(text, DATE_FORMAT))


def date_start_ms(date) -> Column:
    """UTC midnight of a date column as epoch milliseconds."""
    # unix_date is an int; widen before multiplying so it cannot overflow.
    return F.unix_date(as_column(date)).cast("long") * F.lit(DAY_MS)


def date_end_ms(date) -> Column:
    """23:59:59.999 UTC of a date column as epoch milliseconds."""
    return date_start_ms(date) + F.lit(LAST_MS_OF_DAY)


def date_text_day_number(text) -> Column:
    """Day number of strict ``yyyy-MM-dd`` text (null when malformed)."""
    return F.unix_date(strict_date(text)).cast("long")


def parse_day_parameter(text: str | None, name: str) -> int | None:
    """Day number of a job parameter given as ``yyyy-MM-dd`` text, checked strictly."""
    import datetime
    import re

    if text is None:
        return None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"{name} must be a yyyy-MM-dd date, got {text!r}")
    day = datetime.date.fromisoformat(text)
    return (day - datetime.date(1970, 1, 1)).days
