"""Activity-type values and the excluded-types setting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from daytally.functions.columns import as_column

# The activity types the input documents; anything else is an unknown spelling.
DOCUMENTED_TYPES = ("ACTIVE", "IDLE", "SPECIAL", "ADDITIONAL")

# The type given to activities delivered without one.
UNKNOWN_TYPE = "UNKNOWN"


def filled_type(c="activityType") -> Column:
    """Activity type with null replaced by ``UNKNOWN``; every other value unchanged."""
    return F.coalesce(as_column(c), F.lit(UNKNOWN_TYPE))


def is_documented_type(c="activityType") -> Column:
    """True only for exactly one of the four documented types (never null)."""
    c = as_column(c)
    return F.coalesce(c.isin(*DOCUMENTED_TYPES), F.lit(False))


def type_is_kept(excluded: Iterable[str], raw="activityType") -> Column | None:
    """Predicate on the *raw* type column equal to ``filled type NOT IN excluded``.

    Written against the stored column (not the filled one) so that Catalyst can
    hand it to the Parquet reader.  Returns None when nothing is excluded.
    Matching is exact: case, blanks and Unicode all count.
    """
    excluded = sorted(set(excluded))
    if not excluded:
        return None
    raw = as_column(raw)
    not_listed = ~raw.isin(*excluded)
    if UNKNOWN_TYPE in excluded:
        return raw.isNotNull() & not_listed
    return raw.isNull() | not_listed


def split_exclusion_setting(setting) -> Column:
    """Array of excluded types from a raw comma-separated setting.

    Items are not trimmed or case-folded.  Empty items inside the list stay as
    the empty string, trailing empty items are dropped, the empty string gives
    the single item ``""`` and null gives no item at all.
    """
    s = as_column(setting)
    without_trailing = F.regexp_replace(s, r",+\z", "")  # $ would also match before a last line end
    empty = F.array().cast("array<string>")
    return (
        F.when(s.isNull(), empty)
        .when(s == F.lit(""), F.array(F.lit("")))
        .when(without_trailing == F.lit(""), empty)
        .otherwise(F.split(without_trailing, ",", -1))
    )


def parse_exclusion_setting(setting: str | None) -> list[str]:
    """The same rule as :func:`split_exclusion_setting`, for a setting given to a job."""
    if setting is None:
        return []
    if setting == "":
        return [""]
    items = setting.split(",")
    while items and items[-1] == "":
        items.pop()
    return items
