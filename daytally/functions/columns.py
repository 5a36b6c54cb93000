"""Small helpers shared by the column-expression modules."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.schemas import REQUIRED_ACTIVITY_COLUMNS


def as_column(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def required(c, message) -> Column:
    """The value of ``c``; the task fails with ``message`` when it is null.

    The check runs inside the generated code of the stage that reads the value,
    so it costs no extra pass over the data.  ``message`` may be a string or a
    string Column (to name the offending key).
    """
    c = as_column(c)
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(c.isNull(), F.raise_error(msg)).otherwise(c)


def fail_when(condition: Column, message, value) -> Column:
    """``value``, or a task failure with ``message`` where ``condition`` holds."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(msg)).otherwise(as_column(value))


def lacks_required(activities: DataFrame) -> Column:
    """Whether a row lacks a field that every activity must have, among those that ``activities`` holds."""
    fields = [name for name in REQUIRED_ACTIVITY_COLUMNS if name in activities.columns]
    return reduce(operator.or_, (F.col(name).isNull() for name in fields), F.lit(False))
