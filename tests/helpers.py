"""Small builders shared by the tests."""

import contextlib
import datetime

from daytally.operators.periods import prepare_test_periods
from daytally.schemas import ACTIVITY, TEST_ENVIRONMENT


def ms(text: str) -> int:
    """Epoch milliseconds of a UTC 'YYYY-MM-DD HH:MM:SS.fff' text."""
    dt = datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=datetime.timezone.utc)
    return int(round(dt.timestamp() * 1000))


def activities(spark, rows):
    return spark.createDataFrame(rows, ACTIVITY)


def periods(spark, rows, **kwargs):
    return prepare_test_periods(spark.createDataFrame(rows, TEST_ENVIRONMENT), **kwargs)


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


@contextlib.contextmanager
def conf(spark, **values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
