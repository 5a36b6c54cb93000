from daytally.functions import time as t
from daytally.sinks.daily import date_partition_columns


def test_known_day_boundaries(spark):
    row = spark.createDataFrame([("2023-10-26", 1680120000000)], "d string, s long").select(
        t.date_start_ms(t.strict_date("d")).alias("from_ms"),
        t.date_end_ms(t.strict_date("d")).alias("until_ms"),
        t.day_end_ms("s").alias("day_end"),
        t.utc_date_text("s").alias("date"),
    ).collect()[0]
    assert row["from_ms"] == 1698278400000
    assert row["until_ms"] == 1698364799999
    assert row["day_end"] == 1680134399999
    assert row["date"] == "2023-03-29"


def test_partition_path_vector(spark):
    df = spark.createDataFrame([("2023-10-12",), ("2024-03-05",)], "date string")
    rows = sorted(tuple(r) for r in date_partition_columns(df).collect())
    assert rows == [("2023-10-12", "2023", "10", "12"), ("2024-03-05", "2024", "03", "05")]


def test_days_before_1970_and_at_the_epoch(spark):
    rows = spark.createDataFrame([(-1000,), (-1,), (0,), (86_399_999,), (86_400_000,)], "s long").select(
        "s", t.day_end_ms("s").alias("end"), t.utc_date_text("s").alias("date"), t.day_number("s").alias("day")
    ).collect()
    got = {r["s"]: (r["end"], r["date"], r["day"]) for r in rows}
    assert got[-1000] == (-1, "1969-12-31", -1)
    assert got[-1] == (-1, "1969-12-31", -1)
    assert got[0] == (86_399_999, "1970-01-01", 0)
    assert got[86_399_999] == (86_399_999, "1970-01-01", 0)
    assert got[86_400_000] == (2 * 86_400_000 - 1, "1970-01-02", 1)


def test_session_time_zone_does_not_move_days(spark):
    df = spark.createDataFrame([(1680120000000,), (-60263786,)], "s long")
    exprs = [t.utc_date_text("s").alias("date"), t.day_end_ms("s").alias("end")]
    before = sorted(tuple(r) for r in df.select(*exprs).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        after = sorted(tuple(r) for r in df.select(*exprs).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_strict_dates(spark):
    texts = ["2023-10-26", "2023-1-5", "2023-02-30", " 2023-01-05", "2023-01-05 ", "2023-01-05\n", None, "2024-02-29"]
    df = spark.createDataFrame([(x,) for x in texts], "d string")
    got = dict((r["d"], r["ok"]) for r in df.select("d", t.strict_date("d").isNotNull().alias("ok")).collect())
    assert got == {
        "2023-10-26": True, "2023-1-5": False, "2023-02-30": False, " 2023-01-05": False,
        "2023-01-05 ": False, "2023-01-05\n": False, None: False, "2024-02-29": True,
    }


def test_parse_day_parameter():
    assert t.parse_day_parameter("1970-01-02", "x") == 1
    assert t.parse_day_parameter(None, "x") is None
    for bad in ["2024-3-10", "2024-02-30", "x"]:
        try:
            t.parse_day_parameter(bad, "from_date")
        except ValueError:
            continue
        raise AssertionError(bad)


def test_duration_is_signed(spark):
    row = spark.createDataFrame([(10, 4)], "s long, e long").select(t.duration_ms("s", "e")).collect()[0][0]
    assert row == -6
