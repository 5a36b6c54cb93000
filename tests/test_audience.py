"""Reports on users, with results written by hand for made-up activities."""

import duckdb

from daytally.operators import audience, stretches
from daytally.plans import audience as plans
from tests.helpers import activities, ms, sorted_rows

DAY = 86_400_000


def at(text):
    return ms(f"2024-03-{text}:00.000")


def rows(spark, *spans):
    return activities(spark, [(env, user, "ACTIVE", start, end) for user, env, start, end in spans])


def test_stretches_join_what_overlaps_or_touches(spark):
    kept = rows(
        spark,
        ("u", "e", at("01 10:00"), at("01 10:30")), ("u", "e", at("01 10:00"), at("01 10:10")),
        ("u", "e", at("01 10:30"), at("01 13:00")), ("u", "e", at("01 11:15"), at("01 11:20")),
        ("u", "e", at("01 12:59"), at("03 00:00")), ("u", "e", at("03 00:00") + 1, at("03 00:01")),
        ("u", "e", at("01 09:00"), at("01 09:00")), ("u", "e", at("01 09:00"), at("01 08:00")),
        ("u", "f", -5, 5), ("v", "e", at("01 10:00"), at("01 10:01")),
    )
    assert sorted_rows(stretches.active_stretches(kept)) == [
        ("u", "e", at("01 10:00"), at("03 00:00")), ("u", "e", at("03 00:00") + 1, at("03 00:01")),
        ("u", "f", -5, 5), ("v", "e", at("01 10:00"), at("01 10:01")),
    ]


def test_peaks(spark):
    kept = rows(
        spark,
        ("u", "e", at("01 10:00"), at("01 11:00")), ("u", "e", at("01 10:30"), at("01 11:30")),  # one user
        ("v", "e", at("01 11:30"), at("04 01:00")),  # starts as u stops, covers whole days alone
        ("w", "e", at("04 00:59"), at("04 02:00")), ("x", "e", at("04 01:00"), at("04 02:00")),
        ("x", "f", at("02 00:00"), at("02 00:00")),  # covers nothing
        ("x", "g", -1, 1),
    )
    assert sorted_rows(stretches.peak_concurrent_users(kept)) == [
        ("1969-12-31", "g", 1, -1), ("1970-01-01", "g", 1, 0),
        ("2024-03-01", "e", 1, at("01 10:00")), ("2024-03-02", "e", 1, at("02 00:00")),
        ("2024-03-03", "e", 1, at("03 00:00")), ("2024-03-04", "e", 2, at("04 00:59")),
    ]
    assert sorted_rows(stretches.peak_concurrent_users(kept.union(kept))) == sorted_rows(stretches.peak_concurrent_users(kept))


def test_two_environments_at_once(spark):
    kept = rows(
        spark,
        ("u", "a", 0, 100), ("u", "a", 100, 200), ("u", "b", 50, 150), ("u", "b", 199, 2 * DAY), ("u", "B", 50, 60),
        ("v", "a", 0, 10), ("v", "b", 0, 10), ("v", "c", 10, 20),  # together from the start; c only touches
        ("w", "a", 0, 10),
    )
    assert sorted_rows(stretches.simultaneous_environments(kept)) == [
        ("u", "B", "a", 50, 60), ("u", "B", "b", 50, 60), ("u", "a", "b", 50, 150), ("u", "a", "b", 199, 200), ("v", "a", "b", 0, 10),
    ]


def test_retention(spark):
    kept = rows(spark, *[(u, "e", at(f"{d} 23:59"), None) for u, d in [("a", "01"), ("a", "01"), ("a", "04"), ("b", "01"), ("b", "04"), ("b", "05"), ("c", "04")]])
    assert sorted_rows(audience.user_retention(kept)) == [
        ("2024-03-01", 0, 2, 2), ("2024-03-01", 3, 2, 2), ("2024-03-01", 4, 1, 2), ("2024-03-04", 0, 1, 1),
    ]


def test_unusual_totals(spark):
    def weekly(user, *totals, end="2024-05-30"):
        return [(end, user, t, -7 * i) for i, t in enumerate(reversed(totals))]

    cases = [
        *weekly("steady", 10, 10, 10, 10, 11),  # no spread: any difference counts
        *weekly("same", 10, 10, 10, 10, 10),
        *weekly("wide", 10, 20, 30, 40, 75),  # median 25, distances 15 5 5 15: spread 10, limit 75
        *weekly("wider", 10, 20, 30, 40, 76),
        *weekly("few", 10, 10, 10, 99),
        *weekly("old", *[10] * 4, *[50] * 5, 60, 10),  # the first three lie too far back
    ]
    df = spark.createDataFrame(cases, "date string, userId string, runTimeMs long, shift int")
    daily = df.selectExpr("cast(date_add(date, shift) AS string) AS date", "userId", "'e' AS environment", "'t' AS activityType", "runTimeMs")
    got = [r for r in sorted_rows(audience.unusual_daily_totals(daily)) if r[0] == "2024-05-30"]
    assert got == [
        ("2024-05-30", "old", 10, 50.0, 0.0), ("2024-05-30", "steady", 11, 10.0, 0.0), ("2024-05-30", "wider", 76, 25.0, 10.0),
    ]


def test_users_of_last_days_from_stored_summaries(spark, scratch):
    first = rows(spark, ("a", "e", at("01 10:00"), None), ("", "e", at("01 10:00"), None), ("a", "e", at("03 10:00"), None), ("a", "f", at("08 00:00"), None))
    plans.store_user_sketches(first, scratch)
    before = spark.read.parquet(scratch).inputFiles()
    plans.store_user_sketches(rows(spark, ("b", "e", at("31 10:00"), None)), scratch)
    assert set(before) < set(spark.read.parquet(scratch).inputFiles())
    want = [
        ("2024-03-01", "e", 2.0, 2.0), ("2024-03-03", "e", 2.0, 2.0), ("2024-03-08", "e", 1.0, 2.0), ("2024-03-08", "f", 1.0, 1.0),
        ("2024-03-31", "e", 1.0, 2.0), ("2024-03-31", "f", 0.0, 1.0),
    ]
    assert [(d, e, round(w), round(m)) for d, e, w, m in sorted_rows(plans.active_users(spark, scratch))] == want
    of_range = plans.active_users(spark, scratch, from_date="2024-03-03", until_date="2024-03-08")
    assert [(d, e, round(w), round(m)) for d, e, w, m in sorted_rows(of_range)] == want[1:4]


def test_monthly_users_are_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    for table in ("activities", "test_environments"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    want = {r[:2]: r[2:] for r in con.execute(plans.EXACT_ACTIVE_USERS_SQL).fetchall()}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in plans.monthly_active_users(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(abs(g - w) <= 0.05 * w for key in want for g, w in zip(got[key], want[key]))
