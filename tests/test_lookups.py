"""Lookup decisions.  Every response body and user id below is made up for the test."""

import datetime
import itertools
import os

import pytest

from daytally.plans import lookups as lookup_plans
from daytally.schemas import ENV_LOOKUP
from daytally.sources import lookups

T0 = datetime.datetime(2024, 4, 30, 2, 0, 0)
GOOD = '{"activeFrom": "2024-05-06", "activeUntil": "2024-06-07", "environment": "maple", "userId": "%s"}'


def attempts(spark, rows):
    data = [(i, u, a, s, b, T0) for i, (u, a, s, b) in enumerate(rows)]
    return spark.createDataFrame(data, ENV_LOOKUP)


def resolved(spark, rows):
    return {r["userId"]: r.asDict() for r in lookups.resolve_lookups(attempts(spark, rows)).collect()}


def test_decision_rules(spark):
    rows = [
        ("ok", 1, 200, GOOD % "ok"),
        ("other", 1, 200, GOOD % "someone-else"),
        ("nobody", 1, 200, "null"),
        ("nf", 1, 404, None),
        ("e401", 1, 401, '{"error":"unauthorized"}'),
        ("e429", 1, 429, '{"error":"slow down"}'),
        ("retry", 1, 500, "upstream error"),
        ("retry", 2, None, None),
        ("retry", 3, 200, '{"userId": "retry", "environment": '),
        ("retry", 4, 200, GOOD % "retry"),
        ("retry", 5, 404, None),
        ("spacing", 1, 200, '{ "environment" :"x",\n"activeUntil":"2024-01-02","activeFrom":"2024-01-01"}'),
        ("numeric", 1, 200, '{"environment": 5, "activeFrom": "2024-01-01", "activeUntil": "2024-01-02"}'),
        ("numeric", 2, 404, None),
        ("empty", 1, 200, ""),
        ("empty", 2, 404, None),
    ]
    got = resolved(spark, rows)
    assert got["ok"]["found"] and got["ok"]["attempts"] == 1
    assert got["other"]["found"]
    assert got["nobody"]["found"] is False and got["nobody"]["status"] == 200
    assert got["nf"]["found"] is False
    assert got["e401"]["found"] is False and got["e429"]["status"] == 429
    assert got["retry"]["found"] and got["retry"]["attempts"] == 4
    assert got["spacing"]["found"]
    assert got["numeric"]["found"] is False and got["numeric"]["attempts"] == 2
    assert got["empty"]["status"] == 404


def test_unresolved_user_fails_naming_it(spark):
    rows = [("ok", 1, 404, None), ("stuck-user", 1, 500, "x"), ("stuck-user", 2, None, None)]
    with pytest.raises(Exception, match="stuck-user"):
        lookups.resolve_lookups(attempts(spark, rows)).collect()


def test_attempt_limit(spark):
    rows = [("late", a, 503, "busy") for a in range(1, 101)] + [("late", 101, 404, None)]
    decided = lookups.decide_lookups(attempts(spark, rows)).collect()[0]
    assert decided["request_id"] is None and decided["attemptRows"] == 101


def test_parse_bodies(spark):
    rows = [
        ("a", 1, 200, GOOD % "a"),
        ("b", 1, 200, "null"),
        ("c", 1, 200, None),
        ("d", 1, 200, "[1, 2]"),
        ("e", 1, 200, '{"environment": "x", "activeFrom": "2024-01-01", "activeUntil": "2024-01-02"}'),
    ]
    parsed = {r["userId"]: r for r in lookups.parse_bodies(attempts(spark, rows)).collect()}
    assert parsed["a"]["outcome"] == "row" and parsed["a"]["bodyUserId"] == "a"
    assert parsed["a"]["environment"] == "maple" and parsed["a"]["activeFrom"] == "2024-05-06"
    assert parsed["b"]["outcome"] == "none" and parsed["b"]["environment"] is None
    assert parsed["c"]["outcome"] == "malformed" and parsed["d"]["outcome"] == "malformed"
    assert parsed["e"]["outcome"] == "row" and parsed["e"]["bodyUserId"] is None


def test_every_wait_is_longer_than_the_one_before():
    assert list(itertools.islice(lookups.retry_waits(5, 300), 9)) == [5, 10, 20, 40, 80, 160, 165, 170, 175]


def test_dimension_fails_on_bad_resolved_dates(spark):
    rows = [("u", 1, 200, '{"environment": "x", "activeFrom": "2023-1-5", "activeUntil": "2023-01-09"}')]
    decisions = lookups.decide_lookups(attempts(spark, rows))
    with pytest.raises(Exception, match="malformed date"):
        lookup_plans.test_environment_dimension(decisions).collect()


def test_fetch_calls_once_per_user_and_retries(spark):
    # A scripted service: user "flaky" fails once, then answers; "gone" is not found.
    def transport(user_id):
        import os
        import tempfile

        marker = os.path.join(tempfile.gettempdir(), f"daytally-flaky-{os.getpid()}")
        if user_id == "flaky" and not os.path.exists(marker):
            open(marker, "w").close()
            return 500, "upstream error"
        if user_id == "gone":
            return 404, None
        return 200, GOOD % user_id

    users = spark.createDataFrame([(u,) for u in ["flaky", "gone", "ok", "ok", "ok"]], "userId string")
    fetched = lookups.fetch_lookups(users, transport, sleep=lambda s: None, parallel_calls=1).cache()
    rows = fetched.collect()
    per_user = {}
    for r in rows:
        per_user.setdefault(r["userId"], []).append((r["attempt"], r["status"]))
    assert per_user["ok"] == [(1, 200)]
    assert per_user["gone"] == [(1, 404)]
    assert sorted(per_user["flaky"]) == [(1, 500), (2, 200)]
    got = {r["userId"]: r["found"] for r in lookups.resolve_lookups(fetched).collect()}
    assert got == {"flaky": True, "gone": False, "ok": True}
    fetched.unpersist()


def test_fetch_gives_up_after_the_attempt_limit(spark):
    def transport(user_id):
        return None, None

    users = spark.createDataFrame([("down",)], "userId string")
    fetched = lookups.fetch_lookups(users, transport, max_attempts=3, sleep=lambda s: None)
    rows = fetched.collect()
    assert [r["attempt"] for r in rows] == [1, 2, 3]
    with pytest.raises(Exception, match="down"):
        lookups.resolve_lookups(spark.createDataFrame(rows, ENV_LOOKUP)).collect()


def test_stored_lookups_are_not_fetched_again(spark, scratch):
    calls = f"{scratch}/calls"

    def transport(user_id):
        import os

        os.makedirs(calls, exist_ok=True)
        open(os.path.join(calls, f"{user_id}-{os.getpid()}-{os.urandom(4).hex()}"), "w").close()
        return 404, None

    users = spark.createDataFrame([(u,) for u in ["a", "b", "a"]], "userId string")
    stored = lookups.fetch_and_store_lookups(spark, users, transport, f"{scratch}/attempts", sleep=lambda s: None)
    for _ in range(3):
        assert stored.count() == 2
    import os

    assert sorted(name.split("-")[0] for name in os.listdir(calls)) == ["a", "b"]


def test_http_transport_escapes_ids_and_keeps_both_timeouts(monkeypatch):
    import http.client
    import io

    seen = []

    class Connection:
        def __init__(self, host, timeout):
            self.sock = self
            seen.append((host, timeout))

        def connect(self):
            pass

        def settimeout(self, timeout):
            seen.append(timeout)

        def request(self, method, path):
            seen.append((method, path))
            if "slow" in path:
                raise TimeoutError("timed out")
            self.status = 404 if "gone" in path else 200

        def getresponse(self):
            reply = io.BytesIO(b"null")
            reply.status = self.status
            return reply

        def close(self):
            pass

    monkeypatch.setattr(http.client, "HTTPConnection", Connection)
    call = lookups.http_transport("http://service.invalid/base/", connect_timeout=3, read_timeout=10)
    # Made-up ids with characters that must be escaped in a path.
    assert call("a/b c?") == (200, "null")
    assert seen == [("service.invalid", 3), 10, ("GET", "/base/testEnvironments/a%2Fb%20c%3F")]
    assert call("slow") == (None, None)
    assert call("gone") == (404, "null")


# Made-up bodies, and whether an answer with status 200 decides.
BODIES = [
    ("null", True),
    (" null\n", True),
    ("null junk", False),
    ("null, null", False),
    (GOOD % "u", True),
    (GOOD % "u" + " junk", False),
    (GOOD % "u" + "," + GOOD % "u", False),
    ('{"environment": "a", "environment": "b", "activeFrom": "2024-01-01", "activeUntil": "2024-01-02"}', True),
    ('{"environment": "a", "activeFrom": NaN, "activeUntil": "2024-01-02"}', False),
    ('{"environment": "a", "activeFrom": 20240101, "activeUntil": "2024-01-02"}', False),
    ('{"environment": 5, %s' % GOOD[1:] % "u", True),
    ('%s, "environment": 5}' % (GOOD % "u")[:-1], False),
    ('%s, "more": [1, {"a": null}]}' % (GOOD % "u")[:-1], True),
    ('%s, "more": 01}' % (GOOD % "u")[:-1], False),
    ("%s,}" % (GOOD % "u")[:-1], False),
    ((GOOD % "u").replace('"', "'"), False),
    ("%s, 'more': 1}" % (GOOD % "u")[:-1], False),
    ("{environment: 1, %s" % (GOOD % "u")[1:], False),
    ("'null'", False),
    ("{}", False),
    ('"null"', False),
    ("[null]", False),
    ("", False),
    (None, False),
]


def test_caller_and_decision_judge_bodies_alike(spark):
    rows = [(str(i), 1, 200, body) for i, (body, _) in enumerate(BODIES)]
    decided = {r["userId"]: r["deciding"] for r in lookups.classify_attempts(attempts(spark, rows)).collect()}
    for i, (body, decides) in enumerate(BODIES):
        assert (decided[str(i)], lookups._decides(200, body)) == (decides, decides), body


def test_service_job_calls_each_needed_user_once(spark, scratch):
    from daytally.plans.lookups import run_service_job
    from daytally.schemas import ACTIVITY
    from daytally.sinks.daily import read_daily_folder

    data, calls = os.path.join(scratch, "data"), os.path.join(scratch, "calls")
    os.makedirs(calls)
    rows = [("maple", "a", "EDIT", 1715000000000, 1715000000009), ("oak", "a", "EDIT", 1715000000000, 1715000000005),
            ("oak", "b", "IDLE", 1715000000000, 1715000000005), ("oak", "b", "EDIT ", 1715000000000, 1715000000003),
            ("oak", "idle", "IDLE", 1715000000000, 1715000000005)]
    spark.createDataFrame(rows, ACTIVITY).write.parquet(data)

    def transport(user):
        open(os.path.join(calls, f"{user}-{len(os.listdir(calls))}"), "w").close()
        return 200, GOOD % user if user == "a" else "null"

    for _ in range(2):
        run_service_job(spark, transport, data, os.path.join(scratch, "out"), "IDLE", os.path.join(scratch, "answers"),
                        parallel_calls=1, sleep=lambda s: None)
        assert sorted(name.split("-")[0] for name in os.listdir(calls)) == ["a", "b"]
    got = sorted(tuple(r) for r in read_daily_folder(spark, os.path.join(scratch, "out")).collect())
    assert got == [("2024-05-06", "a", "oak", "EDIT", 5), ("2024-05-06", "b", "oak", "EDIT ", 3)]
