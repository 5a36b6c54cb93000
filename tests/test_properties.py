"""The job against a brute-force statement of its rules, on generated input."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daytally.operators.aggregates import daily_activity
from tests.helpers import activities, periods

DAY = 86_400_000
BASE = 1_709_251_200_000  # 2024-03-01 00:00 UTC

users = st.sampled_from(["u1", "u2", "u3"])
envs = st.sampled_from(["a", "b", " a"])
types = st.sampled_from([None, "ACTIVE", "IDLE", "idle", "UNKNOWN", ""])
starts = st.one_of(
    st.integers(BASE - 3 * DAY, BASE + 6 * DAY),
    st.integers(-2 * DAY, 2 * DAY),  # around 1970, before it included
    st.sampled_from([BASE, BASE + DAY - 1, BASE + DAY]),  # day boundaries
)
lengths = st.one_of(st.none(), st.integers(-DAY, 3 * DAY), st.just(0))
rows = st.lists(st.tuples(envs, users, types, starts, lengths), max_size=25)
period_rows = st.lists(
    st.tuples(users, envs, st.integers(-2, 6), st.integers(-2, 6)), max_size=5
)


def day_of(ms):
    return ms // DAY  # Python floor division: days before 1970 are negative


def date_text(day):
    return (datetime.date(1970, 1, 1) + datetime.timedelta(days=day)).isoformat()


def brute_force(acts, dims, excluded):
    bounds = [
        (u, e, day_of(BASE) + f, day_of(BASE) + t) for u, e, f, t in dims
    ]
    totals = {}
    for env, user, typ, start, end in acts:
        typ = "UNKNOWN" if typ is None else typ
        if typ in excluded:
            continue
        end = (day_of(start) + 1) * DAY - 1 if end is None else end
        dropped = any(
            u == user and e == env
            and (f * DAY <= start <= t * DAY + DAY - 1 or f * DAY <= end <= t * DAY + DAY - 1)
            for u, e, f, t in bounds
        )
        if dropped:
            continue
        key = (date_text(day_of(start)), user, env, typ)
        totals[key] = totals.get(key, 0) + end - start
    return sorted((*k, v) for k, v in totals.items())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, dims=period_rows, excluded=st.sampled_from([(), ("IDLE",), ("IDLE", "UNKNOWN"), ("",)]),
       broadcast=st.booleans())
def test_daily_activity_matches_brute_force(spark, data, dims, excluded, broadcast):
    acts = [(e, u, t, s, None if n is None else s + n) for e, u, t, s, n in data]
    dim_rows = [
        (u, e, date_text(day_of(BASE) + f), date_text(day_of(BASE) + t)) for u, e, f, t in dims
    ]
    table = periods(spark, dim_rows, broadcast_max_rows=1000 if broadcast else 0)
    got = sorted(tuple(r) for r in daily_activity(activities(spark, acts), table, excluded).collect())
    assert got == brute_force(acts, dims, set(excluded))
    # Arrival order does not matter.
    backwards = sorted(tuple(r) for r in daily_activity(activities(spark, acts[::-1]), table, excluded).collect())
    assert backwards == got


def brute_force_reconciliation(acts, dims, excluded):
    bounds = [(u, e, day_of(BASE) + f, day_of(BASE) + t) for u, e, f, t in dims]
    out = {}
    for env, user, typ, start, end in acts:
        typ = "UNKNOWN" if typ is None else typ
        end = (day_of(start) + 1) * DAY - 1 if end is None else end
        row = out.setdefault(user, [0, 0, 0, 0, 0])
        row[0] += 1
        if typ in excluded:
            row[1] += 1
        elif any(
            u == user and e == env
            and (f * DAY <= start <= t * DAY + DAY - 1 or f * DAY <= end <= t * DAY + DAY - 1)
            for u, e, f, t in bounds
        ):
            row[2] += 1
        else:
            row[3] += 1
            row[4] += end - start
    return sorted((u, *v) for u, v in out.items())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, dims=period_rows, excluded=st.sampled_from([(), ("IDLE",), ("IDLE", "UNKNOWN")]),
       broadcast=st.booleans())
def test_reconciliation_matches_brute_force(spark, data, dims, excluded, broadcast):
    from daytally.operators.reports import exclusion_reconciliation

    acts = [(e, u, t, s, None if n is None else s + n) for e, u, t, s, n in data]
    dim_rows = [
        (u, e, date_text(day_of(BASE) + f), date_text(day_of(BASE) + t)) for u, e, f, t in dims
    ]
    table = periods(spark, dim_rows, broadcast_max_rows=1000 if broadcast else 0)
    got = sorted(tuple(r) for r in exclusion_reconciliation(activities(spark, acts), table, excluded).collect())
    assert got == brute_force_reconciliation(acts, dims, set(excluded))


def brute_force_audit(acts, dims, excluded):
    periods_ = {(u, e, f, t) for u, e, f, t in dims}
    out = []
    for env, user, typ, start, end in acts:
        typ = "UNKNOWN" if typ is None else typ
        end_f = (day_of(start) + 1) * DAY - 1 if end is None else end
        row = (env, user, typ, start, end_f)
        if typ in excluded:
            out.append((*row, "excluded_type", None, None))
            continue
        for u, e, f, t in sorted(periods_):
            lo, hi = (day_of(BASE) + f) * DAY, (day_of(BASE) + t) * DAY + DAY - 1
            if u == user and e == env and (lo <= start <= hi or lo <= end_f <= hi):
                out.append((*row, "test_environment", date_text(day_of(BASE) + f), date_text(day_of(BASE) + t)))
    return sorted(out, key=repr)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, dims=period_rows, excluded=st.sampled_from([(), ("IDLE",)]), broadcast=st.booleans())
def test_audit_matches_brute_force(spark, data, dims, excluded, broadcast):
    from daytally.operators.exclusions import audit_excluded_activities

    acts = [(e, u, t, s, None if n is None else s + n) for e, u, t, s, n in data]
    dim_rows = [
        (u, e, date_text(day_of(BASE) + f), date_text(day_of(BASE) + t)) for u, e, f, t in dims
    ]
    table = periods(spark, dim_rows, broadcast_max_rows=1000 if broadcast else 0)
    got = sorted((tuple(r) for r in audit_excluded_activities(activities(spark, acts), table, excluded).collect()), key=repr)
    assert got == brute_force_audit(acts, dims, set(excluded))
